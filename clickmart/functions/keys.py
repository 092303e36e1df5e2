"""Labels and attributes derived from a product or user key.

Remainders take the sign of the dividend (Spark's ``%``), so ``-2 % 3 = -2`` and a
negative key falls through to the default branch. A NULL key gives NULL labels and the
default category or segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefixes for derived ids and names.
PRODUCT_ID_PREFIX = "PROD-"
PRODUCT_NAME_PREFIX = "Product "
USER_ID_PREFIX = "USER-"
USER_NAME_PREFIX = "User "

# Accepted categories and segments, in the order their rules are tried.
CATEGORIES = ("Electronics", "Apparel", "Home", "Toys")
SEGMENTS = ("Premium", "Active", "New")


def label(prefix: str, key: Column) -> Column:
    """``prefix`` followed by the key in plain decimal; NULL for a NULL key."""
    return F.concat(F.lit(prefix), key.cast("string"))


def product_category(key: Column) -> Column:
    """key % 4 = 0 Electronics; key % 3 = 0 Apparel; key % 3 = 1 Home; otherwise Toys."""
    return (
        F.when(key % 4 == 0, "Electronics")
        .when(key % 3 == 0, "Apparel")
        .when(key % 3 == 1, "Home")
        .otherwise("Toys")
    )


def product_price(key: Column) -> Column:
    """Ten times the key as an exact decimal with one fraction digit."""
    return (key.cast("long") * 10).cast("decimal(14,1)")


def user_segment(key: Column) -> Column:
    """key % 3 = 0 Premium; key % 2 = 0 Active; otherwise New."""
    return F.when(key % 3 == 0, "Premium").when(key % 2 == 0, "Active").otherwise("New")
