"""Quality rules: base limits, then robust multivariate outliers per language and source.

Documents that pass the base rules are described by a vector of transformed statistics. For
each (language, source) the minimum-covariance-determinant estimate of centre and scatter is
found by concentration steps: start from medians and quartile ranges, keep the share of
documents nearest to the centre, re-estimate from them, repeat. Documents far from the centre
by Mahalanobis distance are rejected. Junk can't shift estimates that it takes no part in.

Estimates are aggregates with fixed-size buffers; documents are never gathered by group.

Defined cases: a null text counts as empty and fails the base rules; null languages and
sources are groups of their own; groups too small to estimate share one; repeated rows are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import BLANK, WORD, kept, words

SYMBOLS = r"[#*$%&|<>]"

# The statistics and the least scale of each: statistics that most documents share exactly
# (no symbols, no repeats) would otherwise have no spread at all.
FEATURES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.10),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("n_words")), 0.10),
    "repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.12),
    "duplicate_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))), 0.12),
    "capitals": (lambda: F.sqrt(F.col("n_capitals") / F.col("word_chars")), 0.10),
}
NAMES = list(FEATURES)
# Median of the chi-squared distribution with one degree of freedom per feature.
CHI2_MEDIAN = 4.351
# Its 0.99999 quantile: of documents like the rest, one in 100,000 lies further out.
CHI2_LIMIT = 30.86


@dataclass(frozen=True)
class OutlierRule:
    """Share of documents an estimate rests on, steps, group size, and squared distance limit."""

    core: float = 0.75
    steps: int = 3
    min_group: int = 200
    limit: float = CHI2_LIMIT


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document, computed within its row: no words leave the scan."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("body"), words(F.col("text")).alias("w"))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD))
    # Three-word windows as (hash, position), sorted so that equal windows are neighbours.
    windows = F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i")))
    rows = rows.select("*", lines.alias("lines"), F.sort_array(windows).alias("s"))
    again = F.filter("s", lambda x, k: (x["h"] == F.get("s", k - 1)["h"]) | (x["h"] == F.get("s", k + 1)["h"]))
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda x: x["i"])))
    # A repeated window adds those of its three words that the previous one doesn't cover.
    covered = F.aggregate(
        "again", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return rows.select(
        "doc_id", "lang", "source",
        F.size("w").cast("long").alias("n_words"),
        (F.length("body") - F.regexp_count("body", F.lit(BLANK))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    out = rows.join(estimates, "stratum", "left")
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(1, len(NAMES))), F.col("y0") * F.col("y0"))
    return out.select(*rows.columns, distance.alias("distance"))


def _start(rows: DataFrame) -> DataFrame:
    """Medians and quartile ranges as a first centre and diagonal scatter."""
    p = len(NAMES)
    quartiles = rows.groupBy("stratum").agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, c in enumerate(NAMES)])
    columns = [F.col("stratum"), *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(p)]]
    for i, (_, least) in enumerate(FEATURES.values()):
        spread = (F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349
        columns += [F.lit(0.0).alias(f"l{i}{j}") for j in range(i)]
        columns.append(F.sqrt(spread * spread + least * least).alias(f"l{i}{i}"))
    return quartiles.select(*columns)


def _concentrate(rows: DataFrame, estimates: DataFrame, core: float) -> DataFrame:
    """Centre and Cholesky factor of the scatter of the documents nearest to the old centre."""
    p = len(NAMES)
    scored = _with_distance(rows, estimates)
    radius = scored.groupBy("stratum").agg(F.percentile_approx("distance", core, 1000).alias("radius"))
    # Stored, it is known to be small, so a large group isn't gathered to meet it.
    radius = kept(radius, "quality-radius")
    near = scored.join(radius, "stratum").where(F.col("distance") <= F.col("radius"))
    out = near.groupBy("stratum").agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(NAMES)],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)])
    for j, (_, least) in enumerate(FEATURES.values()):
        for i in range(j, p):
            rest = F.col(f"c{i}{j}") + (least * least if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            # The least scale keeps the pivot above zero but for rounding.
            value = F.sqrt(F.greatest(rest, F.lit(least * least / 4))) if i == j else rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.select(*estimates.columns)


def quality_verdicts(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """One row per document: its counts, base_failed, distance (null if failed) and kept."""
    counted = text_statistics(docs).withColumn("base_failed", base_failed())
    counted = kept(counted, "quality-statistics")
    groups = counted.where("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    known = counted.join(groups, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(
        F.col("of_source")), "left")
    stratum = F.when(F.col("group_size") >= rule.min_group, F.to_json(F.struct("lang", "source"))).otherwise("small")
    known = known.withColumn("stratum", stratum)
    vector = [F.when(~F.col("base_failed"), make()).alias(name) for name, (make, _) in FEATURES.items()]
    known = known.select(*[c for c in counted.columns], "stratum", *vector)
    rows = known.where("not base_failed").select("stratum", *NAMES)

    estimates = kept(_start(rows), "quality-estimates")
    for _ in range(rule.steps):
        estimates = kept(_concentrate(rows, estimates, rule.core), "quality-estimates")
    middle = _with_distance(rows, estimates).groupBy("stratum").agg(
        F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    # Scatter of a core understates that of normal data; the median distance tells by how much.
    scale = kept(middle.select("stratum", F.greatest(F.col("middle") / CHI2_MEDIAN, F.lit(1.0)).alias("scale")),
                 "quality-scale")
    judged = _with_distance(known, estimates).join(scale, "stratum", "left")
    distance = F.col("distance") / F.col("scale")
    return judged.select(
        *counted.columns, distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= rule.limit, F.lit(True))).alias("kept"))


def drop_low_quality(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """The documents that pass; rows without id stay."""
    gone = kept(quality_verdicts(docs, rule).where("not kept").select("doc_id"), "quality-gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
