"""Erase users from everything the warehouse stores about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.plans.incremental import IncrementalMarts
from clickmart.sources import catalog
from clickmart.sources.commit_log import CommitLogTable


def lapsed_users(feed: DataFrame) -> DataFrame:
    """Users whose segment is exactly 'Lapsed' in the latest run of the segment feed."""
    latest = feed.agg(F.max("run_ts").alias("run_ts"))
    return feed.join(F.broadcast(latest), "run_ts").where("segment = 'Lapsed'").select("user_key").distinct()


def erase_users(users: DataFrame, raw: CommitLogTable, marts: IncrementalMarts, location: str, history: tuple[str, str]) -> list[str]:
    """Delete all rows of ``users`` from the raw table, the fact and the published history.

    Each table is rewritten by one atomic step that loses nobody else's rows, so an interrupted
    run is finished by repeating it. Earlier versions are removed, as far as this process made
    them; the folders of the others are returned, and the users are gone only once their owner
    has removed these.
    """
    # The raw table first: an update of the marts in between can't bring the users back.
    left = raw.erase(users, "user_key") + marts.erase(users)
    return left + catalog.erase_rows(raw.spark, users, "user_key", location, *history)
