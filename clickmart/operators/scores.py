"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.session import new_work_dir


def score_bounds(rows: DataFrame, column: str, groups: int) -> list[tuple[int, object]]:
    """(score, least value that has it) for scores above 1; see :func:`with_scores`.

    Different values are counted and sorted over ranges; the counts of lower ranges are added to
    running counts within each. Equal values are one row by then, so no range is crowded.
    """
    path = f"{new_work_dir(rows.sparkSession, 'scores')}/values"
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    values.repartitionByRange("value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    values = rows.sparkSession.read.parquet(path)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("range").agg(F.sum("n").alias("n"))  # one row for each range
    ranges = ranges.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))
    scored = values.join(F.broadcast(ranges), "range").select("value", F.expr(f"{groups}L").alias("groups"), lower.alias("lower"), "total")
    scored = scored.select("value", F.expr("groups * lower div total + 1").cast("int").alias("score"))
    bounds = scored.where("score > 1").groupBy("score").agg(F.min("value").alias("value"))
    return [(r["score"], r["value"]) for r in bounds.orderBy("score").collect()]


def with_scores(rows: DataFrame, columns: dict[str, str], groups: int = 5) -> DataFrame:
    """``rows`` with a score from 1 to ``groups`` for each of ``columns`` (score name: column of numbers).

    A score is 1 + floor(groups * L / N), where L of the N rows have a strictly lower value. NULL
    is lower than any value, so it scores 1.
    """

    def score(column: str) -> Column:
        reached = [F.when(F.col(column) >= F.lit(value), n) for n, value in score_bounds(rows, column, groups)]
        return F.coalesce(*reversed(reached), F.lit(1)).cast("int")

    return rows.withColumns({name: score(column) for name, column in columns.items()})
