"""Data-quality checks. Each check yields its violations and passes when there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, check_type string, failures bigint, status string"


def unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` is NULL, repeats kept."""
    return df.where(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match), with its count."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_type: str  # unique, not_null or accepted_values
    values: tuple = field(default=())

    def violations(self, df: DataFrame) -> DataFrame:
        if self.check_type == "unique":
            return unique(df, self.column_name)
        if self.check_type == "not_null":
            return not_null(df, self.column_name)
        if self.check_type == "accepted_values":
            return accepted_values(df, self.column_name, self.values)
        raise ValueError(f"unknown check type {self.check_type!r}")


def failure_counts(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and count failures: one row per check, in the report schema.

    All checks of one column read one grouped count of that column's values: unique
    counts the non-NULL values seen twice or more, not_null the rows in the NULL group,
    accepted_values the non-NULL values outside the list. So each checked column costs a
    single shuffle, combined map-side, and only the final numbers leave the tasks.
    """
    by_column: dict[tuple[str, str], list[Check]] = {}
    for check in checks:
        by_column.setdefault((check.table_name, check.column_name), []).append(check)
    parts = []
    for (table_name, column_name), column_checks in by_column.items():
        values = tables[table_name].groupBy(column_name).agg(F.count(F.lit(1)).alias("_rows"))
        col = F.col(column_name)
        aggs = []
        for i, c in enumerate(column_checks):
            if c.check_type == "unique":
                failures = F.count(F.when(col.isNotNull() & (F.col("_rows") > 1), 1))
            elif c.check_type == "not_null":
                failures = F.coalesce(F.sum(F.when(col.isNull(), F.col("_rows"))), F.lit(0))
            elif c.check_type == "accepted_values":
                failures = F.count(F.when(col.isNotNull() & ~col.isin(list(c.values)), 1))
            else:
                raise ValueError(f"unknown check type {c.check_type!r}")
            aggs.append(failures.cast("bigint").alias(f"c{i}"))
        row = values.agg(*aggs)
        stacked = [
            F.struct(
                F.lit(c.table_name).alias("table_name"),
                F.lit(c.column_name).alias("column_name"),
                F.lit(c.check_type).alias("check_type"),
                F.col(f"c{i}").alias("failures"),
            )
            for i, c in enumerate(column_checks)
        ]
        parts.append(row.select(F.explode(F.array(*stacked)).alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def skipped(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Report rows for checks that were not run."""
    rows = [(c.table_name, c.column_name, c.check_type, None, "skipped") for c in checks]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
