"""Versioned table publishing under a warehouse location.

Each publish writes a new version folder ``<location>/<namespace>/<name>/v000001`` and
only then points the catalog view ``namespace.name`` at it. A failed write leaves the
previous version readable, and a job may read one version of a table while writing the
next (Spark refuses to overwrite a path that is being read). A new session finds the
newest version as the highest-numbered folder that holds Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart import fs

_VERSION = re.compile(r"^v(\d{6})$")


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the catalog database for a layer if absent, stored under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}/{namespace}.db'")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, table_dir, dirs_only=True):
        m = _VERSION.match(name)
        if m and fs.exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, location: str, namespace: str, name: str) -> str | None:
    """Path of the newest complete version of a published table, or None."""
    table_dir = f"{location}/{namespace}/{name}"
    versions = _versions(spark, table_dir)
    return f"{table_dir}/v{versions[-1]:06d}" if versions else None


def read_published(spark: SparkSession, location: str, namespace: str, name: str) -> DataFrame | None:
    path = latest_version(spark, location, namespace, name)
    return spark.read.parquet(path) if path else None


def publish_table(spark: SparkSession, df: DataFrame, location: str, namespace: str, name: str) -> str:
    """Write ``df`` as the next version of ``namespace.name`` and repoint its view."""
    ensure_namespace(spark, namespace, location)
    table_dir = f"{location}/{namespace}/{name}"
    versions = _versions(spark, table_dir)
    number = (versions[-1] + 1) if versions else 1
    staging = f"{table_dir}/_staging-{uuid.uuid4().hex[:8]}"
    df.write.parquet(staging)
    target = f"{table_dir}/v{number:06d}"
    if not fs.rename(spark, staging, target):
        raise RuntimeError(f"version {target} was published by another writer")
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT * FROM parquet.`{target}`")
    return target


def purge_versions(spark: SparkSession, location: str, namespace: str, name: str) -> list[str]:
    """Remove all versions of a table but the newest, for readers that have ended.

    Only folders that this process made are removed. The others are returned: their owner must
    remove them.
    """
    table_dir = f"{location}/{namespace}/{name}"
    return fs.remove_made(spark, [f"{table_dir}/v{number:06d}" for number in _versions(spark, table_dir)[:-1]])


def erase_rows(spark: SparkSession, doomed: DataFrame, column: str, location: str, namespace: str, name: str) -> list[str]:
    """Publish a table without the rows whose ``column`` is among ``doomed``; purge older versions.

    Without such rows nothing is published. Returns what ``purge_versions`` does.
    """
    table = read_published(spark, location, namespace, name)
    doomed = doomed.select(column).where(f"{column} is not null").distinct()
    if table is not None and not table.join(doomed, column, "left_semi").isEmpty():
        publish_table(spark, table.join(doomed, column, "left_anti").select(*table.columns), location, namespace, name)
    return purge_versions(spark, location, namespace, name)
