"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every entry point relies on. Dates and hours are UTC calendar values, so the
# session zone must be UTC; AQE sizes shuffles and splits skewed join partitions at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "clickmart", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs need."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {
        "spark.ui.enabled": "false",
        **REQUIRED_CONF,
        **conf,
    }
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required runtime settings to a session supplied by a caller."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a new folder in the user's home on Hadoop's default file
    system is registered, which a cluster's machines share; later calls in the session agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        spark.sparkContext.setCheckpointDir(f"{hadoop.getHomeDirectory()}/clickmart-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    from clickmart import fs

    path = f"{checkpoint_root(spark)}/clickmart-work/{name}-{uuid.uuid4().hex[:12]}"
    fs.make_own(spark, path)
    return path
