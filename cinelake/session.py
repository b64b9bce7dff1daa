"""Session helpers: a configured builder for command-line runs and reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skew splitting) and UTC session time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cinelake", conf: dict[str, str] | None = None, persistent_catalog: bool = False
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``.

    Jobs run as separate applications share tables only through a persistent
    catalog; ``persistent_catalog`` turns on Spark's Hive metastore support
    (configured with the usual ``spark.hadoop.hive.metastore.*`` settings).
    """
    builder = SparkSession.builder.appName(app_name)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """A folder that every executor can reach: ``spark.checkpoint.dir``, else one in the warehouse.

    The session's own checkpoint setting is read, never changed.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    return configured or sc.getCheckpointDir() or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def materialize(spark: SparkSession, df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: later stages, and tasks rerun after a lost
    executor, read these files instead of recomputing from the sources. The
    data is computed once (unlike an eager RDD checkpoint, which runs the plan
    twice), and the written size is known to the optimizer, so joins against
    it are planned from real statistics.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
