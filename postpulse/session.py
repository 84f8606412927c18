"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall-clock times, adaptive execution with
# skew handling, and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "postpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write under it, so it
    must be a folder every executor can reach. If the SparkContext has no
    checkpoint folder yet, the session setting is applied to it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    root = configured or current
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/postpulse-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the same rows on recompute
    (surrogate ids, labels from a remote labeller) or where a plan reads and
    rewrites the same table.
    """
    checkpoint_root(df.sparkSession)
    # Persist first: a reliable checkpoint otherwise computes the plan twice
    # (once for the action, once to write the checkpoint files).
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that has fewer input splits than cores.

    Small files with one row group give one task; CPU-heavy text work then
    runs on one core. Large inputs already have many splits and pass through.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def deal(df: DataFrame) -> DataFrame:
    """Round-robin the rows over at least as many tasks as there are cores.

    A file with one row group can have many splits, of which one holds all its rows.
    For work that takes far longer than the shuffle, such as training.
    """
    return df.repartition(max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism))


def broadcast_bounded(df: DataFrame, row_bound: int, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast-hint a join side whose row count is bounded by construction.

    ``row_bound`` is an upper bound known without reading the data (for
    example strata times buckets, or the number of partitions); over
    ``max_rows`` the plain DataFrame is returned and the join shuffles.
    """
    return F.broadcast(df) if row_bound <= max_rows else df
