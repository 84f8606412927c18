"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage without depending on any executor staying alive, fixes
    values that a recomputation could change, and gives the planner the real
    size of the table, so that it broadcasts the small ones by itself.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, width: Column, limit: int = 32 << 20) -> DataFrame:
    """Broadcast-hint a stored table whose measured size is within ``limit`` bytes.

    ``width`` gives a row's bytes. A larger table is returned as it is, and
    the join shuffles both sides.
    """
    size = table.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def stored_place() -> Column:
    """The file and row in which each row of a stored table lies: a key where ids can be null or repeated."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
