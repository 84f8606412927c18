"""Tables that streams append to, one partition for each micro-batch.

A partition is named after the stream's own id, which its checkpoint keeps, and the
number of the micro-batch. A batch repeated after a restart replaces its earlier
attempt. A stream that starts on a new checkpoint gets a new id, so it never
overwrites what another one wrote, and can leave out what is there already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postpulse.sources.tables import read_or_empty

ID_LENGTH = 36


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """The partition of a micro-batch. Call it within ``foreachBatch``."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not stream:
        raise RuntimeError("not called from a streaming query")
    return f"{stream}-{batch_id:09d}"


def write_batch(rows: DataFrame, path: str, name: str, *partition_by: str) -> None:
    (rows.withColumn("batch", F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *partition_by).parquet(path))


def not_yet_written(batch: DataFrame, path: str, name: str, key: str) -> DataFrame:
    """Rows of a micro-batch whose ``key`` no other stream has written to the table.

    A stream never reads an input twice, so its own partitions needn't be read:
    with a single stream nothing is.
    """
    table = read_or_empty(batch.sparkSession, path, StructType([batch.schema[key]]).add("batch", StringType()))
    others = table.where(F.substring("batch", 1, ID_LENGTH) != name[:ID_LENGTH]).select(key).distinct()
    return batch.join(others, key, "left_anti")
