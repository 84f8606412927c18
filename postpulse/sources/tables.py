"""Readers and writers for the parquet tables of a table folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.schemas import TABLES
from postpulse.session import materialize

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # the folder Spark gives rows without a value


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table with its declared schema; optionally prune columns.

    Selecting columns here lets the parquet scan read only those columns.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, and the path as that system takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Any other trouble with the store is an error."""
    store, place = hadoop_path(spark, path)
    return store.exists(place)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table with its schema; no rows if nothing has been written there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "created_date",
                      source_col: str = "created_at") -> None:
    """Write a table partitioned by the calendar day of ``source_col``."""
    (df.withColumn(partition_col, F.to_date(source_col)).write.mode("overwrite")
     .partitionBy(partition_col).parquet(path))


def _within(partition_col: str, values: list) -> Column:
    """Whether a row lies in one of the listed partitions, null among them."""
    known = [v for v in values if v is not None]
    inside = F.col(partition_col).isin(known) if known else F.lit(False)
    return inside | F.col(partition_col).isNull() if None in values else inside


def upsert_rows(spark: SparkSession, path: str, rows: DataFrame, key: str,
                partition_col: str = "created_date", source_col: str = "created_at") -> None:
    """Put ``rows`` into a partitioned table in place of those with the same
    ``key``, which must lie in the same partition: that of ``partition_col`` if the
    rows have it, else that of the day of ``source_col``.

    Only the partitions that ``rows`` touch are rewritten, and Spark puts the new files
    in their place once all are written. Doing it again with the same rows changes
    nothing.
    """
    if partition_col not in rows.columns:
        rows = rows.withColumn(partition_col, F.to_date(source_col))
    rows = materialize(rows)
    touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
    if touched:
        spark.catalog.refreshByPath(path)
        others = spark.read.parquet(path).where(_within(partition_col, touched)).join(rows.select(key), key, "left_anti")
        (others.unionByName(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(path))


def rewrite_partitions(spark: SparkSession, path: str,
                       next_state: Callable[[DataFrame], DataFrame], touches: Column,
                       partition_col: str = "created_date") -> list:
    """Rewrite in place only the partitions holding rows that ``touches``
    selects, replacing them with ``next_state`` of those partitions.

    The next state is checkpointed before the overwrite, so the job never
    reads the files it replaces; dynamic partition overwrite leaves every
    other partition alone. A partition that the next state leaves empty gets a
    file without rows. Returns the values of those partitions.
    """
    table = spark.read.parquet(path)
    hit = F.coalesce(touches, F.lit(False))
    values = [r[0] for r in table.where(hit).select(partition_col).distinct().collect()]
    if not values:
        return []
    nxt = materialize(next_state(table.where(_within(partition_col, values))))
    (nxt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    kept = {r[0] for r in nxt.select(partition_col).distinct().collect()}
    emptied = [v for v in values if v not in kept]
    for value in emptied:
        folder = NULL_PARTITION if value is None else value
        nxt.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")
    return emptied
