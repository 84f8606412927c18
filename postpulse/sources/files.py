"""File formats of the lake: landed JSON records, dataset JSON and CSV.

Every reader takes an explicit schema, so a malformed file yields nulls
rather than a different schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from postpulse.functions.timefmt import hour_bucket
from postpulse.schemas import DATASET_RECORD, RAW_RECORD


def land_hourly(records: DataFrame, root: str, hour_col: str = "crawl_hour") -> None:
    """Append crawl records as JSON lines, one folder per landing hour.

    Small hours share a task and a large one is split over several, by the sizes
    that Spark measures. Each run writes new files and never rewrites one.
    """
    (records.hint("rebalance", hour_col).write.mode("append").partitionBy(hour_col)
     .option("compression", "none").json(root))


def with_crawl_hour(records: DataFrame, ts_col: str = "crawl_at") -> DataFrame:
    return records.withColumn("crawl_hour", hour_bucket(ts_col))


def write_dataset_json(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Overwrite the train and test sets as JSON records of text and
    sentiment, one folder per split."""
    (df.select("text", "sentiment", split_col).write.mode("overwrite")
     .partitionBy(split_col).json(path))


def scan_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a stored dataset, or one split of it."""
    df = spark.read.schema(StructType([*DATASET_RECORD.fields, StructField("split", StringType())])).json(path)
    return df.where(F.col("split") == split) if split else df


CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # Nulls are written as \N, so a quoted empty field reads back as "".
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV that keeps edge spaces, quotes, newlines and empty strings."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def with_positions(rows: DataFrame) -> DataFrame:
    """Adds ``position``, counted from 0 over all files in the order of their names.

    ``rows`` must come straight from whole files. A file's rows follow each other in
    one task, so its first row and its count place them; only one row per file is sorted.
    """
    marked = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    files = marked.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return (marked.join(placed, "_file").withColumn("position", F.col("_at") + F.col("_shift"))
            .drop("_file", "_at", "_shift"))


def scan_csv_pair(spark: SparkSession, texts_path: str, labels_path: str) -> DataFrame:
    """``position``, ``text`` and ``sentiment`` from two headed CSV files whose n-th
    rows belong together, however each is cut into parts. An error if their lengths differ."""
    texts, labels = (read_csv(spark, path, f"{name} string") for path, name in ((texts_path, "text"), (labels_path, "sentiment")))
    lengths = texts.count(), labels.count()
    if lengths[0] != lengths[1]:
        raise ValueError(f"there are {lengths[0]} texts but {lengths[1]} labels")
    return with_positions(texts).join(with_positions(labels), "position").select("position", "text", "sentiment")


def scan_new_files(spark: SparkSession, folder: str, cursor: str | None, schema=RAW_RECORD,
                   multi_line: bool = True) -> DataFrame:
    """Records of JSON files in ``folder`` whose file name sorts after
    ``cursor`` (all files when it is None), with ``file_name``.

    The condition is on file metadata, so files at or before the cursor are
    skipped at planning time instead of being parsed.
    """
    df = (spark.read.schema(schema).option("multiLine", multi_line).json(folder)
          .withColumn("file_name", F.col("_metadata.file_name")))
    return df if cursor is None else df.where(F.col("file_name") > F.lit(cursor))
