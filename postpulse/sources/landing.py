"""Landing files: one JSON array of records for each crawl run.

A run's file is named by the hour it ran in and appears under its name only when
it is complete, so that a stream over the landing folder reads every run once and
whole.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postpulse.functions.timefmt import hour_bucket
from postpulse.schemas import RAW_RECORD
from postpulse.sources.tables import hadoop_path


def run_file_name(hour: Column | str) -> Column:
    """``raw/raw_yyyyMMdd_HH.json`` for the hour (UTC) that a run covers."""
    return F.concat(F.lit("raw/raw_"), hour_bucket(hour), F.lit(".json"))


def land_runs(records: DataFrame, root: str, name_col: str = "file_name") -> None:
    """Write the records of each file name to one file below ``root``, as a UTF-8
    JSON array of objects that hold the other columns.

    Records become text before they are shuffled, and each task writes its sorted
    lines one by one, so the size of a run costs no memory. Finished files are
    moved into place. A name that is already there keeps its file: calling again
    after a crash adds only what is missing. Null values are written as null.
    """
    spark = records.sparkSession
    fields = [c for c in records.columns if c != name_col]
    as_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    run = Window.partitionBy("name").orderBy("record")
    lines = records.select(F.col(name_col).alias("name"), as_json.alias("record")).select("name", F.concat(
        F.when(F.lag("record").over(run).isNull(), "[").otherwise(","), "record",
        F.when(F.lead("record").over(run).isNull(), "]").otherwise("")).alias("value"))
    incoming = f"{root.rstrip('/')}/_incoming-{uuid.uuid4().hex}"  # readers skip names that begin with an underscore
    lines.write.partitionBy("name").text(incoming)

    store, top = hadoop_path(spark, root)
    for folder in store.listStatus(hadoop_path(spark, incoming)[1]):
        key, _, name = folder.getPath().getName().partition("=")
        if key == "name":
            place = hadoop_path(spark, f"{root.rstrip('/')}/{unquote(name)}")[1]
            written = [f.getPath() for f in store.listStatus(folder.getPath()) if f.getPath().getName().startswith("part-")]
            store.mkdirs(place.getParent())
            if not store.exists(place) and not store.rename(written[0], place):
                raise OSError(f"can't move a landed file to {place}")
    store.delete(hadoop_path(spark, incoming)[1], True)


def _with_names(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Adds ``file_name``, the file's path below ``root``."""
    store, top = hadoop_path(spark, root)
    folder = store.makeQualified(top).toUri().getPath().rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return records.select(F.regexp_extract(path, rf"\Q{folder}\E/(.*)$", 1).alias("file_name"), *RAW_RECORD.fieldNames())


def scan_runs(spark: SparkSession, root: str) -> DataFrame:
    """The records of all landing files below ``root``, with their ``file_name``."""
    return _with_names(spark, root, _array_files(spark.read).json(root))


def stream_runs(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The same records as a stream that takes each file once, all that have
    arrived at a time unless told to take fewer."""
    reader = _array_files(spark.readStream)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_names(spark, root, reader.json(root))


def _array_files(reader: DataStreamReader) -> DataStreamReader:
    return reader.schema(RAW_RECORD).option("multiLine", True).option("recursiveFileLookup", True)
