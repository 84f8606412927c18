"""Ingest job: landed raw records to staging rows.

Steps: drop null texts; keep the first record per trimmed text within each
landing file; reject records whose times are not exactly
``yyyy-MM-dd HH:mm:ss`` or whose topic is too long (quarantined with the
reason); clean with the ingest cleaner using every tracked hashtag as a
term; drop empty results; assign ids after the largest existing id; append, with
the staging table's defaults.

Every landing file belongs to one batch, which is written down before the batch
is loaded. A rerun first repeats its own batches that a crash left unfinished, with
the same files, and then takes the files that no batch has. The batch job and
streams share these notes, so neither loads what the other has. An unfinished batch
of a stream is left to that stream, which repeats it when it starts again.

The staging table is a parquet folder partitioned by ``load_batch``. A batch
overwrites only its own partition, so a retried batch replaces its earlier
attempt instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postpulse.functions.text import clean_standard
from postpulse.functions.timefmt import exact_form, parse_exact_ts, ts_lit
from postpulse.operators.ingest import (
    MAX_TOPIC_LENGTH, assign_ids, dedup_first_seen, max_id, tag_terms,
)
from postpulse.schemas import STAGING, STAGING_TABLE
from postpulse.session import materialize
from postpulse.sources.catalog import create_table, insert_rows
from postpulse.sources.tables import path_exists, read_or_empty, rewrite_partitions

STAGING_COLUMNS = [f.name for f in STAGING.fields]


def table_name(kind: str, path: str) -> str:
    """A catalog name of its own for the table stored at ``path``."""
    return f"{kind}_{hashlib.md5(path.encode()).hexdigest()}"


@dataclass
class StagingStore:
    """Where the ingest job keeps its tables (all parquet folders)."""
    staging: str
    quarantine: str
    loaded_files: str  # which batch each landing file belongs to; finished batches are noted beside it

    @property
    def finished_batches(self) -> str:
        return f"{self.loaded_files.rstrip('/')}-finished"

    def staging_table(self, spark: SparkSession) -> str:
        """Name of the staging table in the catalog, which is created if absent."""
        name = table_name("staging_posts", self.staging)
        create_table(spark, name, STAGING_TABLE, self.staging, "load_batch")
        return name

    def read_staging(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*STAGING.fields]).add("load_batch", StringType())
        return read_or_empty(spark, self.staging, schema)

    def read_loaded(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL("file_name string, load_batch string, loaded_at timestamp_ntz")
        return read_or_empty(spark, self.loaded_files, schema)

    def read_finished(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.finished_batches, StructType.fromDDL("load_batch string"))


def validate_records(kept: DataFrame) -> DataFrame:
    """Adds ``reason`` for records that cannot be loaded, null otherwise."""
    reason = (F.when(parse_exact_ts("date_created").isNull(), F.lit("bad_created_at"))
              .when(parse_exact_ts("date_scrape").isNull(), F.lit("bad_crawl_at"))
              .when(F.length("topic") > MAX_TOPIC_LENGTH, F.lit("long_topic")))
    return kept.withColumn("reason", reason)


def to_staging_rows(staged: DataFrame, *keep: str) -> DataFrame:
    """Typed staging rows (no ids yet) from validated, cleaned records;
    records rejected or cleaned to nothing are left out."""
    return (staged.where(F.col("reason").isNull() & F.col("content").isNotNull())
            .select("file_name", "topic", "content", *keep,
                    parse_exact_ts("date_scrape").alias("crawl_at"),
                    parse_exact_ts("date_created").alias("created_at")))


def prepare_batch(raw: DataFrame, tags: DataFrame, start_after: int,
                  now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(staging rows with ids, rejected records with a reason) for one batch."""
    kept = validate_records(dedup_first_seen(raw, tags, per_file=True))
    cleaned = F.when(F.col("reason").isNull(), clean_standard("text", tag_terms(tags)))
    # Checkpointed once, after cleaning: the quarantine, the per-partition
    # counts behind the ids and the staging rows all read it, and the ids
    # need partitions that stay the same on recompute.
    staged = materialize(kept.withColumn("content", cleaned))
    rejected = staged.where(F.col("reason").isNotNull()).drop("content")
    with_ids = assign_ids(to_staging_rows(staged), start_after, checkpoint=False)
    return with_ids.drop("file_name").withColumn("updated_at", ts_lit(now)), rejected


def batch_key(file_names: DataFrame) -> str | None:
    """A stable name for a set of distinct landing file names, or None when
    there are none.

    The name combines the count and an order-free sum of 64-bit name hashes,
    aggregated on the executors, so no list of names reaches the driver.
    """
    row = file_names.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h")).first()
    if not row["n"]:
        return None
    return f"{row['n']}-{int(row['h']) % (1 << 64):016x}"


def load_batch(spark: SparkSession, raw: DataFrame, tags: DataFrame, store: StagingStore, key: str,
               now: dt.datetime, existing_max_id: int = 0) -> None:
    """Load the records of ``raw`` whose files no other batch has, as batch ``key``.

    The files are noted before anything is written. Loading a batch again
    overwrites its own partitions, so it can be repeated after a crash.
    """
    notes = store.read_loaded(spark)
    others = notes.where(F.col("load_batch") != key).select("file_name").distinct()
    own = raw.join(others, "file_name", "left_anti")
    if notes.where(F.col("load_batch") == key).isEmpty():
        (own.select("file_name").distinct()
         .select("file_name", F.lit(key).alias("load_batch"), ts_lit(now).alias("loaded_at"))
         .write.mode("append").parquet(store.loaded_files))
    before = max_id(store.read_staging(spark).where(F.col("load_batch") != key), "tweet_id")
    rows, rejected = prepare_batch(own, tags, max(before, existing_max_id), now)
    insert_rows(store.staging_table(spark), rows, ("load_batch", key))
    (rejected.withColumn("load_batch", F.lit(key)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(store.quarantine))
    spark.createDataFrame([(key,)], "load_batch string").write.mode("append").parquet(store.finished_batches)


def ingest_posts(spark: SparkSession, raw: DataFrame, tags: DataFrame, store: StagingStore,
                 now: dt.datetime, existing: DataFrame | None = None) -> DataFrame:
    """Load every not-yet-loaded landing file of ``raw`` into staging.

    ``existing`` adds staging rows kept elsewhere (for example the live
    table) to the id base. Returns the staging rows this run added.
    """
    base = max_id(existing, "tweet_id") if existing is not None else 0
    notes = materialize(store.read_loaded(spark))
    # Batches that a crash interrupted: one at most for each earlier run.
    keys = [r[0] for r in notes.where(~F.col("load_batch").startswith("stream-")).select("load_batch").distinct()
            .join(store.read_finished(spark), "load_batch", "left_anti").orderBy("load_batch").collect()]
    for key in keys:
        files = notes.where(F.col("load_batch") == key).select("file_name").distinct()
        load_batch(spark, raw.join(files, "file_name", "left_semi"), tags, store, key, now, base)
    fresh = raw.join(notes.select("file_name").distinct(), "file_name", "left_anti")
    key = batch_key(fresh.select("file_name").distinct())
    if key is not None:
        load_batch(spark, fresh, tags, store, key, now, base)
        keys.append(key)
    return store.read_staging(spark).where(F.col("load_batch").isin(keys) if keys else F.lit(False)).select(*STAGING_COLUMNS)


def replay_quarantine(spark: SparkSession, tags: DataFrame, store: StagingStore, now: dt.datetime,
                      existing_max_id: int = 0) -> DataFrame:
    """Load the quarantined records whose times can be read in another known form.

    They are appended to staging and then taken out of quarantine; the rest
    stay there as they landed. Returns the rows added. The partition they go to
    is named after the records themselves, so a run after a crash between the
    two steps replaces them instead of adding them twice.
    """
    if not path_exists(spark, store.quarantine):
        return store.read_staging(spark).limit(0).select(*STAGING_COLUMNS)
    repaired = {name: exact_form(name) for name in ("date_created", "date_scrape")}
    content = clean_standard("text", tag_terms(tags))
    loadable = (F.coalesce(F.length("topic") <= MAX_TOPIC_LENGTH, F.lit(True)) & content.isNotNull()
                & parse_exact_ts(repaired["date_created"]).isNotNull() & parse_exact_ts(repaired["date_scrape"]).isNotNull())
    records = materialize(spark.read.parquet(store.quarantine).where(loadable).withColumns(repaired)
                          .withColumns({"content": content, "reason": F.lit(None).cast("string")}))
    target = records.groupBy("load_batch").agg(F.concat(
        "load_batch", F.lit("-replay-"), F.hex(F.bit_xor(F.xxhash64("file_name", "text")))).alias("target"))
    targets = {r["load_batch"]: r["target"] for r in target.collect()}  # one for each batch with repaired records
    if targets:
        start = max(max_id(store.read_staging(spark), "tweet_id"), existing_max_id)
        rows = assign_ids(to_staging_rows(records, "load_batch"), start, checkpoint=False).withColumn("updated_at", ts_lit(now))
        for source, target in targets.items():
            repaired_rows = rows.where(F.col("load_batch") == source).drop("file_name", "load_batch")
            insert_rows(store.staging_table(spark), repaired_rows, ("load_batch", target))
        rewrite_partitions(spark, store.quarantine, lambda df: df.where(~loadable), loadable, "load_batch")
    return store.read_staging(spark).where(F.col("load_batch").isin(list(targets.values()))).select(*STAGING_COLUMNS)
