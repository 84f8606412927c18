"""Structured Streaming jobs: ingest landed files, score requests, and keep
crawl and serving counters.

Each job reads a file stream with an explicit schema and keeps progress in a
checkpoint folder. Restarts neither lose nor repeat rows, and neither does a new
checkpoint on the same stored tables: see :mod:`postpulse.streaming.batches`.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StringType, StructType

from postpulse.functions.labels import label_name
from postpulse.functions.text import strip_edges
from postpulse.functions.timefmt import ts_lit
from postpulse.operators.ingest import assign_ids, max_id
from postpulse.operators.models import champion_version, champion_weights, predict_batch, predict_by_weights
from postpulse.operators.serving import distinct_lines, normalize_requests
from postpulse.operators.tables import propagate_processed
from postpulse.plans.ingest import StagingStore, load_batch
from postpulse.plans.warehouse import settle_flags
from postpulse.schemas import PREDICT_REQUESTS, PRODUCT, SCORING_LOG, STAGING
from postpulse.sources.landing import stream_runs
from postpulse.sources.tables import path_exists, read_or_empty
from postpulse.streaming.batches import batch_name, not_yet_written, write_batch


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _read_files(spark: SparkSession, schema: StructType, files_per_batch: int | None) -> DataStreamReader:
    """A file stream that takes everything that has arrived, unless told to take less at a time."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def store_runs(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
               available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the records of newly landed files to a table."""
    def store(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        write_batch(not_yet_written(batch, out_path, name, "file_name"), out_path, name)

    return _run(stream_runs(spark, landing_dir, files_per_batch).writeStream.foreachBatch(store), checkpoint, available_now)


def stream_ingest(spark: SparkSession, landing_dir: str, tags: DataFrame, store: StagingStore,
                  checkpoint: str, existing_max_id: int = 0, available_now: bool = True,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Clean each newly landed file into staging (the batch ingest rules);
    updated_at is the micro-batch's processing time. A file that lands again
    under the same name adds nothing."""
    tags = tags.cache()

    def load(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        load_batch(spark, batch.persist(), tags, store, f"stream-{batch_name(batch, batch_id)}", now, existing_max_id)
        batch.unpersist()

    writer = stream_runs(spark, landing_dir, files_per_batch).writeStream.foreachBatch(load)
    return _run(writer, checkpoint, available_now)


def stream_propagate_processed(spark: SparkSession, staging_dir: str, product_dir: str, out_path: str, checkpoint: str,
                               available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Store arriving staging rows, with the flags and times that arriving product
    rows give them, whichever of the two comes first.

    A staging row that comes second takes its flags as it is stored. One that came
    first is changed in place, in the partitions that hold such rows. What waits
    for its partner lies in stored tables, so it may wait for any time and costs no memory.
    """
    staging_path, published_path = f"{out_path}/staging", f"{out_path}/published"
    published = StructType.fromDDL("tweet_id long, processed_at timestamp_ntz, batch string")

    def settle(batch: DataFrame, batch_id: int) -> None:
        name, now = batch_name(batch, batch_id), dt.datetime.now(dt.timezone.utc)
        arrived = batch.persist()
        products = arrived.where("post is null").select("published.*")
        write_batch(not_yet_written(products, published_path, name, "tweet_id"), published_path, name)
        known = read_or_empty(spark, published_path, published)
        posts = not_yet_written(arrived.where("post is not null").select("post.*"), staging_path, name, "tweet_id")
        write_batch(propagate_processed(posts, known.withColumnRenamed("tweet_id", "staging_tweet_id"), now), staging_path, name)
        new = known.where(F.col("batch") == name).withColumnRenamed("tweet_id", "staging_tweet_id")
        if path_exists(spark, staging_path) and not new.isEmpty():
            settle_flags(spark, staging_path, new, now, "batch", StructType([*STAGING.fields]).add("batch", StringType()))
        arrived.unpersist()

    def files(path: str, schema: StructType) -> DataFrame:
        return _read_files(spark, schema, files_per_batch).parquet(path)

    product = F.struct(F.col("staging_tweet_id").alias("tweet_id"), "processed_at").alias("published")
    both = files(staging_dir, STAGING).select(F.struct(*STAGING.fieldNames()).alias("post")).unionByName(
        files(product_dir, PRODUCT).select(product), allowMissingColumns=True)
    return _run(both.writeStream.foreachBatch(settle), checkpoint, available_now)


def stream_topic_counts(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Records, and records with text, per landing file and topic.

    :func:`topic_count_totals` adds them up. A file is read whole, so counting it
    again gives the same rows, which the totals take once.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        with_text = F.col("text").isNotNull() & (strip_edges("text") != "")
        part = batch.groupBy("file_name", "topic").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(with_text).alias("with_text"))
        write_batch(part, out_path, batch_name(batch, batch_id))

    writer = stream_runs(spark, landing_dir, files_per_batch).writeStream.foreachBatch(count)
    return _run(writer, checkpoint, available_now)


def topic_count_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Records, records with text and files per landing hour and topic."""
    hour = F.regexp_extract("file_name", r"(\d{8}_\d{2})\.json$", 1)
    counts = spark.read.parquet(out_path).select("file_name", "topic", "records", "with_text").distinct()
    return (counts.groupBy(hour.alias("hour"), "topic")
            .agg(F.sum("records").alias("records"), F.sum("with_text").alias("with_text"), F.count("*").alias("files")))


def stream_score(spark: SparkSession, requests_dir: str, champion: Callable[[], int],
                 load: Callable[[int], PipelineModel],
                 log_path: str, checkpoint: str, available_now: bool = True,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Score arriving requests with the current champion and append one log
    line per scored item or rejected request.

    ``champion()`` is asked at the start of every micro-batch for the current
    version, so a newly registered one is picked up by the next batch.
    ``load(version)`` is called only when the version has changed.
    """
    models: dict[int, PipelineModel] = {}

    def score(batch: DataFrame, batch_id: int) -> None:
        version = champion()
        if version not in models:
            models.clear()
            models[version] = load(version)
        name = batch_name(batch, batch_id)
        items = normalize_requests(not_yet_written(batch, log_path, name, "request_id"))
        ok = items.where(F.col("error").isNull())
        scored = predict_batch(models[version], ok, "text").select(
            "request_id", "item_index", F.lit(version).cast("int").alias("model_version"),
            F.lit("success").alias("outcome"), F.col("label").alias("predicted_label"))
        rejected = items.where(F.col("error").isNotNull()).select(
            "request_id", "item_index", F.lit(version).cast("int").alias("model_version"),
            F.lit("error").alias("outcome"), F.lit(None).cast("string").alias("predicted_label"))
        lines = scored.unionByName(rejected).withColumn("logged_at", F.localtimestamp())
        write_batch(lines, log_path, name)

    stream = _read_files(spark, PREDICT_REQUESTS, files_per_batch).parquet(requests_dir)
    return _run(stream.writeStream.foreachBatch(score), checkpoint, available_now)


def stream_score_by_weights(spark: SparkSession, requests_dir: str, versions: Callable[[], DataFrame],
                            weights: Callable[[], DataFrame], log_path: str, checkpoint: str,
                            available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Score arriving requests with the champion's term weights and append to
    the scoring log, with the time that each micro-batch took.

    ``versions()`` and ``weights()`` read the model registry anew for every
    micro-batch, so a new champion is used from the next one on.
    """
    def score(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        log = read_or_empty(spark, log_path, StructType([*SCORING_LOG.fields]).add("batch", StringType()))
        start = max_id(log.where(F.col("batch") != name), "log_id")
        began = time.monotonic()
        registry = versions()
        items = normalize_requests(not_yet_written(batch, log_path, name, "request_id")).withColumn("item", F.struct("request_id", "item_index"))
        classes = predict_by_weights(items.where("error is null"), champion_weights(registry, weights()), "item", "text")
        lines = assign_ids(items.select("item", "error").join(classes, "item", "left").select(
            "item.*", F.lit(champion_version(registry)).cast("int").alias("model_version"),
            F.when(F.col("error").isNull(), "success").otherwise("error").alias("outcome"),
            label_name("prediction").alias("predicted_label")), start, "log_id")  # stored, so scoring is over
        took, now = time.monotonic() - began, dt.datetime.now(dt.timezone.utc)
        write_batch(lines.withColumns({"duration_s": F.lit(took), "logged_at": ts_lit(now)}), log_path, name)

    stream = _read_files(spark, PREDICT_REQUESTS, files_per_batch).parquet(requests_dir)
    return _run(stream.writeStream.foreachBatch(score), checkpoint, available_now)


def stream_prediction_counters(spark: SparkSession, log_dir: str, out_path: str, checkpoint: str,
                               available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Served-item counters kept current from the scoring log as a stream.

    Lines shipped twice (equal but for log_id) count once, however far apart they
    arrive. Counted lines are kept in a table by day instead of in the stream's state;
    copies share their day, so a micro-batch reads only the days it has lines of.
    :func:`prediction_counter_totals` gives the counters.
    """
    columns = [c for c in SCORING_LOG.fieldNames() if c != "log_id"]
    counted = StructType.fromDDL("line binary, model_version int, outcome string, predicted_label string, batch string, day string")

    def count(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        lines = distinct_lines(batch).select(
            F.unhex(F.md5(F.to_json(F.struct(*columns)))).alias("line"), "model_version", "outcome", "predicted_label",
            F.coalesce(F.to_date("logged_at").cast("string"), F.lit("none")).alias("day"))
        days = [r[0] for r in lines.select("day").distinct().collect()]
        seen = read_or_empty(spark, f"{out_path}/lines", counted).where((F.col("batch") != name) & F.col("day").isin(days))
        write_batch(lines.join(seen.select("line"), "line", "left_anti"), f"{out_path}/lines", name, "day")
        new = read_or_empty(spark, f"{out_path}/lines", counted).where(F.col("batch") == name)
        write_batch(new.groupBy("model_version", "outcome", "predicted_label").agg(F.count("*").alias("items")),
                    f"{out_path}/counts", name)

    stream = _read_files(spark, SCORING_LOG, files_per_batch).parquet(log_dir)
    return _run(stream.writeStream.foreachBatch(count), checkpoint, available_now)


def prediction_counter_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Items per model_version, outcome and predicted_label over all micro-batches."""
    return (spark.read.parquet(f"{out_path}/counts").groupBy("model_version", "outcome", "predicted_label")
            .agg(F.sum("items").alias("items")))
