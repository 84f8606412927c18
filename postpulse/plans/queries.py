"""Named queries over a table folder.

Each function takes a session and the folder holding the parquet tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that must write
(staging appends, next-state rewrites, quarantines, datasets, models) write
into a fresh folder under the session's checkpoint root and return what they
wrote. The reference time of the tables is :data:`NOW`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.labels import is_missing_label, label_name
from postpulse.functions.timefmt import parse_exact_ts
from postpulse.operators import analytics as A
from postpulse.operators import dataset as D
from postpulse.operators import ingest as I
from postpulse.operators import serving as S
from postpulse.operators import tables as TB
from postpulse.operators.models import champion_weights, newest_with_alias, version_weights
from postpulse.operators.models import continue_training as warm_train
from postpulse.operators.models import predict_batch as model_predict
from postpulse.operators.tokens import tokenize_fixed as encode_fixed
from postpulse.plans import dataset as PD
from postpulse.plans import ingest as PI
from postpulse.plans import registry as PR
from postpulse.plans import scheduled_labels as PL
from postpulse.plans import warehouse as PW
from postpulse.plans.backfill import hourly_runs
from postpulse.plans.search_index import SearchIndex
from postpulse.schemas import RAW_RECORD
from postpulse.session import scratch_dir, spread
from postpulse.sources.catalog import insert_rows
from postpulse.sources.landing import land_runs
from postpulse.sources.tables import read_table, rewrite_partitions, write_partitioned
from postpulse.streaming.jobs import store_runs

NOW = dt.datetime(2024, 4, 1, 0, 0, 0)
SEED = 42


def _t(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, name, columns)


def _text(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A table for CPU-heavy text work, spread over the cores when it has
    fewer input splits than cores (a no-op for large inputs)."""
    return spread(read_table(spark, root, name, columns))


# ------------------------------------------------------------------ text

def clean_standard(spark: SparkSession, root: str) -> DataFrame:
    """Raw texts with the ingest cleaner applied (tracked hashtags as terms)."""
    terms = I.tag_terms(_t(spark, root, "topic_tags"))
    raw = _text(spark, root, "raw_posts", ["text"])
    return raw.select("text", T.present(T.clean_standard("text", terms)).alias("clean"))


def clean_light(spark: SparkSession, root: str) -> DataFrame:
    """Raw texts with the light cleaner applied (topic names as terms)."""
    terms = I.topic_names(_t(spark, root, "topic_tags"))
    raw = _text(spark, root, "raw_posts", ["text"])
    return raw.select("text", T.present(T.clean_light("text", terms)).alias("clean"))


def clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """Corpus tweets with the strict training cleaner applied."""
    corpus = _text(spark, root, "labelled_corpus", ["row_id", "tweet"])
    return corpus.select("row_id", T.clean_strict("tweet").alias("clean"))


def remove_stopwords(spark: SparkSession, root: str,
                     stopwords: tuple[str, ...] = ("via", "today", "says")) -> DataFrame:
    ex = _t(spark, root, "training_examples", ["example_id", "text"])
    return ex.select("example_id", T.remove_stopwords("text", stopwords).alias("text"))


# ---------------------------------------------------------------- ingest

def parse_raw_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw records with a load error, written in one pass to a folder
    whose ``status=quarantine`` part holds the records that cannot be loaded."""
    parsed = I.parse_raw_posts(_text(spark, root, "raw_posts"))
    out = scratch_dir(spark, "parsed")
    status = F.when(F.col("error").isNull(), F.lit("loadable")).otherwise(F.lit("quarantine"))
    parsed.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out)
    return spark.read.parquet(out).drop("status", "date_created", "date_scrape")


def tag_topics(spark: SparkSession, root: str) -> DataFrame:
    return I.tag_topics(_text(spark, root, "raw_posts", ["file_name", "text"]), _t(spark, root, "topic_tags"))


def dedup_first_seen(spark: SparkSession, root: str, per_file: bool = True) -> DataFrame:
    return I.dedup_first_seen(_text(spark, root, "raw_posts"), _t(spark, root, "topic_tags"), per_file)


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    return I.topic_counts(_text(spark, root, "raw_posts", ["file_name", "text", "topic"]))


def search_posts(spark: SparkSession, root: str, term: str = "#harborfest",
                 since: str | None = None, until: str | None = None) -> DataFrame:
    return I.search_posts(_text(spark, root, "raw_posts"), term, since, until)


def search_many_terms(spark: SparkSession, root: str, terms: DataFrame | None = None) -> DataFrame:
    """Index the staged posts and find those of every term, by default all terms
    that any model version knows."""
    staging = _t(spark, root, "staging_posts", ["tweet_id", "content"])
    index = SearchIndex(scratch_dir(spark, "search-index"))
    index.add(staging)
    return index.find(_t(spark, root, "model_weights", ["term"]) if terms is None else terms, staging)


def latest_per_hashtag(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return I.latest_per_hashtag(_text(spark, root, "raw_posts", ["text", "date_created"]),
                                _t(spark, root, "topic_tags"), n)


def backfill_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Write the landing files that hourly crawls would have left, from the raw
    posts as an archive, and return the records that a stream reads from them."""
    base = scratch_dir(spark, "backfill")
    land_runs(hourly_runs(_text(spark, root, "raw_posts", ["text", "date_created"]), _t(spark, root, "topic_tags")), f"{base}/landing")
    store_runs(spark, f"{base}/landing", f"{base}/records", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/records").select("file_name", *RAW_RECORD.fieldNames())


def new_files_since(spark: SparkSession, root: str, cursor: str | None = None) -> DataFrame:
    return I.new_files_since(_t(spark, root, "raw_posts"), cursor)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New raw rows numbered after the largest staging id."""
    start = I.max_id(_t(spark, root, "staging_posts", ["tweet_id"]), "tweet_id")
    raw = _t(spark, root, "raw_posts", ["file_name", "text"])
    return I.assign_ids(raw, start).select("tweet_id", "file_name", "text")


def ingest_posts(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Load the landed records into a staging table whose ids continue after
    the existing staging table; returns the rows added."""
    base = scratch_dir(spark, "ingest")
    store = PI.StagingStore(f"{base}/staging", f"{base}/quarantine", f"{base}/loaded_files")
    existing = _t(spark, root, "staging_posts", ["tweet_id"])
    return PI.ingest_posts(spark, _text(spark, root, "raw_posts"), _t(spark, root, "topic_tags"),
                           store, now, existing)


def replay_quarantine(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Load the landed records, then those that quarantine holds only for the
    form of their times; returns the rows that the second step added."""
    base = scratch_dir(spark, "replay")
    store = PI.StagingStore(f"{base}/staging", f"{base}/quarantine", f"{base}/loaded_files")
    existing, tags = _t(spark, root, "staging_posts", ["tweet_id"]), _t(spark, root, "topic_tags")
    PI.ingest_posts(spark, _text(spark, root, "raw_posts"), tags, store, now, existing)
    return PI.replay_quarantine(spark, tags, store, now, I.max_id(existing, "tweet_id"))


def top_per_hashtag(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return I.top_per_hashtag(_text(spark, root, "raw_posts", ["text"]), _t(spark, root, "topic_tags"), n)


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment of the posts of every hashtag, by the champion's stored weights."""
    tags, versions = _t(spark, root, "topic_tags"), _t(spark, root, "model_versions")
    weights = champion_weights(versions, _t(spark, root, "model_weights"))
    return A.hashtag_sentiment(_text(spark, root, "raw_posts", ["text", "date_created"]), I.tag_terms(tags), weights)


def posts_per_landing_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.posts_per_landing_hour(_t(spark, root, "staging_posts", ["crawl_at", "topic"]))


# ------------------------------------------------------------ staging views

def recent_unprocessed(spark: SparkSession, root: str, now: dt.datetime = NOW, days: int = 7) -> DataFrame:
    return A.recent_unprocessed(_t(spark, root, "staging_posts"), now, days)


def count_pending(spark: SparkSession, root: str, now: dt.datetime = NOW, days: int = 7) -> DataFrame:
    return A.count_pending(_t(spark, root, "staging_posts"), now, days)


def approx_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_posts(_t(spark, root, "staging_posts", ["topic", "content", "created_at"]))


def daily_topic_sentiment(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    return A.daily_topic_sentiment(_t(spark, root, "product_posts"), now)


# ------------------------------------------------------------ maintenance

def _write_snapshot(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a next state to a new folder and read it back from there."""
    path = scratch_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mark_moved(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    nxt = TB.mark_moved(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts"), now)
    return _write_snapshot(spark, nxt, "staging-moved")


def propagate_processed(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    nxt = TB.propagate_processed(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts"), now)
    return _write_snapshot(spark, nxt, "staging-processed")


def unpublished_rows(spark: SparkSession, root: str) -> DataFrame:
    return TB.unpublished_rows(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts")).select(
        "tweet_id", "topic", "content", "created_at", "moved_to_product")


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return TB.orphan_rows(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts")).select(
        "staging_tweet_id", "topic", "predicted_sentiment", "created_at", "processed_at")


def flag_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return TB.flag_mismatches(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts"))


def _own_partitioned_copy(spark: SparkSession, root: str, table: str) -> str:
    """A copy of a table made by this run, partitioned by creation day."""
    path = scratch_dir(spark, table)
    write_partitioned(_t(spark, root, table), path)
    return path


def delete_where(spark: SparkSession, root: str,
                 conditions: dict | None = None) -> DataFrame:
    """Delete matching staging rows by rewriting only the creation-day
    partitions that hold them."""
    cond = {"topic": "Cup Final", "moved_to_product": True} if conditions is None else conditions
    path = _own_partitioned_copy(spark, root, "staging_posts")
    rewrite_partitions(spark, path, lambda df: TB.delete_where(df, cond), TB.all_equal(cond))
    return spark.read.parquet(path).select("tweet_id", "topic", "moved_to_product")


def update_where(spark: SparkSession, root: str, conditions: dict | None = None,
                 updates: dict | None = None, now: dt.datetime = NOW) -> DataFrame:
    """Update matching staging rows by rewriting only the creation-day
    partitions that hold them."""
    cond = {"topic": "Heat Wave", "processed_done": False} if conditions is None else conditions
    upd = {"processed_done": True} if updates is None else updates
    path = _own_partitioned_copy(spark, root, "staging_posts")
    rewrite_partitions(spark, path, lambda df: TB.update_where(df, cond, upd, now), TB.all_equal(cond))
    return spark.read.parquet(path).select("tweet_id", "topic", "processed_done", "updated_at")


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return TB.check_constraints(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts"))


def apply_retention(spark: SparkSession, root: str, now: dt.datetime = NOW,
                    days_to_keep: int = 7) -> DataFrame:
    """Write the retained product table, then the retained staging table,
    each partitioned by creation day; return the kept keys of both."""
    product, staging = TB.apply_retention(_t(spark, root, "staging_posts"),
                                          _t(spark, root, "product_posts"), now, days_to_keep)
    base = scratch_dir(spark, "retention")
    for name, df in (("product_posts", product), ("staging_posts", staging)):
        (df.withColumn("created_date", F.to_date("created_at")).write.mode("overwrite")
         .partitionBy("created_date").parquet(f"{base}/{name}"))
    kept_p = spark.read.schema(product.schema).parquet(f"{base}/product_posts").select(
        F.lit("product_posts").alias("table_name"), F.col("staging_tweet_id").alias("id"), "created_at")
    kept_s = spark.read.schema(staging.schema).parquet(f"{base}/staging_posts").select(
        F.lit("staging_posts").alias("table_name"), F.col("tweet_id").alias("id"), "created_at")
    return kept_s.unionByName(kept_p)


def retention_preview(spark: SparkSession, root: str, now: dt.datetime = NOW,
                      days_to_keep: int = 7) -> DataFrame:
    return TB.retention_preview(_t(spark, root, "staging_posts"), _t(spark, root, "product_posts"),
                                now, days_to_keep)


# ---------------------------------------------------------------- labels

def label_texts(spark: SparkSession, root: str) -> DataFrame:
    return D.label_texts(_t(spark, root, "staging_posts", ["tweet_id", "content"]), "content", "tweet_id")


def label_scheduled_builds(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Labels of all posts that the dataset builds on the five-day schedule took."""
    staging = _t(spark, root, "staging_posts", ["tweet_id", "content", "crawl_at", "created_at", "moved_to_product", "moved_at"])
    return PL.label_scheduled_builds(staging, f"{scratch_dir(spark, 'answers')}/answers", now)


def topic_day_label_shares(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Word-list labels of the landed posts of the last week, per topic and creation day."""
    posts = _text(spark, root, "raw_posts", ["text", "date_created"]).select(
        F.col("date_created").alias("id"), "text", parse_exact_ts("date_created").alias("created_at"), F.lit(False).alias("moved_to_product"))
    return PD.topic_day_label_shares(posts.where("created_at is not null"), _t(spark, root, "topic_tags"), now)


def labelling_queue(spark: SparkSession, root: str, conditions: dict | None = None, n: int | None = None) -> DataFrame:
    """Texts that wait for a label given by hand, oldest id first, at most ``n`` if
    given: staged posts that match ``conditions`` (by default, not yet processed)
    and corpus rows without a usable label."""
    waiting = TB.filter_conditions(_t(spark, root, "staging_posts"), {"processed_done": False} if conditions is None else conditions)
    unlabelled = _t(spark, root, "labelled_corpus").where(is_missing_label("sentiment") & F.col("tweet").isNotNull())
    batches = [TB.map_columns(rows.withColumn("origin", F.lit(origin)), {"origin": "origin", key: "id", text: "text"})
               for rows, origin, key, text in ((waiting, "staging", "tweet_id", "content"), (unlabelled, "corpus", "row_id", "tweet"))]
    queue = TB.append_batches(*batches)
    return TB.limit_rows(queue, n, "id") if n else queue


def drop_invalid_labels(spark: SparkSession, root: str) -> DataFrame:
    return D.drop_invalid_labels(_t(spark, root, "labelled_corpus"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    kept = D.drop_invalid_labels(_t(spark, root, "labelled_corpus", ["row_id", "sentiment"]))
    return D.encode_labels(kept, D.fit_label_map(kept)).select("row_id", "label_index")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.label_distribution(_t(spark, root, "labelled_corpus", ["sentiment"]))


def label_stats(spark: SparkSession, root: str) -> DataFrame:
    return D.label_stats(_t(spark, root, "labelled_corpus", ["sentiment"]))


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.split_distribution(_t(spark, root, "training_examples", ["split", "sentiment"]))


def check_labels(spark: SparkSession, root: str) -> DataFrame:
    return D.check_labels(_t(spark, root, "training_examples"))


def check_split(spark: SparkSession, root: str) -> DataFrame:
    return D.check_split(_t(spark, root, "training_examples"))


def check_dataset(spark: SparkSession, root: str) -> DataFrame:
    return D.check_dataset(_t(spark, root, "training_examples"))


def stratified_split(spark: SparkSession, root: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    corpus = _t(spark, root, "labelled_corpus", ["row_id", "sentiment"])
    cls = F.upper(T.strip_edges("sentiment"))
    rows = corpus.select("row_id", cls.alias("label")).where(
        F.col("label").isin("NEGATIVE", "NEUTRAL", "POSITIVE"))
    out, _ = D.stratified_split(rows, "row_id", "label", seed, test_share)
    return out.select("row_id", "label", "split")


def random_split(spark: SparkSession, root: str, seed: int = SEED, test_share: float = 0.2) -> DataFrame:
    corpus = _t(spark, root, "labelled_corpus", ["row_id"])
    return D.random_split(corpus, "row_id", seed, test_share).select("row_id", "split")


def prepare_training_data(spark: SparkSession, root: str) -> DataFrame:
    return PD.prepare_training_data(_t(spark, root, "training_examples")).rows


def prepare_csv_corpus(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    out_dir = scratch_dir(spark, "csv-corpus")
    return PD.prepare_csv_corpus(_text(spark, root, "labelled_corpus"), seed, out_dir=out_dir)


def build_dataset(spark: SparkSession, root: str, now: dt.datetime = NOW, seed: int = SEED) -> DataFrame:
    out = scratch_dir(spark, "dataset")
    return PD.build_dataset(_t(spark, root, "staging_posts"), now, 7, seed, out_path=out)


# ------------------------------------------------------------ evaluation


# ---------------------------------------------------------------- models


def challenger_impact(spark: SparkSession, root: str) -> DataFrame:
    """How the challenger's labels for all staged posts differ from the champion's, per topic."""
    versions, weights = _t(spark, root, "model_versions"), _t(spark, root, "model_weights")
    models = [PR.weights_model(version_weights(weights, newest_with_alias(versions, alias))) for alias in ("champion", "challenger")]
    return PR.challenger_impact(_t(spark, root, "staging_posts", ["tweet_id", "topic", "content"]), *models)


def score_and_publish(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Append the champion's predictions for staged posts without a product row to
    a stored product table and settle the staging flags; returns the rows added.
    Both tables are first filled with the given ones."""
    weights = champion_weights(_t(spark, root, "model_versions"), _t(spark, root, "model_weights"))
    warehouse = PW.Warehouse(scratch_dir(spark, "publish"))
    insert_rows(warehouse.store.staging_table(spark), _t(spark, root, "staging_posts"), ("load_batch", "given"))
    insert_rows(warehouse.product_table(spark), _t(spark, root, "product_posts"), ("publish_batch", "given"))
    return PW.publish_new(spark, warehouse, weights, now)


def rebuild_warehouse(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Fill new staging and product tables from the landed records alone; returns
    the sentiment shares of every topic and day in the product table."""
    product = PW.rebuild(spark, PW.Warehouse(scratch_dir(spark, "warehouse")), _text(spark, root, "raw_posts"),
                         *[_t(spark, root, name) for name in ("topic_tags", "model_versions", "model_weights")], now)
    return A.sentiment_by_day(product)


def _tokenizer_file(folder: str | None) -> str:
    """The vocabulary in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_fixed(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """128 subword ids and the attention mask for every training text."""
    ex = _text(spark, root, "training_examples", ["example_id", "text"])
    return encode_fixed(ex, _tokenizer_file(tokenizer_dir), pad_id=0).drop("text")


def encode_training_set(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Validate and encode the stored training set, and store the samples by split
    as model training reads them."""
    rows = PD.prepare_training_data(_text(spark, root, "training_examples")).rows
    samples = encode_fixed(rows, _tokenizer_file(tokenizer_dir)).select(
        "example_id", "split", "input_ids", "attention_mask", "label_index")
    out = scratch_dir(spark, "samples")
    samples.write.partitionBy("split").parquet(out)
    return spark.read.schema(samples.schema).parquet(out).select(*samples.columns)


# ---------------------------------------------------------------- serving

def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_requests(_t(spark, root, "predict_requests", ["request_id", "text", "texts"]))


def prediction_counters(spark: SparkSession, root: str) -> DataFrame:
    return S.prediction_counters(_t(spark, root, "scoring_log"))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return S.latency_histogram(_t(spark, root, "scoring_log", ["request_id", "model_version", "duration_s"]))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.latency_quantiles(_t(spark, root, "scoring_log", ["request_id", "model_version", "duration_s"]))


def daily_label_mix_by_model(spark: SparkSession, root: str) -> DataFrame:
    return S.daily_label_mix(_t(spark, root, "scoring_log"))



def scoring_backlog(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    return A.scoring_backlog(_t(spark, root, "staging_posts", ["tweet_id", "topic", "created_at"]),
                             _t(spark, root, "product_posts", ["staging_tweet_id"]), now)


def sentiment_shift(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    return A.sentiment_shift(_t(spark, root, "product_posts", ["topic", "predicted_sentiment", "created_at"]),
                             now)
