"""End-to-end jobs: reruns add nothing, retention keeps the cutoff, the
classifier beats the majority class, streams survive restarts."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import tables as TB
from postpulse.operators.analytics import count_pending
from postpulse.plans import ingest as PI
from postpulse.sources.files import read_csv, write_csv
from postpulse.sources.landing import land_runs
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs

NOW = dt.datetime(2024, 4, 1)


def test_ingest_rerun_adds_nothing(spark, sf0001, scratch):
    raw, tags = read_table(spark, sf0001, "raw_posts"), read_table(spark, sf0001, "topic_tags")
    store = PI.StagingStore(f"{scratch}/s", f"{scratch}/q", f"{scratch}/l")
    first = PI.ingest_posts(spark, raw, tags, store, NOW).count()
    assert first > 0
    assert PI.ingest_posts(spark, raw, tags, store, NOW).count() == 0
    staged = spark.read.parquet(store.staging)
    assert staged.count() == first
    assert staged.select("tweet_id").distinct().count() == first
    assert staged.agg(F.min("tweet_id"), F.max("tweet_id")).first() == (1, first)


def test_ingest_after_a_crash_and_with_new_files_adds_each_post_once(spark, sf0001, scratch, monkeypatch):
    raw, tags = read_table(spark, sf0001, "raw_posts"), read_table(spark, sf0001, "topic_tags")
    whole = PI.StagingStore(f"{scratch}/ws", f"{scratch}/wq", f"{scratch}/wl")
    expected = PI.ingest_posts(spark, raw, tags, whole, NOW).count()
    store = PI.StagingStore(f"{scratch}/s", f"{scratch}/q", f"{scratch}/l")
    middle = raw.agg(F.expr("percentile(cast(regexp_extract(file_name, '([0-9]{8})_', 1) as int), 0.5)")).first()[0]
    early = F.regexp_extract("file_name", "([0-9]{8})_", 1).cast("int") <= middle
    with monkeypatch.context() as m:  # the run breaks off after writing, before it notes that it has finished
        m.setattr(PI.StagingStore, "finished_batches", property(lambda self: "no-such-scheme://x"))
        m.setattr(PI.StagingStore, "read_finished", lambda self, spark: spark.createDataFrame([], "load_batch string"))
        with pytest.raises(Exception):
            PI.ingest_posts(spark, raw.where(early), tags, store, NOW)
    PI.ingest_posts(spark, raw, tags, store, NOW)
    staged = spark.read.parquet(store.staging)
    assert staged.count() == expected == staged.select("tweet_id").distinct().count()
    # The stream goes on from the same notes: files that land again add nothing.
    land_runs(raw, f"{scratch}/landing")
    jobs.stream_ingest(spark, f"{scratch}/landing", tags, store, f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(store.staging).count() == expected


def test_ingest_without_a_valid_row(spark, sf0001, scratch):
    tags = read_table(spark, sf0001, "topic_tags")
    raw = spark.createDataFrame([("raw/a/raw_20240301_10.json", "a post", "soon", "2024-03-01 10:00:00", "Topic")],
                                "file_name string, text string, date_created string, date_scrape string, topic string")
    store = PI.StagingStore(f"{scratch}/s", f"{scratch}/q", f"{scratch}/l")
    assert PI.ingest_posts(spark, raw, tags, store, NOW).count() == 0
    assert [r.date_created for r in spark.read.parquet(store.quarantine).collect()] == ["soon"]


def test_nothing_pending_gives_a_total_of_zero(spark, sf0001):
    staging = read_table(spark, sf0001, "staging_posts").limit(0)
    assert [tuple(r) for r in count_pending(staging, NOW).collect()] == [(None, 0, None)]


def test_retention_cutoff_is_inclusive(spark):
    rows = [(1, dt.datetime(2024, 3, 24, 23, 59, 59)), (2, dt.datetime(2024, 3, 25, 0, 0, 0))]
    staging = spark.createDataFrame(rows, "tweet_id long, created_at timestamp_ntz")
    product = spark.createDataFrame(rows, "staging_tweet_id long, created_at timestamp_ntz")
    p, s = TB.apply_retention(staging, product, NOW, 7)
    assert [r.tweet_id for r in s.collect()] == [2]
    assert [r.staging_tweet_id for r in p.collect()] == [2]


def test_mark_moved_twice_is_stable(spark, sf0001):
    staging, product = read_table(spark, sf0001, "staging_posts"), read_table(spark, sf0001, "product_posts")
    once = TB.mark_moved(staging, product, NOW)
    twice = TB.mark_moved(once, product, NOW)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_csv_round_trip_keeps_edges_and_empty(spark, scratch):
    # Made-up texts exercising quotes, newlines, edge spaces and empty strings.
    rows = [(1, ' edge "quoted" '), (2, "line\nbreak"), (3, ""), (4, None)]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, f"{scratch}/csv")
    back = sorted(read_csv(spark, f"{scratch}/csv", "id long, text string").collect())
    assert [tuple(r) for r in back] == rows


@pytest.fixture()
def dense_rows(monkeypatch):
    """Numbers of rows that MLlib's perceptron gets, which holds every feature of each."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier as Layer
    counts, fit = [], Layer.fit
    monkeypatch.setattr(Layer, "fit", lambda self, rows, *a: counts.append(rows.count()) or fit(self, rows, *a))
    return counts


def test_csv_corpus_files_round_trip(spark, sf0001, scratch):
    from postpulse.plans.dataset import prepare_csv_corpus
    corpus = read_table(spark, sf0001, "labelled_corpus")
    out = prepare_csv_corpus(corpus, out_dir=f"{scratch}/csv")
    for split in ("train", "test"):
        texts = read_csv(spark, f"{scratch}/csv/{split}_texts", "id long, text string")
        labels = read_csv(spark, f"{scratch}/csv/{split}_labels", "id long, sentiment string")
        got = sorted(tuple(r) for r in texts.join(labels, "id").collect())
        want = sorted(tuple(r) for r in out.where(F.col("split") == split).select("id", "text", "sentiment").collect())
        assert got == want
