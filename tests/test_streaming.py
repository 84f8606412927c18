"""Streams: a restart, and a second stream with a new checkpoint on the same
tables, neither lose nor repeat anything."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators.serving import latency_histogram, normalize_requests, prediction_counters
from postpulse.sources.landing import land_runs, scan_runs
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def raw(spark, sf0001):
    return read_table(spark, sf0001, "raw_posts")


@pytest.fixture()
def halves(raw):
    """The landing files in two parts."""
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    return [raw.where(F.col("file_name") <= files[len(files) // 2]), raw.where(F.col("file_name") > files[len(files) // 2])]


def test_landed_runs_are_json_arrays_that_read_back(spark, raw, halves, scratch):
    land_runs(halves[0], scratch)
    land_runs(raw, scratch)  # as after a crash: the missing files are added
    name = raw.agg(F.max("file_name")).first()[0]
    with open(os.path.join(scratch, name), encoding="utf-8") as file:
        found = sorted(json.dumps(record, sort_keys=True) for record in json.load(file))
    want = raw.where(F.col("file_name") == name).drop("file_name").collect()
    assert found == sorted(json.dumps(r.asDict(), sort_keys=True) for r in want)
    assert rows(scan_runs(spark, scratch)) == rows(raw)
    assert not [folder for folder in os.listdir(scratch) if folder.startswith("_incoming")]


def test_landing_nothing_and_odd_names(spark, raw, scratch):
    land_runs(raw.limit(0), scratch)
    odd = spark.createDataFrame([("a b/ü+1%=.json", 'say "hi"\n😀', None, "s", "t")], raw.schema)
    land_runs(odd, scratch)
    assert rows(scan_runs(spark, scratch)) == rows(odd)


def run_twice(run, scratch, more):
    """Run a stream, restart it, and run another one with a new checkpoint after ``more`` has landed."""
    run(f"{scratch}/ck1").awaitTermination()
    run(f"{scratch}/ck1").awaitTermination()
    more()
    run(f"{scratch}/ck2").awaitTermination()
    run(f"{scratch}/ck1").awaitTermination()


def test_stored_runs_and_counts(spark, raw, halves, scratch):
    landing, table, counts = (f"{scratch}/{name}" for name in ("landing", "table", "counts"))
    land_runs(halves[0], landing)
    run_twice(lambda ck: jobs.store_runs(spark, landing, table, f"{ck}a"), scratch, lambda: land_runs(halves[1], landing))
    assert rows(spark.read.parquet(table).select(raw.columns)) == rows(raw)
    run_twice(lambda ck: jobs.stream_topic_counts(spark, landing, counts, f"{ck}b", files_per_batch=30), scratch, lambda: None)
    totals = jobs.topic_count_totals(spark, counts)
    assert totals.agg(F.sum("records")).first()[0] == raw.count()


def test_counters_count_each_line_once(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "scoring_log")
    half = log.approxQuantile("log_id", [0.5], 0)[0]
    log.where(F.col("log_id") <= half).repartitionByRange(3, "log_id").write.parquet(f"{scratch}/log")
    run_twice(lambda ck: jobs.stream_prediction_counters(spark, f"{scratch}/log", f"{scratch}/out", ck, files_per_batch=1), scratch,
              lambda: log.where(F.col("log_id") > half).write.mode("append").parquet(f"{scratch}/log"))
    assert rows(jobs.prediction_counter_totals(spark, f"{scratch}/out")) == rows(prediction_counters(log))


def test_scores_by_weights_are_logged_once(spark, sf0001, scratch):
    requests = read_table(spark, sf0001, "predict_requests")
    half = requests.approxQuantile("request_id", [0.5], 0)[0]
    requests.where(F.col("request_id") <= half).write.parquet(f"{scratch}/requests")
    tables = [lambda name=name: read_table(spark, sf0001, name) for name in ("model_versions", "model_weights")]
    run_twice(lambda ck: jobs.stream_score_by_weights(spark, f"{scratch}/requests", *tables, f"{scratch}/log", ck), scratch,
              lambda: requests.where(F.col("request_id") > half).write.mode("append").parquet(f"{scratch}/requests"))
    log = spark.read.parquet(f"{scratch}/log")
    assert rows(log.select("request_id", "item_index")) == rows(normalize_requests(requests).select("request_id", "item_index"))
    assert log.select("log_id").distinct().count() == log.count()
    assert latency_histogram(log).agg(F.max("count")).first()[0] == requests.count()
