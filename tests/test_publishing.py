"""Jobs on stored tables: product refresh, model promotion, quarantine repair
and scoring with measured durations, each against a plain version and rerun."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.functions.timefmt import exact_form, parse_exact_ts
from postpulse.operators.serving import latency_histogram, normalize_requests
from postpulse.plans import ingest as PI
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs

NOW, LATER = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)


def plain_classifier(root, spark, version):
    """Class of a text by the term weights of one model version."""
    weights = {}
    for w in read_table(spark, root, "model_weights").where(F.col("model_version") == version).collect():
        old = weights.get(w.term, (0, 0, 0))
        weights[w.term] = tuple(a + b for a, b in zip(old, (w.w_negative, w.w_neutral, w.w_positive)))

    def classify(text):
        terms = ["", *re.findall(r"\w+", text.lower())]
        scores = [sum(weights.get(t, (0, 0, 0))[i] for t in terms) for i in range(3)]
        return scores.index(max(scores))

    return classify


def champion_of(spark, root):
    return read_table(spark, root, "model_versions").where("alias = 'champion'").first().model_version


def registry(spark, rows):
    return spark.createDataFrame([(v, a, s, NOW, "base") for v, a, s in rows],
                                 "model_version int, alias string, stage string, registered_at timestamp_ntz, warm_start_from string")


def pairs(spark, right_of_ten):
    """Ten scored examples for each version, of which so many are right."""
    return spark.createDataFrame([(v, e, e % 2, e % 2 if e < n else 2) for v, n in right_of_ten.items() for e in range(10)],
                                 "model_version int, example_id long, label int, prediction int")


def test_other_time_forms(spark):
    cases = {"2024-03-03T10:00:00Z": dt.datetime(2024, 3, 3, 10), "Sun Mar 03 10:00:00 +0000 2024": dt.datetime(2024, 3, 3, 10),
             "Mon Dec 31 23:59:59 +0000 2024": dt.datetime(2024, 12, 31, 23, 59, 59), "2024-03-03 10:00:00": dt.datetime(2024, 3, 3, 10),
             "sun Mar 03 10:00:00 +0000 2024": None, "Sun Mar 03 10:00:00 +0100 2024": None, "Sun Mar 3 10:00:00 +0000 2024": None,
             "2024-03-03T10:00:00": None, "2024-03-03T10:00:00Z\n": None, "2024-02-30T10:00:00Z": None, "2024-03-03t10:00:00Z": None,
             "Sun Feb 30 10:00:00 +0000 2024": None, " 2024-03-03T10:00:00Z": None, "": None, None: None}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", parse_exact_ts(exact_form("t")).alias("at")).collect()
    assert {r.t: r["at"] for r in got} == cases


def test_quarantine_replay(spark, sf001, scratch):
    raw, tags = read_table(spark, sf001, "raw_posts"), read_table(spark, sf001, "topic_tags")
    store = PI.StagingStore(f"{scratch}/s", f"{scratch}/q", f"{scratch}/l")
    loaded = PI.ingest_posts(spark, raw, tags, store, NOW).count()
    held = [tuple(r) for r in spark.read.parquet(store.quarantine).select("file_name", "text", "date_created").collect()]
    # A run that breaks off before the quarantine is cleared is repeated without doubles.
    with pytest.MonkeyPatch.context() as m:
        m.setattr(PI, "rewrite_partitions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            PI.replay_quarantine(spark, tags, store, NOW)
    added = PI.replay_quarantine(spark, tags, store, NOW).collect()
    left = [tuple(r) for r in spark.read.parquet(store.quarantine).select("file_name", "text", "date_created").collect()]
    readable = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ|\w{3} \w{3} \d\d \d\d:\d\d:\d\d \+0000 \d{4}")
    assert added and not Counter(left) - Counter(held)
    gone = Counter(held) - Counter(left)
    assert gone.total() == len(added) and all(readable.fullmatch(created) for *_, created in gone)
    ids = [r.tweet_id for r in spark.read.parquet(store.staging).select("tweet_id").collect()]
    assert len(ids) == len(set(ids)) == loaded + len(added) and min(r.tweet_id for r in added) > loaded
    assert {r.moved_to_product for r in added} == {False} and {r.updated_at for r in added} == {NOW}
    assert PI.replay_quarantine(spark, tags, store, LATER).count() == 0
    assert spark.read.parquet(store.staging).count() == len(ids)


def test_scoring_log_with_durations(spark, sf0001, scratch):
    requests, versions = read_table(spark, sf0001, "predict_requests"), read_table(spark, sf0001, "model_versions")
    requests.repartitionByRange(2, "request_id").write.parquet(f"{scratch}/requests")
    old, asked = champion_of(spark, sf0001), []
    new = versions.where(F.col("model_version") != old).agg(F.min("model_version")).first()[0]

    def current():
        asked.append(1)  # another version is made champion after the first micro-batch
        return versions.withColumn("alias", F.when(F.col("model_version") == (old if len(asked) == 1 else new), "champion"))

    def run():
        jobs.stream_score_by_weights(spark, f"{scratch}/requests", current, lambda: read_table(spark, sf0001, "model_weights"),
                                     f"{scratch}/log", f"{scratch}/ck", files_per_batch=1).awaitTermination()
        return spark.read.parquet(f"{scratch}/log")

    lines = run().collect()
    items = {(r.request_id, r.item_index): r for r in normalize_requests(requests).collect()}
    assert len(lines) == len(items) == len({r.log_id for r in lines})
    assert {r.model_version for r in lines} == {old, new} and len({(r.batch, r.model_version, r.duration_s) for r in lines}) == 2
    classify = {v: plain_classifier(sf0001, spark, v) for v in (old, new)}
    for r in lines:
        item = items[r.request_id, r.item_index]
        assert r.duration_s > 0 and r.outcome == ("error" if item.error else "success")
        assert r.predicted_label == (None if item.error else ("NEGATIVE", "NEUTRAL", "POSITIVE")[classify[r.model_version](item.text)])
    log = run()
    assert log.count() == len(lines)
    assert latency_histogram(log).agg(F.sum("count") / 15).first()[0] == requests.count()
