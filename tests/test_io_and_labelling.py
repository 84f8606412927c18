"""Dataset files, partition rewrites and the executor-side labeller."""

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import dataset as D
from postpulse.operators import tables as TB
from postpulse.plans.dataset import build_dataset
from postpulse.sources.files import scan_dataset
from postpulse.sources.tables import read_table, rewrite_partitions, write_partitioned


def test_build_dataset_writes_json_that_reads_back(spark, sf001, scratch):
    out = f"{scratch}/dataset"
    ds = build_dataset(read_table(spark, sf001, "staging_posts"), dt.datetime(2024, 4, 1), out_path=out)
    back = scan_dataset(spark, out)
    assert back.count() == ds.count()
    for split in ("train", "test"):
        got = sorted((r.text, r.sentiment) for r in scan_dataset(spark, out, split).collect())
        want = sorted((r.text, r.sentiment) for r in ds.where(F.col("split") == split).collect())
        assert got == want


def test_rewrite_partitions_touches_only_matching_days(spark, scratch):
    rows = [(1, "a", dt.datetime(2024, 3, 1, 10)), (2, "b", dt.datetime(2024, 3, 1, 11)),
            (3, "a", dt.datetime(2024, 3, 2, 9)), (4, "c", dt.datetime(2024, 3, 3, 9))]
    df = spark.createDataFrame(rows, "tweet_id long, topic string, created_at timestamp_ntz")
    path = f"{scratch}/t"
    write_partitioned(df, path)
    emptied = rewrite_partitions(spark, path, lambda d: TB.delete_where(d, {"topic": "a"}),
                                 TB.all_equal({"topic": "a"}))
    assert [str(v) for v in emptied] == ["2024-03-02"]
    left = sorted(r.tweet_id for r in spark.read.parquet(path).collect())
    assert left == [2, 4]  # day 2024-03-02 was emptied
    rewrite_partitions(spark, path, lambda d: d.limit(0), F.lit(True))
    assert spark.read.parquet(path).count() == 0


def test_remote_labeller_labels_each_text_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def label_batch(texts):
        calls.add(len(texts))
        # A stand-in for a hosted model: anything with "good" is positive.
        return ["positive" if "good" in t else "whatever" for t in texts]

    df = spark.createDataFrame([(1, "good day"), (2, "good day"), (3, "meh"), (4, None)],
                               "tweet_id long, content string")
    got = {r.tweet_id: r.label for r in D.label_texts_remote(df, label_batch).collect()}
    assert got == {1: "POSITIVE", 2: "POSITIVE", 3: "NEUTRAL", 4: None}
    assert calls.value == 2
