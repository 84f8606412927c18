"""Splits, label handling and ids."""

import pytest

from postpulse.operators import dataset as D
from postpulse.operators.ingest import assign_ids, dedup_first_seen


def _labelled(spark, sizes):
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, label))
            i += 1
    return spark.createDataFrame(rows, "id long, label string")


def test_stratified_split_sizes(spark):
    sizes, train = {"A": 15, "B": 10, "C": 5}, {"A": 12, "B": 8, "C": 4}
    out, quotas = D.stratified_split(_labelled(spark, sizes), "id", "label")
    got = {r.label: r["count"] for r in out.where("split = 'train'").groupBy("label").count().collect()}
    assert got == train == {r["_s"]: r.train for r in quotas.collect()}


def test_stratified_quota_remainders(spark):
    for sizes, train in (({"A": 5, "B": 3, "C": 2}, {"A": 4, "B": 2, "C": 2}), ({"A": 15, "B": 10, "C": 5}, {"A": 12, "B": 8, "C": 4})):
        n = sum(sizes.values())
        quotas = D.stratified_quotas(spark.createDataFrame(list(sizes.items()), "_s string, size long"), n, n * 4 // 5)
        assert {r["_s"]: r.train for r in quotas.collect()} == train


def test_stratified_split_rejects_small_test_split(spark):
    # 10 rows give 2 test rows, fewer than the 3 classes.
    with pytest.raises(D.DatasetError):
        D.stratified_split(_labelled(spark, {"A": 5, "B": 3, "C": 2}), "id", "label")


def test_stratified_split_rejects_single_row_class(spark):
    with pytest.raises(D.DatasetError):
        D.stratified_split(_labelled(spark, {"A": 5, "B": 1}), "id", "label")


def test_random_split_sizes_and_partition_independence(spark):
    df = spark.range(11).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in D.random_split(df, "row_id").collect()}
    b = {r.row_id: r.split for r in D.random_split(df.repartition(5), "row_id").collect()}
    assert a == b
    assert sorted(a.values()).count("train") == 8


def test_label_map_standard_and_sorted(spark):
    std = spark.createDataFrame([("negative",), ("POSITIVE",), ("Neutral",)], "sentiment string")
    m = D.fit_label_map(std)
    assert m.standard and [r.label_index for r in D.encode_labels(std, m).collect()] == [0, 2, 1]
    odd = spark.createDataFrame([("1",), ("2",), ("10",)], "sentiment string")
    m = D.fit_label_map(odd)
    assert {r.sentiment: r.label_index for r in D.encode_labels(odd, m).collect()} == {"1": 0, "10": 1, "2": 2}


def test_any_number_of_labels_is_encoded(spark):
    labels = spark.range(10_001).selectExpr("cast(id as string) sentiment").repartition(5)
    found = {r.sentiment: r.label_index for r in D.encode_labels(labels, D.fit_label_map(labels)).collect()}
    assert found == {label: i for i, label in enumerate(sorted(map(str, range(10_001))))}


def test_missing_labels_dropped(spark):
    df = spark.createDataFrame([(1, None), (2, " "), (3, "nan"), (4, " NaN "), (5, "MIXED"), (6, "　")],
                               "row_id long, sentiment string")
    assert [r.row_id for r in D.drop_invalid_labels(df).collect()] == [5]


def test_label_distribution_rounds_half_up(spark):
    df = spark.createDataFrame([("POSITIVE",), ("positive ",), ("NEGATIVE",)] + [(None,)], "sentiment string")
    got = {r.label: (r["count"], r.pct) for r in D.label_distribution(df).collect()}
    assert got == {"POSITIVE": (2, 66.67), "NEGATIVE": (1, 33.33)}


def test_assign_ids_are_consecutive(spark):
    df = spark.createDataFrame([("a",)] * 7 + [("b",)] * 5, "t string").repartition(4)
    ids = sorted(r.tweet_id for r in assign_ids(df, 100).collect())
    assert ids == list(range(101, 113))


def test_dedup_keeps_first_seen(spark):
    raw = spark.createDataFrame([
        ("f1", "Hi", "2024-03-01 10:00:00", "2024-03-01 11:00:00", "B"),
        ("f1", " Hi\n", "2024-03-01 09:00:00", "2024-03-01 11:00:00", "A"),
        ("f1", "hi", "2024-03-01 10:00:00", "2024-03-01 11:00:00", "A"),
    ], "file_name string, text string, date_created string, date_scrape string, topic string")
    tags = spark.createDataFrame([("A", 0, "#a", True), ("B", 1, "#b", True)],
                                 "topic string, topic_order int, hashtag string, active boolean")
    rows = sorted((r.text, r.topic, r.date_created) for r in dedup_first_seen(raw, tags).collect())
    assert rows == [("Hi", "A", "2024-03-01 09:00:00"), ("hi", "A", "2024-03-01 10:00:00")]
