"""Stored tables with defaults, publishing into them, rebuilding them from
landing files, and the hourly backfill, each against a plain version and rerun."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.functions.timefmt import parse_exact_ts
from postpulse.operators.analytics import sentiment_by_day
from postpulse.operators.models import champion_weights
from postpulse.plans import queries as Q
from postpulse.plans import warehouse as PW
from postpulse.sources.catalog import create_table, insert_rows
from postpulse.sources.tables import read_table
from tests.test_publishing import champion_of, plain_classifier

NOW, LATER = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_columns_left_out_take_their_defaults(spark, scratch):
    columns = "id INT, kind STRING DEFAULT 'plain', seen BOOLEAN DEFAULT false, note STRING, part STRING"
    for _ in range(2):  # creating it again changes nothing
        create_table(spark, "defaults_test", columns, f"{scratch}/it's", "part")
        insert_rows("defaults_test", spark.createDataFrame([(True, 1)], "seen boolean, id int"), ("part", "a"))
    insert_rows("defaults_test", spark.createDataFrame([("b", 2)], "part string, id int"))
    want = [(1, "plain", True, None, "a"), (2, "plain", False, None, "b")]
    assert rows(spark.table("defaults_test")) == want
    spark.sql("DROP TABLE defaults_test")  # another session finds the data
    create_table(spark, "defaults_test", columns, f"{scratch}/it's", "part")
    assert rows(spark.table("defaults_test")) == want


def test_publishing_adds_each_post_once_and_settles_flags(spark, sf0001, scratch):
    staging, product = read_table(spark, sf0001, "staging_posts"), read_table(spark, sf0001, "product_posts")
    weights = champion_weights(read_table(spark, sf0001, "model_versions"), read_table(spark, sf0001, "model_weights"))
    warehouse = PW.Warehouse(scratch)
    insert_rows(warehouse.store.staging_table(spark), staging, ("load_batch", "given"))
    insert_rows(warehouse.product_table(spark), product, ("publish_batch", "given"))
    added = rows(PW.publish_new(spark, warehouse, weights, NOW))
    classify, known = plain_classifier(sf0001, spark, champion_of(spark, sf0001)), {r[0]: r for r in product.collect()}
    assert added == sorted(((s.tweet_id, s.topic, classify(s.content), NOW, s.created_at, NOW)
                            for s in staging.collect() if s.tweet_id not in known), key=str)
    table = warehouse.read_product(spark).drop("publish_batch")
    assert rows(table) == sorted([*map(tuple, known.values()), *added], key=str)
    at = {r[0]: r[5] for r in table.collect()}
    before = {r.tweet_id: r for r in staging.collect()}
    after = warehouse.store.read_staging(spark).drop("load_batch").collect()
    assert len(after) == len(before)
    for r in after:
        flags, old = (True, at[r.tweet_id], True, at[r.tweet_id]), tuple(before[r.tweet_id])
        assert tuple(r) == (*old[:6], old[6] if old[7:] == flags else NOW, *flags)
    files = set(spark.read.parquet(warehouse.product).inputFiles() + spark.read.parquet(warehouse.store.staging).inputFiles())
    assert PW.publish_new(spark, warehouse, weights, LATER).count() == 0
    assert files == set(spark.read.parquet(warehouse.product).inputFiles() + spark.read.parquet(warehouse.store.staging).inputFiles())


def test_rebuilding_after_a_crash_and_again(spark, sf0001, scratch, monkeypatch):
    raw, tags, versions, weights = (read_table(spark, sf0001, t) for t in ("raw_posts", "topic_tags", "model_versions", "model_weights"))
    warehouse = PW.Warehouse(f"{scratch}/w")
    with pytest.raises(ValueError, match="champion"):
        PW.rebuild(spark, warehouse, raw, tags, versions.where("alias is null"), weights, NOW)
    with monkeypatch.context() as m:  # breaks off before anything is published
        m.setattr(PW, "insert_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            PW.rebuild(spark, warehouse, raw, tags, versions, weights, NOW)
    product = PW.rebuild(spark, warehouse, raw, tags, versions, weights, NOW)
    classify = plain_classifier(sf0001, spark, champion_of(spark, sf0001))
    staged = warehouse.store.read_staging(spark).collect()
    want = sorted(((s.tweet_id, s.topic, classify(s.content), NOW, s.created_at, NOW) for s in staged), key=str)
    assert rows(product) == want and all(s.moved_to_product and s.processed_at == NOW for s in staged)
    assert len(staged) == Q.ingest_posts(spark, sf0001).count()
    again = PW.rebuild(spark, warehouse, raw, tags, versions, weights, LATER)
    assert rows(again) == want and sorted(warehouse.store.read_staging(spark).collect()) == sorted(staged)
    totals = Counter((r[1], r[4].date()) for r in want)
    shares = sentiment_by_day(again).collect()
    assert sum(r.posts for r in shares) == len(want)
    assert all(r.share_pct == (20000 * r.posts + totals[r.topic, r.day]) // (2 * totals[r.topic, r.day]) / 100 for r in shares)


def test_backfilled_runs_equal_plain_ones(spark, sf0001):
    active = defaultdict(list)
    for tag in read_table(spark, sf0001, "topic_tags").where("active").collect():
        active[tag.hashtag.lower()].append((tag.topic_order, tag.topic))
    raw = read_table(spark, sf0001, "raw_posts").withColumn("created", parse_exact_ts("date_created")).where("created is not null")
    runs = defaultdict(list)
    from postpulse.functions.text import hashtags, strip_edges
    for post in raw.select(strip_edges("text").alias("text"), "created", hashtags("text").alias("tags")).where("text is not null").collect():
        topics = [topic for tag in post.tags for topic in active[tag]]
        if topics:
            runs[post.created.replace(minute=0, second=0), post.text].append((post.created, min(topics)))
    want = []
    for (hour, text), found in runs.items():
        name = (hour + dt.timedelta(hours=7)).strftime("raw/raw_%Y%m%d_%H.json")
        want.append((name, text, str(max(found)[0]), str(hour + dt.timedelta(hours=1)), min(t for _, t in found)[1]))
    assert len(want) > 100 and rows(Q.backfill_crawl(spark, sf0001)) == sorted(want, key=str)
