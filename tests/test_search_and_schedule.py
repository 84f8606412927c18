"""Searches with many terms, labels of scheduled builds, and flags kept by a
stream, each against a plain version."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.operators.dataset import label_texts
from postpulse.operators.ingest import search_posts
from postpulse.plans.scheduled_labels import label_scheduled_builds, remote_labeller
from postpulse.plans.search_index import SearchIndex
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs

NOW = dt.datetime(2024, 4, 1)


def test_many_terms_find_what_single_searches_find(spark, sf0001, scratch):
    staging = read_table(spark, sf0001, "staging_posts").select("tweet_id", "content")
    # Made-up posts and terms of odd characters.
    odd = [(-1, "a+b \\E c\\d"), (-2, "!!! wow"), (-3, "über-gut #tag_1"), (-4, "x!y !"), (-5, ""), (-6, "Ünder  two spaces 😀")]
    staging = staging.union(spark.createDataFrame(odd, "tweet_id long, content string")).cache()
    common = [w for w, _ in Counter(w for r in staging.collect() for w in r.content.split()).most_common(20)]
    terms = [*common, *[w.upper() for w in common[:3]], " ".join(common[:2]), "a+b", "\\E", "\\e", "!", "!!!", "wow", "GUT", "#tag_1", "tag",
             "  ", "😀", "über", "nowhere", "", "two spaces"]
    table = spark.createDataFrame([(t,) for t in terms] * 2, "term string")
    index = SearchIndex(scratch, buckets=4)
    assert index.add(staging.where("tweet_id % 2 = 0")) > 0
    assert index.add(staging) == staging.where("tweet_id % 2 != 0").count()  # only the new ones
    assert index.add(staging) == 0
    found = sorted(map(tuple, index.find(table, staging).collect()))
    posts = staging.withColumnRenamed("content", "text")
    sample = {t: sorted(r.tweet_id for r in search_posts(posts, t).collect()) for t in terms[20:] if t}
    for term, ids in sample.items():
        assert [i for t, i in found if t == term] == ids, term
    plain = sorted((t, r.tweet_id) for t in set(terms) if t for r in staging.collect()
                   if re.search(rf"(?<!\w){re.escape(t.lower())}(?!\w)", r.content.lower()))
    assert found == plain


def test_scheduled_builds_ask_once_for_each_text(spark, sf0001, scratch):
    staging = read_table(spark, sf0001, "staging_posts")
    calls = spark.sparkContext.accumulator(0)

    def count_calls(texts):
        calls.add(len(texts))
        return ["positive" if len(t) % 2 else "neutral" for t in texts]

    found = label_scheduled_builds(staging, f"{scratch}/a", NOW)
    posts, want, asked = staging.collect(), [], {}
    for build in range(12, -1, -1):
        at = NOW - dt.timedelta(days=5 * build)
        for p in posts:
            waiting = not p.moved_to_product or (p.moved_at is not None and p.moved_at > at)
            if p.crawl_at <= at and p.created_at >= at - dt.timedelta(days=7) and waiting:
                want.append((at, p.tweet_id, asked.setdefault(p.content, at)))
    labels = {r.tweet_id: r.label for r in label_texts(staging).collect()}
    assert sorted(map(tuple, found.collect())) == sorted((at, i, labels[i], first) for at, i, first in want)
    labeller = remote_labeller(count_calls)
    with pytest.raises(ZeroDivisionError):  # breaks off after the first batches
        seen = []
        label_scheduled_builds(staging, f"{scratch}/b", NOW, lambda t: labeller(t) if seen.append(1) or len(seen) < 4 else 1 / 0, 20)
    assert 0 < calls.value < len(asked)
    for _ in range(2):
        again = label_scheduled_builds(staging, f"{scratch}/b", NOW, labeller, 20)
        assert again.where("sentiment is null").count() == 0 and again.count() == len(want)
        assert calls.value == len(asked)


@pytest.mark.parametrize("posts_first", [True, False])
def test_flags_follow_whichever_comes_last(spark, sf0001, scratch, posts_first):
    staging, product = read_table(spark, sf0001, "staging_posts"), read_table(spark, sf0001, "product_posts")
    half = staging.approxQuantile("tweet_id", [0.5], 0)[0]
    for name in ("s", "p"):
        staging.limit(0).write.parquet(f"{scratch}/s") if name == "s" else product.limit(0).write.parquet(f"{scratch}/p")

    def run(checkpoint):
        jobs.stream_propagate_processed(spark, f"{scratch}/s", f"{scratch}/p", f"{scratch}/out", f"{scratch}/{checkpoint}",
                                        files_per_batch=2).awaitTermination()

    steps = [(staging.where(F.col("tweet_id") <= half), "s"), (product, "p")]
    for rows, name in steps if posts_first else steps[::-1]:
        rows.repartition(3).write.mode("append").parquet(f"{scratch}/{name}")
        run("ck1")
    settled = {r.tweet_id: r for r in spark.read.parquet(f"{scratch}/out/staging").collect()}
    staging.where(F.col("tweet_id") > half).write.mode("append").parquet(f"{scratch}/s")
    run("ck2")  # reads everything again
    run("ck1")
    at = {r.staging_tweet_id: r.processed_at for r in product.collect()}
    before = {r.tweet_id: r for r in staging.collect()}
    after = spark.read.parquet(f"{scratch}/out/staging").select(*staging.columns, "batch").collect()
    assert len(after) == len(before)
    for r in after:
        old = tuple(before[r.tweet_id])
        if r.tweet_id in at:
            assert tuple(r)[:6] == old[:6] and tuple(r)[7:11] == (True, at[r.tweet_id], True, at[r.tweet_id])
        else:
            assert tuple(r)[:11] == old
        if r.tweet_id in settled:
            assert r.updated_at == settled[r.tweet_id].updated_at  # changed once
