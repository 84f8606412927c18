"""Reports over the staging and product tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import label_name, share_pct
from postpulse.functions.text import clean_standard, hashtags, strip_edges
from postpulse.functions.timefmt import cutoff_exact, hour_bucket, parse_exact_ts, ts_lit
from postpulse.operators.models import predict_by_weights
from postpulse.session import materialize


def pending_filter(now: dt.datetime, days: int = 7):
    """Not yet moved and created at or after ``now - days`` (time of day kept)."""
    return (~F.col("moved_to_product")) & (F.col("created_at") >= ts_lit(cutoff_exact(now, days)))


def recent_unprocessed(staging: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Recent staging posts not yet moved."""
    return staging.where(pending_filter(now, days)).select("tweet_id", "content")


def count_pending(staging: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Pending rows and the oldest creation time per topic, plus a total row
    with a null topic, which is there even if nothing is pending."""
    counts = F.count(F.lit(1)).alias("pending"), F.min("created_at").alias("oldest")
    topics = staging.where(pending_filter(now, days)).groupBy("topic").agg(*counts)
    total = topics.agg(F.coalesce(F.sum("pending"), F.lit(0)).alias("pending"), F.min("oldest").alias("oldest"))
    return topics.unionByName(total.select(F.lit(None).cast("string").alias("topic"), "pending", "oldest"))


def daily_topic_sentiment(product: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Per topic, day and sentiment over ``[now - days, now)``: posts and the
    share of that topic's posts on that day."""
    lo, hi = ts_lit(cutoff_exact(now, days)), ts_lit(now)
    recent = product.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    return sentiment_by_day(recent)


def sentiment_by_day(product: DataFrame) -> DataFrame:
    """Per topic, creation day and sentiment: posts and their share of the topic's posts on that day."""
    counts = (product.groupBy("topic", F.to_date("created_at").alias("day"),
                             label_name("predicted_sentiment").alias("sentiment"))
              .agg(F.count(F.lit(1)).alias("posts")))
    total = F.sum("posts").over(Window.partitionBy("topic", "day"))
    return counts.withColumn("share_pct", share_pct(F.col("posts"), total))


def posts_per_landing_hour(staging: DataFrame) -> DataFrame:
    """Staging posts per Bangkok landing hour ``yyyyMMdd_HH`` of crawl_at."""
    return (staging.groupBy(hour_bucket("crawl_at").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("topic").alias("topics"),
                 F.min("crawl_at").alias("first_crawl_at"), F.max("crawl_at").alias("last_crawl_at")))


def approx_distinct_posts(staging: DataFrame) -> DataFrame:
    """Exact rows and an estimate of distinct contents per topic and day.

    One pass builds a sketch of at most 16 KB for each group, exact for small groups
    and with a standard error below 1% for large ones, so only sketches are shuffled.
    """
    sketch = F.hll_sketch_agg("content", 14)
    return staging.groupBy("topic", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.least(F.hll_sketch_estimate(sketch), F.count("content")).alias("distinct_contents"))


def scoring_backlog(staging: DataFrame, product: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging posts still without a product row, per topic and age in whole
    days since creation (0 = created within the last 24 hours before now):
    how far scoring lags behind ingest."""
    waiting = staging.join(product.select(F.col("staging_tweet_id").alias("tweet_id")),
                           "tweet_id", "left_anti")
    # Wall-clock difference of two zone-free times; no session zone involved.
    age = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), ts_lit(now))
                  / F.lit(86_400_000_000))
    return (waiting.groupBy("topic", age.cast("int").alias("age_days"))
            .agg(F.count(F.lit(1)).alias("posts"), F.min("created_at").alias("oldest")))


def sentiment_shift(product: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Per topic and sentiment: share of the topic's published posts in the
    last ``days`` days against the ``days`` days before, and the change in
    percentage points, to spot topics whose mood turned."""
    start_cur, start_prev = cutoff_exact(now, days), cutoff_exact(now, 2 * days)
    period = (F.when(F.col("created_at") >= ts_lit(start_cur), F.lit("current"))
              .otherwise(F.lit("previous")))
    recent = product.where((F.col("created_at") >= ts_lit(start_prev)) & (F.col("created_at") < ts_lit(now)))
    counts = (recent.groupBy("topic", label_name("predicted_sentiment").alias("sentiment"))
              .agg(F.count_if(period == "current").alias("current_posts"),
                   F.count_if(period == "previous").alias("previous_posts")))
    by_topic = Window.partitionBy("topic")
    cur = share_pct(F.col("current_posts"), F.sum("current_posts").over(by_topic))
    prev = share_pct(F.col("previous_posts"), F.sum("previous_posts").over(by_topic))
    return (counts.withColumn("current_pct", F.when(F.sum("current_posts").over(by_topic) > 0, cur))
            .withColumn("previous_pct", F.when(F.sum("previous_posts").over(by_topic) > 0, prev))
            .withColumn("change_pct", F.round(F.col("current_pct") - F.col("previous_pct"), 2)))


def hashtag_sentiment(raw: DataFrame, terms: list[str], weights: DataFrame) -> DataFrame:
    """Posts of each class per hashtag and creation day, with the net share of
    positive ones in percent.

    A post is a distinct pair of trimmed text and creation time. Posts without
    a real time, or that cleaning leaves empty, are left out.
    """
    posts = (raw.where(F.col("text").isNotNull())
             .select(strip_edges("text").alias("text"), parse_exact_ts("date_created").alias("created_at"))
             .where(F.col("created_at").isNotNull()).distinct())
    # Stored with their ids, which recomputing could deal out differently.
    posts = materialize(posts.select(F.monotonically_increasing_id().alias("id"), F.to_date("created_at").alias("day"),
                                     hashtags("text").alias("hashtags"), clean_standard("text", terms).alias("clean"))
                        .where((F.size("hashtags") > 0) & F.col("clean").isNotNull()))
    classes = predict_by_weights(posts, weights, "id", "clean")
    counts = [F.count_if(F.col("prediction") == i).alias(name) for i, name in enumerate(("negative", "neutral", "positive"))]
    return (posts.join(classes, "id").select(F.explode("hashtags").alias("hashtag"), "day", "prediction")
            .groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("posts"), *counts)
            .withColumn("net_pct", 100.0 * (F.col("positive") - F.col("negative")) / F.col("posts")))
