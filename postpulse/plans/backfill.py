"""Hourly crawl runs made up for from an archive of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import hashtags, strip_edges
from postpulse.functions.timefmt import parse_exact_ts
from postpulse.operators.ingest import shape_raw_record
from postpulse.sources.landing import run_file_name


def hourly_runs(archive: DataFrame, tags: DataFrame) -> DataFrame:
    """The records that a crawl at the end of every hour would have landed, with
    the ``file_name`` of each run.

    A run finds the posts of its hour that carry an active hashtag. Posts with the
    same text make one record, with the latest creation time and, of the matching
    topics, the first in topic order. Archived posts without a text or an exact
    creation time are skipped.
    """
    active = tags.where("active").select(F.lower("hashtag").alias("tag"), "topic_order", F.col("topic"))
    posts = archive.select(strip_edges("text").alias("text"), parse_exact_ts("date_created").alias("created_at")).where(
        "text is not null and created_at is not null")
    found = posts.select("text", "created_at", F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
                         F.explode(hashtags("text")).alias("tag")).join(active, "tag")
    kept = found.groupBy("hour", "text").agg(F.max("created_at").alias("created_at"),
                                             F.min(F.struct("topic_order", "topic"))["topic"].alias("topic"))
    return shape_raw_record(kept, F.col("hour") + F.expr("interval 1 hour"), run_file_name("hour").alias("file_name"))
