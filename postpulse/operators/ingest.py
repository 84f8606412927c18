"""Ingest building blocks: typing, topic tagging, dedup, search and ids.

Raw records are landed crawl output: every field is a string. These
operators type and validate them, tag each post with tracked topics,
deduplicate first-seen records and hand out surrogate ids.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import contains_token, hashtags, strip_edges
from postpulse.functions.timefmt import format_ts, parse_exact_ts, ts_lit
from postpulse.session import broadcast_bounded, materialize

MAX_TOPIC_LENGTH = 255
# Sorts after every real topic_order, so topics missing from the tag list lose ties.
UNKNOWN_ORDER = 2**31 - 1


def tag_terms(tags: DataFrame) -> list[str]:
    """Every tracked hashtag, ordered by topic_order then hashtag.

    The tag list is small and fixed; it becomes literal terms of the cleaner.
    """
    rows = tags.select("hashtag", "topic_order").distinct().orderBy("topic_order", "hashtag").collect()
    return [r["hashtag"] for r in rows]


def topic_names(tags: DataFrame) -> list[str]:
    """Topic names in topic_order (first wins ties)."""
    rows = (tags.groupBy("topic").agg(F.min("topic_order").alias("o"))
            .orderBy("o", "topic").collect())
    return [r["topic"] for r in rows]


def topic_order(tags: DataFrame) -> DataFrame:
    """One row per topic with its (smallest) topic_order."""
    return tags.groupBy("topic").agg(F.min("topic_order").alias("topic_order"))


def parse_raw_posts(raw: DataFrame) -> DataFrame:
    """Map raw records to staging columns with types and a load error.

    ``error`` names the first failing rule: null_text, bad_created_at,
    bad_crawl_at, long_topic; null when the record can be loaded. The times stay
    as landed beside the parsed ones, so a rejected record can be repaired.
    """
    content = strip_edges("text")
    created = parse_exact_ts("date_created")
    crawl = parse_exact_ts("date_scrape")
    error = (F.when(F.col("text").isNull() | (content == ""), F.lit("null_text"))
             .when(created.isNull(), F.lit("bad_created_at"))
             .when(crawl.isNull(), F.lit("bad_crawl_at"))
             .when(F.length("topic") > MAX_TOPIC_LENGTH, F.lit("long_topic")))
    return raw.select(
        "file_name", content.alias("content"), created.alias("created_at"),
        crawl.alias("crawl_at"), "topic", error.alias("error"), "date_created", "date_scrape")


def tag_topics(raw: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per raw post, distinct hashtag it carries and active tracked
    topic of that hashtag. Matching ignores case; repeats in a text count once."""
    active = (tags.where(F.col("active"))
              .select(F.lower("hashtag").alias("_key"), "hashtag", "topic", "topic_order"))
    posts = (raw.where(F.col("text").isNotNull())
             .select("file_name", "text", F.explode(hashtags("text")).alias("_key")))
    return (posts.join(active, "_key")
            .select("file_name", "text", "hashtag", "topic", "topic_order"))


def dedup_first_seen(raw: DataFrame, tags: DataFrame, per_file: bool = True) -> DataFrame:
    """Keep the first record of each trimmed text (per landing file or globally).

    The winner has the lowest topic_order of its topic (unknown topics last),
    then the smallest date_created (nulls last), then the smallest
    topic, date_scrape and file_name. Written as a min-of-struct aggregate so
    Spark combines map-side; a hot text never lands whole in one task.
    """
    orders = topic_order(tags)
    rows = (raw.where(F.col("text").isNotNull())
            .withColumn("_text", strip_edges("text"))
            .join(orders, "topic", "left"))
    winner = F.struct(
        F.coalesce("topic_order", F.lit(UNKNOWN_ORDER)).alias("o"),
        F.col("date_created").isNull().alias("dnull"),
        F.col("date_created").alias("date_created"),
        F.col("topic").alias("topic"),
        F.col("date_scrape").alias("date_scrape"),
        F.col("file_name").alias("file_name"))
    keys = ["file_name", "_text"] if per_file else ["_text"]
    best = rows.groupBy(*keys).agg(F.min(winner).alias("w"))
    return best.select(
        F.col("w.file_name").alias("file_name"), F.col("_text").alias("text"),
        F.col("w.topic").alias("topic"), F.col("w.date_created").alias("date_created"),
        F.col("w.date_scrape").alias("date_scrape"))


def topic_counts(raw: DataFrame) -> DataFrame:
    """Per landing file and topic: records found before dedup, and distinct
    trimmed texts of the whole file after dedup."""
    rows = raw.where(F.col("text").isNotNull())
    found = rows.groupBy("file_name", "topic").agg(F.count(F.lit(1)).alias("found"))
    unique = (rows.select("file_name", strip_edges("text").alias("t")).distinct()
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("file_unique")))
    return found.join(unique, "file_name").select("file_name", "topic", "found", "file_unique")


def search_posts(raw: DataFrame, term: str, since: dt.date | str | None = None,
                 until: dt.date | str | None = None) -> DataFrame:
    """Raw posts holding ``term`` as a whole token, case-insensitively,
    optionally with ``since <= date(date_created) < until``."""
    cond = F.coalesce(contains_token("text", term), F.lit(False))
    if since is not None or until is not None:
        day = F.to_date(parse_exact_ts("date_created"))
        if since is not None:
            cond = cond & F.coalesce(day >= F.lit(str(since)).cast("date"), F.lit(False))
        if until is not None:
            cond = cond & F.coalesce(day < F.lit(str(until)).cast("date"), F.lit(False))
    return raw.where(cond)


def latest_per_hashtag(raw: DataFrame, tags: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest distinct (text, created_at) posts per active hashtag.

    Ranks by created_at descending, then text. The rank filter becomes a
    per-partition group limit before the shuffle, so a hot hashtag sends at
    most ``n`` rows per partition.
    """
    canonical = (tags.where(F.col("active"))
                 .groupBy(F.lower("hashtag").alias("_key"))
                 .agg(F.min("hashtag").alias("canon")))
    base = raw.where(F.col("text").isNotNull()).select(
        F.explode(hashtags("text")).alias("_key"), strip_edges("text").alias("text"),
        parse_exact_ts("date_created").alias("created_at"))
    base = base.where(F.col("created_at").isNotNull()).join(canonical, "_key")
    # Ranking before the repeats are dropped lets the limit act ahead of the shuffle.
    w = Window.partitionBy("hashtag").orderBy(F.col("created_at").desc(), F.col("text").asc())
    return (base.withColumn("hashtag", F.col("canon")).withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= n).select("hashtag", F.col("rank").cast("int").alias("rank"), "text", "created_at")
            .distinct())


def top_per_hashtag(raw: DataFrame, tags: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` texts found most often for each active hashtag.

    ``times_found`` counts every landed record of a text, whatever its file,
    topic or times; ties go to the smaller text. Texts are counted before their
    hashtags are taken, so a text is handled once however often it was found.
    """
    active = (tags.where(F.col("active")).groupBy(F.lower("hashtag").alias("_key"))
              .agg(F.min("hashtag").alias("hashtag")))
    found = (raw.where(F.col("text").isNotNull()).groupBy(strip_edges("text").alias("text"))
             .agg(F.count(F.lit(1)).alias("times_found")))
    carried = found.select("text", "times_found", F.explode(hashtags("text")).alias("_key")).join(active, "_key")
    w = Window.partitionBy("hashtag").orderBy(F.desc("times_found"), "text")
    return (carried.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("hashtag", F.col("rank").cast("int").alias("rank"), "text", "times_found"))


def assign_ids(rows: DataFrame, start_after: int, id_col: str = "tweet_id",
               checkpoint: bool = True) -> DataFrame:
    """Give every row a distinct id, exactly ``start_after + 1`` to
    ``start_after + n``.

    The rows are checkpointed first so a recomputed task sees the same rows
    in the same place. Each row's position is its partition's offset (a
    running sum over per-partition counts, one row per partition) plus its
    position inside the partition. No global sort or single-task window.
    Pass ``checkpoint=False`` only when ``rows`` already comes by narrow
    steps from a checkpoint or a file scan, so its partitions are stable.
    """
    marked = rows.withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        marked = materialize(marked)
    marked = (marked.withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One offset row per partition of ``marked``: a bound known from the plan.
    out = marked.join(broadcast_bounded(offsets, marked.rdd.getNumPartitions()), "_pid")
    new_id = F.lit(start_after) + F.col("_off") + F.col("_pos") + F.lit(1)
    return out.withColumn(id_col, new_id.cast("long")).drop("_mid", "_pid", "_pos", "_off")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table, 0 when it is empty (one aggregated value)."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def new_files_since(raw: DataFrame, cursor: str | None) -> DataFrame:
    """Records of landing files whose name sorts strictly after ``cursor``,
    with ``next_cursor`` = the greatest file name kept (one aggregated value)."""
    kept = raw if cursor is None else raw.where(F.col("file_name") > F.lit(cursor))
    top = kept.agg(F.max("file_name")).first()[0]
    return kept.select(*raw.columns, F.lit(top).cast("string").alias("next_cursor"))


def shape_raw_record(posts: DataFrame, run_time: dt.datetime | Column, *keep: Column) -> DataFrame:
    """Crawl output (text, created_at, topic) as landed records: trimmed text, creation
    time and the run's scrape time written as ``yyyy-MM-dd HH:mm:ss``, and the topic."""
    run_at = run_time if isinstance(run_time, Column) else ts_lit(run_time)
    return posts.select(*keep, strip_edges("text").alias("text"), format_ts("created_at").alias("date_created"),
                        format_ts(run_at).alias("date_scrape"), "topic")
