"""Dataset jobs: labelled train and test sets from staging posts, training
data preparation, and the CSV corpus preparation."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import LABEL_NAMES, is_missing_label, share_pct, word_label
from postpulse.functions.text import clean_standard, clean_strict, hashtags, present, strip_edges
from postpulse.functions.timefmt import cutoff_exact, ts_lit
from postpulse.operators.analytics import recent_unprocessed
from postpulse.operators.dataset import (
    DatasetError, LabelMap, check_dataset, check_split, encode_labels, fit_label_map,
    label_texts, random_split, require_checks, stratified_split,
)
from postpulse.operators.ingest import tag_terms
from postpulse.session import materialize
from postpulse.sources.files import write_csv, write_dataset_json


def build_dataset(staging: DataFrame, now: dt.datetime, days: int = 7, seed: int = 42,
                  test_share: float = 0.2, out_path: str | None = None) -> DataFrame:
    """Recent unpublished posts, labelled once, split 80/20 by class.

    Labels are kept (checkpointed) before splitting so retries do not
    relabel. The job fails, writing nothing, when a label is not one of the
    three names, a class has one row, or a split would be empty or smaller
    than the number of classes.
    """
    recent = recent_unprocessed(staging, now, days)
    labels = label_texts(recent, "content", "tweet_id")
    # Stored once: the checks, the split and the files all read it.
    labelled = materialize(recent.join(labels, "tweet_id")
                           .select(F.col("tweet_id").alias("id"), F.col("content").alias("text"),
                                   F.col("label").alias("sentiment")))
    bad = labelled.where(~F.coalesce(F.col("sentiment").isin(*LABEL_NAMES), F.lit(False))).limit(1).count()
    if bad:
        raise DatasetError("a label is not one of the three sentiment names")
    split, _ = stratified_split(labelled, "id", "sentiment", seed, test_share)
    result = split.select("id", "text", "sentiment", "split")
    report = check_split(result)
    require_checks(report, "split", "ok")
    if out_path is not None:
        write_dataset_json(result, out_path)
    return result


def topic_day_label_shares(posts: DataFrame, tags: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Posts per topic, creation day and word-list label, with their share of the
    topic's posts on that day, over the last ``days`` days of ``posts`` (``id``,
    ``text``, ``created_at``, ``moved_to_product``).

    A text found several times counts once, for the first of its topics and its
    smallest id. Posts that were moved, or that cleaning leaves empty, don't count.
    """
    active = tags.where("active").select(F.lower("hashtag").alias("tag"), "topic", "topic_order")
    found = posts.where("text is not null").select("*", F.explode(hashtags("text")).alias("tag")).join(active, "tag")
    first = found.groupBy(strip_edges("text").alias("text")).agg(
        F.min(F.struct("topic_order", "id", "topic", "created_at", "moved_to_product")).alias("post"))
    recent = first.select("text", "post.*").where(
        (F.col("created_at") >= ts_lit(cutoff_exact(now, days))) & (F.col("created_at") < ts_lit(now)) & ~F.col("moved_to_product"))
    cleaned = recent.select("topic", F.to_date("created_at").alias("day"), present(clean_standard("text", tag_terms(tags))).alias("clean"))
    counts = cleaned.groupBy("topic", "day", word_label("clean").alias("label")).agg(F.count("*").alias("posts"))
    return counts.withColumn("pct", share_pct("posts", F.sum("posts").over(Window.partitionBy("topic", "day"))))


@dataclass
class PreparedData:
    rows: DataFrame
    label_map: LabelMap
    dropped: int


def prepare_training_data(examples: DataFrame) -> PreparedData:
    """Validate a stored train and test set, drop missing labels and encode
    them with one map fitted over both splits."""
    # Training needs both columns and both splits; null texts train as "".
    require_checks(check_dataset(examples).where(F.col("check").isin(
        "has_text", "has_sentiment", "train_non_empty", "test_non_empty")))
    kept = examples.where(~is_missing_label("sentiment"))
    label_map = fit_label_map(kept, "sentiment")
    dropped = examples.agg(F.count_if(is_missing_label("sentiment"))).first()[0]
    rows = encode_labels(kept, label_map).select(
        "example_id", "split", F.col("text").cast("string").alias("text"), "label_index")
    return PreparedData(rows, label_map, dropped)


def prepare_csv_corpus(corpus: DataFrame, seed: int = 42, test_share: float = 0.2,
                       stopwords: tuple[str, ...] = (), out_dir: str | None = None) -> DataFrame:
    """Strict-clean the labelled corpus, drop rows with a null tweet or
    label, and split 80/20 at random by row id. Optionally writes texts and
    labels of each split as headed CSV files keyed by the row index."""
    kept = corpus.where(F.col("tweet").isNotNull() & F.col("sentiment").isNotNull())
    cleaned = kept.select(F.col("row_id").alias("id"), clean_strict("tweet", stopwords).alias("text"),
                          "sentiment")
    # Stored once: cleaning would otherwise run again for every file written.
    out = materialize(random_split(cleaned, "id", seed, test_share).select("id", "text", "sentiment", "split"))
    if out_dir is not None:
        for split in ("train", "test"):
            part = out.where(F.col("split") == split)
            write_csv(part.select("id", "text"), f"{out_dir}/{split}_texts")
            write_csv(part.select("id", "sentiment"), f"{out_dir}/{split}_labels")
    return out
