"""Labels for the posts of scheduled dataset builds, each text asked for once.

The labeller's answers are stored, a batch at a time. Later builds and later runs
ask only for texts without an answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.labels import word_label
from postpulse.functions.timefmt import ts_lit
from postpulse.operators.dataset import remote_labeller_udf
from postpulse.session import materialize
from postpulse.sources.tables import read_or_empty

ANSWERS = StructType().add("text", "string").add("sentiment", "string").add("asked_at", "timestamp_ntz")
DAY = 86_400_000_000  # microseconds

# A labeller takes a frame of distinct texts (``text``) and returns them with their ``sentiment``.
Labeller = Callable[[DataFrame], DataFrame]


def word_labeller(texts: DataFrame) -> DataFrame:
    """Labels by the word list."""
    return texts.select("text", word_label("text").alias("sentiment"))


def remote_labeller(label_batch: Callable[[list[str]], list[str]], rows_per_second: float | None = None) -> Labeller:
    """Labels by a caller's function, for example the client of a hosted model, called in the tasks."""
    def label(texts: DataFrame) -> DataFrame:
        return texts.select(F.col("text").alias("_t")).mapInPandas(
            remote_labeller_udf(label_batch, rows_per_second), "_t string, label string").toDF("text", "sentiment")

    return label


def scheduled_rows(staging: DataFrame, now: dt.datetime, every: int = 5, days: int = 7) -> DataFrame:
    """``built_at``, ``tweet_id`` and ``content`` of the rows that each build took.

    Builds ran at ``now`` and every ``every`` days before. Each took the rows that were
    there, created in the last ``days`` days, and not yet moved.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("crawl_at"), ts_lit(now))
    over = F.timestamp_diff("MICROSECOND", F.col("created_at"), ts_lit(now)) - days * DAY
    runs = staging.withColumns({"_last": F.floor(age / (every * DAY)), "_first": F.greatest(F.lit(0), F.ceil(over / (every * DAY)))})
    built_at = F.timestamp_add("DAY", -every * F.col("_run").cast("int"), ts_lit(now))
    return (runs.where("_first <= _last").withColumn("_run", F.explode(F.sequence("_first", "_last")))
            .withColumn("built_at", built_at).where(~F.col("moved_to_product") | (F.col("moved_at") > F.col("built_at")))
            .select("built_at", "tweet_id", "content"))


def ask_for_new(texts: DataFrame, answers_path: str, labeller: Labeller, batch_texts: int) -> None:
    """Store answers for the texts that have none, build by build (``asked_at``).

    At most about ``batch_texts`` answers are under way at a time, so a crash loses no more.
    """
    spark = texts.sparkSession
    known = read_or_empty(spark, answers_path, ANSWERS).select("text")
    new = materialize(texts.join(known, "text", "left_anti"))
    for asked_at, count in new.groupBy("asked_at").count().orderBy("asked_at").collect():  # one row for each build
        batches = -(-count // batch_texts)
        for batch in range(batches):
            part = new.where((F.col("asked_at") == ts_lit(asked_at)) & (F.pmod(F.xxhash64("text"), F.lit(batches)) == batch))
            (labeller(part.select("text")).select("text", "sentiment", ts_lit(asked_at).alias("asked_at"))
             .write.mode("append").parquet(answers_path))


def label_scheduled_builds(staging: DataFrame, answers_path: str, now: dt.datetime, labeller: Labeller = word_labeller,
                           batch_texts: int = 100_000) -> DataFrame:
    """Every row that a build took, with its label and the build that asked for it.
    Rows without content have neither."""
    taken = materialize(scheduled_rows(staging, now))
    first = taken.where("content is not null").groupBy(F.col("content").alias("text")).agg(F.min("built_at").alias("asked_at"))
    ask_for_new(first, answers_path, labeller, batch_texts)
    answers = read_or_empty(staging.sparkSession, answers_path, ANSWERS)
    return taken.join(answers, F.col("content") == F.col("text"), "left").select("built_at", "tweet_id", "sentiment", "asked_at")
