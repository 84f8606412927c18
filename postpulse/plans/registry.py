"""The stored model registry: versions, their term weights, and the jobs that
train, validate and compare them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import label_name, share_pct, standard_index
from postpulse.functions.text import strip_edges
from postpulse.functions.timefmt import ts_lit
from postpulse.operators.ingest import assign_ids, max_id
from postpulse.operators.models import predict_by_weights, version_weights
from postpulse.session import materialize
from postpulse.sources.files import scan_csv_pair, write_csv

# A model takes texts (a frame with two columns, an id and the text) and returns id and ``prediction``.
Model = Callable[[DataFrame], DataFrame]


def weights_model(weights: DataFrame) -> Model:
    """A model made of term weights."""
    return lambda texts: predict_by_weights(texts, weights, *texts.columns)


@dataclass
class ModelRegistry:
    """Stored versions and weights below one folder, in a partition for each version."""
    root: str

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def add(self, table: str, rows: DataFrame) -> None:
        """Store rows of ``versions``, ``weights`` or ``losses``. Adding a version again replaces it."""
        (rows.withColumn("version", F.col("model_version")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(self._path(table)))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self._path(table)).drop("version")


def write_test_files(rows: DataFrame, folder: str) -> None:
    """Texts and labels of a test set as two headed CSV files in the order of ``id``."""
    ordered = materialize(rows.orderBy("id"))
    for column in ("text", "sentiment"):
        write_csv(ordered.select(column), f"{folder}/{column}")


def challenger_impact(staging: DataFrame, champion: Model, challenger: Model) -> DataFrame:
    """Posts per topic and pair of labels that the two models give them, with their
    share of the topic's posts. Either may be a caller's own model."""
    texts = staging.select("tweet_id", "content")
    both = (staging.select("tweet_id", "topic")
            .join(champion(texts).select("tweet_id", label_name("prediction").alias("champion_label")), "tweet_id")
            .join(challenger(texts).select("tweet_id", label_name("prediction").alias("challenger_label")), "tweet_id"))
    counts = both.groupBy("topic", "champion_label", "challenger_label").agg(F.count("*").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("topic"))
    return counts.withColumn("share_pct", share_pct("posts", total))
