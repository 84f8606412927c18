"""Prediction requests and the scoring log: validation, counters, latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import share_pct

# Cumulative latency histogram bounds in seconds (the last is +Inf).
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                  float("inf")]


def request_error():
    """Why a request is rejected, or null when it is valid.

    A field is empty when null, an empty string or an empty list; a blank
    string is not empty.
    """
    text_given = F.col("text").isNotNull() & (F.col("text") != "")
    texts_given = F.col("texts").isNotNull() & (F.size("texts") > 0)
    null_item = F.exists("texts", lambda x: x.isNull())
    return (F.when(text_given & texts_given, F.lit("both"))
            .when(~text_given & ~texts_given, F.lit("neither"))
            .when(~text_given & null_item, F.lit("null_item")))


def normalize_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per text of each valid request (item_index 0-based, in order)
    and one error row per rejected request. One narrow pass."""
    err = request_error()
    text_given = F.col("text").isNotNull() & (F.col("text") != "")
    items = F.when(text_given, F.array("text")).otherwise(F.col("texts"))
    entries = F.when(err.isNull(), F.transform(items, lambda x, i: F.struct(
        i.cast("int").alias("item_index"), x.alias("text"), F.lit(None).cast("string").alias("error")))
    ).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("item_index"),
                                 F.lit(None).cast("string").alias("text"), err.alias("error"))))
    return (requests.select("request_id", *keep, F.explode(entries).alias("e"))
            .select("request_id", *keep, "e.item_index", "e.text", "e.error"))


def distinct_lines(log: DataFrame) -> DataFrame:
    """Log lines with shipped-twice copies (equal but for log_id) collapsed."""
    return log.drop("log_id").distinct()


def prediction_counters(log: DataFrame) -> DataFrame:
    """Items per model_version, outcome and predicted_label."""
    return (distinct_lines(log).groupBy("model_version", "outcome", "predicted_label")
            .agg(F.count(F.lit(1)).alias("items")))


def latency_observations(log: DataFrame) -> DataFrame:
    """One duration per request and model version."""
    return log.groupBy("request_id", "model_version").agg(F.max("duration_s").alias("duration_s"))


def latency_histogram(log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative bucket counts per version and bound, with count and sum,
    from one aggregation over the observations."""
    obs = latency_observations(log)
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    per = obs.groupBy("model_version").agg(
        *aggs, F.count(F.lit(1)).alias("count"), F.sum("duration_s").alias("sum"))
    rows = F.array(*[F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("cumulative"))
                     for i, b in enumerate(bounds)])
    return (per.select("model_version", F.explode(rows).alias("r"), "count", "sum")
            .select("model_version", "r.le", F.col("r.cumulative").cast("long").alias("cumulative"),
                    F.col("count").cast("long").alias("count"), "sum"))


def latency_quantiles(log: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of request duration per version (rank error
    about 1 / accuracy) with the exact observation count."""
    obs = latency_observations(log)
    q = F.percentile_approx("duration_s", list(quantiles), accuracy)
    per = obs.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return per.select("model_version", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def daily_label_mix(log: DataFrame) -> DataFrame:
    """Share of each predicted label per version and day of successful items."""
    ok = distinct_lines(log).where(F.col("outcome") == "success")
    counts = (ok.groupBy("model_version", F.to_date("logged_at").alias("day"), "predicted_label")
              .agg(F.count(F.lit(1)).alias("items")))
    total = F.sum("items").over(Window.partitionBy("model_version", "day"))
    return counts.withColumn("share_pct", share_pct(F.col("items"), total))
