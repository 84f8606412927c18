"""Labelled datasets: labelling, label cleaning and encoding, exact splits,
distributions and checks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import (
    LABEL_NAMES, STANDARD_MAP, is_missing_label, share_pct, word_label,
)
from postpulse.functions.text import strip_edges
from postpulse.operators.ingest import assign_ids
from postpulse.session import broadcast_bounded, materialize

# Hex digits of the row hash that pick a rank bucket (16**3 = 4096 buckets).
RANK_BUCKET_DIGITS = 3


class DatasetError(ValueError):
    """A dataset fails a check that must stop the job."""


# ---------------------------------------------------------------- labelling

def label_texts(df: DataFrame, text_col: str = "content", id_col: str = "tweet_id",
                labeller: Callable[[Column], Column] = word_label,
                keep: bool = True) -> DataFrame:
    """Label each distinct text once and join the labels back by text.

    The distinct texts and their labels are checkpointed when ``keep`` is
    true, so a retried or repeated action never labels again. A text repeated
    across a large share of the rows is a skewed join key on the row side of
    this left join; adaptive execution splits such partitions
    (``spark.sql.adaptive.skewJoin.enabled``).
    """
    texts = df.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    labelled = texts.select("_t", labeller(F.col("_t")).alias("label"))
    if keep:
        labelled = materialize(labelled)
    return (df.join(labelled, df[text_col] == labelled["_t"], "left")
            .select(id_col, "label"))


def remote_labeller_udf(label_batch: Callable[[list[str]], list[str]],
                        rows_per_second: float | None = None):
    """Wrap a batch labelling callable (e.g. a hosted model client) as a
    ``mapInPandas`` function over ``(_t)`` rows, pausing to respect a
    per-partition rate. Unknown answers become NEUTRAL."""
    import time

    import pandas as pd

    allowed = set(LABEL_NAMES)

    def run(batches):
        for pdf in batches:
            texts = pdf["_t"].tolist()
            start = time.monotonic()
            labels = [x.upper() if isinstance(x, str) and x.upper() in allowed else "NEUTRAL"
                      for x in label_batch(texts)]
            if rows_per_second:
                wait = len(texts) / rows_per_second - (time.monotonic() - start)
                if wait > 0:
                    time.sleep(wait)
            yield pd.DataFrame({"_t": texts, "label": labels})

    return run


def label_texts_remote(df: DataFrame, label_batch: Callable[[list[str]], list[str]],
                       text_col: str = "content", id_col: str = "tweet_id",
                       rows_per_second: float | None = None) -> DataFrame:
    """Label distinct texts with a caller's batch labeller on the executors;
    the result is checkpointed before it is joined back."""
    texts = df.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    labelled = materialize(texts.mapInPandas(remote_labeller_udf(label_batch, rows_per_second),
                                             "_t string, label string"))
    return (df.join(labelled, df[text_col] == labelled["_t"], "left")
            .select(id_col, "label"))


# ------------------------------------------------------------------ labels

def drop_invalid_labels(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Drop rows whose label is null, blank or NaN; keep everything else."""
    return df.where(~is_missing_label(label_col))


@dataclass
class LabelMap:
    """A fitted label-to-index mapping: a few given names, or a table with a
    row for each distinct label."""
    mapping: dict[str, int] = field(default_factory=dict)
    standard: bool = False  # True when labels were the three names, matched after upper case
    table: DataFrame | None = None  # label, index


def fit_label_map(df: DataFrame, label_col: str = "sentiment",
                  given: Mapping[str, int] | None = None) -> LabelMap:
    """One mapping for the whole labelled set.

    A given map is used as is (exact lookup). Otherwise the standard map when
    every label, upper-cased, is a sentiment name; else the distinct labels as
    stored, sorted by code point, numbered from 0.
    """
    if given is not None:
        return LabelMap(dict(given))
    labels = df.where(F.col(label_col).isNotNull())
    if labels.where(~F.upper(label_col).isin(*LABEL_NAMES)).isEmpty():
        return LabelMap(dict(STANDARD_MAP), standard=True)
    distinct = labels.select(F.col(label_col).alias("label")).distinct().orderBy("label")
    return LabelMap(table=assign_ids(distinct, -1, "index"))


def encode_labels(df: DataFrame, label_map: LabelMap, label_col: str = "sentiment",
                  out_col: str = "label_index") -> DataFrame:
    """Adds the class index of each label; a null label gives null, a label
    that the map doesn't know is an error."""
    label = F.col(label_col)
    if label_map.table is not None:
        table = label_map.table.select(F.col("label").alias("_label"), F.col("index").alias("_index"))
        df, index = df.join(table, label == F.col("_label"), "left"), F.col("_index")
    elif label_map.mapping:
        names = F.create_map(*[F.lit(x) for pair in label_map.mapping.items() for x in pair])
        index = F.element_at(names, F.upper(label) if label_map.standard else label)
    else:
        index = F.lit(None)
    known = F.coalesce(index.cast("int"), F.raise_error(F.concat(F.lit("unmapped label: "), label)).cast("int"))
    return df.withColumn(out_col, F.when(label.isNotNull(), known)).drop("_label", "_index")


def label_distribution(df: DataFrame, label_col: str = "sentiment",
                       by: Sequence[str] = ()) -> DataFrame:
    """Count and rounded percentage per trimmed, upper-cased label (optionally
    within groups); missing labels are left out."""
    label = F.upper(strip_edges(label_col))
    kept = df.where(~is_missing_label(label_col)).withColumn("label", label)
    counts = kept.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(*by)) if by else counts.agg(F.sum("count")).scalar()
    return counts.withColumn("pct", share_pct(F.col("count"), total))


def label_stats(df: DataFrame, label_col: str = "sentiment") -> DataFrame:
    """Rows dropped and kept, distinct raw labels and classes, top class.

    Rows are first counted per raw label (a small table), then per class,
    and one final aggregation gives every figure; no join is needed.
    """
    missing = is_missing_label(label_col)
    per_raw = df.groupBy(F.col(label_col).alias("raw"), missing.alias("missing")).agg(
        F.count(F.lit(1)).alias("n"))
    per_class = per_raw.groupBy(
        F.when(~F.col("missing"), F.upper(strip_edges("raw"))).alias("cls"), "missing").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("raw_labels"))
    kept = ~F.col("missing")
    return per_class.agg(
        F.sum("n").cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).cast("long").alias("dropped"),
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(kept, F.col("raw_labels"))), F.lit(0)).cast("long").alias("raw_labels"),
        F.count_if(kept).cast("long").alias("classes"),
        F.min(F.when(kept, F.struct((-F.col("n")).alias("neg"), F.col("cls").alias("c")))).alias("top"),
    ).select("total", "dropped", "kept", "raw_labels", "classes", F.col("top.c").alias("top_class"))


def split_distribution(df: DataFrame, split_col: str = "split",
                       label_col: str = "sentiment") -> DataFrame:
    counts = df.groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("split_rows", F.sum("n").over(Window.partitionBy(split_col)))


# ------------------------------------------------------------------ checks

def check_labels(df: DataFrame, id_col: str = "example_id", label_col: str = "sentiment",
                 extra: Sequence[str] = ("split",)) -> DataFrame:
    """Rows whose label, upper-cased, is not a sentiment name."""
    valid = F.upper(F.col(label_col)).isin(*LABEL_NAMES)
    bad = df.where(~F.coalesce(valid, F.lit(False)))
    reason = F.when(F.col(label_col).isNull(), F.lit("missing")).otherwise(F.lit("unknown"))
    return bad.select(id_col, *extra, label_col, reason.alias("reason"))


def check_split(df: DataFrame, split_col: str = "split", text_col: str = "text",
                label_col: str = "sentiment", splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """One row per expected split: rows, non-null texts and labels, ok."""
    aggs = []
    for s in splits:
        in_s = F.col(split_col) == F.lit(s)
        aggs += [F.count_if(in_s).alias(f"{s}_rows"),
                 F.count_if(in_s & F.col(text_col).isNotNull()).alias(f"{s}_texts"),
                 F.count_if(in_s & F.col(label_col).isNotNull()).alias(f"{s}_labels")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(f"{s}_rows").alias("rows"),
                              F.col(f"{s}_texts").alias("texts"), F.col(f"{s}_labels").alias("labels"))
                     for s in splits])
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    ok = (F.col("rows") > 0) & (F.col("texts") == F.col("rows")) & (F.col("labels") == F.col("rows"))
    return out.withColumn("ok", ok)


def check_dataset(df: DataFrame, split_col: str = "split", text_col: str = "text",
                  label_col: str = "sentiment") -> DataFrame:
    """Schema and content checks a stored training set must pass."""
    has_text, has_label = text_col in df.columns, label_col in df.columns
    counts = df.agg(
        F.count_if(F.col(split_col) == "train").alias("train"),
        F.count_if(F.col(split_col) == "test").alias("test"),
        (F.count_if(F.col(text_col).isNull()) if has_text else F.lit(0)).alias("null_text"))
    rows = [
        F.struct(F.lit("has_text").alias("check"), F.lit(has_text).alias("passed"),
                 F.lit(0).cast("long").alias("bad_rows")),
        F.struct(F.lit("has_sentiment").alias("check"), F.lit(has_label).alias("passed"),
                 F.lit(0).cast("long").alias("bad_rows")),
        F.struct(F.lit("train_non_empty").alias("check"), (F.col("train") > 0).alias("passed"),
                 F.lit(0).cast("long").alias("bad_rows")),
        F.struct(F.lit("test_non_empty").alias("check"), (F.col("test") > 0).alias("passed"),
                 F.lit(0).cast("long").alias("bad_rows")),
        F.struct(F.lit("text_non_null").alias("check"),
                 (F.lit(has_text) & (F.col("null_text") == 0)).alias("passed"),
                 F.col("null_text").cast("long").alias("bad_rows")),
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def require_checks(report: DataFrame, name_col: str = "check", ok_col: str = "passed") -> None:
    """Raise when any check row failed (the report is a handful of rows)."""
    failed = [r[name_col] for r in report.where(~F.col(ok_col)).select(name_col).collect()]
    if failed:
        raise DatasetError(f"dataset checks failed: {', '.join(failed)}")


# ------------------------------------------------------------------ splits

def _seeded_hash(id_col: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def split_by_quota(df: DataFrame, id_col: str, strata: str | None, quotas: DataFrame,
                   strata_count: int, seed: int = 42) -> DataFrame:
    """Adds ``split``: ``train`` for the first ``train`` rows of each stratum by
    ``md5('seed:' || id)``, then id, and ``test`` for the others.

    ``quotas`` has ``_s`` (the stratum) and ``train``. Counts of 4096 hash
    buckets show in which one a stratum's cut lies; only that bucket is ranked.
    The split is then a comparison with the row at the cut, so the rows
    themselves are never shuffled.
    """
    stratum = F.col(strata) if strata else F.lit(0)
    place = F.struct(_seeded_hash(id_col, seed).alias("hash"), F.col(id_col).alias("id"))
    keyed = df.select(stratum.alias("_s"), place.alias("_place")).withColumn(
        "_b", F.substring("_place.hash", 1, RANK_BUCKET_DIGITS))
    counts = keyed.groupBy("_s", "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_upto", F.sum("_n").over(upto)).join(quotas, "_s")
    bucket = (reached.where((F.col("train") > F.col("_upto") - F.col("_n")) & (F.col("train") <= F.col("_upto")))
              .select("_s", "_b", (F.col("train") - F.col("_upto") + F.col("_n")).alias("_nth")))
    ranked = (keyed.join(broadcast_bounded(bucket, strata_count), ["_s", "_b"])
              .withColumn("_rank", F.row_number().over(Window.partitionBy("_s").orderBy("_place"))))
    cuts = ranked.where("_rank = _nth").select("_s", F.col("_place").alias("_cut"))
    out = df.withColumn("_s", stratum).join(broadcast_bounded(cuts, strata_count), "_s", "left")
    return out.withColumn("split", F.when(place <= F.col("_cut"), F.lit("train")).otherwise(F.lit("test"))).drop("_s", "_cut")


def split_sizes(n: int, test_share: float) -> tuple[int, int]:
    """(n_train, n_test) with n_test = ceil(test_share * n), exactly."""
    n_test = math.ceil(Fraction(str(test_share)) * n)
    return n - n_test, n_test


def stratified_quotas(sizes: DataFrame, n: int, n_train: int) -> DataFrame:
    """Train rows per class of a table (``_s``, ``size``): floor shares, spare
    rows to the largest remainders, ties to the smaller class name."""
    wanted = F.lit(n_train).cast("decimal(19,0)") * F.col("size").cast("decimal(19,0)")
    shares = sizes.withColumn("base", F.floor(wanted / n).cast("long")).withColumn("rest", wanted - F.col("base") * n)
    spare = n_train - shares.agg(F.sum("base")).first()[0]
    lucky = shares.orderBy(F.desc("rest"), "_s").limit(spare).select("_s", F.lit(1).alias("extra"))
    return shares.join(lucky, "_s", "left").select(
        "_s", (F.col("base") + F.coalesce("extra", F.lit(0))).alias("train"))


def stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int = 42,
                     test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Exact stratified train/test split: the rows with ``split`` added, and the
    train rows (``train``) of each class (``_s``).

    Fails when a class has one row or a split would have fewer rows than
    there are classes.
    """
    sizes = materialize(df.groupBy(F.col(label_col).alias("_s")).agg(F.count(F.lit(1)).alias("size")))
    classes, smallest, n = sizes.agg(F.count(F.lit(1)), F.min("size"), F.sum("size")).first()
    if not classes:
        raise DatasetError("no labelled rows to split")
    if smallest < 2:
        raise DatasetError("a class has fewer than two rows")
    n_train, n_test = split_sizes(n, test_share)
    if min(n_train, n_test) < classes:
        raise DatasetError("a split would have fewer rows than there are classes")
    quotas = stratified_quotas(sizes, n, n_train)
    return split_by_quota(df, id_col, label_col, quotas, classes, seed), quotas


def random_split(df: DataFrame, id_col: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Exact train/test split without strata, independent of partitioning."""
    n_train, _ = split_sizes(df.count(), test_share)
    quota = df.sparkSession.range(1).select(F.lit(0).alias("_s"), F.lit(n_train).cast("long").alias("train"))
    return split_by_quota(df, id_col, None, quota, 1, seed)
