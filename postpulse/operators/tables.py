"""Staging and product table maintenance as next-state DataFrames.

Plain parquet tables have no UPDATE, DELETE or MERGE, so every operator here
returns the next state of a table (or a report) and a writer stores it. All
updates evaluate their conditions on the old values in one projection, and
joins between staging and product are equi-joins on the post id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.timefmt import cutoff_day, ts_lit
from postpulse.schemas import PRODUCT, STAGING

STAGING_COLUMNS = [f.name for f in STAGING.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT.fields]
MAX_TOPIC_LENGTH = 255


def _product_ids(product: DataFrame) -> DataFrame:
    return product.select(F.col("staging_tweet_id").alias("tweet_id")).distinct()


def all_equal(conditions: Mapping[str, object]) -> Column:
    """AND of ``column == value``; null cells or values make it null (not true)."""
    cond: Column = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def mark_moved(staging: DataFrame, product: DataFrame, now: dt.datetime) -> DataFrame:
    """Staging rows whose id was published get moved_to_product true and
    updated_at = now; other rows are unchanged."""
    hits = _product_ids(product).withColumn("_hit", F.lit(True))
    joined = staging.join(hits, "tweet_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[
        (F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "moved_to_product" else
         F.when(hit, ts_lit(now)).otherwise(F.col(c)).alias(c) if c == "updated_at" else
         F.col(c)) for c in STAGING_COLUMNS])


def propagate_processed(staging: DataFrame, product: DataFrame, now: dt.datetime) -> DataFrame:
    """Copy each product row's processed_at to its staging row's processed_at
    and moved_at, set both flags and touch updated_at."""
    p = product.groupBy(F.col("staging_tweet_id").alias("tweet_id")).agg(
        F.max("processed_at").alias("_p_at"))
    joined = staging.join(p.withColumn("_hit", F.lit(True)), "tweet_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new = {
        "processed_done": F.lit(True), "processed_at": F.col("_p_at"),
        "moved_to_product": F.lit(True), "moved_at": F.col("_p_at"), "updated_at": ts_lit(now),
    }
    return joined.select(*[
        (F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c))
        for c in STAGING_COLUMNS])


def unpublished_rows(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Staging rows with no product row, whatever their flags say."""
    return staging.join(_product_ids(product), "tweet_id", "left_anti")


def orphan_rows(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Product rows whose staging row does not exist."""
    ids = staging.select(F.col("tweet_id").alias("staging_tweet_id"))
    return product.join(ids, "staging_tweet_id", "left_anti")


def flag_mismatches(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Staging rows whose flags or times disagree with the product table,
    with a sorted array of problem codes."""
    p = product.groupBy(F.col("staging_tweet_id").alias("tweet_id")).agg(
        F.max("processed_at").alias("_p_at"), F.lit(True).alias("_pub"))
    j = staging.join(p, "tweet_id", "left")
    published = F.coalesce(F.col("_pub"), F.lit(False))
    moved = F.coalesce(F.col("moved_to_product"), F.lit(False))
    done = F.coalesce(F.col("processed_done"), F.lit(False))
    checks = [
        ("moved_without_product", moved & ~published),
        ("published_not_moved", published & ~moved),
        ("processed_not_done", published & ~done),
        ("time_mismatch", published & ~F.col("processed_at").eqNullSafe(F.col("_p_at"))
         | published & F.col("processed_at").isNull()),
        ("done_without_time", done & F.col("processed_at").isNull()),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    problem = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return (j.select("tweet_id", "topic", problem.alias("problem"))
            .where(F.size("problem") > 0))


def delete_where(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows that do not match every equality; a null comparison keeps the row."""
    return df.where(~F.coalesce(all_equal(conditions), F.lit(False)))


def update_where(df: DataFrame, conditions: Mapping[str, object],
                 updates: Mapping[str, object], now: dt.datetime,
                 touch_column: str = "updated_at") -> DataFrame:
    """Set ``updates`` (and ``touch_column`` = now) on rows matching every
    equality, judged on the old values."""
    hit = F.coalesce(all_equal(conditions), F.lit(False))
    new = {k: F.lit(v) for k, v in updates.items()}
    if touch_column in df.columns:
        new[touch_column] = ts_lit(now)
    return df.select(*[
        (F.when(hit, new[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
         if c in new else F.col(c)) for c in df.columns])


def apply_retention(staging: DataFrame, product: DataFrame, now: dt.datetime,
                    days_to_keep: int = 7) -> tuple[DataFrame, DataFrame]:
    """Next states of (product, staging): rows with created_at at or after
    midnight of the day of ``now - days_to_keep``. Product is listed first
    because it is written first, so no product row outlives its parent."""
    cutoff = ts_lit(cutoff_day(now, days_to_keep))
    return (product.where(F.col("created_at") >= cutoff),
            staging.where(F.col("created_at") >= cutoff))


def retention_preview(staging: DataFrame, product: DataFrame, now: dt.datetime,
                      days_to_keep: int = 7) -> DataFrame:
    """Rows each table would lose per creation day, without deleting, and
    product rows that would lose their staging parent while staying."""
    cutoff = ts_lit(cutoff_day(now, days_to_keep))
    old_staging = staging.where(F.col("created_at") < cutoff)
    old_product = product.where(F.col("created_at") < cutoff)
    orphaned = (product.where(F.col("created_at") >= cutoff)
                .join(old_staging.select(F.col("tweet_id").alias("staging_tweet_id"),
                                         F.to_date("created_at").alias("day")),
                      "staging_tweet_id")
                .groupBy("day").agg(F.count(F.lit(1)).alias("orphaned_products")))
    s_days = (old_staging.groupBy(F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .join(orphaned, "day", "left")
              .select(F.lit("staging_posts").alias("table_name"), "day", "rows",
                      F.coalesce("orphaned_products", F.lit(0)).cast("long").alias("orphaned_products")))
    p_days = (old_product.groupBy(F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("product_posts").alias("table_name"), "day", "rows",
                      F.lit(0).cast("long").alias("orphaned_products")))
    return s_days.unionByName(p_days)


def _rule_rows(df: DataFrame, table: str, key: str, not_null: list[str],
               extra: list[tuple[str, str | None, Column]]) -> DataFrame:
    """Count violations of every rule in one aggregation (plus one for keys)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"x_{i}")
             for i, (_, _, cond) in enumerate(extra)]
    totals = df.agg(*aggs)
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unique_rows")))
    stack = [F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                      F.col(f"nn_{c}").alias("violations")) for c in not_null]
    stack += [F.struct(F.lit(rule).alias("rule"), F.lit(colname).cast("string").alias("column_name"),
                       F.col(f"x_{i}").alias("violations"))
              for i, (rule, colname, _) in enumerate(extra)]
    rows = totals.select(F.explode(F.array(*stack)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.column_name",
        F.col("r.violations").cast("long").alias("violations"))
    uniq = dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                      F.lit(key).alias("column_name"), F.col("unique_rows").cast("long").alias("violations"))
    return rows.unionByName(uniq)


def check_constraints(staging: DataFrame, product: DataFrame) -> DataFrame:
    """Violations per table, rule and column of the declared table rules."""
    s_not_null = ["tweet_id", "topic", "content", "crawl_at", "created_at", "updated_at",
                  "moved_to_product", "processed_done"]
    s = _rule_rows(staging, "staging_posts", "tweet_id", s_not_null,
                   [("topic_length", "topic", F.length("topic") > MAX_TOPIC_LENGTH)])
    refs = (product.where(F.col("staging_tweet_id").isNotNull())
            .join(staging.select(F.col("tweet_id").alias("staging_tweet_id")),
                  "staging_tweet_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select(F.lit("product_posts").alias("table_name"), F.lit("references").alias("rule"),
                    F.lit("staging_tweet_id").alias("column_name"), "violations"))
    p = _rule_rows(product, "product_posts", "staging_tweet_id", PRODUCT_COLUMNS,
                   [("topic_length", "topic", F.length("topic") > MAX_TOPIC_LENGTH),
                    ("sentiment_range", "predicted_sentiment",
                     F.col("predicted_sentiment").isNotNull() & ~F.col("predicted_sentiment").isin(0, 1, 2))])
    return s.unionByName(p).unionByName(refs)


def filter_conditions(df: DataFrame, conditions: Mapping[str, object] | None = None,
                      where_clause: str | None = None) -> DataFrame:
    """Rows matching every column equality (a null value matches nothing)
    and, separately, an optional SQL predicate."""
    out = df.where(F.coalesce(all_equal(conditions or {}), F.lit(False)))
    return out.where(F.expr(where_clause)) if where_clause else out


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep and rename mapped fields (``{field: column}``); extra fields are
    dropped and a missing field is an error."""
    missing = [f for f in mapping if f not in df.columns]
    if missing:
        raise KeyError(f"fields missing from the input: {', '.join(missing)}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def limit_rows(df: DataFrame, n: int | None, order_by: str) -> DataFrame:
    """At most ``n`` rows, the first by ``order_by``; 0 or None means all."""
    return df.orderBy(order_by).limit(n) if n else df


def append_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
