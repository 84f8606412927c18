"""The stored staging and product tables: filling them from landing files and
publishing predictions for staged posts.

Both tables have declared columns and defaults. Each job works out what is missing
from what is stored, so a run after a crash completes the tables and a run with
nothing new changes neither.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postpulse.functions.timefmt import ts_lit
from postpulse.operators.models import champion_weights, predict_by_weights
from postpulse.operators.tables import PRODUCT_COLUMNS, unpublished_rows
from postpulse.plans.ingest import StagingStore, ingest_posts, table_name
from postpulse.schemas import PRODUCT, PRODUCT_TABLE
from postpulse.session import materialize
from postpulse.sources.catalog import create_table, insert_rows
from postpulse.sources.tables import read_or_empty, upsert_rows


@dataclass
class Warehouse:
    """All stored tables below one folder."""
    root: str

    @property
    def store(self) -> StagingStore:
        return StagingStore(f"{self.root}/staging", f"{self.root}/quarantine", f"{self.root}/loaded_files")

    @property
    def product(self) -> str:
        return f"{self.root}/product"

    def product_table(self, spark: SparkSession) -> str:
        """Name of the product table in the catalog, which is created if absent."""
        name = table_name("product_posts", self.product)
        create_table(spark, name, PRODUCT_TABLE, self.product, "publish_batch")
        return name

    def read_product(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.product, StructType([*PRODUCT.fields]).add("publish_batch", StringType()))


def settle_flags(spark: SparkSession, staging_path: str, product: DataFrame, now: dt.datetime, partition_col: str,
                 schema: StructType | None = None) -> None:
    """Make the flags and times of stored staging rows follow the product rows.

    Only partitions with a row that disagrees are rewritten.
    """
    published = product.select(F.col("staging_tweet_id").alias("tweet_id"), F.col("processed_at").alias("_at"))
    right = {"moved_to_product": F.lit(True), "moved_at": F.col("_at"),
             "processed_done": F.lit(True), "processed_at": F.col("_at")}
    agrees = F.lit(True)
    for name, value in right.items():
        agrees = agrees & F.col(name).eqNullSafe(value)
    staging = (spark.read.schema(schema) if schema else spark.read).parquet(staging_path)
    late = staging.join(published, "tweet_id").where(~agrees)
    changed = late.withColumns(right | {"updated_at": ts_lit(now)}).select(*staging.columns)
    upsert_rows(spark, staging_path, changed, "tweet_id", partition_col)


def publish_new(spark: SparkSession, warehouse: Warehouse, weights: DataFrame, now: dt.datetime) -> DataFrame:
    """Append a product row for every staged post that has none, with the class
    that a model's term ``weights`` give it, then settle the staging flags.

    Published posts are never scored again. Returns the rows added.
    """
    todo = unpublished_rows(warehouse.store.read_staging(spark), warehouse.read_product(spark))
    classes = predict_by_weights(todo.select("tweet_id", "content"), weights, "tweet_id", "content")
    rows = materialize(todo.select("tweet_id", "topic", "created_at").join(classes, "tweet_id").select(
        F.col("tweet_id").alias("staging_tweet_id"), "topic", F.col("prediction").alias("predicted_sentiment"),
        ts_lit(now).alias("updated_at"), "created_at", ts_lit(now).alias("processed_at")))
    count, mark = rows.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64("staging_tweet_id")))).first()
    batch = f"posts-{count}-{mark}"
    if count:
        insert_rows(warehouse.product_table(spark), rows, ("publish_batch", batch))
    settle_flags(spark, warehouse.store.staging, warehouse.read_product(spark), now, "load_batch")
    added = F.col("publish_batch") == batch if count else F.lit(False)
    return warehouse.read_product(spark).where(added).select(*PRODUCT_COLUMNS)


def rebuild(spark: SparkSession, warehouse: Warehouse, raw: DataFrame, tags: DataFrame, versions: DataFrame,
            weights: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill both tables from landed records alone; returns the product table.

    The champion predicts the classes. Without one nothing is written. Records that
    can't be loaded go to quarantine with the reason.
    """
    champion = champion_weights(versions, weights)
    warehouse.store.staging_table(spark)
    warehouse.product_table(spark)
    ingest_posts(spark, raw, tags, warehouse.store, now)
    publish_new(spark, warehouse, champion, now)
    return warehouse.read_product(spark).select(*PRODUCT_COLUMNS)
