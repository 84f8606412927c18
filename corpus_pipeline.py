"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the table folder. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import packing, pii, quality, radix_dedup, simhash
from postpulse.llm.queries import rank_file
from postpulse.llm.store import broadcast_if_small, stored, stored_place
from postpulse.sources.tables import read_table


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a column that tells rows apart, as ids can be null or repeated,
    and its name. What isn't a plain stored table is stored first."""
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = stored(docs, "documents")
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, stored_place()), key


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """Keyed documents whose row isn't among the dropped ones, without the key."""
    dropped = stored(dropped.select(key), "dropped-documents")
    return docs.join(broadcast_if_small(dropped, F.lit(16)), key, "left_anti").drop(key)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs, key = _keyed(docs)
    judged = quality.judge_quality(docs, read_table(spark, sf_dir, "labels"), carried=[key])
    return _without(docs, key, judged.where("not keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, one with the largest id."""
    keyed, key = _keyed(docs)
    found = radix_dedup.find_exact_copies(keyed.withColumn(key, F.struct("doc_id", key)), key)
    return found.where(F.col(key) == F.col("copy_keep")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the smallest id; null ids come last."""
    docs, key = _keyed(docs)
    ranked = docs.select("text", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", key).alias("rank"))
    groups = simhash.near_duplicate_groups(ranked, "rank")
    return _without(docs, key, groups.where("rank != component_id").select(f"rank.{key}"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew. A null text stays null, an empty one empty."""
    text = pii.redact_personal_data(F.col("text"), pii.train_judge(spark))
    clean = docs.withColumn("text", text)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences. A null or empty text gives its end token."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
