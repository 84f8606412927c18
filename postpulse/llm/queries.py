"""The operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, html_text, lexical, packing, pii, quality, radix_dedup, simhash, topk, url_filter
from postpulse.llm.near_vectors import near_duplicate_vectors
from postpulse.llm.store import stored_place
from postpulse.llm.vector_codes import compress_vectors
from postpulse.sources.tables import read_table

SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def rank_file(folder: str | None = None) -> str:
    """Token ranks in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return topk.exact_top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", bpe.encode_text(F.col("text"), rank_file()).alias("ids"))
    coded = coded.select("doc_id", "ids", bpe.decode_ids(F.col("ids"), rank_file()).alias("decoded"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed by the site rules, and by which."""
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url"])
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).drop("url")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by its text, source and language, and whether to keep it."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "source", "lang"])
    return quality.judge_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays; of rows that repeat an id too, one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.struct("doc_id", stored_place().alias("place")).alias("rank"))
    return radix_dedup.find_exact_copies(docs, "rank").select(
        "doc_id", F.col("copy_keep.doc_id").alias("keep_id"), F.col("copy_count").alias("group_size"),
        (F.col("rank") == F.col("copy_keep")).alias("kept"),
        F.sha2(radix_dedup.fold_ascii(F.col("text")), 256).alias("text_sha256"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, rank_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in every document; the counts are of the strict ones."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", pii.find_personal_data(F.col("text"), pii.train_judge(spark)).alias("found"))
    strict = F.filter("found", lambda s: s["strict"])
    return found.select("doc_id", *[_count(strict, kind) for kind in pii.KINDS],
                        F.sha2(_span_list(strict), 256).alias("base_sha256"),
                        _span_list(F.col("found")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def lexical_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return lexical.rank_documents(docs, read_table(spark, sf_dir, "benchmark"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings are near duplicates of each other, and which one of each group to keep."""
    found = near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with what the code gets wrong."""
    codes, books = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(digest).alias("codebooks_sha256"))
