"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One landed crawl record; every field is a string as landed.
RAW_RECORD = _s(("text", StringType()), ("date_created", StringType()),
                ("date_scrape", StringType()), ("topic", StringType()))

RAW_POSTS = _s(("file_name", StringType()), ("text", StringType()),
               ("date_created", StringType()), ("date_scrape", StringType()),
               ("topic", StringType()))

TOPIC_TAGS = _s(("topic", StringType()), ("topic_order", IntegerType()),
                ("hashtag", StringType()), ("active", BooleanType()))

STAGING = _s(("tweet_id", LongType()), ("topic", StringType()), ("content", StringType()),
             ("crawl_at", TimestampNTZType()), ("created_at", TimestampNTZType()),
             ("predicted_sentiment", IntegerType()), ("updated_at", TimestampNTZType()),
             ("moved_to_product", BooleanType()), ("moved_at", TimestampNTZType()),
             ("processed_done", BooleanType()), ("processed_at", TimestampNTZType()))

PRODUCT = _s(("staging_tweet_id", LongType()), ("topic", StringType()),
             ("predicted_sentiment", IntegerType()), ("updated_at", TimestampNTZType()),
             ("created_at", TimestampNTZType()), ("processed_at", TimestampNTZType()))

LABELLED_CORPUS = _s(("row_id", LongType()), ("tweet", StringType()), ("sentiment", StringType()))

TRAINING_EXAMPLES = _s(("example_id", LongType()), ("split", StringType()),
                       ("text", StringType()), ("sentiment", StringType()))

MODEL_VERSIONS = _s(("model_version", IntegerType()), ("alias", StringType()),
                    ("stage", StringType()), ("registered_at", TimestampNTZType()),
                    ("warm_start_from", StringType()))

EVAL_SCORES = _s(("score_id", LongType()), ("model_version", IntegerType()),
                 ("example_id", LongType()), ("logits", ArrayType(DoubleType())),
                 ("scored_at", TimestampNTZType()))

PREDICT_REQUESTS = _s(("request_id", LongType()), ("received_at", TimestampNTZType()),
                      ("text", StringType()), ("texts", ArrayType(StringType())),
                      ("client", StringType()))

SCORING_LOG = _s(("log_id", LongType()), ("request_id", LongType()),
                 ("item_index", IntegerType()), ("model_version", IntegerType()),
                 ("outcome", StringType()), ("predicted_label", StringType()),
                 ("duration_s", DoubleType()), ("logged_at", TimestampNTZType()))

DOCUMENTS = _s(("doc_id", LongType()), ("text", StringType()), ("lang", StringType()),
               ("source", StringType()), ("n_chars", LongType()))

# The stored tables as the catalog declares them; inserts may leave out what has a default.
STAGING_TABLE = """
    tweet_id BIGINT, topic STRING, content STRING, crawl_at TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ,
    predicted_sentiment INT, updated_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
    moved_to_product BOOLEAN DEFAULT false, moved_at TIMESTAMP_NTZ,
    processed_done BOOLEAN DEFAULT false, processed_at TIMESTAMP_NTZ, load_batch STRING
"""
PRODUCT_TABLE = """
    staging_tweet_id BIGINT, topic STRING, predicted_sentiment INT, updated_at TIMESTAMP_NTZ DEFAULT localtimestamp(),
    created_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ DEFAULT localtimestamp(), publish_batch STRING
"""

# Labelled dataset records as the dataset job writes them.
DATASET_RECORD = _s(("text", StringType()), ("sentiment", StringType()))

TABLES: dict[str, StructType] = {
    "raw_posts": RAW_POSTS,
    "topic_tags": TOPIC_TAGS,
    "staging_posts": STAGING,
    "product_posts": PRODUCT,
    "labelled_corpus": LABELLED_CORPUS,
    "training_examples": TRAINING_EXAMPLES,
    "model_versions": MODEL_VERSIONS,
    "eval_scores": EVAL_SCORES,
    "predict_requests": PREDICT_REQUESTS,
    "scoring_log": SCORING_LOG,
    "documents": DOCUMENTS,
}
