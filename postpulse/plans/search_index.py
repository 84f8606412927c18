"""A stored index from words to posts, for searches with many terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.text import WORD, WORD_RUN
from postpulse.plans.ingest import table_name
from postpulse.session import materialize
from postpulse.sources.catalog import create_table, insert_rows
from postpulse.sources.tables import read_or_empty

PIECE = rf"({WORD_RUN}|[^\p{{L}}\p{{N}}_])"


def pieces(text: F.Column) -> F.Column:
    """What a lower-cased text consists of: whole words, and each other character by itself."""
    return F.regexp_extract_all(F.lower(text), F.lit(PIECE), F.lit(1))


@dataclass
class SearchIndex:
    """The posts that each word or other character occurs in, bucketed by word, below one folder."""
    root: str
    buckets: int = 64

    def table(self, spark: SparkSession) -> str:
        """Name of the index in the catalog, which is created if absent."""
        name = table_name("post_words", self.root)
        create_table(spark, name, "piece STRING, tweet_id BIGINT, index_batch STRING", f"{self.root}/words",
                     "index_batch", ("piece", self.buckets))
        return name

    def add(self, staging: DataFrame) -> int:
        """Index the posts that aren't yet in it; returns how many there were.

        Posts are noted as indexed after their words are stored. A run that breaks off
        in between leaves entries that the next one writes again; searches take each once.
        A word that most posts hold is written by several tasks.
        """
        spark = staging.sparkSession
        noted = read_or_empty(spark, f"{self.root}/posts", StructType.fromDDL("tweet_id long"))
        new = materialize(staging.select("tweet_id", "content").join(noted, "tweet_id", "left_anti"))
        count, mark = new.agg(F.count("*"), F.hex(F.bit_xor(F.xxhash64("tweet_id")))).first()
        if count:
            words = new.select(F.explode(F.array_distinct(pieces(F.col("content")))).alias("piece"), "tweet_id")
            insert_rows(self.table(spark), words.hint("rebalance", "piece"), ("index_batch", f"posts-{count}-{mark}"))
            new.select("tweet_id").write.mode("append").parquet(f"{self.root}/posts")
        return count

    def find(self, terms: DataFrame, staging: DataFrame) -> DataFrame:
        """``term`` and ``tweet_id`` for every post in which a ``term`` stands, in any
        case, with no word character right before or after it.

        A single word is looked up. Any other term is looked up by its longest piece,
        and the posts found are searched for the whole of it. Empty terms match nothing.
        """
        low = F.lower("term")
        longest = F.array_max(F.transform(pieces(F.col("term")), lambda p: F.struct(F.length(p).alias("n"), p.alias("piece"))))
        wanted = terms.select("term").distinct().where("term != ''").select(
            "term", longest["piece"].alias("piece"), low.rlike(rf"\A{WORD_RUN}\z").alias("is_word"))
        found = wanted.join(staging.sparkSession.table(self.table(staging.sparkSession)), "piece")
        quoted = F.concat(F.lit("\\Q"), F.replace(low, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        whole = F.concat(F.lit(rf"(?<!{WORD})"), quoted, F.lit(rf"(?!{WORD})"))
        others = (found.where("not is_word").select("term", "tweet_id").join(staging.select("tweet_id", "content"), "tweet_id")
                  .where(F.rlike(F.lower("content"), whole)))
        return found.where("is_word").select("term", "tweet_id").union(others.select("term", "tweet_id")).distinct()
