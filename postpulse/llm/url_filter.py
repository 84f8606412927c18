"""Judge URLs by a list of sites and folders, with a Bloom filter before the join.

The list can be far larger than memory. Its entries go into a blocked Bloom
filter, one 64-bit word for each block; only URLs that may be listed take part
in the exact join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.store import broadcast_if_small, stored

BITS_PER_ENTRY = 16
BITS_SET = 4
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z in lower case; empty for null or without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, ASCII_UPPER, ASCII_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _bits(key: Column) -> Column:
    """The bits that an entry sets in the word of its block."""
    spots = F.xxhash64(F.lit("bits"), key)
    word = F.lit(0).cast("long")
    for i in range(BITS_SET):
        spot = F.shiftright(spots, 6 * i).bitwiseAND(63).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), spot))
    return word


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def judge_urls(urls: DataFrame, listed: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row of ``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has ``host``, ``path`` and ``verdict``. An entry fits its host
    and all subdomains. A path that ends in ``/`` covers whatever starts with
    it, any other path only itself. Of several fitting entries the longest
    wins, by host and then by path; of entries listed twice, ``block``. A URL
    that no entry fits has a null rule and the verdict ``allow``, and so do
    null URLs. Columns of ``urls`` with one of the four names are replaced.
    """
    entries = stored(listed.where("host is not null and path is not null")
                     .groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "listed-urls")
    labels, folders, size = entries.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/"))), F.count("*")).first()
    blocks = max(1, size * BITS_PER_ENTRY // 64)
    bloom = stored(entries.select(F.concat("host", "path").alias("key"))
                   .groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word")),
                   "listed-bits")

    # Only as many trailing labels and leading folders as an entry has can match one.
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.array_union(F.array("path"), F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps), F.lit(folders or 1))),
        lambda n: F.when(n < F.size(steps), F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
        .otherwise(F.col("path"))))
    names = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(f"`{url_col}`")
    pages = urls.select(*[F.col(f"`{c}`") for c in names], url_host(url).alias("host"), url_path(url).alias("path"))
    key = F.concat("rule_host", "rule_path")
    possible = (pages.select("host", "path", F.explode(hosts).alias("rule_host"), paths.alias("paths"))
                .select("host", "path", "rule_host", F.explode("paths").alias("rule_path"))
                .withColumn("block", _block(key, blocks))
                .join(broadcast_if_small(bloom, F.lit(16)), "block")
                .where(F.col("word").bitwiseAND(_bits(key)) == _bits(key))
                .select("host", "path", "rule_host", "rule_path").distinct())
    exact = entries.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    judged = (possible.join(exact, ["rule_host", "rule_path"])
              .groupBy("host", "path")
              .agg(F.max_by(F.struct(key.alias("rule"), "verdict"),
                            F.struct(F.length("rule_host"), F.length("rule_path"))).alias("best"))
              .select("host", "path", "best.*"))
    return pages.join(judged, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in names], "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
