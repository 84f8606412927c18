"""Exact duplicates by radix partitioning on successive bytes of the texts.

All texts begin in one branch. Each pass splits every branch by the next
stretch of text; a branch that holds a single document, or whose texts have
ended, is finished, and only the others are split again. Texts are compared by
their own bytes throughout, so no digest can confuse two of them, and the long
tails of documents that nobody shares are never looked at.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.store import broadcast_if_small, stored

FIRST_STRETCH = 64  # characters looked at in the first pass
GROWTH = 16         # times as many in each further pass, so passes grow with the logarithm of the longest text


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``copy_keep`` (the largest id among the rows
    with an equal text) and ``copy_count`` (how many such rows there are).

    Texts are equal when they match after lower-casing A-Z; null equals empty.
    Rows that repeat an id as well as a text carry the same values. A null id
    is never the largest unless all ids of the group are null. Columns named
    ``copy_keep`` or ``copy_count`` are replaced; all others stay.

    The groups of a pass are counted on the map side first, so one text that
    makes up a third of the table costs one row for each task. The table of
    shared stretches is broadcast when it is small and joined by a shuffle,
    whose oversized partitions Spark splits, when it is not.
    """
    names = [c for c in docs.columns if c not in ("copy_keep", "copy_count")]
    carried = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    level = docs.select(carried, F.lit(0).cast("long").alias("branch"))
    start, width, finished = 1, FIRST_STRETCH, []
    while True:
        text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
        split = level.select("row", "branch", fold_ascii(text.substr(start, width)).alias("stretch"),
                             (F.char_length(text) >= start + width).alias("goes_on"))
        shared = stored(
            split.groupBy("branch", "goes_on", "stretch")
            .agg(F.max(f"row.`{id_col}`").alias("copy_keep"), F.count("*").alias("copy_count"))
            .where("copy_count > 1")
            .withColumn("next_branch", F.monotonically_increasing_id()), "shared-stretches")
        going_on = not shared.where("goes_on").isEmpty()
        level = split.join(broadcast_if_small(shared, F.octet_length("stretch") + 40),
                           ["branch", "goes_on", "stretch"], "left")
        ended = level.where("next_branch is null or not goes_on") if going_on else level
        finished.append(ended.select(
            "row.*", F.coalesce("copy_keep", f"row.`{id_col}`").alias("copy_keep"),
            F.coalesce("copy_count", F.lit(1)).cast("long").alias("copy_count")))
        if not going_on:
            break
        level = stored(level.where("next_branch is not null and goes_on")
                       .select("row", F.col("next_branch").alias("branch")), "shared-prefixes")
        start, width = start + width, width * GROWTH
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result
