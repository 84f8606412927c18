"""Near duplicates by SimHash fingerprints and an inverted index of their bytes.

Two 64-bit fingerprints that differ in at most three bits agree in at least
five of their eight bytes, and so in at least three of any six. The index
therefore lists each fingerprint under every choice of three of its first six
bytes; fingerprints that meet in a list are tallied over all eight bytes, and
pairs with enough equal ones are verified by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.store import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
LIST_BLOCK = 16_384   # a longer list of the index is compared block by block
HASH_BLOCK = 65_536   # shingles held at a time


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text: a bit is set if more than half
    the shingle hashes have it. A text with fewer words is one shingle; one
    without words gives 0."""
    tokens = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined, n = b" ".join(tokens), max(1, len(tokens) - words + 1)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in
                           zip(starts[at:at + HASH_BLOCK], stops[at:at + HASH_BLOCK])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def simhash_column(text: Column) -> Column:
    """Fingerprint (long) of a text column; null counts as empty."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"") for t in texts], pa.int64())

    return fingerprint(F.encode(text, "UTF-8"))


def near(one: np.int64, others: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """Which of ``others`` share enough bytes with ``one`` and differ in few enough bits."""
    differing = np.bitwise_xor(others, one).astype("<i8", copy=False)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    found = shared >= 8 - distance
    found[found] = np.bitwise_count(differing[found].view("<u8")) <= distance
    return found


def spanning_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within one list, one fewer than
    it has members at most, so a crowded list yields no square of pairs."""
    links, rest, reached = [], np.unique(prints), []
    while len(rest):
        if not reached:
            reached.append(rest[0])
            rest = rest[1:]
        one = reached.pop()
        found = near(one, rest)
        links += [(int(one), int(x)) for x in rest[found]]
        reached += list(rest[found])
        rest = rest[~found]
    return links


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches are sorted by list; a list can go on in the next batch."""
    lists, prints = np.empty((0, 3), np.int64), np.empty(0, np.int64)

    def linked(lists: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((lists[1:] != lists[:-1]).any(1)) + 1
        bounds = np.concatenate(([0], edges, [len(lists)]))
        links = [x for i, j in zip(bounds[:-1], bounds[1:]) if j - i > 1 for x in spanning_links(prints[i:j])]
        a, b = zip(*links) if links else ((), ())
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for batch in batches:
        lists = np.concatenate((lists, np.column_stack([batch.column(i).to_numpy() for i in range(3)])))
        prints = np.concatenate((prints, batch.column(3).to_numpy()))
        if len(lists):
            last = int(np.argmax((lists == lists[-1]).all(1)))
            if last:
                yield linked(lists[:last], prints[:last])
                lists, prints = lists[last:], prints[last:]
    if len(lists):
        yield linked(lists, prints)


def link_fingerprints(prints: DataFrame, column: str) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs
    within ``MAX_DISTANCE`` bits.

    A list of the index with more than ``LIST_BLOCK`` members is split into
    blocks, each pair of which is compared by a task of its own.
    """
    byte = [F.shiftright(F.col(column), 8 * i).bitwiseAND(255) for i in range(6)]
    keys = [F.lit(k << 24) + byte[x] * 65536 + byte[y] * 256 + byte[z]
            for k, (x, y, z) in enumerate(combinations(range(6), 3))]
    postings = prints.select(F.explode(F.array(*keys)).alias("list"), F.col(column).alias("print"))
    long_lists = stored(postings.groupBy("list").count().where(F.col("count") > LIST_BLOCK)
                        .select("list", F.ceil(F.col("count") / LIST_BLOCK).alias("blocks")), "long-lists")
    blocks = F.coalesce("blocks", F.lit(1))
    own, other = F.pmod(F.xxhash64("print"), blocks), F.col("other")
    return (postings.join(long_lists, "list", "left")
            .withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select("list", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "print")
            .repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")
            .mapInArrow(_link_lists, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``,
    the smallest id that links of at most ``MAX_DISTANCE`` bits lead to.

    Equal fingerprints are handled once, however many documents share them.
    Texts without words have fingerprint 0 and link to each other like any.
    Rows with a null id get a component but never name one, unless all ids of
    the component are null.
    """
    docs = stored(docs.select(F.col(id_col), simhash_column(F.col(text_col)).alias("fingerprint")), "fingerprints")
    prints = stored(docs.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(prints, "fingerprint"), "a", "b")
    members = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
