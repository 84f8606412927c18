"""Ranked search for the documents that share most with each of a set of texts.

The terms of all items form one automaton, which every task runs over the whole
text of its documents; there is no index of the documents. Each term stands
between two separators in the automaton, so it is found as a whole word only. A
term's number leads to the items that hold it, and so to their scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from postpulse.llm.store import stored

ITEM_BYTES = 2 << 20       # item texts in one automaton; more items take further passes over the documents
SCORES_AT_ONCE = 1 << 17

# Terms are runs of digits, letters and anything beyond ASCII. On UTF-8 bytes, A-Z
# become lower case and all that separates terms becomes a space.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def folded(text: bytes | None) -> bytes:
    return (text or b"").translate(FOLDED)


def count_terms(text: bytes) -> int:
    """Number of terms in a folded text."""
    inside = np.frombuffer(text, np.uint8) != 0x20
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[:1].sum())


def build_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each term by its number, between two spaces. Bytes are read as Latin-1 characters."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


class ItemTerms:
    """The distinct terms of some items, and which items hold each and how often."""

    def __init__(self, items: list[Row]):
        counts: dict[int | None, Counter] = {}
        for item, text in items:
            counts.setdefault(item, Counter()).update(folded(text).split())
        self.items = [item for item, terms in counts.items() if terms]
        held = sorted((term, at, n) for at, item in enumerate(self.items) for term, n in counts[item].items())
        self.terms = sorted({term for term, *_ in held})
        self.item, self.times = (np.array([h[i] for h in held], np.int64) for i in (1, 2))
        # The items of term t stand from first[t] to first[t + 1].
        self.first = np.append(np.flatnonzero([a[0] != b[0] for a, b in zip(held, [(None,), *held])]), len(held))


def scan_documents(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """For each document of ``id`` and ``text`` (binary): its number of terms
    ``n``, and the numbers (``found``) and counts (``tf``) of the given terms in it."""
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(terms))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_of, number = shared.value.iter, itemgetter(1)
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                text = folded(text.as_py())
                lengths.append(count_terms(text))
                found.append(Counter(map(number, hits_of(f" {text.decode('latin-1')} "))))
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.fromiter(chain.from_iterable(x), np.int64)))
                     for x in (found, [counts.values() for counts in found])]
            yield pa.record_batch([batch.column("id"), pa.array(lengths, pa.int64()), *lists], ["id", "n", "found", "tf"])

    return docs.mapInArrow(scan, "id long, n long, found array<long>, tf array<long>")


class BestDocuments:
    """The ``k`` best documents of each item so far, ties to smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` is documents x items."""
        row, item = np.nonzero(scores >= self.least)
        item, doc = np.append(self.item, item), np.append(self.doc, docs[row])
        score = np.append(self.score, scores[row, item[len(self.item):]])
        order = np.lexsort((doc, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        kept = order[place < self.k]
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = order[place == self.k - 1]
        self.least[item[full]] = score[full]


def score_documents(hits: DataFrame, wanted: ItemTerms, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each item: ``item_id``, ``doc_id``, ``score``."""
    total, length = hits.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(wanted.terms), np.int64)
    for term, df in hits.select(F.explode("found").alias("term")).groupBy("term").count().collect():  # bounded by ITEM_BYTES
        holding[term] = df
    weight = np.array([floor(1000 * log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    first, item, times, ids = wanted.first, wanted.item, wanted.times, pa.array(wanted.items, pa.int64())

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, step = BestDocuments(len(ids), k), max(1, SCORES_AT_ONCE // len(ids))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                row = np.repeat(np.arange(len(part)), part.column("found").value_lengths().to_numpy())
                term, tf = (part.column(name).flatten().to_numpy() for name in ("found", "tf"))
                damping = np.array([25 + 75 * n * total // length for n in part.column("n").to_pylist()], np.int64)
                gain = weight[term] * (10 ** 9 * tf // (1000 * tf + 8 * damping[row]))
                # Each hit goes to all items that hold its term.
                wide = first[term + 1] - first[term]
                hit = np.repeat(np.arange(len(term)), wide)
                at = first[term][hit] + np.arange(len(hit)) - (np.cumsum(wide) - wide)[hit]
                scores = np.zeros(len(part) * len(ids), np.int64)
                np.add.at(scores, row[hit] * len(ids) + item[at], gain[hit] * times[at])
                top.offer(part.column("id").to_numpy(), scores.reshape(len(part), -1))
        yield pa.record_batch([ids.take(pa.array(top.item)), pa.array(top.doc), pa.array(top.score)],
                              ["item_id", "doc_id", "score"])

    return hits.where("id is not null and size(found) > 0").select("id", "n", "found", "tf").mapInArrow(
        best, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score`` (above 0). Ties go to the smaller id.

    A document scores for every term of the item, repeats included: more for rare
    terms, less for each further occurrence and for long documents. Scores are
    whole numbers and don't depend on how rows are spread.

    Null and empty texts have no terms: such items get no rows, such documents
    are never found. Documents without an id count in the statistics only.
    Repeated documents rank side by side. Rows that repeat an item id form one item.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = -(-size // ITEM_BYTES), docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for turn in range(passes):
        wanted = ItemTerms(items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).collect())
        if wanted.items:
            hits = stored(scan_documents(docs, wanted.terms), "term-counts")
            found = found.union(score_documents(hits, wanted, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
