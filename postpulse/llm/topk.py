"""Exact nearest vectors by integer inner product, with a KD-tree for each shard.

Median cuts deal the vectors into shards that are near each other in space. Each query
is first searched in its own shard. The k-th score it reaches there decides which other
shards it visits: those whose bounding box could hold a better match. Vectors are
shuffled once for each of these two rounds, however many queries there are; a task
keeps the tree of one shard and lets the queries pass by in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.store import stored
from postpulse.llm.vectors import finite_vector, matrix

SHARD_ROWS = 16_384
CUT_SAMPLE = 100_000   # vectors that the cuts are taken from; all vectors are dealt by them
LEAF_ROWS = 256
EXACT_FLOAT = 2 ** 53  # products are summed as floats below this bound, which is exact and faster
NONE = np.iinfo(np.int64).min  # the score of a free place
HITS = "query long, id long, score long"


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null,
    empty or has a component that is null, NaN or infinite."""
    return F.transform(finite_vector(vector), lambda x: F.floor(x.cast("double") * scale))


def build_tree(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[tuple]:
    """Nodes (lowest corner, highest corner, rows or None, left child, right child), the root first.

    Rows are split at the median of the widest side of their bounding box.
    """
    nodes: list[tuple] = []

    def grow(rows: np.ndarray) -> int:
        here, box = len(nodes), points[rows]
        low, high = box.min(0), box.max(0)
        nodes.append(())
        side = int((high - low).argmax())
        if len(rows) <= leaf_rows or low[side] == high[side]:
            nodes[here] = (low, high, rows, 0, 0)
        else:
            order = rows[np.argpartition(box[:, side], len(rows) // 2)]
            nodes[here] = (low, high, None, grow(order[:len(rows) // 2]), grow(order[len(rows) // 2:]))
        return here

    grow(np.arange(len(points)))
    return nodes


def products_are_exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether inner products of the two sets can be summed as floats."""
    return float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < EXACT_FLOAT


def box_bound(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """No point of the box scores more with the query."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


class Shard:
    """The tree over the vectors of one shard, with the row and the id of each."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, ids: np.ndarray):
        self.points, self.rows, self.ids, self.tree = points, rows, ids, build_tree(points)

    def search(self, queries: np.ndarray, own_rows: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids (queries x k) of the best points, ties to smaller ids.

        The node with the best bound goes first, with the queries it can still serve.
        ``floors`` are scores that a hit must reach. Free places have the score
        ``NONE``. A query's own row is no hit.
        """
        best = np.full((len(queries), k), NONE)
        hits = np.full((len(queries), k), np.iinfo(np.int64).max)
        number = float if products_are_exact(queries, self.points) else np.int64
        queries, turn, todo = queries.astype(number), count(), []

        def visit(node: int, who: np.ndarray) -> None:
            low, high = (corner.astype(number) for corner in self.tree[node][:2])
            bound = box_bound(queries[who], low, high).astype(np.int64)
            heappush(todo, (-int(bound.max()), next(turn), node, who, bound))

        visit(0, np.arange(len(queries)))
        while todo:
            *_, node, who, bound = heappop(todo)
            who = who[bound >= np.maximum(best[who, -1], floors[who])]
            if not len(who):
                continue
            inside, left, right = self.tree[node][2:]
            if inside is None:
                visit(left, who)
                visit(right, who)
                continue
            scores = (queries[who] @ self.points[inside].astype(number).T).astype(np.int64)
            fit = (scores >= np.maximum(best[who, -1], floors[who])[:, None]) & (self.rows[inside] != own_rows[who][:, None])
            q, p = np.nonzero(fit)
            touched = np.unique(q)
            owner = np.concatenate((np.repeat(touched, k), q))
            score = np.concatenate((best[who[touched]].ravel(), scores[q, p]))
            hit = np.concatenate((hits[who[touched]].ravel(), self.ids[inside][p]))
            order = np.lexsort((hit, ~score, owner))  # ~ turns the order round and can't overflow
            owner, score, hit = owner[order], score[order], hit[order]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            kept = place < k
            best[who[owner[kept]], place[kept]] = score[kept]
            hits[who[owner[kept]], place[kept]] = hit[kept]
        return best, hits


def _search_shards(k: int):
    """Rows come sorted by shard, the vectors of a shard before the queries that visit it."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, points, shard = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(name).to_numpy() for name in ("shard", "piece", "visits")])
            for part in np.split(np.arange(len(keys)), np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1):
                if not len(part):
                    continue
                *key, visits = keys[part[0]].tolist()
                rows = batch.slice(part[0], len(part))
                if key != current:
                    current, points, shard = key, [], None
                values = matrix(rows.column("v")), *(rows.column(name).to_numpy() for name in ("row", "id", "floor"))
                if not visits:
                    points.append(values[:3])
                elif points:
                    shard = shard or Shard(*map(np.concatenate, zip(*points)))
                    best, hits = shard.search(values[0], values[1], values[3], k)
                    who, place = np.nonzero(hits < np.iinfo(np.int64).max)
                    yield pa.record_batch([pa.array(x) for x in (values[1][who], hits[who, place], best[who, place])],
                                          ["query", "id", "score"])

    return search


def _cut_shards(sample: np.ndarray, shards: int) -> list[tuple]:
    """Cuts (side, value, left, right) at medians of the widest side; a leaf is (-1, shard, 0, 0)."""
    cuts: list[tuple] = []
    names = count()

    def cut(rows: np.ndarray, wanted: int) -> int:
        here = len(cuts)
        cuts.append(())
        spread = np.ptp(rows, axis=0) if len(rows) else [0]
        side = int(np.argmax(spread))
        if wanted <= 1 or not spread[side]:
            cuts[here] = (-1, next(names), 0, 0)
        else:
            value = int(np.sort(rows[:, side])[(len(rows) - 1) // 2])
            value -= value == rows[:, side].max()
            low = rows[:, side] <= value
            cuts[here] = (side, value, cut(rows[low], wanted // 2), cut(rows[~low], wanted - wanted // 2))
        return here

    cut(sample, shards)
    return cuts


def _shard_of(vector: Column, cuts: list[tuple]) -> Column:
    @F.arrow_udf("int")
    def deal(vectors: pa.Array) -> pa.Array:
        points, shard = matrix(vectors), np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            side, value, left, right = cuts[node]
            if side < 0:
                shard[rows] = value
            elif len(rows):
                low = points[rows, side] <= value
                todo += [(left, rows[low]), (right, rows[~low])]
        return pa.array(shard)

    return deal(vector)


def _top_k_of_length(rows: DataFrame, total: int, k: int) -> DataFrame:
    """``query`` (row), ``id`` and ``score`` of candidates that include each query's ``k`` best. All vectors have one length."""
    share = min(1.0, 1.2 * CUT_SAMPLE / total)
    sample = rows.select("v").sample(share, 42).limit(CUT_SAMPLE).collect() if total > SHARD_ROWS else []
    cuts = _cut_shards(np.array([r.v for r in sample], np.int64), -(-total // SHARD_ROWS))
    dealt = stored(rows.withColumn("shard", _shard_of(F.col("v"), cuts)), "sharded-vectors")
    # A shard that cuts can't make smaller, of equal vectors for example, is split into pieces.
    corners = dealt.select("shard", F.posexplode("v").alias("side", "x")).groupBy("shard", "side").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.count("*").alias("n"))
    boxes = corners.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("side", "low", "high"))).alias("box"),
                                         F.max("n").alias("n")).orderBy("shard").collect()  # one row for each shard
    pieces = {b.shard: -(-b.n // SHARD_ROWS) for b in boxes}
    low, high = (np.array([[side[i] for side in b.box] for b in boxes], np.int64) for i in (1, 2))
    names = np.array([b.shard for b in boxes], np.int32)
    pieces_of = F.element_at(F.create_map(*[F.lit(int(x)) for pair in pieces.items() for x in pair]), F.col("shard"))
    keys = ["shard", "piece", "visits"]
    points = dealt.select("shard", F.pmod(F.xxhash64("row"), pieces_of).cast("int").alias("piece"),
                          F.lit(0).alias("visits"), "row", "id", "v", F.lit(NONE).alias("floor"))

    def searched(queries: DataFrame) -> DataFrame:
        """``queries`` has ``row``, ``v``, ``floor`` and the ``shard`` to visit."""
        visits = queries.select("shard", F.explode(F.sequence(F.lit(0), pieces_of - 1)).alias("piece"),
                                F.lit(1).alias("visits"), "row", F.lit(0).cast("long").alias("id"), "v", "floor")
        return (points.union(visits).repartition(*keys[:2]).sortWithinPartitions(*keys)
                .mapInArrow(_search_shards(k), HITS))

    asked = dealt.where("is_query").select("row", "v", "shard")
    first = stored(searched(asked.withColumn("floor", F.lit(NONE))), "first-hits")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    reached = (first.withColumn("place", F.row_number().over(order)).where(F.col("place") == k)
               .select(F.col("query").alias("row"), F.col("score").alias("reached")))

    @F.arrow_udf("array<int>")
    def within_reach(vectors: pa.Array, floors: pa.Array, home: pa.Array) -> pa.Array:
        queries = matrix(vectors)
        number = float if products_are_exact(queries, np.concatenate((low, high))) else np.int64
        bound = box_bound(queries.astype(number), low.astype(number), high.astype(number)).astype(np.int64)
        reach = (bound >= floors.to_numpy()[:, None]) & (names != home.to_numpy()[:, None])
        return pa.array([names[row] for row in reach], pa.list_(pa.int32()))

    others = (asked.join(reached, "row", "left").withColumn("floor", F.coalesce("reached", F.lit(NONE)))
              .select("row", "v", "floor", F.explode(within_reach("v", "floor", "shard")).alias("shard")))
    return first.union(searched(others)) if len(boxes) > 1 else first


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` best other vectors for each row that ``is_query`` selects.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of components turned into floor(scale * x). Ties go to the smaller
    id. Vectors that are null, empty or have a null or non-finite component take
    no part, nor do rows without an id. Vectors are compared with others of
    their own length. Rows that repeat an id are vectors of their own, so a query
    can find its own id. Scores are exact while they fit in a long.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("v"),
                                 F.coalesce(is_query, F.lit(False)).alias("is_query"))
                  .where("id is not null and v is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    found = vectors.sparkSession.createDataFrame([], HITS)
    for length, total in rows.groupBy(F.size("v")).count().collect():  # tables hold vectors of one length, or a few
        found = found.union(_top_k_of_length(rows.where(F.size("v") == length), total, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = rows.where("is_query").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return best.join(queries, "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score")
