"""Near duplicates among vectors, by counting collisions of one-dimensional projections.

Two vectors that point almost the same way lie close together on any line they
are projected on. For each of a set of random lines the vectors are sorted, and
those within a window around a vector collide with it. Pairs that collide on
enough lines are verified by their cosine. The needed count follows from the
recall that is asked for.

Tasks compare only vectors of one cell. Cells are cut by further random lines,
more of them the more vectors there are, so that cells don't grow with the
table. This is repeated with other lines until a pair just similar enough shares a
cell with the chance that the recall asks for.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.store import stored
from postpulse.llm.vectors import finite_vector, matrix

LEAST_COSINE = 0.95
RECALL = 0.999        # of pairs just similar enough, for the cells and for the count each; closer pairs have more
LINES = 16            # projections on which collisions are counted
WINDOW = 2.0          # half width of a window and width of a cell's side, both in standard
CELL_SIDE = 6.0       # deviations of the distance between the projections of a linked pair
CELL_ROWS = 4096      # aim for the size of a cell; a larger one is compared block by block
PAIRS_AT_ONCE = 1 << 17
SEED = 42


def fewest_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The largest count that a share ``recall`` of linked pairs still reaches."""
    hit, chance = erf(window / sqrt(2)), 0.0
    for count in range(lines, 0, -1):
        chance += comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if chance >= recall:
            return count
    return 0


def stays_together(side: float) -> float:
    """Chance that no cut falls between two projections, for cuts ``side``
    standard deviations of their distance apart."""
    return erf(side / sqrt(2)) - sqrt(2 / pi) / side * (1 - exp(-side * side / 2))


@dataclass(frozen=True)
class Cells:
    """How vectors are dealt into cells: ``tables`` times, each by ``cuts`` lines."""
    tables: int
    cuts: int
    side: float

    @classmethod
    def fitting(cls, rows: int, reach: float, recall: float = RECALL) -> Cells:
        """``reach`` is the largest distance between the directions of a linked pair."""
        side = CELL_SIDE * reach
        apart = stays_together(side / sqrt(2))  # for two directions at a right angle
        cuts = max(0, ceil(log(max(rows, 1) / CELL_ROWS) / -log(apart)))
        both = stays_together(CELL_SIDE) ** cuts
        return cls(1 if both == 1 else ceil(log(1 - recall) / log(1 - both)), cuts, side)

    def keys(self, directions: np.ndarray) -> np.ndarray:
        """The cell of every direction in each table."""
        r = np.random.default_rng((SEED, directions.shape[1]))
        lines = r.standard_normal((directions.shape[1], self.tables * self.cuts))
        sides = np.floor(directions @ lines / self.side + r.random(lines.shape[1])).astype(np.int64)
        odd = r.integers(1 << 62, size=lines.shape[1]) * 2 + 1
        return (sides * odd).reshape(len(directions), self.tables, self.cuts).sum(2)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors brought to length 1, in double precision."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares can't overflow then
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all places that the links ``a``-``b`` connect the same, smallest root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


class CollisionCounter:
    """Finds the linked pairs between two sets of directions."""

    def __init__(self, queries: np.ndarray, points: np.ndarray, least_cosine: float):
        self.queries, self.points, self.least_cosine = queries, points, least_cosine
        lines = np.random.default_rng(SEED).standard_normal((points.shape[1], LINES))
        half = WINDOW * sqrt(2 - 2 * least_cosine)
        self.needed = fewest_collisions()
        # On every line: the place of each point in sorted order, and each query's window as a range of places.
        self.place = np.empty((LINES, len(points)), np.uint32)
        self.first, self.width = (np.empty((LINES, len(queries)), np.uint32) for _ in range(2))
        for line, (at, around) in enumerate(zip((points @ lines).T, (queries @ lines).T)):
            order = np.argsort(at)
            self.place[line, order] = np.arange(len(at))
            self.first[line] = np.searchsorted(at[order], around - half, "left")
            self.width[line] = np.searchsorted(at[order], around + half, "right") - self.first[line]

    def pairs(self):
        """Yields positions of linked queries and points, a bounded number at a time."""
        step = max(1, PAIRS_AT_ONCE // len(self.points))
        for start in range(0, len(self.queries), step):
            some = slice(start, start + step)
            count = np.zeros((len(self.queries[some]), len(self.points)), np.uint8)
            for place, first, width in zip(self.place, self.first[:, some], self.width[:, some]):
                count += place - first[:, None] < width[:, None]  # places before the window wrap around to large numbers
            q, p = np.nonzero(count >= self.needed)
            linked = np.einsum("ij,ij->i", self.queries[q + start], self.points[p]) >= self.least_cosine
            yield q[linked] + start, p[linked]


def _links_of_cell(least_cosine: float):
    """Compares the vectors of one cell, or of two blocks of it. Gives every vector
    with a link the number of vectors it links to and one node that all connected ones share."""
    def find(cell: pa.Table) -> pa.Table:
        table, low, high = (cell.column(name)[0].as_py() for name in ("table", "low", "high"))
        nodes, weight, own = (cell.column(name).to_numpy() for name in ("node", "weight", "own"))
        keys, points = matrix(cell.column("keys")), directions(matrix(cell.column("v")))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        found, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for q, p in CollisionCounter(points[left], points[right], least_cosine).pairs() if len(left) and len(right) else ():
            q, p = left[q], right[p]
            fresh = ~(keys[q, :table] == keys[p, :table]).any(1)  # else an earlier table has had the pair
            if low == high:
                fresh &= q < p
            q, p = q[fresh], p[fresh]
            np.add.at(found, q, weight[p])
            np.add.at(found, p, weight[q])
            join_roots(root, q, p)
        linked = found > 0
        return pa.table({"node": nodes[linked], "found": found[linked], "root": nodes[root[linked]]})

    return find


def link_vectors(distinct: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links between the distinct vectors ``v`` with a number ``node`` and ``weight`` copies.

    Returns ``node``, ``found`` (vectors linked to it, counted by weight) and
    ``root`` (a node connected to it), in several rows for a node that has links in
    several cells. Every pair is counted once. No list of pairs is made.
    """
    cells = Cells.fitting(distinct.count(), sqrt(2 - 2 * least_cosine))

    @F.arrow_udf("array<long>")
    def cell_keys(vectors: pa.Array) -> pa.Array:
        """Vectors of one length at a time."""
        lengths = pc.list_value_length(vectors).to_numpy()
        out = np.empty((len(vectors), cells.tables), np.int64)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            out[same] = cells.keys(directions(matrix(vectors.take(pa.array(same)))))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * cells.tables, pa.int32()), pa.array(out.ravel()))

    keyed = stored(distinct.select("node", "weight", "v", F.size("v").alias("dim"), cell_keys("v").alias("keys")), "cell-keys")
    cell = ["dim", "table", "key"]
    sizes = keyed.select("dim", F.posexplode("keys").alias("table", "key")).groupBy(*cell).count()
    large = stored(sizes.where(F.col("count") > CELL_ROWS)
                   .select(*cell, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")), "large-cells")
    blocks, other = F.coalesce("blocks", F.lit(1)), F.col("other")
    dealt = (keyed.select("*", F.posexplode("keys").alias("table", "key")).join(large, cell, "left")
             .withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(*cell, F.least("own", other).alias("low"), F.greatest("own", other).alias("high"),
                     "own", "node", "weight", "v", "keys"))
    return dealt.groupBy(*cell, "low", "high").applyInArrow(_links_of_cell(least_cosine), "node long, found long, root long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other rows whose vector has a
    cosine of at least ``least_cosine`` with its own) and ``component_id``, the
    smallest id that such links lead to, itself included.

    Equal vectors are compared once, however many rows share them. Vectors that
    are null, empty, all zero or hold a null or non-finite component link with
    nothing; neither do vectors of different lengths. Rows with a null id count as
    links but name a component only if all its ids are null. Repeated ids are rows of
    their own.
    """
    def usable(vector: Column) -> Column:
        vector = finite_vector(vector)
        return F.when(F.exists(vector, lambda x: x != 0), vector)

    rows = stored(vectors.select(F.col(id_col).alias("id"), usable(F.col(vector_col)).alias("v")), "usable-vectors")
    distinct = stored(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first_id"), F.count("*").alias("weight"))
                      .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = stored(link_vectors(distinct, least_cosine), "vector-links")
    found = links.groupBy("node").agg(F.sum("found").alias("found"))
    groups = connected_components(links, "node", "root")
    members = distinct.join(found, "node", "left").join(groups, "node", "left").select(
        "v", "first_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("found", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(members.join(smallest, "component").select("v", "n_links", "component_id"), "vector-groups")
    linked = rows.where("v is not null").join(named, "v").select("id", "n_links", "component_id")
    alone = rows.where("v is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_col)
