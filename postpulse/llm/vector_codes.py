"""Short codes for vectors, with codebooks learnt in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry in the codebook of its position. All arithmetic is exact, so the
codes don't depend on how the rows are spread over the tasks: matrix products
run in floating point on limbs small enough to lose nothing, and their results
are put together as integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from postpulse.llm.store import stored
from postpulse.llm.vectors import finite_vector, matrix

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
EXACT_BITS = 52   # a float64 sum below 2**53 is exact; one bit is left for the sign


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits in base ``2**bits`` as floats, the lowest first; only the last one can be negative."""
    found = []
    while values.size and (values.max() >> bits or values.min() < -(1 << bits)):
        found.append((values & ((1 << bits) - 1)).astype(float))
        values = values >> bits
    return [*found, values.astype(float)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer arrays; exact where the result fits into 64 bits."""
    bits = (EXACT_BITS - (a.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (left @ right.T).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance for every part of every
    point (both points x parts). ``books`` is parts x entries x width; ties go to the lower index."""
    parts, _, width = books.shape
    codes, errors = np.empty((len(points), parts), np.int64), np.empty((len(points), parts), np.int64)
    for part, book in enumerate(books):
        own = points[:, part * width:(part + 1) * width]
        apart = (book * book).sum(1) - 2 * exact_products(own, book)
        codes[:, part] = apart.argmin(1)
        errors[:, part] = apart.min(1) + (own * own).sum(1)
    return codes, errors


def _improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean (rounded down) of the parts nearest to it.

    Each task adds up its own parts first, so one value per component and entry
    leaves it, and as many reach the driver.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, width + 1, entries), np.int64)  # the last component counts the parts
        for batch in batches:
            points = matrix(batch.column("v"))
            codes = nearest_entries(points, books)[0]
            for part in range(parts):
                for at in range(width):
                    np.add.at(sums[part, at], codes[:, part], points[:, part * width + at])
                np.add.at(sums[part, width], codes[:, part], 1)
        used = np.flatnonzero(sums)
        yield pa.record_batch({"slot": pa.array(used, pa.int64()), "total": pa.array(sums.ravel()[used], pa.int64())})

    totals = rows.select("v").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect()
    sums = np.zeros(parts * (width + 1) * entries, np.int64)
    for slot, total in totals:
        sums[slot] = total
    sums = sums.reshape(parts, width + 1, entries).transpose(0, 2, 1)
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x width).

    Columns: the id, the label, ``code`` (binary, one byte per part), ``error``
    (squared distance between the vector and its entries) and ``label_error``
    (the errors of all vectors with an equal label, nulls together).

    Components become floor(scale * x). The codebooks start from the vectors with
    the smallest ids and improve for ``rounds`` rounds over all rows. Rows whose
    vector is null, empty or has a null or non-finite component are left out, as are
    vectors of another length than the first one's. Repeated rows and ids each get
    their code; null ids come last. An empty table gives no codes and empty
    codebooks. A length that can't be cut into ``parts``, or components too large
    for 64-bit distances, is an error.
    """
    whole = F.transform(finite_vector(F.col(vector_col)), lambda x: F.floor(x.cast("double") * scale))
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("v"))
                  .where("v is not null"), "whole-vectors")
    first = rows.orderBy(F.asc_nulls_last("id"), "v").limit(entries).select("v").collect()
    length = len(first[0].v) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("v") == length)
    largest = rows.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0
    if length * (2 * largest) ** 2 >= 2 ** 63:
        raise ValueError("components are too large for exact distances in 64 bits")
    start = np.array([r.v for r in first if len(r.v) == length], np.int64).reshape(-1, parts, length // parts)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _improved(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(matrix(batch.column("v")), books)
            yield pa.record_batch([batch.column("id"), batch.column("label"),
                                   pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary()),
                                   pa.array(errors.sum(1))], ["id", "label", "code", "error"])

    schema = StructType([*rows.drop("v").schema.fields]).add("code", BinaryType()).add("error", LongType())
    coded = stored(rows.mapInArrow(encode, schema), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    out = coded.join(totals, F.col("label").eqNullSafe(F.col("same")))
    return out.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error"), books
