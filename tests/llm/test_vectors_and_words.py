"""Vector codes, near-duplicate vectors and ranked word search against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import lexical, near_vectors, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, code string, node int"
ODD = [None, [], [0.1, None, 0.2, 0.3], [float("nan")] * 4, [float("-inf")] * 4]


def test_limbs_give_exact_products():
    r = np.random.default_rng(3)
    a, b = r.integers(-2 ** 30, 2 ** 30, (50, 4)), r.integers(-2 ** 30, 2 ** 30, (20, 4))
    a[0], b[0], a[1] = -2 ** 30, 2 ** 30, 0
    assert vector_codes.exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()
    assert len(vector_codes.limbs(a, 25)) == 2
    assert vector_codes.exact_products(a[:0], b).shape == (0, 20)


def plain_codes(rows, parts, entries, rounds):
    """(codes and errors by row, codebooks) in plain Python."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(own) for x in zip(*own)] if own else entry for own, entry in zip(members, book)]
    best = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(at for _, at in b), sum(e for e, _ in b)) for i, b in best.items()}, books


@pytest.mark.parametrize("stretch", [1, 2 ** 17])  # the second needs two limbs
def test_codes_equal_plain_ones(spark, stretch):
    r = np.random.default_rng(1)
    vectors = r.normal(0, 0.2 * stretch, (300, 4))
    vectors[50:90] = vectors[5]
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 3, "x", i) for i, v in enumerate(vectors)]
    odd = [(-1 - i, v, 1, "x", 0) for i, v in enumerate(ODD)]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    found, books = vector_codes.compress_vectors(table, parts=2, entries=16)
    truth, plain_books = plain_codes([(i, v) for i, v, *_ in rows], 2, 16, 2)
    assert books.tolist() == plain_books
    labels = Counter()
    for i, _, label, *_ in rows:
        labels[label] += truth[i][1]
    assert sorted((x.vec_id, bytes(x.code), x.error, x.label_error) for x in found.collect()) == [
        (i, *truth[i], labels[label]) for i, _, label, *_ in rows]


def test_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], None, "x", 1), (4, [1.0, 2.0], None, "x", 1), (4, [0.0, 0.0], 2, "x", 1)], VECTORS)
    found, books = vector_codes.compress_vectors(table, parts=2)
    assert books.shape == (2, 3, 1)
    assert sorted((x.error, x.label_error) for x in found.collect()) == [(0, 0)] * 3
    none, books = vector_codes.compress_vectors(table.limit(0))
    assert none.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table, parts=16)


def test_calibration():
    hit = math.erf(near_vectors.WINDOW / math.sqrt(2))
    needed = near_vectors.fewest_collisions()
    r = np.random.default_rng(0)
    assert (r.binomial(near_vectors.LINES, hit, 10 ** 6) >= needed).mean() >= near_vectors.RECALL - 0.0005
    gaps = np.abs(r.normal(size=10 ** 6))
    assert abs(np.maximum(0, 1 - gaps / 6).mean() - near_vectors.stays_together(6)) < 0.001


@pytest.mark.parametrize("cell_rows", [4096, 60])  # the second needs many cells, some cut into blocks
def test_near_vectors_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell_rows)
    r = np.random.default_rng(7)
    centers = r.normal(size=(300, 32))
    vectors = np.concatenate([centers, centers[:150] * 3 + r.normal(0, 0.6, (150, 32)),
                              centers[0] + r.normal(0, 0.2, (200, 32)), np.repeat(centers[5:6], 50, 0)])
    order = r.permutation(len(vectors))
    rows = [(int(i), vectors[n].tolist(), 1, "x", 0) for i, n in enumerate(order)]
    odd = [(5000 + i, v, 1, "x", 0) for i, v in enumerate([*ODD, [0.0] * 32, [1.0, 1.0]])]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(4)).collect()
    assert len(found) == len(rows) + len(odd)
    unit = vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = {x.vec_id: x.n_links for x in found}
    got, truth = np.array([links[i] for i in range(len(rows))]), linked.sum(1)
    assert (got <= truth).all() and got.sum() >= 0.999 * truth.sum()
    assert all(links[5000 + i] == 0 for i in range(len(odd)))
    component = np.arange(len(rows))
    while (step := np.where(linked, component, len(rows)).min(1, initial=len(rows))).min() < len(rows) and (step < component).any():
        component = np.minimum(component, step)
    same = [x.component_id == (component[x.vec_id] if x.vec_id < 5000 else x.vec_id) for x in found]
    assert sum(same) >= 0.99 * len(same)


def test_near_vectors_with_null_and_repeated_ids(spark):
    rows = [(3, [1.0, 0.0], 1, "x", 0), (3, [0.0, 1.0], 1, "x", 0), (None, [1.0, 0.01], 1, "x", 0), (None, [-1.0, 0.0], 1, "x", 0)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS))
    assert sorted((x.vec_id or 0, x.n_links, x.component_id or 0) for x in found.collect()) == [
        (0, 0, 0), (0, 1, 3), (3, 0, 3), (3, 1, 3)]
    assert near_vectors.near_duplicate_vectors(found.limit(0).selectExpr("vec_id", "array(1.0D) embedding")).count() == 0


def plain_terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_ranking(docs, items, k):
    counts = {i: Counter(plain_terms(text)) for i, text in docs}
    total, length = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    ranking = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 25 + 75 * c.total() * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in plain_terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        ranking += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k])]
    return ranking


@pytest.mark.parametrize("item_bytes", [2 << 20, 200])  # the second takes several passes
def test_ranking_equals_plain_one(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical, "SCORES_AT_ONCE", 100)
    r = random.Random(4)
    words = ["the", "The", "a", "É", "é", "straße", "x1", "42", "日本語", "é", "\xa0", "it's", *[f"w{i}" for i in range(60)]]
    def text(n):
        return "".join(r.choice(words) + r.choice([" ", "  ", "\n", ", ", "-", "_", "\x7f", "\x00"]) for _ in range(n))
    docs = [(i, text(r.randrange(1, 60))) for i in range(200)]
    docs += [(i + 300, docs[i % 4][1]) for i in range(40)] + [(900, None), (901, ""), (902, " -_"), (903, text(30_000)), (904, "the")]
    items = [(i, text(r.randrange(1, 25))) for i in range(30)] + [(50, None), (51, "..."), (52, "nowhere"), (53, "the the THE")]
    found = lexical.rank_documents(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, n string, tf int").repartition(4),
                                   spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 10))


def test_ranking_of_nothing_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "red fish"), (1, "red fish"), (None, "red"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "fish"), (None, "blue")], "item_id long, text string")
    found = [(x.item_id, x.rank, x.doc_id) for x in lexical.rank_documents(docs, items).collect()]
    assert sorted(found, key=str) == [(7, 1, 1), (7, 2, 1), (None, 1, 2)]
    assert lexical.rank_documents(docs.limit(0), items).count() == 0
    assert lexical.rank_documents(docs, items.limit(0)).count() == 0
