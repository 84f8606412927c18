"""Exact and near duplicates against brute force."""

import random
from collections import defaultdict

import xxhash

from postpulse.llm import components, radix_dedup, simhash

DOCS = "doc_id long, text string, copy_keep string, row int"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def copied_texts():
    r = random.Random(5)
    head = "shared opening " * 200
    texts = ["", None, "A", "a", "É", "é", "x" * 64, "x" * 65, "x" * 1088, "x" * 1089, head, head + "one", head + "One",
             head + "two", "y" * 300_000, "y" * 300_000 + "z", "Y" * 300_000, "hot text"]
    return texts + ["hot text"] * 100 + r.choices(texts, k=60)


def test_exact_copies_equal_brute_force(spark):
    rows = [(i, text, "kept out", i) for i, text in enumerate(copied_texts())]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    found = radix_dedup.find_exact_copies(spark.createDataFrame(rows, DOCS).repartition(5))
    assert found.columns == ["doc_id", "text", "row", "copy_keep", "copy_count"]
    for row in found.collect():
        group = groups[lower(row.text)]
        assert (row.copy_keep, row.copy_count, row.row) == (max(group), len(group), row.doc_id)
    assert found.count() == len(rows)


def test_exact_copies_with_repeated_and_null_ids(spark):
    rows = [(1, "same"), (1, "same"), (1, "x" * 70 + "a"), (1, "x" * 70 + "b"), (None, "same"), (None, "alone"), (None, None)]
    found = radix_dedup.find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r.text or "")[-5:], r.copy_keep or 0, r.copy_count) for r in found.collect())
    assert got == [("", 0, 1), ("alone", 0, 1), ("same", 1, 3), ("same", 1, 3), ("same", 1, 3), ("xxxxa", 1, 1), ("xxxxb", 1, 1)]
    assert radix_dedup.find_exact_copies(found.limit(0)).count() == 0


def plain_simhash(text):
    words = [w for w in lower(text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_equal_plain_ones():
    for text in ["", " \n", "one", "One two", "one two three", "A b\tc d\n e f É é", "a a a a a a", "w\xa0x y z q"]:
        assert simhash.simhash(text.encode()) % 2 ** 64 == plain_simhash(text)
    long_text = " ".join(str(i % 977) for i in range(70_000))
    assert simhash.simhash(long_text.encode()) % 2 ** 64 == plain_simhash(long_text)


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_fingerprints_link_as_all_pairs_do(spark, monkeypatch):
    r = random.Random(2)
    prints = {0, 1, 7, 15}
    for _ in range(12):
        center = r.getrandbits(64)
        for _ in range(12):
            center ^= sum(1 << b for b in r.sample(range(64), r.randint(1, 4)))
            prints.add(center)
    signed = sorted(p - 2 ** 64 if p >= 2 ** 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    truth = smallest_reachable(signed, lambda a, b: ((a ^ b) % 2 ** 64).bit_count() <= 3)
    for block in (simhash.LIST_BLOCK, 2):  # the second splits every list into blocks
        monkeypatch.setattr(simhash, "LIST_BLOCK", block)
        links = simhash.link_fingerprints(table, "print")
        assert all(((x.a ^ x.b) % 2 ** 64).bit_count() <= 3 for x in links.collect())
        found = {x.node: x.component for x in components.connected_components(links, "a", "b").collect()}
        assert {p: found.get(p, p) for p in signed} == truth


def test_near_duplicate_groups(spark):
    r = random.Random(1)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(400)]
    near = [*base[:200], "other", *base[201:]]
    rows = [(5, " ".join(base)), (3, " ".join(near)), (9, " ".join(base).upper()), (4, "something else entirely here"),
            (8, ""), (7, None), (None, " ".join(base)), (None, "nobody knows this one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (4, 4), (8, 7), (7, 7), (None, 3), (None, None)}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(50, 50), (None, 3), (70, 60), (60, 70)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 100 for i in range(100, 161)}, **{i: 1 for i in range(1, 40)}, 60: 60, 70: 60}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
