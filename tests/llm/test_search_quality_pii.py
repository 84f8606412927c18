"""Nearest vectors, document quality and personal data."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import pii, quality, topk
from postpulse.llm.queries import document_quality


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 300)
    monkeypatch.setattr(topk, "CUT_SAMPLE", 500)
    r = np.random.default_rng(1)
    vectors = r.normal(0, 0.1, (1200, 6)).astype(np.float32)
    vectors[100:400] = vectors[100]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [], "x"), (5040, [0.1, None] * 3, "x"), (5060, [float("nan")] * 6, "x"),
           (5080, [float("inf")] * 6, "x"), (None, [9.0] * 6, "x"), (5100, [1.0, 2.0], "x"), (5101, [1.0, 2.0], "x"), (7, rows[7][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(4)
    found = {}
    for x in topk.exact_top_k(table, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    truth = {5100: [(1, 5101, 64 * 64 + 128 * 128)]}
    for q in range(0, 1200, 20):
        best = sorted((-int(s), i) for i, s in [*enumerate(whole @ whole[q]), (7, whole[7] @ whole[q])] if i != q)[:20]
        truth[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert {q: sorted(x) for q, x in found.items()} == truth
    assert topk.exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_large_components_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 10)
    rows = [(i % 40, [float(2 ** 30 + i), 1.0 - i % 3]) for i in range(50)] + [(90, [-float(2 ** 30), 2.0])]
    found = topk.exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 45 == 0, 4, scale=1)
    truth = []
    for n, (q, v) in enumerate(rows):
        if q % 45 == 0:
            scores = sorted((-sum(int(x) * int(y) for x, y in zip(v, w)), i) for m, (i, w) in enumerate(rows) if m != n)
            truth += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:4])]
    assert len(truth) == 12 and max(abs(t[3]) for t in truth) > 2 ** 60
    assert sorted(map(tuple, found.collect())) == sorted(truth)


def test_quality_on_held_out_labels(spark, data_root):
    """Fitted on every second labelled document, judged on the others."""
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    unseen = labels.where(~half).select("doc_id", F.col("quality").alias("label"))
    judged = quality.judge_quality(docs, labels.where(half)).where("keep").select("doc_id").join(unseen, "doc_id")
    good, bad = unseen.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    kept_good, kept_bad = judged.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    assert kept_good >= 0.995 * good and kept_bad <= 0.03 * bad


def test_sparse_sites_count_as_average_and_odd_rows_get_a_verdict(spark):
    r = random.Random(1)

    def word():
        return "".join(r.choices("abcdefgh", k=5))

    rows = []
    for i in range(600):
        bad = r.random() < (0.9 if i % 3 == 0 else 0.05)
        text = " ".join(word() + ("###" if bad else "") for _ in range(60))
        rows.append((i, text, "bad site" if i % 3 == 0 else "good site", "en", int(not bad)))
    rows += [(1000, rows[1][1], "new site", None, None), (1001, None, None, None, None), (1001, "", None, "en", None), (None, "a", "good site", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n int").drop("n")
    labels = spark.createDataFrame([(x[0], x[4]) for x in rows if x[4] is not None], "doc_id long, quality int")
    found = quality.judge_quality(docs, labels)
    site = {(x.doc_id): x.site_quality for x in found.collect()}
    assert found.count() == len(rows)
    assert site[0] < 0.3 < site[1000] < 0.85 < site[1]
    assert {x.keep for x in quality.judge_quality(docs, labels.where("quality = 1")).collect()} == {True}
    assert quality.judge_quality(docs.limit(0), labels).count() == 0


def plain_posteriors(rows):
    """Site and section quality of (id, site, section, evidence) rows, from their definition."""
    def strength(groups):  # of (documents, mean, prior)
        n = sum(g[0] for g in groups)
        within = sum(g[0] * g[2] * (1 - g[2]) for g in groups) / n
        chance = sum(g[2] * (1 - g[2]) for g in groups) / n
        spread = sum(g[0] * (g[1] - g[2]) ** 2 for g in groups) / n
        return min(1e6, max(1.0, within / max(spread - chance, 1e-9) - 1))

    sites, sections = {}, {}
    for _, site, section, evidence in rows:
        sites.setdefault(site, []).append(evidence)
        sections.setdefault((site, section), []).append(evidence)
    overall = sum(r[3] for r in rows) / len(rows)
    k = strength([(len(v), sum(v) / len(v), overall) for v in sites.values()])
    prior = {site: (sum(v) + k * overall) / (len(v) + k) for site, v in sites.items()}
    m = strength([(len(v), sum(v) / len(v), prior[site]) for (site, _), v in sections.items()])
    found = {}
    for i, site, section, own in rows:
        site_quality = (sum(sites[site]) - own + k * overall) / (len(sites[site]) - 1 + k)
        of_section = sections[site, section]
        found[i] = site_quality, (sum(of_section) - own + m * site_quality) / (len(of_section) - 1 + m)
    return found


def test_words_alone_tell_good_from_bad_and_posteriors_follow_their_definition(spark):
    r = random.Random(2)
    common, good, bad = (["".join(r.choices("abcdefgh", k=5)) for _ in range(n)] for n in (200, 60, 60))
    rows = [(i, " ".join(r.choices(common, k=30) + r.choices(bad if i % 4 == 0 else good, k=8)), f"s{r.randrange(9) * (i % 4 > 0)}",
             r.choice("xyz")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)], "doc_id long, quality int")
    found = {x.doc_id: x for x in quality.judge_quality(docs, labels).collect()}
    assert sum(found[i].keep == (i % 4 > 0) for i in range(800, 1200)) >= 390
    truth = plain_posteriors([(i, site, section, found[i].evidence) for i, _, site, section in rows])
    assert all((x.site_quality, x.section_quality) == pytest.approx(truth[i], rel=1e-6) for i, x in found.items())


# Invented values in every form that the strict patterns take or refuse.
TEXTS = ["", "mail a.b@c.example.com_x@d.org, @x.com a@b a@@b.com z@q.r.", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1.2.3 12345.1.1.1.1",
         "4111 1111 1111 1111 and 4111-1111-1111-1112 then 411111111111 1111 0 0 0 0 0 0 0 0 0 0 0 0", "+1 (017) 555-7713. +12 +1-2-3-4-5-6-7-8-9- x +1(((9",
         "+4111111111111111 é😀 b@c.de 10.0.0.1", "@" * 50 + "a@b.c" * 20]


def plain_strict(text):
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and pii.luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_strict_spans_equal_plain_patterns():
    r = random.Random(1)
    parts = ["a", "1", "23", "4111", "1111", "255", "0", ".", "-", " ", "@", "+", "(", ")", "_", "é", "b.c"]
    for text in TEXTS + ["".join(r.choices(parts, k=r.randint(1, 40))) for _ in range(20_000)]:
        assert sorted(pii.strict_spans(text)) == sorted(plain_strict(text)), text


def test_long_runs_take_linear_time():
    for unit in ("1", "a", "1.", "a@", "+1 ", "(1", "@", "a.", "1-", "0 0"):
        assert list(pii.strict_spans(unit * 60_000)) is not None
        assert list(pii.proposals(unit * 20_000)) is not None


@pytest.fixture(scope="module")
def judge(spark):
    return pii.train_judge(spark)


def test_judge_on_unseen_examples(judge):
    rows = pii.training_examples(3000, seed=99)
    chosen = [label for _, kind, features, label in rows if judge.score(features) >= judge.thresholds[kind]]
    assert sum(chosen) >= 0.97 * len(chosen)
    assert sum(chosen) >= 0.6 * sum(label for *_, label in rows)


def test_judge_adds_loose_forms_and_leaves_plain_numbers(judge):
    text = "call me on (017) 555-7713 or write to jane(at)example.org, not order 1234-5678-1234-5678 of 2024-03-01 at 10:20:30"
    assert [(k, text[a:b], strict) for k, a, b, strict in judge.spans(text)] == [
        ("phone", "(017) 555-7713", False), ("email", "jane(at)example.org", False)]


@pytest.mark.parametrize("cue, value, kind", [  # all values are made up for the test
    ("from server", "2001:db8::1", "ip"), ("the host", "fe80::1", "ip"), ("ip", "fd12:3456:789a::42", "ip"),
    ("Telefon", "030 12345678", "phone"), ("téléphone :", "01 23 45 67 89", "phone"), ("call me on", "5551234567", "phone"),
    ("teléfono", "912 34 56 78", "phone"), ("Handy:", "0171/1234567", "phone"),
    ("write to", "jane(AT)example.org", "email"), ("contact", "jane [AT] example [DOT] org", "email")])
def test_judge_finds_short_addresses_and_national_numbers(judge, cue, value, kind):
    text = f"some words and {cue} {value}, then more"
    assert [(k, text[a:b]) for k, a, b, _ in judge.spans(text)] == [(kind, value)]


def test_judge_leaves_numbers_and_names_that_look_alike(judge):
    assert judge.spans("order 5551234567, invoice 0301 234567, pages 01 23 45 67 89, item abc::def and version 10::20 of it") == []


def test_personal_data_columns(spark, judge):
    rows = spark.createDataFrame([(1, "x 10.0.0.1 y b@c.de"), (2, None), (3, ""), (4, "+4111111111111111!")], "doc_id long, text string")
    got = {r.doc_id: r for r in rows.select("doc_id", pii.find_personal_data(F.col("text"), judge).alias("s"),
                                           pii.redact_personal_data(F.col("text"), judge).alias("t")).collect()}
    assert [tuple(s) for s in got[1].s] == [("ip", 2, 10, True), ("email", 13, 19, True)]
    assert [got[i].t for i in (1, 2, 3, 4)] == ["x [IP] y [EMAIL]", None, "", "+[CARD]!"]
    assert got[2].s == [] == got[3].s


def test_every_document_is_judged(spark, sf0001):
    assert document_quality(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
