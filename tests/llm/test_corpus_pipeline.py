"""Stages of the corpus pipeline on repeated and missing ids, odd texts and
clashing column names, and the pipeline as a whole."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm import queries, store
from postpulse.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "site", len(text)) for i, text in rows], SCHEMA).repartition(3)


def left(docs):
    return sorted(((r.doc_id or 0, r.text) for r in docs.collect()))


def test_exact_copies_leave_one_row_of_each_text(spark):
    docs = documents(spark, [(1, "same"), (1, "same"), (1, "other"), (None, "same"), (None, "alone"), (None, "alone"), (2, "x"), (3, "X")])
    for given in (docs, stored(docs, "test-documents")):
        found = corpus_pipeline.drop_exact_copies(spark, given, "")
        assert found.columns == docs.columns
        assert left(found) == [(0, "alone"), (1, "other"), (1, "same"), (3, "X")]


def test_near_copies_leave_one_row_of_each_group(spark):
    r = random.Random(1)
    base = [f"w{r.randrange(10 ** 6)}" for _ in range(400)]
    text, near = " ".join(base), " ".join([*base[:200], "other", *base[201:]])
    docs = documents(spark, [(5, text), (3, near), (3, near), (5, "nothing like the others at all"), (None, text),
                             (None, "a text without an id"), (None, "a text without an id")])
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    assert left(found) == [(0, "a text without an id"), (3, near), (5, "nothing like the others at all")]


def test_quality_drops_rows_not_ids(spark, scratch):
    r = random.Random(2)

    def text(bad):
        return " ".join("".join(r.choices("abcdefgh", k=5)) + "###" * bad for _ in range(60))

    rows = [(i, text(i % 2)) for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    odd = [(1000, text(0)), (1000, text(1)), (None, text(0)), (None, text(1))]
    found = corpus_pipeline.keep_good(spark, documents(spark, rows + odd), scratch)
    assert left(found) == sorted((i or 0, t) for i, t in rows + odd if "#" not in t)


def test_columns_named_like_the_key_stay(spark, scratch):
    spark.createDataFrame([(1, 1, "x"), (2, 0, "y")], "doc_id long, quality int, id string").write.parquet(f"{scratch}/labels.parquet")
    docs = documents(spark, [(1, "a text"), (2, "A text"), (3, "b")]).withColumn("row_key", F.lit("mine"))
    for stage, kept in ((corpus_pipeline.keep_good, None), (corpus_pipeline.drop_exact_copies, 2), (corpus_pipeline.drop_near_copies, 2)):
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns and {r.row_key for r in found.collect()} == {"mine"}
        assert kept is None or found.count() == kept


def test_personal_data_and_packing_of_odd_texts(spark):
    # Made-up text with an invented address.
    docs = documents(spark, [(1, "write to jane@example.org today"), (2, ""), (None, "plain")])
    docs = docs.union(spark.createDataFrame([(4, None, None, None, None)], SCHEMA))
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert "jane" not in texts[1] and texts[1].endswith("today") and (texts[2], texts[None]) == ("", "plain")
    packed = corpus_pipeline.pack(spark, clean, "").collect()
    assert {r.doc_id for r in packed} == {1, 2, None, 4}
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in packed if r.doc_id == 2] == [[0]]


def test_whole_pipeline_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    rows = packed.collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024
    kept = {r.doc_id for r in queries.document_quality(spark, sf0001).where("keep").collect()}
    assert {r.doc_id for r in rows} <= kept


def test_query_columns_and_repeated_rows(spark, sf0001, scratch, monkeypatch):
    """Also with every table too large to broadcast."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs.union(docs.limit(20)).write.parquet(f"{scratch}/documents.parquet")
    found = queries.exact_copies(spark, scratch)
    assert found.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"), ("text_sha256", "string")]
    want = sorted(found.collect())
    assert len(want) == docs.count() + 20
    assert sum(r.kept for r in want) == len({r.text_sha256 for r in want}) and all(r.doc_id == r.keep_id for r in want if r.kept)
    monkeypatch.setattr(store.broadcast_if_small, "__defaults__", (0,))
    assert sorted(queries.exact_copies(spark, scratch).collect()) == want
    columns = {"lexical_matches": ["item_id", "rank", "doc_id", "score"], "near_vectors": ["vec_id", "n_links", "component_id", "kept"],
               "vector_codes": ["vec_id", "code", "error", "label_error", "codebooks_sha256"],
               "nearest_vectors": ["query_id", "rank", "vec_id", "score"]}
    assert {name: getattr(queries, name)(spark, sf0001).columns for name in columns} == columns
