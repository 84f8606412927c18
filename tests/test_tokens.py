"""Token ids against the tokenizer library that reads the same file."""

import os
import random

import pytest
from tokenizers import Tokenizer

from postpulse.operators.tokens import Vocabulary, tokenize_fixed
from postpulse.plans import queries as Q
from postpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def fixed(ids, pad=49407):
    ids = [49406, *ids[:126], 49407]
    return ids + [pad] * (128 - len(ids)), [1] * len(ids) + [0] * (128 - len(ids))


def test_whole_texts_equal_the_library(path, library):
    vocabulary, r = Vocabulary.read(path), random.Random(3)
    # Made-up texts of awkward characters: composed and split accents, sigmas, long s, joiners, odd spaces, added tokens.
    pieces = ["é", "é", "ΟΔΟΣ", "Σ", "İ", "ß", "ſ", "'S", "'ll", "'", "12", "½", "中文字", "한국", "😀‍👍", "　", "\xa0", "\x1c", "\x85",
              "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "̸", "!!!", "...", "the", "internationalization", "_", " ", "\n", "\x00"]
    texts = ["".join(r.choices(pieces, k=r.randrange(1, 12))) for _ in range(3000)]
    texts += ["", " ", "i love café", "lol" * 5000, "aaaa" * 4000, "ab" * 3001]
    for text in texts:
        got = [i for word in vocabulary.words(text) for i in vocabulary.encode(word)]
        assert got == library.encode(text, add_special_tokens=False).ids, repr(text[:80])


def test_samples_equal_the_library(spark, sf001, library):
    texts = {r.example_id: r.text for r in read_table(spark, sf001, "training_examples").collect()}
    found = Q.tokenize_fixed(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.input_ids, r.attention_mask) == fixed(library.encode(texts[r.example_id], add_special_tokens=False).ids, 0)
    samples = Q.encode_training_set(spark, sf001)
    labels = {r.example_id: (r.split, r.label_index) for r in Q.prepare_training_data(spark, sf001).collect()}
    assert {r.example_id: (r.split, r.label_index) for r in samples.collect()} == labels
    assert all((r.input_ids, r.attention_mask) == fixed(library.encode(texts[r.example_id], add_special_tokens=False).ids)
               for r in samples.collect())
    assert samples.columns == ["example_id", "split", "input_ids", "attention_mask", "label_index"]


def test_empty_and_long_texts(spark, path, library):
    rows = [(1, ""), (2, None), (3, "i love café"), (4, "one two " * 5000), (5, "x" * 9000)]
    found = tokenize_fixed(spark.createDataFrame(rows, "example_id long, text string"), path).collect()
    assert {r.example_id: (r.input_ids, r.attention_mask) for r in found} == {
        i: fixed(library.encode(text or "", add_special_tokens=False).ids) for i, text in rows}
    assert found[0].input_ids != [] and sum(next(r for r in found if r.example_id == 3).attention_mask) == 5
