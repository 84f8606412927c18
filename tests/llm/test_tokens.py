"""Byte-pair encoding against tiktoken, and packing against its own promises."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import bpe, packing

PARTS = [" ", "  ", "\n", "\t", "a", "ab", "the", "ing", "'s", "é", "漢字", "😀", "1", "23", ".", "!!", "\x1c", "\xa0",
         "\x85", "​", "TH", "zzzzzzz", "-----", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts(n):
    r = random.Random(3)
    return ["", " ", "a" * 50_000, "".join(r.choices("abcdefghinort", k=50_000)),
            *("".join(r.choices(PARTS, k=r.randint(1, 15))) for _ in range(n))]


def test_encoding_equals_tiktoken_and_round_trips(rank_file, reference):
    encoder = bpe.load_encoder(rank_file)
    texts = odd_texts(5000)
    coded = [np.frombuffer(encoder.encode(text), np.uint32).tolist() for text in texts]
    assert coded == reference.encode_ordinary_batch(texts)
    lists = pa.array([None, *coded, []], pa.list_(pa.int32()))
    whole = bpe.decode_lists(lists, rank_file).to_pylist()
    assert whole == [b"", *(text.encode() for text in texts), b""]
    assert bpe.decode_lists(lists[2:9], rank_file).to_pylist() == whole[2:9]
    assert bpe.decode_lists(lists[:0], rank_file).to_pylist() == []


@pytest.mark.parametrize("unknown", [-1, 10 ** 6, None])
def test_ids_outside_the_vocabulary_are_an_error(rank_file, unknown):
    with pytest.raises((ValueError, IndexError)):
        bpe.decode_lists(pa.array([[5, unknown]], pa.list_(pa.int32())), rank_file)


def test_encoding_columns(spark, rank_file, reference):
    texts = [*odd_texts(50), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    ids = rows.select("*", bpe.encode_text(F.col("text"), rank_file).alias("ids"))
    for row in ids.select("*", bpe.decode_ids(F.col("ids"), rank_file).alias("back")).collect():
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    assert ids.limit(0).count() == 0


def test_balance_fills_every_sequence():
    sizes = np.array([1023, 700, 700, 700, 3, 3, 3, 1, 1, 500, 211])
    placed = packing.balance(sizes, 1024)
    filled, covered = defaultdict(list), defaultdict(list)
    for piece, done, size, sequence, offset in placed:
        filled[sequence].append((offset, size))
        covered[piece].append((done, size))
    for parts in [*filled.values(), *covered.values()]:
        at = 0
        for start, size in sorted(parts):
            assert start == at
            at += size
    assert [sum(s for _, s in covered[i]) for i in range(len(sizes))] == sizes.tolist()
    lengths = [sum(s for _, s in parts) for parts in filled.values()]
    assert all(n & (n - 1) == 0 for n in lengths) and lengths.count(1024) == sizes.sum() // 1024


def test_packed_documents_hold_every_token_once(spark, rank_file, reference):
    texts = [*odd_texts(60), None, None]
    rows = [(i if i % 9 else None, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = packing.pack_documents(docs, rank_file).collect()
    back, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        assert len(p.ids) == 4 * p.length
        back[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, _ in rows:
        if doc_id is not None:
            ids = np.frombuffer(b"".join(ids for _, ids in sorted(back[doc_id])), "<u4").tolist()
            assert ids == [*reference.encode_ordinary(text or ""), 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0
    assert sum(p.length for p in packed) == sum(len(reference.encode_ordinary(t or "")) + 1 for t in texts)
    assert packing.pack_documents(docs.limit(0), rank_file).count() == 0


def test_packing_ids_equal_the_tokenizers_library(rank_file):
    """Also for texts that hold the end token's name, which is ordinary text there."""
    library = Tokenizer.from_file(rank_file.replace(".tiktoken", ".json"))
    library.encode_special_tokens = True
    words = packing.load_tokenizer(rank_file).words
    texts = ["before<|endoftext|>after", *odd_texts(500)[4:]]
    assert [np.frombuffer(words.encode(text), "<u4").tolist() for text in texts] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
