"""Token ids for training texts, from a vocabulary of merges with end-of-word marks.

Each distinct word of the whole set is encoded once; its ids are then joined back
to every place where it stands.
"""

from __future__ import annotations

import json
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import materialize

START, END = "<|startoftext|>", "<|endoftext|>"
LENGTH = 128
WORD_END = "</w>"


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: its own if
    Latin-1 shows it, else the next free one from 256 on."""
    shown = [33 <= b <= 126 or 161 <= b <= 255 and b != 173 for b in range(256)]
    return [chr(b) if shown[b] else chr(256 + shown[:b].count(False)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file defines: ids, merges by rank, tokens matched as they are, and the word pattern."""
    ids: dict[str, int]
    rank: dict[tuple[str, str], int]
    added: dict[str, int]
    word: regex.Pattern
    characters: list[str]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        return cls(spec["model"]["vocab"], {tuple(pair): i for i, pair in enumerate(spec["model"]["merges"])},
                   {t["content"]: t["id"] for t in spec["added_tokens"]}, regex.compile(pattern), byte_characters())

    def words(self, text: str) -> list[str]:
        """A text's words in normal form. Added tokens count as words; no other word can look like one."""
        found = []
        for part in regex.split("({})".format("|".join(map(regex.escape, self.added))), text):
            if part in self.added:
                found.append(part)
            elif part:
                # Letters are lowered one by one, so that a sigma is the same everywhere in a word.
                plain = "".join(map(str.lower, regex.sub(r"\s+", " ", unicodedata.normalize("NFC", part))))
                found += self.word.findall(plain)
        return found

    def encode(self, word: str) -> list[int]:
        """Ids of one word: its neighbouring symbols merge in the order of their
        ranks, the leftmost of equal ones first."""
        if word in self.added:
            return [self.added[word]]
        parts: list[str | None] = [self.characters[b] for b in word.encode("utf-8")]
        parts[-1] += WORD_END
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(self.rank[pair], at, *pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.rank]
        heapify(waiting)
        while waiting:
            _, at, left, right = heappop(waiting)
            gone = after[at]
            if parts[at] != left or gone == len(parts) or parts[gone] != right:
                continue  # one of the two has merged with another neighbour meanwhile
            parts[at], parts[gone] = left + right, None
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                if a >= 0 and b < len(parts) and (parts[a], parts[b]) in self.rank:
                    heappush(waiting, (self.rank[parts[a], parts[b]], a, parts[a], parts[b]))
        return [self.ids[part] for part in parts if part is not None]


@lru_cache(2)
def load_vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each Python worker."""
    return Vocabulary.read(path)


def split_words(text: Column, tokenizer_file: str) -> Column:
    """The words of a text (array<string>); null counts as empty."""
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        words = load_vocabulary(tokenizer_file).words
        return pa.array([words(text.as_py() or "") for text in texts], pa.list_(pa.string()))

    return split(text)


def encode_words(word: Column, tokenizer_file: str) -> Column:
    """The ids (array<int>) of single words."""
    @F.arrow_udf("array<int>")
    def encode(words: pa.Array) -> pa.Array:
        ids = load_vocabulary(tokenizer_file).encode
        return pa.array([ids(word.as_py()) for word in words], pa.list_(pa.int32()))

    return encode(word)


def tokenize_fixed(texts: DataFrame, tokenizer_file: str, id_col: str = "example_id", text_col: str = "text",
                   length: int = LENGTH, pad_id: int | None = None) -> DataFrame:
    """Adds ``input_ids`` (``length`` ids: start, the text's first ones, end, and
    ``pad_id`` as padding, by default the end id again) and ``attention_mask`` (1 up to the end, then 0).

    ``id_col`` must be unique. ``tokenizer_file`` must be readable on every node.
    """
    added = load_vocabulary(tokenizer_file).added
    start, end = F.array(F.lit(added[START])), F.array(F.lit(added[END]))
    # Every word gives an id at least, so later words can't get into the result.
    words = materialize(texts.select(id_col, F.slice(split_words(F.col(text_col), tokenizer_file), 1, length - 2).alias("words")))
    placed = words.select(id_col, F.posexplode("words").alias("at", "word"))
    coded = materialize(placed.select("word").distinct().select("word", encode_words(F.col("word"), tokenizer_file).alias("ids")))
    in_order = F.array_sort(F.collect_list(F.struct("at", "ids")))
    joined = placed.join(coded, "word").groupBy(id_col).agg(F.flatten(in_order["ids"]).alias("_ids"))
    body = F.slice(F.coalesce("_ids", F.array().cast("array<int>")), 1, length - 2)
    used = F.size(body) + 2
    return texts.join(joined, id_col, "left").withColumns({
        "input_ids": F.concat(start, body, end, F.array_repeat(end[0] if pad_id is None else F.lit(pad_id), length - used)),
        "attention_mask": F.concat(F.array_repeat(F.lit(1), used), F.array_repeat(F.lit(0), length - used))}).drop("_ids")
