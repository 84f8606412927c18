"""Byte-level byte-pair encoding and decoding in linear time.

A text is cut by the split pattern of the vocabulary and each piece is encoded
by itself. The bytes of a piece are read as Latin-1 characters, so an
Aho-Corasick automaton over the vocabulary finds every token at every offset
in one pass. The encoder then takes the longest token at each offset and falls
back to shorter ones, keeping only neighbours that merging would leave apart.
A prefix of a piece has one encoding only, so an offset that failed once never
has to be tried again, and the work stays linear in the length of the piece.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a visible character always begins a piece, so texts can be
# cut there first and the words in between looked up.
WORD_START = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r" (?:\s|\Z)")

CACHED_WORDS = 700_000   # per Python worker, about 140 MB
CACHED_LENGTH = 48       # longer words are encoded anew each time


class Words(dict):
    """Token ids (unsigned 32-bit, machine order) of words that follow a space, encoded when first seen."""

    def __init__(self, encode_word: Callable[[str], bytes], limit: int):
        super().__init__()
        self.limit = limit
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(" " + word)
        if len(word) <= CACHED_LENGTH and len(self) < self.limit:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        first, *rest = WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self.encode_word(first) + b"".join(map(self.__getitem__, rest))


class BytePairEncoder:
    """Encodes as greedy rank-order merging does; ``ranks`` maps token bytes to ids."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.rank = {token.decode("latin-1"): i for token, i in ranks.items()}
        self.pieces = regex.compile(split_pattern).findall
        self.automaton = ahocorasick.Automaton()
        # The automaton tries the branches of a node in the order they were added: common ones first.
        for token in sorted(self.rank, key=lambda t: (len(t) == 1, self.rank[t])):
            if len(token) == 1 or len(self._parts(token)) == 2:  # else no merging ever makes it
                self.automaton.add_word(token, (1 - len(token), token))
        self.automaton.make_automaton()
        self.edges = lru_cache(None)(self._edges)
        self.shorter = lru_cache(None)(self._shorter)
        self.compatible = lru_cache(1 << 18)(self._compatible)
        self.short_piece = lru_cache(1 << 17)(self.encode_piece)
        self.words = Words(self.encode_word, CACHED_WORDS)

    def _parts(self, token: str) -> list[str]:
        """What merging has left of the token's bytes just before the last merge."""
        parts = list(token)
        while len(parts) > 2:
            joined = [self.rank.get(a + b, len(self.rank)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(self.rank):
                break
            at = joined.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: str, side: int) -> list[tuple[str, float, float]]:
        """The tokens that stand at one end (0 left, -1 right) while ``token``
        is merged together, each with the rank that makes it and the rank
        that absorbs it."""
        found, absorbed = [], float("inf")
        while len(token) > 1:
            found.append((token, self.rank[token], absorbed))
            absorbed = self.rank[token]
            token = self._parts(token)[side]
        return [*found, (token, -1, absorbed)]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the boundary between two tokens alone.

        It doesn't if two tokens that face each other across the boundary at
        the same time join before either is absorbed on its own side; of equal
        merges the leftmost goes first.
        """
        for a, a_made, a_gone in self.edges(left, -1):
            for b, b_made, b_gone in self.edges(right, 0):
                joined = self.rank.get(a + b)
                if (joined is not None and joined < a_gone and joined <= b_gone
                        and max(a_made, b_made) < min(a_gone, b_gone)):
                    return False
        return True

    def _shorter(self, token: str) -> str | None:
        """The longest other token that ``token`` starts with."""
        for end in range(len(token) - 1, 0, -1):
            if self.automaton.exists(token[:end]):
                return token[:end]
        return None

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 characters of its bytes."""
        if piece in self.rank:
            return [self.rank[piece]]
        longest: list[str | None] = [None] * len(piece)
        for end, (back, token) in self.automaton.iter(piece):
            longest[end + back] = token  # ends only grow, so the longest comes last
        path: list[str] = []
        at, dead, token, compatible = 0, set(), longest[0], self.compatible
        while at < len(piece):
            end = at + len(token)
            if end not in dead and (not path or compatible(path[-1], token)):
                path.append(token)
                at, token = end, longest[end] if end < len(piece) else None
                continue
            token = self.shorter(token)
            while token is None:  # no token works here: give up this offset and shorten the one before
                dead.add(at)
                last = path.pop()
                at -= len(last)
                token = self.shorter(last)
        return [self.rank[token] for token in path]

    def encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in [word] if word[1:].isalpha() and word[0] == " " else self.pieces(word):
            encode = self.short_piece if len(piece) <= CACHED_LENGTH else self.encode_piece
            ids += encode(piece.encode("utf-8").decode("latin-1"))
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as unsigned 32-bit numbers in the machine's byte order."""
        return self.words.encode(text)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and their ids. A rank file has one base64 token and its id per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


@lru_cache(2)
def load_encoder(rank_file: str) -> BytePairEncoder:
    """One encoder for each Python worker."""
    return BytePairEncoder(read_ranks(rank_file))


@lru_cache(2)
def load_token_bytes(rank_file: str) -> pa.Array:
    """The bytes of every token at the place of its id; null where no token has the id."""
    tokens = {i: token for token, i in read_ranks(rank_file).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


def encode_text(text: Column, rank_file: str) -> Column:
    """Token ids (array<int>) of a text column; a null or empty text gives an empty list.

    ``rank_file`` must be readable under that path on every node.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(rank_file)
        ids = [encoder.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def decode_lists(lists: pa.Array, rank_file: str) -> pa.Array:
    """The bytes that each list of ids stands for; a null list gives none."""
    tokens = load_token_bytes(rank_file).take(lists.flatten())
    if tokens.null_count:
        raise ValueError("an id stands for no token")
    if not len(tokens):
        return pa.array([b""] * len(lists), pa.binary())
    # The tokens' bytes already lie one after another; only the bounds between texts are new.
    _, bounds, data = tokens.buffers()
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    ends = np.frombuffer(bounds, np.int64)[np.concatenate(([0], np.cumsum(lengths)))]
    return pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data]).cast(pa.binary())


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The bytes (binary) that a list of token ids stands for; null gives no bytes.

    Ids can cut a character in two, hence bytes; cast to string when whole.
    An id outside the vocabulary is an error.
    """
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, rank_file)

    return decode(ids)
