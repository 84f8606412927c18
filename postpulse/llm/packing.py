"""Pack tokenised documents into training sequences of even cost and no padding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bpe import SPLIT_PATTERN, Words, read_ranks

SEQUENCE_TOKENS = 1024
CACHED_WORDS = 300_000  # per Python worker, about 60 MB
MODEL_WIDTH = 4096  # of the model to be trained; sets how much attention weighs against the rest
SCHEMA = pa.schema({"start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(),
                    "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()})


class Tokenizer:
    """Ids of whole texts, with the words seen so far kept."""

    def __init__(self, rank_file: str):
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file),
                                          special_tokens={})
        self.words = Words(self.encode_word, CACHED_WORDS)

    def encode_word(self, word: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()


@lru_cache(2)
def load_tokenizer(rank_file: str) -> Tokenizer:
    """One tokenizer for each Python worker."""
    return Tokenizer(rank_file)


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Training cost of a piece in tokens: linear layers plus attention, which
    grows with the square of the length."""
    return tokens * (1 + tokens / (6 * MODEL_WIDTH))


def balance(sizes: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place pieces shorter than ``length`` into sequences and fill all of them.

    Returns (piece, tokens before it in the piece, tokens, sequence, offset).
    Pieces go in descending order to the cheapest sequence that has room for
    them. When none has, the roomiest takes what it can and the rest of the
    piece moves on. What doesn't fill a whole sequence goes to shorter ones
    whose lengths are powers of two.
    """
    total = int(sizes.sum())
    rest = total % length
    room = np.array([length] * (total // length) + [1 << i for i in range(rest.bit_length())[::-1] if rest >> i & 1])
    used, spent, placed = np.zeros(len(room), np.int64), np.zeros(len(room)), []
    for piece in np.argsort(-sizes, kind="stable"):
        done, size = 0, int(sizes[piece])
        while done < size:
            fits = room >= size - done
            at = int(np.where(fits, spent, np.inf).argmin() if fits.any() else room.argmax())
            part = min(size - done, int(room[at]))
            placed.append((int(piece), done, part, at, int(used[at])))
            room[at] -= part
            used[at] += part
            spent[at] += cost(part)
            done += part
    return placed


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null text is empty.
    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, the piece's little-endian unsigned 32-bit ids. Long documents fill
    sequences of their own; what is left of each batch of documents is packed
    together, so nothing is shuffled and a task holds one batch at a time.
    ``rank_file`` must be readable under that path on every node.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_tokenizer(rank_file).words
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = [words.encode(text.as_py() or "") + end for text in batch.column(1)]
            tokens = np.array([len(x) // 4 for x in ids])
            rests = np.flatnonzero(tokens % length)
            pieces = []
            for doc in np.flatnonzero(tokens >= length):
                for start in range(0, int(tokens[doc]) - length + 1, length):
                    pieces.append((int(doc), start, length, next_id, 0))
                    next_id += 1
            placed = balance(tokens[rests] % length, length)
            whole = tokens[rests] // length * length
            pieces += [(int(rests[p]), int(whole[p]) + done, size, next_id + at, offset)
                       for p, done, size, at, offset in placed]
            next_id += max((at for *_, at, _ in placed), default=-1) + 1
            for at in range(0, len(pieces), 4096):
                doc, start, size, sequence, offset = map(list, zip(*pieces[at:at + 4096]))
                columns = [start, size, tokens[doc].tolist(), sequence, offset,
                           [ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, size)]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)),
                     *(pa.array(c, f.type) for c, f in zip(columns, SCHEMA))], [id_col, *SCHEMA.names])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        pack, f"`{id_col}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
