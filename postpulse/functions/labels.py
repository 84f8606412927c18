"""Sentiment labels: names, indexes, the word-list labeller, percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.text import strip_edges

# Class names in class-index order: 0 NEGATIVE, 1 NEUTRAL, 2 POSITIVE.
LABEL_NAMES = ["NEGATIVE", "NEUTRAL", "POSITIVE"]
STANDARD_MAP = {name: i for i, name in enumerate(LABEL_NAMES)}

# The offline labeller's word lists.
POSITIVE_WORDS = ["love", "great"]
NEGATIVE_WORDS = ["hate", "awful", "bad"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_name(index: Column | str) -> Column:
    """Class index to its name; out-of-range or null gives null."""
    return F.try_element_at(F.array(*[F.lit(n) for n in LABEL_NAMES]), _col(index) + F.lit(1))


def standard_index(label: Column | str) -> Column:
    """Index of a standard name in any case; null for anything else."""
    key = F.upper(_col(label))
    out = None
    for name, i in STANDARD_MAP.items():
        out = (F.when(key == name, F.lit(i)) if out is None else out.when(key == name, F.lit(i)))
    return out


def is_missing_label(label: Column | str) -> Column:
    """Null, empty, Unicode-blank, or NaN in any case after trimming."""
    key = strip_edges(_col(label))
    return _col(label).isNull() | (key == "") | (F.upper(key) == "NAN")


def word_score(text: Column | str, positive: Sequence[str] = POSITIVE_WORDS,
               negative: Sequence[str] = NEGATIVE_WORDS, sep: str = " ") -> Column:
    """Positive minus negative tokens, splitting on single spaces; exact matching."""
    tokens = F.split(_col(text), sep)
    pos = F.array(*[F.lit(w) for w in positive])
    neg = F.array(*[F.lit(w) for w in negative])
    n_pos = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t)))
    n_neg = F.size(F.filter(tokens, lambda t: F.array_contains(neg, t)))
    return n_pos - n_neg


def word_label(text: Column | str, positive: Sequence[str] = POSITIVE_WORDS,
               negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """POSITIVE, NEGATIVE or NEUTRAL by the sign of the word score."""
    s = word_score(text, positive, negative)
    return (F.when(_col(text).isNull(), F.lit(None).cast("string"))
            .when(s > 0, F.lit("POSITIVE")).when(s < 0, F.lit("NEGATIVE"))
            .otherwise(F.lit("NEUTRAL")))


def share_pct(part: Column | str, total: Column | str) -> Column:
    """Percent rounded half up to 2 places, in integer arithmetic:
    ``((20000 * part + total) div (2 * total)) / 100``."""
    p, t = _col(part).cast("long"), _col(total).cast("long")
    num = F.lit(20000) * p + t
    den = F.lit(2) * t
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return quotient.cast("double") / F.lit(100.0)
