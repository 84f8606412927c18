"""Text column builders: the three post cleaners and their steps.

Every cleaner is one native column expression (``regexp_replace``,
``replace``, ``translate``, array lambdas), so it runs inside the JVM with no
Python round trip. Step order matters: each cleaner applies its steps in the
order listed in its docstring.

Java's ``\\s``, ``\\w`` and ``\\b`` are ASCII-only by default, so the patterns
spell out the Unicode sets explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace defines it (29 code points).
WS = (r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# The wide ranges come first, as they rule most characters out at once.
SPACE_RUN = rf"[\x09-\x20\x{{85}}-\x{{3000}}&&[{WS}]]+"
NON_SPACE_RUN = f"[^{WS}]+"
SPACES = ("\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
          "\u2028\u2029\u202F\u205F\u3000")  # the same, one by one
WORD = r"[\p{L}\p{N}_]"
WORD_RUN = r"[\p{L}\p{N}_]+"
NUMBER = r"(?<![\p{L}\p{N}_])\p{Nd}+(?![\p{L}\p{N}_])"
# The 32 ASCII punctuation marks.
PUNCT = r"[!-/:-@\[-`{-~]"
# Unicode categories C (other), P (punctuation) and S (symbols).
SYMBOL = r"[\p{C}\p{P}\p{S}]"
# Short links: "https://t", any one character, "co/", then word characters.
URL_SHORT = r"https://t.co/[\p{L}\p{N}_]+"
URL_HTTP = f"https?://{NON_SPACE_RUN}"
URL_WWW = rf"https?://{NON_SPACE_RUN}|www\.{NON_SPACE_RUN}"
# Emoji blocks removed by the ingest cleaners.
EMOJI_BASIC = (r"[\x{25A0}-\x{27BF}\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}"
               r"\x{1F680}-\x{1F6FF}\x{1F900}-\x{1F9FF}]+")
# Wider emoji blocks removed by the training-set cleaner.
EMOJI_WIDE = (r"[\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{1F300}-\x{1F64F}"
              r"\x{1F680}-\x{1FAFF}]+")
# Variation selectors 15 and 16 and the zero-width joiner.
JOINERS = r"[\x{FE0E}\x{FE0F}\x{200D}]"
HASHTAG = rf"#{WORD_RUN}"
MENTION = rf"@{WORD_RUN}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Trim Unicode whitespace at both ends (Spark's ``trim`` removes spaces only)."""
    return F.btrim(_col(c), F.lit(SPACES))


def collapse_space(c: Column | str) -> Column:
    """Turn every Unicode whitespace run into one space."""
    return F.regexp_replace(_col(c), SPACE_RUN, " ")


def newlines_to_spaces(c: Column | str) -> Column:
    """Replace CR and LF each by one space."""
    return F.translate(_col(c), "\r\n", "  ")


def _quoted(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_terms(c: Column | str, terms: Sequence[str]) -> Column:
    """Delete every occurrence of each term as a plain substring, in list order.

    Hashtags go in a single pass over a text in which each ``#`` is the first character
    or follows a space, as no deletion can then put another hashtag together.
    """
    terms = [term for term in dict.fromkeys(terms) if term]

    def in_turn(text: Column) -> Column:
        for term in terms:
            text = F.replace(text, F.lit(term), F.lit(""))
        return text

    if not terms or not all(re.fullmatch(r"#[^#\s]+", term) for term in terms):
        return in_turn(_col(c))
    tags = f"#(?:{'|'.join(_quoted(term[1:]) for term in terms)})"
    # In a lambda, so that the text is worked out once.
    return F.get(F.transform(F.array(_col(c)), lambda text: F.when(text.rlike(r"\S#"), in_turn(text))
                             .otherwise(F.regexp_replace(text, tags, ""))), F.lit(0))


def strip_emoji(c: Column | str, wide: bool = False) -> Column:
    return F.regexp_replace(_col(c), EMOJI_WIDE if wide else EMOJI_BASIC, "")


def strip_punctuation(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), PUNCT, "")


def strip_numbers(c: Column | str) -> Column:
    """Delete digit runs that touch no word character."""
    return F.regexp_replace(_col(c), NUMBER, "")


def strip_tags_mentions(c: Column | str) -> Column:
    """Delete ``#word`` tokens, then ``@word`` tokens."""
    return F.regexp_replace(F.regexp_replace(_col(c), HASHTAG, ""), MENTION, "")


def remove_stopwords(c: Column | str, stopwords: Sequence[str], split_pattern: str = SPACE_RUN) -> Column:
    """Drop listed tokens (compared in lower case) and rejoin with single spaces.

    Tokens come from splitting on whitespace runs; empty tokens are dropped.
    Every repeat of a stopword goes. An empty list returns the text unchanged.
    """
    col = _col(c)
    if not stopwords:
        return col
    stops = F.array(*[F.lit(w.lower()) for w in dict.fromkeys(stopwords)])
    tokens = F.filter(F.split(col, split_pattern),
                      lambda t: (t != F.lit("")) & ~F.array_contains(stops, F.lower(t)))
    return F.when(col.isNotNull(), F.array_join(tokens, " "))


def empty_to_null(c: Column) -> Column:
    """Null in place of an empty string. The comparison stands in a lambda, so
    a chain of replacements behind ``c`` is evaluated once, not twice."""
    return F.get(F.filter(F.array(c), lambda x: x != F.lit("")), F.lit(0))


def clean_light(c: Column | str, terms: Sequence[str] = ()) -> Column:
    """Light cleaner: keeps case, punctuation and inner spacing.

    Steps: delete basic emoji; delete each term case-sensitively; CR and LF to
    spaces; delete short links; trim. Empty results become null.
    """
    out = strip_emoji(c)
    out = strip_terms(out, terms)
    out = newlines_to_spaces(out)
    out = F.regexp_replace(out, URL_SHORT, "")
    return empty_to_null(strip_edges(out))


def clean_standard(c: Column | str, terms: Sequence[str] = ()) -> Column:
    """The ingest cleaner.

    Steps: lower case; delete basic emoji; delete each lower-cased term as a
    plain substring; delete http(s) links; whitespace runs, CR and LF
    among them, to one space; delete ASCII punctuation (double spaces can remain); trim.
    Empty results become null.
    """
    out = F.lower(_col(c))
    out = strip_emoji(out)
    out = strip_terms(out, [t.lower() for t in terms])
    out = F.regexp_replace(out, URL_HTTP, "")
    out = collapse_space(out)
    out = strip_punctuation(out)
    return empty_to_null(strip_edges(out))


def clean_strict(c: Column | str, stopwords: Sequence[str] = ()) -> Column:
    """The training-set cleaner; keeps every row and maps null to null.

    Steps: lower case; delete wide emoji; delete http(s) and www links; delete
    variation selectors and joiners; delete hashtags then mentions; delete
    standalone numbers; whitespace runs, CR and LF among them, to one space;
    delete ASCII punctuation; drop stopwords if any; delete Unicode
    categories C, P and S; trim. Empty results stay empty strings.
    """
    out = F.lower(_col(c))
    out = strip_emoji(out, wide=True)
    out = F.regexp_replace(out, URL_WWW, "")
    out = F.regexp_replace(out, JOINERS, "")
    out = strip_tags_mentions(out)
    out = strip_numbers(out)
    out = collapse_space(out)
    out = strip_punctuation(out)
    out = remove_stopwords(out, stopwords)
    out = F.regexp_replace(out, SYMBOL, "")
    return strip_edges(out)


def hashtags(c: Column | str) -> Column:
    """Distinct lower-cased hashtags (``#`` plus a maximal word run) of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(_col(c), F.lit(f"(#{WORD_RUN})"), 1),
                                        lambda t: F.lower(t)))


def contains_token(c: Column | str, term: str) -> Column:
    """True when the lower-cased term occurs in the lower-cased text with no
    word character immediately before or after it."""
    pattern = rf"(?<!{WORD}){_quoted(term.lower())}(?!{WORD})"
    return F.lower(_col(c)).rlike(pattern)


def present(c: Column) -> Column:
    """A generator column that yields ``c`` once when it is not null and
    nothing otherwise.

    Selecting ``present(clean)`` drops empty results while computing the
    cleaner once: a plain filter on the cleaned column would be pushed below
    the projection and evaluate the whole regular-expression chain twice.
    """
    return F.explode(F.filter(F.array(c), lambda x: x.isNotNull()))
