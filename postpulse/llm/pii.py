"""Find and redact personal data: emails, IP addresses, card and phone numbers.

Strict patterns with their own checks give spans that always count. Loose
patterns propose more, often overlapping: addresses written around a filter,
numbers with other separators or without a country code. Boosted trees judge
each proposal by its format and the words before it, and it counts if its score
passes the threshold at which held-out examples of its kind are right.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,strict:boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a run of digits that fails once fails from every digit
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORTH_A_LOOK = re.compile(r"(?i)[0-9@]|[(\[]at[)\]]|[0-9a-f]::[0-9a-f]")

HEX = "[0-9A-Fa-f]{1,4}"
PROPOSALS = (
    ("email", re.compile(r"(?i)(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,63}){1,5}")),
    ("ip", re.compile(rf"(?<![\w.:])(?:(?:{HEX}:){{3,7}}{HEX}|(?:{HEX}:){{1,7}}(?::{HEX}){{1,6}}|(?:{HEX}:){{1,7}}:|:(?::{HEX}){{1,7}})(?![\w:])")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){3}(?![\w.])")),
    ("phone", re.compile(r"(?<![\w.+(])(?:00[0-9]{1,3}[ ./-])?\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ ./-][0-9]{3,4}(?![\w-]|\.[0-9])")),
    # area code and number, pairs of digits, and digits alone
    ("phone", re.compile(r"(?<![\w.+(])(?:\(0[0-9]{1,4}\)|0[0-9]{1,4})(?: ?[/-] ?| )[0-9]{4,9}(?![\w-]|[ .][0-9])")),
    ("phone", re.compile(r"(?<![\w.+(])[0-9]{2,5}(?: ?/ ?|[ .-])[0-9]{2}(?:[ .-][0-9]{2}){2,3}(?![\w-]|[ .][0-9])")),
    ("phone", re.compile(r"(?<![\w.+(/-])[0-9]{9,12}(?![\w/-]|[ .][0-9])")),
)
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|reach)\W+(?:\w+\W+){0,2}$"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address|from|client)\W+(?:\w+\W+){0,2}$"),
    "card": re.compile(r"(?i)\b(?:card|visa|credit|debit|mastercard|pay)\W+(?:\w+\W+){0,2}$"),
    "phone": re.compile(r"(?i)\b(?:(?:tele)?phone|tel|call|fax|mobile|cell|ring|telefon|handy|mobil|anruf|téléphone|appelez|portable|"
                        r"teléfono|móvil|llame)\W+(?:\w+\W+){0,2}$"),
}
OTHER_NUMBER = re.compile(r"(?i)\b(?:order|invoice|isbn|version|part|serial|ref|no|id|item|pages?|section)\W+(?:\w+\W+){0,1}$")

TRAINING_TEXTS = 6000
PRECISION = 0.995  # that each kind's threshold must reach on held-out examples


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches of the strict patterns, leftmost and non-overlapping within each kind."""
    after = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield "email", start, domain.end()
            after = domain.end()
        else:
            after = at + 1
        at = text.find("@", after)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = only_digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            yield "phone", *m.span()


def proposals(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Matches of the loose patterns with what the trees judge them by."""
    for kind, pattern in PROPOSALS:
        for m in pattern.finditer(text):
            span, before = m[0], text[max(0, m.start() - 40):m.start()]
            digits = only_digits(span)
            marks = [c for c in span if not c.isalnum()]
            yield kind, *m.span(), [
                float(x) for x in (
                    KINDS.index(kind), len(span), len(digits), len(marks), len(set(marks)), "(" in span, "@" in span,
                    bool(digits) and luhn(digits), sum(c.isalpha() for c in span), "/" in span, "." in span,
                    bool(CUES[kind].search(before)), bool(OTHER_NUMBER.search(before)),
                    before[-1:].isspace() or not before, text[m.end():m.end() + 1].isspace(),
                    span.lstrip("(").startswith("0"), "::" in span, max(map(len, re.findall("[0-9]+", span)), default=0))]


def training_examples(texts: int = TRAINING_TEXTS, seed: int = 7) -> list[tuple[int, str, list[float], float]]:
    """Judged proposals (text number, kind, features, 1.0 if personal) from made-up sentences.

    Each sentence holds one invented value: personal data in a loose format, or
    something that looks like it.
    """
    r = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(r.choices("0123456789", k=n))

    def word() -> str:
        return "".join(r.choices("abcdefghilmnoprstu", k=r.randint(2, 9)))

    def card(valid: bool) -> str:
        body = digits(15)
        check = next(c for c in "0123456789" if luhn(body + c) == valid)
        sep = r.choice([". ", ".", "/", "_", "  ", " - "[:2]])
        number = body + check
        return sep.join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        sep = r.choice(" .-")
        return r.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}{sep}{digits(3)}{sep}{digits(4)}",
                         f"00{digits(2)} {digits(3)} {digits(3)} {digits(4)}", national(), national(), national()])

    def national() -> str:
        area, sep = f"0{digits(r.randint(1, 4))}", r.choice(" .-")
        return r.choice([f"{area}{r.choice([' ', '/', '-', ' / '])}{digits(r.randint(5, 8))}", f"({area}) {digits(r.randint(5, 8))}",
                         sep.join(["0" + digits(1), *(digits(2) for _ in range(4))]),
                         sep.join([digits(3), *(digits(2) for _ in range(3))]), digits(r.randint(9, 10)), f"0{digits(r.randint(9, 10))}"])

    def ip() -> str:
        groups = [f"{r.randrange(1, 65536) >> r.choice([0, 0, 4, 8, 12]) or 1:x}" for _ in range(8)]
        head = r.choice(["fe80", "2001:db8", f"2{digits(3)}:{groups[0]}", f"fd{r.randrange(256):02x}:{groups[0]}:{groups[1]}"])
        return r.choice([":".join(f"{r.randrange(4096, 65536):x}" for _ in range(8)),
                         f"{head}::{':'.join(groups[2:2 + r.randint(1, 4)])}", f"{head}::{r.randint(1, 99)}"])

    def email() -> str:
        at, dot = r.choice([("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", ".")])
        at, dot = r.choice([(at, dot), (at, dot), (at.upper(), dot.upper())])
        return f"{word()}{at}{word()}{dot}{r.choice(['com', 'org', 'net', 'de', 'fr', 'es'])}"

    personal = {
        "email": (email, ["mail", "e-mail me at", "contact", "write to"]),
        "ip": (ip, ["ip", "host", "from server"]),
        "card": (lambda: card(True), ["card", "my visa", "credit card number"]),
        "phone": (phone, ["phone", "tel.", "call", "call me on", "fax", "Telefon", "Handy:", "téléphone :", "teléfono", "móvil"]),
    }
    other = [lambda: card(False), lambda: f"{digits(4)}-{digits(4)}-{digits(4)}-{digits(4)}",
             lambda: f"{digits(3)}-{digits(3)}-{digits(4)}", lambda: f"{digits(2)}/{digits(3)}/{digits(3)}",
             lambda: f"{digits(4)} {digits(4)} {digits(4)}", lambda: f"({digits(3)}) {digits(3)} {digits(3)}",
             lambda: ":".join(digits(2) for _ in range(r.randint(4, 6))), lambda: f"{word()} @ {word()}. {word()}",
             lambda: digits(r.randint(9, 12)), lambda: f"0{digits(3)} {digits(6)}", lambda: " ".join(digits(2) for _ in range(5)),
             lambda: "::".join("".join(r.choices("abcdef", k=r.randint(1, 4))) for _ in range(2)), lambda: f"{digits(2)}::{digits(2)}"]
    found = []
    for i in range(texts):
        kind = r.choice(KINDS)
        make, cues = personal[kind]
        real = r.random() < 0.5
        if real:
            value, cue = make(), r.choice(cues) if r.random() < 0.8 else word()
        else:
            value = r.choice(other)()
            cue = r.choice(["order", "invoice", "isbn", "version", "serial no", "item", "pages", word(), word(), word()])
        head = " ".join(word() for _ in range(r.randint(0, 6)))
        text = f"{head} {cue} {value}{r.choice([' ', '. ', ', '])}{word()}"
        start = len(head) + len(cue) + 2
        for of, a, b, features in proposals(text):
            found.append((i, of, features, float(real and of == kind and a == start and b == start + len(value))))
    return found


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as nested tuples (feature, threshold, left, right) with numbers as leaves."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[str, float]

    def score(self, features: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.trees):
            while isinstance(node, tuple):
                node = node[2] if features[node[0]] <= node[1] else node[3]
            total += weight * node
        return total

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool]]:
        """All spans of a text by start and kind. A proposal that overlaps a
        strict span or a better proposal is dropped."""
        if not text or not WORTH_A_LOOK.search(text):
            return []
        found = [(*span, True) for span in strict_spans(text)]
        judged = [(self.score(features), kind, a, b) for kind, a, b, features in proposals(text)]
        taken = sorted((a, b) for _, a, b, _ in found)
        extra = []
        for score, kind, a, b in sorted(judged, reverse=True):
            if score >= self.thresholds[kind]:
                extra.append((kind, a, b))
        free = _without_overlaps(taken, extra)
        return sorted([*found, *((*span, False) for span in free)], key=lambda s: (s[1], KINDS.index(s[0])))


def _without_overlaps(taken: list[tuple[int, int]], extra: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Those of ``extra``, best first, that touch neither ``taken`` nor a better one."""
    if not extra:
        return []
    covered: set[int] = set()
    for a, b in taken:
        covered.update(range(a, b))
    free = []
    for kind, a, b in extra:
        if covered.isdisjoint(range(a, b)):
            covered.update(range(a, b))
            free.append((kind, a, b))
    return free


def train_judge(spark: SparkSession) -> SpanJudge:
    """Fit the trees on ``TRAINING_TEXTS`` made-up sentences and calibrate each
    kind's threshold on a fifth of them that the trees didn't see."""
    rows = spark.createDataFrame(training_examples(), "text int, kind string, f array<double>, label double")
    rows = rows.withColumn("features", array_to_vector("f")).coalesce(1).persist()
    model: GBTClassificationModel = GBTClassifier(maxDepth=4, maxIter=12, seed=1).fit(rows.where("text % 5 > 0"))
    held_out = (model.transform(rows.where("text % 5 = 0"))
                .select("kind", (vector_to_array("rawPrediction")[1] / 2).alias("score"), "label").collect())
    rows.unpersist()

    def nested(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), float(split.threshold()), nested(node.leftChild()), nested(node.rightChild())

    thresholds = {}
    for kind in KINDS:
        right = total = 0
        thresholds[kind] = float("inf")
        for row in sorted((x for x in held_out if x.kind == kind), key=lambda x: -x.score):
            total += 1
            right += row.label == 1
            if right >= PRECISION * total:
                thresholds[kind] = row.score
    return SpanJudge(tuple(nested(tree._call_java("rootNode")) for tree in model.trees),
                     tuple(model.treeWeights), thresholds)


def find_personal_data(text: Column, judge: SpanJudge) -> Column:
    """Spans of personal data in a text column: ``kind``, ``start``, ``end``
    (code points, end exclusive) and ``strict``, ordered by start and kind. A
    null or empty text has none."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "strict": pa.bool_()}))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "strict")
        return pa.array([[dict(zip(names, s)) for s in judge.spans(text.as_py())] for text in texts], kind)

    return spans(text)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """Put the kind in brackets in place of each span; of overlapping ones the first names it."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_personal_data(text: Column, judge: SpanJudge) -> Column:
    """The text with every span of personal data replaced; null stays null."""
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([t and redact(t, judge.spans(t)) for t in (text.as_py() for text in texts)], pa.string())

    return redacted(text)
