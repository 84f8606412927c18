"""Keep or reject documents by their text and by what their site usually publishes.

A classifier fitted on labelled documents gives the evidence of a text from its
words, which naive Bayes weighs, and from counts of its characters. Its mean
over a site, and over each section of a site, is shrunk towards the level above
by as much as the spread between sites warrants (empirical Bayes), so a site
with few documents counts as an average one. Text and section together decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.store import broadcast_if_small, stored

FIT_ROWS = 20_000    # labelled documents that the classifier is fitted on at most
MOST_EVIDENCE = 12.0  # log odds
WORD_BUCKETS = 1 << 16
FEATURES = ["symbols", "capitals", "letters_per_word", "different_words", "repeated_words", "log_words"]


def text_features(text: Column) -> list[Column]:
    """Shares of symbols and capitals, word length, word variety and repetition, and length."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"\s+")
    n, chars = F.size(words), F.greatest(F.char_length(text), F.lit(1))
    return [(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'\"()?-]")) / chars).alias("symbols"),
            (F.regexp_count(text, F.lit(r"\p{Lu}")) / chars).alias("capitals"),
            F.least(chars / n, F.lit(50.0)).alias("letters_per_word"),
            (F.size(F.array_distinct(words)) / n).alias("different_words"),
            (F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s\1(?!\S)")) / n).alias("repeated_words"),
            F.log1p(n).alias("log_words")]


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most FIT_ROWS labelled documents, in two halves."""
    chosen = (labels.where("label in (0, 1)").join(docs.select("id"), "id", "left_semi")
              .orderBy(F.xxhash64("id")).limit(FIT_ROWS))
    return (docs.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id")).limit(FIT_ROWS)
            .withColumn("half", F.pmod(F.hash("id"), F.lit(2))))


def _fit_words(known: DataFrame) -> list[NaiveBayesModel]:
    """A naive Bayes model of each half; none unless both halves have both labels."""
    if known.select("half", "label").distinct().count() < 4:
        return []
    return [NaiveBayes(featuresCol="hashed", rawPredictionCol=f"odds_{half}", probabilityCol="", predictionCol="")
            .fit(known.where(F.col("half") == half)) for half in (0, 1)]


def _with_word_odds(docs: DataFrame, models: list[NaiveBayesModel]) -> DataFrame:
    """Add ``word_odds``: the log odds of a good document that an average word gives.

    A document that a model was fitted on, as ``half`` tells, is judged by the other model.
    """
    if not models:
        return docs.withColumn("word_odds", F.lit(0.0))
    for model in models:
        docs = model.transform(docs)
    first, second = (vector_to_array(f"odds_{half}")[1] - vector_to_array(f"odds_{half}")[0] for half in (0, 1))
    total = F.when(F.col("half") == 0, second).when(F.col("half") == 1, first).otherwise((first + second) / 2)
    return docs.withColumn("word_odds", total / F.col("different_words") / F.expm1("log_words"))


def _fit(known: DataFrame) -> Column | None:
    """Log odds of a good document as a column of the features; None unless both labels occur."""
    if known.select("label").distinct().count() < 2:
        return None
    names = [*FEATURES, "word_odds"]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(known).select("features", "label").persist()
    try:
        model = LogisticRegression(regParam=1e-4, maxIter=100).fit(rows)
    finally:
        rows.unpersist()
    return sum((F.col(name) * float(w) for name, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior is worth: large if groups hardly differ
    from it beyond what chance gives, small if they do."""
    mean = F.col("good") / F.col("n")
    variance, n = prior * (1 - prior), F.col("n")
    spread, chance, within = groups.agg(
        F.sum(n * (mean - prior) ** 2) / F.sum(n), F.sum(variance) / F.sum(n), F.sum(n * variance) / F.sum(n)).first()
    return min(1e6, max(1.0, within / max(spread - chance, 1e-9) - 1)) if within else 1.0


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  site_col: str = "source", section_col: str = "lang", label_col: str = "quality",
                  carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: its id, ``evidence`` (of the text alone),
    ``site_quality``, ``section_quality``, ``quality`` and ``keep``, then the
    ``carried`` columns of ``docs``.

    All but ``keep`` are chances that the document is good; ``keep`` is whether
    ``quality`` is at least a half. A document's own evidence is left out of
    what its site and section say about it. A null text counts as empty, and a
    null site or section as one of its own. Without labels of both kinds, the
    text gives no evidence and everything is kept. ``labels`` has ``id_col``
    and ``label_col`` (1 good, 0 bad; others are ignored).
    """
    text = F.col(text_col)
    rows = HashingTF(inputCol="words", outputCol="hashed", numFeatures=WORD_BUCKETS, binary=True).transform(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"),
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+").alias("words"), *text_features(text),
        F.struct(F.lit(0), *carried).alias("carried")))
    known = _sample(rows.select("id", "hashed", *FEATURES),
                    labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))).persist()
    try:
        models = _fit_words(known)
        log_odds = _fit(_with_word_odds(known, models))
    finally:
        known.unpersist()
    evidence = F.lit(0.5) if log_odds is None else 1 / (1 + F.exp(-F.greatest(
        F.lit(-MOST_EVIDENCE), F.least(F.lit(MOST_EVIDENCE), log_odds))))
    scored = stored(_with_word_odds(rows.withColumn("half", F.lit(None).cast("int")), models)
                    .select("id", "site", "section", evidence.alias("evidence"), "carried"), "text-evidence")

    sections = stored(scored.groupBy("site", "section").agg(F.sum("evidence").alias("good"), F.count("*").alias("n")),
                      "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = sites.agg(F.sum("good"), F.sum("n")).first()
    overall = min(0.999, max(0.001, good / n)) if n else 0.5
    site_weight = _strength(sites, F.lit(overall))
    site_mean = (F.col("site_good") + site_weight * overall) / (F.col("site_n") + site_weight)
    levels = sections.join(sites.select("site", F.col("good").alias("site_good"), F.col("n").alias("site_n")), "site")
    section_weight = _strength(levels, site_mean)

    own = F.col("evidence")
    site_quality = (F.col("site_good") - own + site_weight * overall) / (F.col("site_n") - 1 + site_weight)
    section_quality = (F.col("good") - own + section_weight * F.col("site_quality")) / (F.col("n") - 1 + section_weight)
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("section_quality")))
    total = _log_odds(own) + _log_odds(inside) - _log_odds(F.lit(overall)) if log_odds is not None else F.lit(0.0)
    small = broadcast_if_small(stored(levels, "site-levels"), F.octet_length("site") + F.octet_length("section") + 40)
    return (scored.join(small, ["site", "section"])
            .withColumn("site_quality", site_quality).withColumn("section_quality", section_quality)
            .withColumn("quality", 1 / (1 + F.exp(-total)))
            .select(F.col("id").alias(id_col), "evidence", "site_quality", "section_quality", "quality",
                    (F.col("quality") >= 0.5).alias("keep"), *[F.col(f"carried.`{c}`") for c in carried]))
