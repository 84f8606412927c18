"""Three-class text classifiers on MLlib and batch prediction.

The classifier is a hashed bag of words with IDF weights and a multinomial
logistic regression, fitted by MLlib's distributed L-BFGS. Warm starts use a
softmax layer (a multilayer perceptron with no hidden layer) on fixed hashed
features, because it accepts initial weights. MLlib fits a perceptron on dense rows,
which hold a number for every feature, so that layer is fitted on the features that
each text has. Only model weights and a few metric values reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from postpulse.functions.labels import label_name
from postpulse.functions.probs import argmax
from postpulse.functions.text import WORD_RUN
from postpulse.operators.training import fit_lbfgs
from postpulse.session import deal

TOKEN_PATTERN = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
LR_FEATURES = 1 << 18
WARM_FEATURES = 1 << 14
NUM_CLASSES = 3


@dataclass
class TrainResult:
    model: PipelineModel
    final_loss: float | None
    loss_history: list[float]


def _features(text_col: str, num_features: int, idf: bool, binary: bool = False):
    stages = [RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN,
                             toLowercase=False, minTokenLength=1),
              HashingTF(inputCol="_tokens", outputCol="_tf" if idf else "features",
                        numFeatures=num_features, binary=binary)]
    if idf:
        stages.append(IDF(inputCol="_tf", outputCol="features", minDocFreq=1))
    return stages


def train_classifier(train: DataFrame, text_col: str = "text", label_col: str = "label",
                     max_iter: int = 100, reg_param: float = 0.001,
                     num_features: int = LR_FEATURES) -> TrainResult:
    """Fit hashed TF-IDF features and a multinomial logistic regression by
    minimising cross-entropy; returns the model and its loss history."""
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, family="multinomial",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0,
                            standardization=False)
    pipe = Pipeline(stages=[*_features(text_col, num_features, idf=True), lr])
    data = train.select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col),
                        F.col(label_col).cast("double").alias(label_col))
    model = pipe.fit(data)
    history = list(model.stages[-1].summary.objectiveHistory)
    return TrainResult(model, history[-1] if history else None, history)


def continue_training(train: DataFrame, previous: PipelineModel | None, text_col: str = "text",
                      label_col: str = "label", max_iter: int = 100, seed: int = 42,
                      num_features: int = WARM_FEATURES) -> TrainResult:
    """Fit a softmax layer on fixed hashed features, starting from the weights
    of ``previous`` when given (a model made by this function), else from
    a seeded random start."""
    def layer(**settings) -> MultilayerPerceptronClassifier:
        """Takes its weights as given, or seeded random ones, without steps of its own."""
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol=label_col, layers=[num_features, NUM_CLASSES],
                                              maxIter=0, seed=seed, **settings)

    data = deal(train.select(F.coalesce(F.col(text_col), F.lit("")).alias(text_col),
                             F.col(label_col).cast("double").alias(label_col)))
    features = Pipeline(stages=_features(text_col, num_features, idf=False, binary=True)).fit(data)
    blank = train.sparkSession.range(1).select(F.lit("").alias(text_col), F.lit(0.0).alias(label_col))
    start = previous.stages[-1].weights if previous is not None else layer().fit(features.transform(blank)).weights
    # The layer's constants are the weights of one more feature, which every text has.
    examples = features.transform(data).select(label_col, "features").rdd.map(
        lambda row: (row[0], np.append(row[1].indices, num_features)))
    weights, history = fit_lbfgs(examples, start.toArray().reshape(-1, NUM_CLASSES), max_iter)
    fitted = layer(initialWeights=Vectors.dense(weights.ravel())).fit(features.transform(blank))
    return TrainResult(PipelineModel([*features.stages, fitted]), history[-1], history)


def class_logits(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``logits`` (the model's raw class scores as an array)."""
    scored = model.transform(df.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(""))))
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("rawPrediction").alias("logits"))


def predict_batch(model: PipelineModel, df: DataFrame, text_col: str = "content",
                  name_col: str = "label") -> DataFrame:
    """Adds ``prediction`` (0, 1, 2: arg-max of the raw scores, first on ties)
    and ``name_col`` (its name). Each row depends on its own text only."""
    renamed = df.withColumnRenamed(text_col, "text") if text_col != "text" else df
    out = class_logits(model, renamed, "text")
    if text_col != "text":
        out = out.withColumnRenamed("text", text_col)
    return (out.withColumn("prediction", argmax("logits"))
            .withColumn(name_col, label_name("prediction")).drop("logits"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def newest_with_alias(versions: DataFrame, alias: str) -> int:
    """The greatest version with an alias; an error if there is none."""
    version = versions.where(F.col("alias") == alias).agg(F.max("model_version")).first()[0]
    if version is None:
        raise ValueError(f"no model version has the alias {alias}")
    return version


def champion_version(versions: DataFrame) -> int:
    return newest_with_alias(versions, "champion")


def version_weights(weights: DataFrame, version: int) -> DataFrame:
    """Term weights of one model version, repeated terms added up."""
    sums = [F.sum(f"w_{name}").alias(name) for name in ("negative", "neutral", "positive")]
    return weights.where(F.col("model_version") == version).groupBy("term").agg(*sums)


def champion_weights(versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Term weights of the champion, repeated terms added up."""
    return version_weights(weights, champion_version(versions))


def own_model(load: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_rows: int = 1024) -> Callable[[DataFrame], DataFrame]:
    """A caller's own model for the jobs that score texts.

    ``load`` runs once in each Python worker and returns a function from an array of
    texts to their classes (0, 1, 2). The model takes a frame with an id and a text
    column and returns the id and ``prediction``.
    """
    predict = predict_batch_udf(load, return_type=IntegerType(), batch_size=batch_rows)

    def score(texts: DataFrame) -> DataFrame:
        id_col, text_col = texts.columns
        return texts.select(id_col, predict(F.coalesce(text_col, F.lit(""))).alias("prediction"))

    return score


def predict_by_weights(texts: DataFrame, weights: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and ``prediction`` (0, 1, 2) for every text.

    A class score is the weight of the empty term plus those of the text's
    terms, which are its lower-cased runs of word characters. The first class
    wins ties.
    """
    names = ("negative", "neutral", "positive")
    terms = texts.select(id_col, F.explode(F.array_append(
        F.regexp_extract_all(F.lower(text_col), F.lit(f"({WORD_RUN})"), F.lit(1)), F.lit(""))).alias("term"))
    scores = terms.join(weights, "term", "left").groupBy(id_col).agg(
        F.array(*[F.coalesce(F.sum(name), F.lit(0)) for name in names]).alias("scores"))
    return scores.select(id_col, (F.array_position("scores", F.array_max("scores")) - 1).cast("int").alias("prediction"))
