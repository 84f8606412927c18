"""Training, validating and comparing versions of the stored model registry."""

import datetime as dt
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators.models import own_model, predict_by_weights, version_weights
from postpulse.plans import queries as Q
from postpulse.plans import registry as PR
from postpulse.sources.files import scan_csv_pair, write_csv
from postpulse.sources.tables import read_table
from tests.test_publishing import champion_of, plain_classifier

NOW = dt.datetime(2024, 4, 1)


def share_right(examples, weights):
    found = predict_by_weights(examples, weights, "example_id", "text").join(examples, "example_id")
    return found.agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]


def test_pairing_by_position_ignores_how_files_are_cut(spark, scratch):
    # Made-up texts with quotes, line breaks, edge spaces and empty strings.
    texts = [["", ' "x" ', "a\nb", "plain", None, "\\", ",", "é"][i % 8] for i in range(200)]
    rows = spark.createDataFrame([(i, text, f" s{i}") for i, text in enumerate(texts)], "id long, text string, sentiment string")
    write_csv(rows.select("id", "text").repartitionByRange(5, "id").sortWithinPartitions("id").select("text"), f"{scratch}/t")
    write_csv(rows.select("id", "sentiment").repartitionByRange(3, "id").sortWithinPartitions("id").select("sentiment"), f"{scratch}/s")
    found = scan_csv_pair(spark, f"{scratch}/t", f"{scratch}/s").orderBy("position").collect()
    assert [tuple(r) for r in found] == [(i, text, f" s{i}") for i, text in enumerate(texts)]
    write_csv(rows.limit(199).select("sentiment"), f"{scratch}/short")
    with pytest.raises(ValueError, match="200 texts but 199 labels"):
        scan_csv_pair(spark, f"{scratch}/t", f"{scratch}/short")


def test_challenger_impact_and_own_model(spark, sf0001):
    staging = read_table(spark, sf0001, "staging_posts")
    models = [plain_classifier(sf0001, spark, v) for v in (champion_of(spark, sf0001), 6)]
    names, posts = ["NEGATIVE", "NEUTRAL", "POSITIVE"], staging.collect()
    totals = Counter(p.topic for p in posts)

    def plain(models):
        counts = Counter((p.topic, *[names[m(p.content)] for m in models]) for p in posts)
        return sorted((*key, n, (20000 * n + totals[key[0]]) // (2 * totals[key[0]]) / 100) for key, n in counts.items())

    assert sorted(map(tuple, Q.challenger_impact(spark, sf0001).collect())) == plain(models)

    def load():
        return lambda texts: np.array([len(text) % 3 for text in texts], np.int32)

    champion = PR.weights_model(version_weights(read_table(spark, sf0001, "model_weights"), champion_of(spark, sf0001)))
    found = PR.challenger_impact(staging, champion, own_model(load))
    assert sorted(map(tuple, found.collect())) == plain([models[0], lambda text: len(text) % 3])
