"""Model properties: probabilities in [0, 1], better than chance, identical after reload."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starcast.operators import features, models, sampling
from starcast.sources.archive import read_repo_daily


@pytest.fixture(scope="module")
def split(spark, sf001):
    training = features.build_training_set(read_repo_daily(spark, sf001))
    return sampling.with_test_flag(sampling.downsample_negatives(training, "viral")).cache()


@pytest.mark.parametrize("model,scaler", [("logistic", "standard"), ("mlp", "minmax"), ("random_forest", "none")])
def test_fit_score_reload(spark, split, model, scaler):
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    fitted = models.fit(train, "viral", model, scaler)
    scored = models.score(fitted, test, ["repo_id", "date", F.col("viral").cast("double").alias("label")])
    probs = [r.prob for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label").evaluate(scored)
    assert auc > 0.5
    path = tempfile.mkdtemp(prefix="starcast-model-") + "/m"
    models.save(fitted, path)
    again = models.score(models.load(path), test, ["repo_id", "date"]).collect()
    assert sorted((r.repo_id, r.date, r.prob) for r in again) == sorted(
        (r.repo_id, r.date, r.prob) for r in scored.collect())


def test_class_weights_balance_the_classes(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    w = models.class_weights(df, "y")
    assert w == {0: 4 / 6, 1: 2.0}


def test_grid_takes_own_estimators(spark, sf001):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import MaxAbsScaler
    from starcast.plans import training
    own = {"tree": DecisionTreeClassifier(featuresCol="features", labelCol="_label", maxDepth=3), "logistic": "logistic"}
    grid = training.model_grid(spark, sf001, classifiers=own, scalers={
        "max_abs": MaxAbsScaler(inputCol="raw", outputCol="features"), "none": "none"}).collect()
    assert {(r["model"], r["scaler"]) for r in grid} == {(m, s) for m in own for s in ("max_abs", "none")}
    assert sorted(r["rank"] for r in grid) == [1, 2, 3, 4] and all(0 <= r["f1"] <= 1 for r in grid)


def test_large_training_sets_are_fitted_in_more_tasks(spark, split, monkeypatch):
    train = split.where(~F.col("is_test"))
    dealt = []
    deal = type(train).repartition
    monkeypatch.setattr(type(train), "repartition", lambda df, n, *cols: dealt.append(n) or deal(df, n, *cols))
    models.fit(train, "viral", "logistic", "standard", max_iter=2)
    monkeypatch.setattr(models, "ROWS_PER_PARTITION", 10)
    models.fit(train, "viral", "logistic", "standard", max_iter=2)
    assert dealt == [models.FIT_PARTITIONS, -(-train.count() // 10)] and dealt[1] > dealt[0]
