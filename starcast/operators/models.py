"""Classifiers as MLlib pipelines: assemble the ten inputs, scale, fit, score.

Every model is an MLlib ``Pipeline`` (VectorAssembler, optional scaler, classifier),
so fitting is distributed, scoring is a ``transform`` that stays inside the
executors, and scaler and model are saved and loaded together as one
``PipelineModel``. Class weights are a weight column, computed from the two class
counts of the training rows.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.schemas import MODEL_INPUTS

SEED = 42
MODELS = ("logistic", "random_forest", "boosted_weighted", "boosted_balanced", "knn", "mlp")
SCALERS = ("standard", "minmax", "none")
POSITIVE_WEIGHT = 10.0


def class_weights(train: DataFrame, label: str) -> dict[int, float]:
    """Balanced weights n / (2 * class count), from one small aggregate."""
    row = train.agg(F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("pos")).first()
    n, pos = row["n"], row["pos"]
    neg = n - pos
    return {0: n / (2.0 * neg) if neg else 1.0, 1: n / (2.0 * pos) if pos else 1.0}


def with_weights(train: DataFrame, label: str, model: str) -> DataFrame:
    if model == "boosted_weighted":
        w = F.when(F.col(label) == 1, F.lit(POSITIVE_WEIGHT)).otherwise(F.lit(1.0))
    elif model in ("logistic", "random_forest", "boosted_balanced"):
        cw = class_weights(train, label)
        w = F.when(F.col(label) == 1, F.lit(cw[1])).otherwise(F.lit(cw[0]))
    else:
        w = F.lit(1.0)
    return train.withColumn("_weight", w).withColumn("_label", F.col(label).cast("double"))


def classifier(model, n_train: int, max_iter: int | None = None):
    """The MLlib estimator for a model name (reads ``features``, ``_label``, ``_weight``).

    An estimator of one's own that reads these columns is taken as it is.
    """
    if isinstance(model, Estimator):
        return model
    common = dict(featuresCol="features", labelCol="_label")
    if model == "mlp":
        return MultilayerPerceptronClassifier(layers=[len(MODEL_INPUTS), 100, 2], maxIter=max_iter or 500,
                                              seed=SEED, **common)
    if model == "logistic":
        # L2 penalty 1/2 |w|^2 against the weighted log-loss summed over rows (C = 1).
        return LogisticRegression(maxIter=max_iter or 1000, regParam=1.0 / max(n_train, 1),
                                  standardization=False, weightCol="_weight", **common)
    if model == "random_forest":
        return RandomForestClassifier(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=12,
                                      weightCol="_weight", seed=SEED, **common)
    if model == "boosted_weighted":
        return GBTClassifier(maxIter=max_iter or 100, maxDepth=6, stepSize=0.3, weightCol="_weight",
                             seed=SEED, **common)
    if model == "boosted_balanced":
        return GBTClassifier(maxIter=max_iter or 100, maxDepth=5, stepSize=0.1, weightCol="_weight",
                             seed=SEED, **common)
    raise ValueError(f"unknown model {model!r}")


def scaler_stage(scaler):
    """The MLlib scaler for a name, or one's own that turns ``raw`` into ``features``."""
    if isinstance(scaler, Estimator):
        return scaler
    if scaler == "standard":
        return StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    if scaler == "minmax":
        return MinMaxScaler(inputCol="raw", outputCol="features")
    if scaler == "none":
        return None
    raise ValueError(f"unknown scaler {scaler!r}")


def build_pipeline(model: str, scaler: str, n_train: int, max_iter: int | None = None) -> Pipeline:
    scale = scaler_stage(scaler)
    assemble = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="raw" if scale else "features",
                               handleInvalid="keep")
    stages = [assemble] + ([scale] if scale else []) + [classifier(model, n_train, max_iter)]
    return Pipeline(stages=stages)


FIT_PARTITIONS = 4
ROWS_PER_PARTITION = 20_000


def fit_partitions(n_train: int) -> int:
    """Tasks of one pass over the training rows: a few for small sets, then as many as the rows need."""
    return max(FIT_PARTITIONS, -(-n_train // ROWS_PER_PARTITION))


def fit(train: DataFrame, label: str, model: str, scaler: str, max_iter: int | None = None,
        partitions: int | None = None) -> PipelineModel:
    """Fit scaler and classifier on the training rows.

    Iterative solvers make one distributed pass per iteration over ``partitions`` tasks (by
    default as ``fit_partitions`` says). Rows are dealt by key and sorted, and forests draw their
    samples per partition, so the same rows give the same model on any cluster.
    """
    weighted = with_weights(train, label, model)
    n = weighted.count()
    partitions = partitions or fit_partitions(n)
    key = [c for c in ("repo_id", "date") if c in weighted.columns]
    prepared = weighted.repartition(partitions, *key).sortWithinPartitions(*key).persist()
    fitted = build_pipeline(model, scaler, n, max_iter).fit(prepared)
    prepared.unpersist()
    return fitted


def score(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """Class-1 probability and the 0/1 prediction at ``threshold`` for every row."""
    out = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, prob.alias("prob"), (prob >= F.lit(threshold)).cast("int").alias("pred"))


def save(model: PipelineModel, path: str) -> None:
    """Save to a new folder; ``path`` must not exist."""
    model.save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
