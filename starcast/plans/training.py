"""Model jobs: fit and evaluate classifiers, the model grid, retraining and scoring.

The training table is built once per job and written as a snapshot, so every fit reads
compact Parquet instead of re-running the windows; the downsampled split is persisted
for the few passes a fit makes and released afterwards.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starcast.operators import evaluation, features, knn, models, sampling
from starcast.operators.features import as_date
from starcast.session import scratch_path
from starcast.sources import model_store
from starcast.sources.archive import read_repo_daily
from starcast.sources.tables import drop_days, read_snapshot, stored_days, write_snapshot

DEFAULT_RUN_DAY = "2026-03-01"
TRENDING_THRESHOLD = 0.99
VIRAL_MODEL = "viral"
TRENDING_MODEL = "trending"


def training_snapshot(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """Build the labelled training table once and read it back from a snapshot."""
    path = scratch_path(spark, "training-set")
    write_snapshot(features.build_training_set(gold), path)
    return read_snapshot(spark, path)


def split_rows(training: DataFrame, label: str, stratified: bool = False,
               fraction: float = sampling.NEGATIVE_FRACTION) -> DataFrame:
    """Downsampled rows with is_test (stratified per class when asked)."""
    sampled = sampling.downsample_negatives(training, label, fraction)
    if stratified:
        return sampling.with_stratified_test_flag(sampled, label)
    return sampling.with_test_flag(sampled)


def fit_and_score(split: DataFrame, label: str, model: str, scaler: str, threshold: float = 0.5):
    """Fit on the training rows, score the test rows: (fitted, repo_id, date, label, prob, pred)."""
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    if model == "knn":
        scored = knn.classify(train, test, label, scaler=scaler)
        return None, scored.withColumn("pred", (F.col("prob") >= F.lit(threshold)).cast("int"))
    fitted = models.fit(train, label, model, scaler)
    scored = models.score(fitted, test, ["repo_id", "date", F.col(label).cast("int").alias("label")], threshold)
    return fitted, scored


def _persisted_split(spark: SparkSession, root: str, label: str, stratified: bool = False) -> DataFrame:
    training = training_snapshot(spark, read_repo_daily(spark, root))
    return split_rows(training, label, stratified).persist(StorageLevel.MEMORY_AND_DISK)


def train_model(spark: SparkSession, root: str, model: str, scaler: str, label: str = "viral") -> DataFrame:
    """Held-out rows scored by one fitted model: repo_id, date, label, prob, pred."""
    split = _persisted_split(spark, root, label)
    _, scored = fit_and_score(split, label, model, scaler)
    out = scored.select("repo_id", "date", "label", "prob", "pred")
    path = scratch_path(spark, f"scored-{model}")
    write_snapshot(out, path)
    split.unpersist()
    return read_snapshot(spark, path)


def train_mlp(spark: SparkSession, root: str, label: str = "viral") -> DataFrame:
    return train_model(spark, root, "mlp", "minmax", label)


def train_logistic(spark: SparkSession, root: str, label: str = "viral", scaler: str = "standard") -> DataFrame:
    return train_model(spark, root, "logistic", scaler, label)


def train_random_forest(spark: SparkSession, root: str, label: str = "viral") -> DataFrame:
    return train_model(spark, root, "random_forest", "none", label)


def train_boosted_weighted(spark: SparkSession, root: str, label: str = "viral", scaler: str = "none") -> DataFrame:
    return train_model(spark, root, "boosted_weighted", scaler, label)


def train_boosted_balanced(spark: SparkSession, root: str, label: str = "viral") -> DataFrame:
    return train_model(spark, root, "boosted_balanced", "none", label)


GRID_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("scaler", T.StringType()),
    T.StructField("f1", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
])


def model_grid(spark: SparkSession, root: str, label: str = "viral", parallelism: int | None = None,
               classifiers: dict | None = None, scalers: dict | None = None) -> DataFrame:
    """Six classifiers under three scalings on one split, ranked by class-1 F1.

    ``classifiers`` and ``scalers`` replace the built-in ones: names with MLlib estimators or
    built-in names. The cells are independent fits on the same persisted split; like MLlib's tuning
    estimators they are submitted from ``parallelism`` threads (default: the session's
    cores), so small fits share the cluster instead of queueing.
    """
    split = _persisted_split(spark, root, label, stratified=(label == "trending"))
    split.count()

    classifiers = classifiers or {m: m for m in models.MODELS}
    scalers = scalers or {s: s for s in models.SCALERS}

    def cell(model: str, scaler: str) -> tuple:
        _, scored = fit_and_score(split, label, classifiers[model], scalers[scaler])
        m = evaluation.binary_metrics_from_counts(
            evaluation.confusion_counts(scored, F.col("pred"), F.col("label"))).first()
        return model, scaler, float(m["f1"]), float(m["precision"]), float(m["recall"])

    cells = [(model, scaler) for scaler in scalers for model in classifiers]
    workers = parallelism or max(1, spark.sparkContext.defaultParallelism)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(lambda c: cell(*c), cells))
    split.unpersist()
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    order = Window.orderBy(F.col("f1").desc(), F.col("model"), F.col("scaler"))
    return grid.withColumn("rank", F.row_number().over(order).cast("int"))


def models_root(spark: SparkSession, store: str | None) -> str:
    """The model store to use: ``store``, or a new folder under the checkpoint root."""
    return store or scratch_path(spark, "models")


RETRAIN_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("train_positives", T.LongType()),
    T.StructField("test_positives", T.LongType()), T.StructField("f1", T.DoubleType()),
])


def run_retrain(spark: SparkSession, gold: DataFrame, run_day, store: str, label: str = "viral",
                name: str = VIRAL_MODEL, f1_gate: bool = False, retention_root: str | None = None) -> dict:
    """Eligible days to features and labels, sample, split, min-max + MLP, F1, save.

    Fails when fewer than 10 dates are stored. With ``f1_gate`` the new version is saved only
    if its F1 beats the current model's on the same test rows; otherwise scoring goes on with
    the current one, and ``saved`` is false in the result. With
    ``retention_root`` (a day-partitioned gold table) days older than run_day - 8 are
    retired after training.
    """
    version = model_store.version_name(as_date(run_day))
    training = training_snapshot(spark, gold)
    split = split_rows(training, label).persist(StorageLevel.MEMORY_AND_DISK)
    fitted, scored = fit_and_score(split, label, "mlp", "minmax")
    counts = split.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows"),
        F.count_if(~F.col("is_test") & (F.col(label) == 1)).alias("train_positives"),
        F.count_if(F.col("is_test") & (F.col(label) == 1)).alias("test_positives")).first()
    f1 = evaluation.binary_metrics_from_counts(
        evaluation.confusion_counts(scored, F.col("pred"), F.col("label"))).first()["f1"]
    accepted = True
    if f1_gate:
        current = model_store.load_newest(spark, store, name)
        if current is not None:
            old = models.score(current, split.where(F.col("is_test")), ["repo_id", F.col(label).alias("label")])
            old_f1 = evaluation.binary_metrics_from_counts(
                evaluation.confusion_counts(old, F.col("pred"), F.col("label"))).first()["f1"]
            accepted = f1 > old_f1
    if accepted:
        model_store.save_version(fitted, store, name, version)
    split.unpersist()
    if retention_root:
        cutoff = as_date(run_day) - dt.timedelta(days=8)
        drop_days(spark, retention_root, [d for d in stored_days(spark, retention_root) if d < cutoff])
    return {"version": version, "train_rows": counts["train_rows"], "test_rows": counts["test_rows"],
            "train_positives": counts["train_positives"], "test_positives": counts["test_positives"],
            "f1": float(f1), "saved": accepted}


def retrain(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, store: str | None = None) -> DataFrame:
    """The monthly retrain over the stored gold; one summary row."""
    result = run_retrain(spark, read_repo_daily(spark, root), run_day, models_root(spark, store))
    return spark.createDataFrame([tuple(result[f.name] for f in RETRAIN_SCHEMA.fields)], RETRAIN_SCHEMA)


RETRAIN_TRENDING_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("train_rows", T.LongType()), T.StructField("test_rows", T.LongType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])


def run_retrain_trending(spark: SparkSession, gold: DataFrame, run_day, store: str,
                         threshold: float = TRENDING_THRESHOLD) -> dict:
    """Boosted trees (positives weighted 10) on unscaled inputs for the trending label."""
    version = model_store.version_name(as_date(run_day))
    training = training_snapshot(spark, gold)
    split = split_rows(training, "trending", stratified=True).persist(StorageLevel.MEMORY_AND_DISK)
    fitted, scored = fit_and_score(split, "trending", "boosted_weighted", "none", threshold)
    counts = split.agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                       F.count_if(F.col("is_test")).alias("test_rows")).first()
    m = evaluation.binary_metrics_from_counts(
        evaluation.confusion_counts(scored, F.col("pred"), F.col("label"))).first()
    model_store.save_version(fitted, store, TRENDING_MODEL, version)
    split.unpersist()
    return {"version": version, "threshold": float(threshold), "train_rows": counts["train_rows"],
            "test_rows": counts["test_rows"], "precision": float(m["precision"]), "recall": float(m["recall"]),
            "f1": float(m["f1"])}


def retrain_trending(spark: SparkSession, root: str, run_day=DEFAULT_RUN_DAY, store: str | None = None) -> DataFrame:
    """The trending model's retrain (boosted trees, unscaled, 0.99 cut); one summary row."""
    result = run_retrain_trending(spark, read_repo_daily(spark, root), run_day, models_root(spark, store))
    return spark.createDataFrame([tuple(result[f.name] for f in RETRAIN_TRENDING_SCHEMA.fields)],
                                 RETRAIN_TRENDING_SCHEMA)


def score_batch(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every feature row of the stored gold scored by the newest saved viral model.

    Without a saved model in ``store``, one is trained first (the retrain job).
    """
    store = models_root(spark, store)
    gold = read_repo_daily(spark, root)
    if model_store.newest_path(spark, store, VIRAL_MODEL) is None:
        run_retrain(spark, gold, DEFAULT_RUN_DAY, store)
    model = model_store.load_newest(spark, store, VIRAL_MODEL)
    return models.score(model, features.rolling_features(gold), ["repo_id", "date"])



KNN_SPLIT_DAY = "2026-02-22"


def knn_classify(spark: SparkSession, root: str, label: str = "viral", k: int = knn.K,
                 split_day=KNN_SPLIT_DAY) -> DataFrame:
    """Rows dated after the split day classified by their k nearest earlier training rows."""
    training = training_snapshot(spark, read_repo_daily(spark, root))
    cut = F.lit(as_date(split_day))
    scored = knn.classify(training.where(F.col("date") <= cut), training.where(F.col("date") > cut), label, k)
    return scored.select("repo_id", "date", "label", "prob", (F.col("prob") >= F.lit(0.5)).cast("int").alias("pred"))
