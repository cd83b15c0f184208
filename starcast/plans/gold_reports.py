"""Jobs over stored daily metrics (gold): features, labels, leaderboards, profiles.

Each function takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import features, ranking, sampling, scaling, stats
from starcast.sources import tables
from starcast.sources.archive import read_repo_daily
from starcast.sources.tables import read_snapshot, write_snapshot
from starcast.session import scratch_path

DEFAULT_TARGET_DAY = "2026-02-28"
DEFAULT_RETENTION_AS_OF = "2026-03-01"


def gold(spark: SparkSession, root: str) -> DataFrame:
    return read_repo_daily(spark, root)


def baseline_stats(spark: SparkSession, root: str, day=DEFAULT_TARGET_DAY) -> DataFrame:
    return features.baseline_stats(gold(spark, root), day)


def features_for_day(spark: SparkSession, root: str, day=DEFAULT_TARGET_DAY) -> DataFrame:
    return features.features_for_day(gold(spark, root), day)


def rolling_features(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return features.rolling_features(gold(spark, root), first, last)


def future_stars(spark: SparkSession, root: str) -> DataFrame:
    return features.future_stars(gold(spark, root))


def eligible_dates(spark: SparkSession, root: str) -> DataFrame:
    return features.eligible_dates(gold(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """The labelled training table over the stored gold (lazy, not written)."""
    return features.build_training_set(gold(spark, root))


def build_training_set(spark: SparkSession, root: str, snapshot_path: str | None = None) -> DataFrame:
    """Builds the training table, writes it as a Parquet snapshot and returns the snapshot.

    The snapshot lands in ``snapshot_path`` or, when none is given, in a new folder under
    the session's shared checkpoint directory; reading it back cuts the lineage for the
    profiles and model fits that follow.
    """
    path = snapshot_path or scratch_path(spark, "training-set")
    write_snapshot(training_set(spark, root), path)
    return read_snapshot(spark, path)


def label_hot(spark: SparkSession, root: str) -> DataFrame:
    return features.label_hot(gold(spark, root))


def velocity_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The ten fastest-starring repositories on the latest stored day."""
    g = gold(spark, root)
    latest = g.agg(F.max("date")).first()[0]
    if latest is None:
        raise ValueError("no stored gold")
    return ranking.velocity_leaders(features.features_for_day(g, latest))


def daily_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ranking.daily_leaderboard(features.rolling_features(gold(spark, root)))


def approx_star_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_star_quantiles(gold(spark, root))


def apply_retention(spark: SparkSession, root: str, as_of=DEFAULT_RETENTION_AS_OF) -> DataFrame:
    """The stored days that expire under the 8-day rule (the cutoff day stays).

    ``retention_job`` applies the same rule to a stored day-partitioned gold table and
    takes the expiring days out of it only when switched on.
    """
    return stats.expiring_days(gold(spark, root), as_of)


def retention_job(spark: SparkSession, gold_root: str, as_of, keep_days: int = 8,
                  enabled: bool = False) -> DataFrame:
    """Retention on a stored day-partitioned gold table: the days older than
    ``as_of - keep_days`` (that day stays) with their row counts; with ``enabled`` those
    day partitions are then retired. The day list comes from the directory listing, and
    only the expiring days are read to count their rows."""
    cutoff = features.as_date(as_of) - dt.timedelta(days=keep_days)
    expired = sorted(d for d in tables.stored_days(spark, gold_root) if d < cutoff)
    if not expired:
        return spark.createDataFrame([], "date date, rows long")
    counts = (tables.read_days(spark, gold_root, expired[0], expired[-1]).where(F.col("date").isin(expired))
              .groupBy("date").agg(F.count("*").alias("rows")))
    if not enabled:
        return counts
    path = scratch_path(spark, "retention-report")
    write_snapshot(counts, path)
    tables.drop_days(spark, gold_root, expired)
    return read_snapshot(spark, path)


def label_examples(spark: SparkSession, root: str) -> DataFrame:
    return stats.label_examples(training_set(spark, root))


def zero_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.zero_activity_counts(training_set(spark, root))


def label_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return stats.label_prevalence(training_set(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return stats.label_distribution(training_set(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(training_set(spark, root))


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    return stats.variance_inflation(training_set(spark, root))


def variance_inflation_centred(spark: SparkSession, root: str) -> DataFrame:
    return stats.variance_inflation_centred(training_set(spark, root))


def feature_range_drift(spark: SparkSession, root: str, period_1=("2026-02-08", "2026-02-16"),
                        period_2=("2026-02-18", "2026-02-26")) -> DataFrame:
    return stats.feature_range_drift(training_set(spark, root), period_1, period_2)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return scaling.minmax_scale(training_set(spark, root))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return scaling.standard_scale(training_set(spark, root))


def downsample_negatives(spark: SparkSession, root: str, label: str = "viral",
                         fraction: float = sampling.NEGATIVE_FRACTION, seed: int = sampling.SEED) -> DataFrame:
    return sampling.downsample_negatives(training_set(spark, root), label, fraction, seed)


def train_test_split(spark: SparkSession, root: str, label: str = "viral",
                     test_fraction: float = sampling.TEST_FRACTION, seed: int = sampling.SEED) -> DataFrame:
    sampled = sampling.downsample_negatives(training_set(spark, root), label, seed=seed)
    return sampling.with_test_flag(sampled, test_fraction, seed).select("repo_id", "date", "viral", "trending", "is_test")


def shuffle_rows(spark: SparkSession, root: str, label: str = "viral", seed: int = sampling.SEED) -> DataFrame:
    """Downsampled rows in a random but repeatable order."""
    sampled = sampling.downsample_negatives(training_set(spark, root), label)
    return sampling.shuffled(sampled, seed).select("position", "repo_id", "date", F.col(label).cast("int").alias("label"))


def stratified_split(spark: SparkSession, root: str, label: str = "trending",
                     test_fraction: float = sampling.TEST_FRACTION, seed: int = sampling.SEED) -> DataFrame:
    sampled = sampling.downsample_negatives(training_set(spark, root), label, seed=seed)
    split = sampling.with_stratified_test_flag(sampled, label, test_fraction, seed)
    return split.select("repo_id", "date", F.col(label).cast("int").alias("label"), "is_test")

