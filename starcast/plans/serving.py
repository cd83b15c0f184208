"""Jobs over the published prediction snapshot: dashboard lists, KPIs, cards, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import evaluation, metrics, parsing, ranking
from starcast.functions import events as ev
from starcast.functions import features as fx
from starcast.sources.archive import read_event_lines, read_scored_repos


def scored(spark: SparkSession, root: str) -> DataFrame:
    return read_scored_repos(spark, root)


def filter_ranges(spark: SparkSession, root: str, min_stars: int = 0, max_stars: int | None = None,
                  min_forks: int = 0, max_forks: int | None = None) -> DataFrame:
    """Scored repositories whose stars and forks lie inside the inclusive ranges."""
    return ranking.range_filter(scored(spark, root), min_stars, max_stars, min_forks, max_forks)


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    return ranking.filter_bounds(scored(spark, root))


def dashboard_kpis(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD, **bounds) -> DataFrame:
    """The headline counts; ``bounds`` are those of ``filter_ranges``, as in the lists below."""
    return ranking.dashboard_kpis(scored(spark, root), t, **bounds)


def rank_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ranking.rank_predictions(scored(spark, root))


def top_viral(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD,
              sort_key: str = "viral_prob", **bounds) -> DataFrame:
    return ranking.top_viral(scored(spark, root), t, sort_key, **bounds)


def top_trending(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD, **bounds) -> DataFrame:
    return ranking.top_trending(scored(spark, root), t, **bounds)


def top_hot(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD, **bounds) -> DataFrame:
    return ranking.top_hot(scored(spark, root), t, **bounds)


def card_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ranking.card_metrics(scored(spark, root))


def threshold_predictions(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD) -> DataFrame:
    return ranking.threshold_predictions(scored(spark, root), t)


def archive_gold_for_days(spark: SparkSession, root: str, days) -> DataFrame:
    """Gold of the given archive days from the raw lines; the day filter is on the file
    name, so lines of other days are dropped before any JSON is parsed."""
    days = sorted(days)
    if not days:
        return metrics.daily_metrics(parsing.silver_events(read_event_lines(spark, root).limit(0)))
    lines = read_event_lines(spark, root, days[0], days[-1])
    wanted = lines.where(ev.file_date(F.col("file_name")).isin(days))
    return metrics.daily_metrics(parsing.silver_events(wanted))


def prediction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published predictions beside the stars gained in the two days after (late files included)."""
    snap = scored(spark, root)
    days = evaluation.gold_days_after(snap)
    return evaluation.prediction_audit(snap, archive_gold_for_days(spark, root, days))


def predicted_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.predicted_vs_actual(prediction_audit(spark, root))


def binary_metrics(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD) -> DataFrame:
    return evaluation.binary_metrics(prediction_audit(spark, root), t)


def classification_report(spark: SparkSession, root: str, t: float = fx.PREDICTION_THRESHOLD) -> DataFrame:
    audit = prediction_audit(spark, root)
    return evaluation.classification_report(audit, fx.threshold(F.col("viral_prob"), t), F.col("actual_viral"))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.threshold_sweep(prediction_audit(spark, root))
