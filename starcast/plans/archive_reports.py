"""Jobs over the raw archive lines: silver, gold and archive health reports.

Each function takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import metrics, parsing, quality
from starcast.plans import ingest
from starcast.session import scratch_path
from starcast.sources.archive import read_event_lines


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    return parsing.classify_lines(read_event_lines(spark, root))


def silver(spark: SparkSession, root: str) -> DataFrame:
    return parsing.silver_events(read_event_lines(spark, root))


def write_silver_and_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> str:
    """Parse every archive day once and write silver and the quarantine beside it, by day,
    replacing the days written; returns the warehouse folder."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    lines = read_event_lines(spark, root)
    first, last = ingest.archive_span(lines)
    if first is not None:
        ingest.ingest_days(lines, first, last, warehouse, with_gold=False)
    return warehouse


def silver_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Validated events of the six kept types: the silver table, written by day and read back."""
    return ingest.read_silver(spark, write_silver_and_quarantine(spark, root, warehouse))


def bad_line_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Lines that cannot become events, with the reason, written beside silver and read back."""
    return ingest.read_quarantine(spark, write_silver_and_quarantine(spark, root, warehouse))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gold: daily per-repository counts from validated events."""
    return metrics.daily_metrics(silver(spark, root))


def repo_names(spark: SparkSession, root: str) -> DataFrame:
    return metrics.repo_names(silver(spark, root))


def repo_events(spark: SparkSession, root: str, repo_id: int | None = None, day=None) -> DataFrame:
    """One repository's events on one day. Without both keys, the gold row with the most
    stars (ties by repo_id, then date) is the one inspected."""
    events = silver(spark, root)
    if repo_id is None or day is None:
        top = (metrics.daily_metrics(events)
               .orderBy(F.col("stars").desc(), F.col("repo_id").asc(), F.col("date").asc()).first())
        if top is None:
            return events.limit(0)
        repo_id, day = top["repo_id"], top["date"]
    return metrics.repo_events(events, repo_id, day)


def distinct_stargazers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.distinct_stargazers(silver(spark, root))


def approx_distinct_stargazers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_distinct_stargazers(silver(spark, root))


def repo_renames(spark: SparkSession, root: str) -> DataFrame:
    return metrics.repo_renames(silver(spark, root))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_summary(classified_lines(spark, root))


def hourly_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.hourly_ingest_counts(classified_lines(spark, root), read_event_lines(spark, root))


def daily_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_ingest_counts(classified_lines(spark, root), read_event_lines(spark, root))


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_hours(read_event_lines(spark, root))


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_file_arrivals(read_event_lines(spark, root))


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per archive day, how late its hour files landed (median, p90, max) and how many
    landed after the daily run had started."""
    return quality.arrival_delay_profile(read_event_lines(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_events(silver(spark, root))


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_ids(classified_lines(spark, root))


def event_type_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_type_daily_counts(classified_lines(spark, root))
