"""Scheduled ingest jobs: land raw hours, then archive lines to silver and gold.

Layout under a warehouse root::

    bronze/year=YYYY/month=MM/day=DD/hour=HH/   raw lines, gzip text, unchanged
    silver/year=YYYY/month=MM/day=DD/           validated events (Parquet)
    quarantine/year=YYYY/month=MM/day=DD/       rejected lines with their reason
    gold/year=YYYY/month=MM/day=DD/             daily per-repository counts

Lines are parsed once per run: the classified lines are written as silver and
quarantine, and gold is counted from the silver just written (a Parquet read of five
columns), so no JSON is parsed twice. Every write replaces whole days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas
from starcast.functions import events as ev
from starcast.operators import metrics, parsing, quality
from starcast.operators.features import as_date
from starcast.session import scratch_path
from starcast.sources import tables
from starcast.sources.archive import read_event_lines

DEFAULT_DAY = "2026-03-10"
DEFAULT_RANGE = ("2026-03-01", "2026-03-10")
BRONZE_PARTITIONS = ["year", "month", "day", "hour"]
SILVER_STORED = schemas.SILVER


def land_bronze(lines: DataFrame, bronze_root: str) -> DataFrame:
    """File each archive's lines unchanged under year/month/day/hour (zero-padded) as gzip
    text, in line order, replacing the hours landed before; returns the per-file report.

    Range partitioning on (hour, line_id) spreads the hours over tasks and splits an hour
    that holds a large share of all lines into contiguous line ranges, one gzip part file
    each; read in part-file name order, an hour's files give its lines in line order. A
    rerun replaces exactly the hours it lands.
    """
    date, hour = ev.file_date(F.col("file_name")), ev.file_hour(F.col("file_name"))
    keyed = lines.select(
        "line_id", "value", "file_name",
        F.date_format(date, "yyyy").alias("year"), F.date_format(date, "MM").alias("month"),
        F.date_format(date, "dd").alias("day"), F.lpad(hour.cast("string"), 2, "0").alias("hour"))
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staging = tables.staging_path(bronze_root)
    (keyed.repartitionByRange(n, *BRONZE_PARTITIONS, "line_id").sortWithinPartitions(*BRONZE_PARTITIONS, "line_id")
     .select("value", *BRONZE_PARTITIONS)
     .write.option("compression", "gzip").partitionBy(*BRONZE_PARTITIONS).text(staging))
    tables.swap_partitions(lines.sparkSession, staging, bronze_root, tables.partitions(lines.sparkSession, staging, BRONZE_PARTITIONS))
    return landing_report(lines)


def landing_report(lines: DataFrame) -> DataFrame:
    date, hour = ev.file_date(F.col("file_name")), ev.file_hour(F.col("file_name"))
    per_file = lines.groupBy("file_name").agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"),
                                              F.max("line_id").alias("last_line_id"))
    return per_file.select(F.date_format(date, "yyyy").alias("year"), F.date_format(date, "MM").alias("month"),
                           F.date_format(date, "dd").alias("day"), F.lpad(hour.cast("string"), 2, "0").alias("hour"),
                           "file_name", "lines", "first_line_id", "last_line_id")


def read_bronze(spark: SparkSession, bronze_root: str, first=None, last=None) -> DataFrame:
    """Landed lines with their archive day and hour; the day range prunes directories."""
    df = spark.read.option("basePath", bronze_root).text(bronze_root)
    date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    if first is not None:
        df = df.where(date >= F.lit(as_date(first)))
    if last is not None:
        df = df.where(date <= F.lit(as_date(last)))
    return df.select("value", date.alias("date"), F.col("hour").cast("int").alias("hour"))


def _days(first, last) -> list[dt.date]:
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def ingest_days(lines: DataFrame, first, last, warehouse: str, purge: bool = False,
                bronze_root: str | None = None, with_gold: bool = True) -> dict:
    """Archive lines of [first, last] to silver, quarantine and gold, replacing those days.

    The lines are parsed once into a staging folder (text kept only for rejected lines),
    from which silver and quarantine are written; gold is counted from the silver just
    written. Days of the range without lines are cleared and reported. With ``purge``, the
    days' landed bronze (under ``bronze_root``) and silver are retired after gold is written.
    Returns the report: days with and without data, and lines and kept events per hour.
    """
    spark = lines.sparkSession
    days = _days(first, last)
    in_range = lines.where(ev.file_date(F.col("file_name")).between(F.lit(days[0]), F.lit(days[-1])))
    classified = parsing.classify_lines(in_range)
    rejected = F.col("outcome").isin("invalid_json", "not_object", "missing_key")
    staged = scratch_path(spark, "classified")
    (classified.select(*[c for c in classified.columns if c != "value"], F.when(rejected, F.col("value")).alias("value"))
     .write.parquet(staged))
    rows = spark.read.parquet(staged)
    silver_root, gold_root = f"{warehouse}/silver", f"{warehouse}/gold"
    tables.replace_days(parsing.silver_from_classified(rows), silver_root, days)
    quarantine = rows.where(rejected).select("line_id", "file_name", F.col("outcome").alias("reason"), "value", "date")
    tables.replace_days(quarantine, f"{warehouse}/quarantine", days)
    hours = [r.asDict() for r in quality.per_file_counts(rows).orderBy("date", "hour").collect()]
    if with_gold:
        silver = tables.read_days(spark, silver_root, days[0], days[-1], SILVER_STORED)
        filled = tables.replace_days(metrics.daily_metrics(silver), gold_root, days)
    else:
        filled = {h["date"] for h in hours if h["kept"] > 0}
    tables.remove_own(spark, staged)
    if purge:
        tables.drop_days(spark, silver_root, days)
        if bronze_root:
            tables.drop_days(spark, bronze_root, days)
    present = {(h["date"], h["hour"]) for h in hours}
    absent = [(d, h) for d in days for h in range(24) if (d, h) not in present]
    return {"days": days, "with_data": sorted(filled), "without_data": sorted(set(days) - filled),
            "hours": hours, "absent_hours": absent}


def archive_span(lines: DataFrame):
    """First and last archive day named by the files (one small aggregate)."""
    row = lines.select(ev.file_date(F.col("file_name")).alias("d")).agg(F.min("d"), F.max("d")).first()
    return row[0], row[1]


def read_silver(spark: SparkSession, warehouse: str, first=None, last=None) -> DataFrame:
    return tables.read_days(spark, f"{warehouse}/silver", first, last, SILVER_STORED).select(*parsing.SILVER_COLUMNS)


def read_quarantine(spark: SparkSession, warehouse: str, first=None, last=None) -> DataFrame:
    empty = "line_id long, file_name string, reason string, value string, date date"
    return (tables.read_days(spark, f"{warehouse}/quarantine", first, last, empty)
            .select("line_id", "file_name", "reason", "value"))


def read_gold(spark: SparkSession, warehouse: str, first=None, last=None) -> DataFrame:
    return tables.read_days(spark, f"{warehouse}/gold", first, last, schemas.GOLD).select(*schemas.GOLD_COLUMNS)


def run_daily_ingest(lines: DataFrame, day, warehouse: str, purge: bool = False,
                     bronze_root: str | None = None) -> dict:
    """One day's scheduled run: that day's lines to silver and gold, replacing the day."""
    return ingest_days(lines, day, day, warehouse, purge, bronze_root)


def rebuild_gold_from_silver(spark: SparkSession, first, last, warehouse: str) -> dict:
    """Recount gold of [first, last] from stored silver (no raw lines needed).

    Days without stored silver, such as purged ones, keep the gold they have. Returns the days
    rebuilt and the days skipped.
    """
    days = _days(first, last)
    stored = tables.stored_days(spark, f"{warehouse}/silver")
    rebuilt = [d for d in days if d in stored]
    if rebuilt:
        silver = tables.read_days(spark, f"{warehouse}/silver", rebuilt[0], rebuilt[-1], SILVER_STORED)
        tables.replace_days(metrics.daily_metrics(silver), f"{warehouse}/gold", rebuilt)
    return {"rebuilt": rebuilt, "skipped": [d for d in days if d not in stored]}


def daily_ingest(spark: SparkSession, root: str, day=DEFAULT_DAY, warehouse: str | None = None) -> DataFrame:
    """Run the daily ingest of ``day`` from the archive lines; returns that day's gold."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    run_daily_ingest(read_event_lines(spark, root, as_date(day), as_date(day)), day, warehouse)
    return read_gold(spark, warehouse, as_date(day), as_date(day))


def backfill(spark: SparkSession, root: str, first=DEFAULT_RANGE[0], last=DEFAULT_RANGE[1],
             warehouse: str | None = None) -> DataFrame:
    """Run the ingest over an inclusive range of days as one job; returns the range's gold."""
    warehouse = warehouse or scratch_path(spark, "warehouse")
    ingest_days(read_event_lines(spark, root, as_date(first), as_date(last)), first, last, warehouse)
    return read_gold(spark, warehouse, as_date(first), as_date(last))


def land_bronze_job(spark: SparkSession, root: str, bronze_root: str | None = None) -> DataFrame:
    """Land every archive file's lines as hourly gzip partitions; returns the per-file report."""
    bronze_root = bronze_root or scratch_path(spark, "bronze")
    return land_bronze(read_event_lines(spark, root), bronze_root)
