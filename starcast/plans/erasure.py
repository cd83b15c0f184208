"""Erasing users on request: from raw archives, silver and the quarantine, and from what gold counted of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas
from starcast.functions import events as ev
from starcast.operators import metrics, parsing
from starcast.plans import ingest
from starcast.session import scratch_path
from starcast.sources import tables
from starcast.sources.archive import read_event_lines

RECEIPT = "date date, lines_removed long, events_removed long, stars_removed long, repos_changed long, repos_removed long"
QUARANTINE = "line_id long, file_name string, reason string, value string, date date"


def _is_theirs(users: list[int]) -> Column:
    """Whether a classified line is one JSON object whose actor is one of ``users``, whatever else it lacks."""
    return F.coalesce(F.col("outcome").isin("missing_key", "other_type", "kept") & F.col("actor_id").isin(users), F.lit(False))


def _may_be_theirs(users: list[int]) -> Column:
    """Whether a line's text can name one of ``users``; far cheaper than parsing it.

    An id stands there in its digits, unless characters are escaped or an id has a fraction or an exponent, or is ``true``.
    """
    text, found = F.col("value"), F.col("value").contains("\\u")
    for user in users:
        found = found | text.contains(str(user))
    return found | text.rlike(r'"id"\s*:\s*"?\s*[-+]?[0-9]*[.eEtT]')


def _raw_lines(spark: SparkSession, bronze_root: str, users: list[int], *folders: str) -> DataFrame:
    """Landed lines of the given folders (all by default), with their text as ``line``, their file and their place in it.

    Lines that may be one of ``users``' are classified; all others count as lines without text.
    """
    raw = spark.read.option("basePath", bronze_root).option("lineSep", "\n").text(list(folders) or bronze_root)
    date = F.make_date(*[F.col(c).cast("int") for c in tables.DAY_PARTITIONS])
    return parsing.classify_lines(raw.select(
        F.col("value").alias("line"), F.when(_may_be_theirs(users), F.col("value")).alias("value"),
        ev.archive_file_name(date, F.col("hour").cast("int")).alias("file_name"),
        F.col("_metadata.file_name").alias("part_file"), F.monotonically_increasing_id().alias("at")))


def _rewrite_hours(spark: SparkSession, bronze_root: str, hours: list[tuple[dt.date, int]], users: list[int]) -> None:
    """Write landed hours again without the users' lines; all others keep their text and order."""
    folders = [f"{tables.day_partition_path('', day)}/hour={hour:02d}" for day, hour in hours]
    staging = tables.staging_path(bronze_root)
    # Sorted by the partitions themselves, so that writing them leaves the order alone.
    place = [*ingest.BRONZE_PARTITIONS, "part_file", "at"]
    kept = _raw_lines(spark, bronze_root, users, *[bronze_root.rstrip("/") + folder for folder in folders]).where(~_is_theirs(users))
    kept = tables.with_day_partitions(kept.withColumn("hour", F.lpad(F.col("hour").cast("string"), 2, "0")))
    (kept.repartitionByRange(*place).sortWithinPartitions(*place).select(F.col("line").alias("value"), *ingest.BRONZE_PARTITIONS)
     .write.partitionBy(*ingest.BRONZE_PARTITIONS).option("compression", "gzip").option("lineSep", "\n").text(staging))
    tables.swap_partitions(spark, staging, bronze_root, folders)


def _by_day(rows: DataFrame, **counts: Column) -> dict[dt.date, dict]:
    """Counts for every day that has rows."""
    return {r["date"]: r.asDict() for r in rows.groupBy("date").agg(*[c.alias(name) for name, c in counts.items()]).collect()}


def erase(spark: SparkSession, warehouse: str, bronze_root: str, users: list[int]) -> DataFrame:
    """Remove every line of ``users`` from the stored layers and recount gold of the days concerned.

    The landed hours under ``bronze_root`` and silver, quarantine and gold under ``warehouse`` are
    replaced only where they hold such lines. Gold is recounted from the silver that stays; a day
    whose silver was purged keeps its gold, which names no users. Gold is replaced first and the raw
    lines last, so an interrupted run finds all its days again when it is repeated. Returns one row
    per day with what was removed; none when the users have no lines.

    No job reads the users' lines from then on, but the files that held them stay in the ``_retired``
    folders of the tables. The request is met in full once their owner has removed those.
    """
    theirs = F.col("actor_id").isin(users)
    in_hours = (_raw_lines(spark, bronze_root, users).where(_is_theirs(users)).groupBy("date", "hour").agg(F.count("*").alias("n"))
                .collect() if tables.stored_days(spark, bronze_root) else [])
    silver = tables.read_days(spark, f"{warehouse}/silver", schema=schemas.SILVER)
    is_star = (F.col("event_type") == "WatchEvent") & F.col("repo_id").isNotNull()
    events = _by_day(silver.where(theirs), events=F.count("*"), stars=F.count_if(is_star))
    bad_lines = parsing.classify_lines(tables.read_days(spark, f"{warehouse}/quarantine", schema=QUARANTINE).drop("date"))
    rejected = _by_day(bad_lines.where(_is_theirs(users)), lines=F.count("*"))
    lines: dict[dt.date, int] = {}
    for r in in_hours:
        lines[r["date"]] = lines.get(r["date"], 0) + r["n"]
    days = sorted({*lines, *events, *rejected})
    if not days:
        return spark.createDataFrame([], RECEIPT)

    with_silver = sorted(set(days) & tables.stored_days(spark, f"{warehouse}/silver"))
    changes: dict[dt.date, dict] = {}
    if with_silver:
        staying = silver.where(F.col("date").isin(with_silver) & ~F.coalesce(theirs, F.lit(False)))
        recounted = scratch_path(spark, "recounted-gold")
        metrics.daily_metrics(staying).write.parquet(recounted)
        new = spark.read.schema(schemas.GOLD).parquet(recounted)
        old = ingest.read_gold(spark, warehouse).where(F.col("date").isin(with_silver))
        counted = F.struct("repo_name", *schemas.COUNT_COLUMNS)
        both = old.select("repo_id", "date", counted.alias("old")).join(new.select("repo_id", "date", counted.alias("new")), ["repo_id", "date"], "left")
        changes = _by_day(both, changed=F.count_if(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))), removed=F.count_if(F.col("new").isNull()))
        tables.replace_days(new, f"{warehouse}/gold", with_silver)
        tables.replace_days(silver.where(~F.coalesce(theirs, F.lit(False))), f"{warehouse}/silver", sorted(events))
    if rejected:
        staying = bad_lines.where(~_is_theirs(users))
        columns = ["line_id", "file_name", "reason", "value", "date"]
        tables.replace_days(staying.select(*columns), f"{warehouse}/quarantine", sorted(rejected))
    if in_hours:
        _rewrite_hours(spark, bronze_root, [(r["date"], r["hour"]) for r in in_hours], users)

    def receipt(day: dt.date) -> tuple:
        found, change = events.get(day, {}), changes.get(day, {})
        stored = found.get("events", 0) + rejected.get(day, {}).get("lines", 0)
        return (day, lines.get(day, stored), found.get("events", 0), found.get("stars", 0), change.get("changed", 0), change.get("removed", 0))

    return spark.createDataFrame([receipt(day) for day in days], RECEIPT)


def busiest_user(silver: DataFrame) -> int | None:
    """The user with the most events, ties by the smaller id."""
    row = (silver.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(F.count("*").alias("n"))
           .orderBy(F.desc("n"), "actor_id").first())
    return row and row["actor_id"]


def erase_users(spark: SparkSession, root: str, users: list[int] | None = None, warehouse: str | None = None) -> DataFrame:
    """Erase ``users`` (by default the busiest one) from a warehouse and return the receipt.

    Without a ``warehouse``, the archive lines under ``root`` are landed and ingested into a new one first.
    """
    if warehouse is None:
        warehouse = scratch_path(spark, "warehouse")
        lines = read_event_lines(spark, root)
        ingest.land_bronze(lines, f"{warehouse}/bronze")
        ingest.ingest_days(lines, *ingest.archive_span(lines), warehouse)
    if users is None:
        busiest = busiest_user(ingest.read_silver(spark, warehouse))
        users = [] if busiest is None else [busiest]
    return erase(spark, warehouse, f"{warehouse}/bronze", users)
