"""Archive health reports: outcomes per day and hour, gaps, late files, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions import events as ev
from starcast.functions.events import KEPT_EVENT_TYPES


def _kept() -> F.Column:
    return F.col("outcome") == "kept"


def data_quality_summary(classified: DataFrame) -> DataFrame:
    """Per archive day: lines by outcome and, among kept rows, null, late and repeated fields.

    Lines are counted by (day, file, event id) first, so a busy id shrinks before it is shuffled;
    an event id's repeats are its lines of the day less one. Lines that are not kept, or have no
    id, are counted together and repeat nothing.
    """
    o = F.col("outcome")
    kept = _kept()
    late = kept & F.col("created_at").isNotNull() & (ev.utc_date(F.col("created_at")) != F.col("date"))
    per_id = classified.groupBy("date", "file_name", F.when(kept, F.col("event_id")).alias("id")).agg(
        F.count("*").alias("lines"),
        *[F.count_if(o == name).alias(name) for name in ev.OUTCOMES],
        F.count_if(kept & F.col("repo_id").isNull()).alias("null_repo_id"),
        F.count_if(kept & F.col("repo_name").isNull()).alias("null_repo_name"),
        F.count_if(kept & F.col("actor_id").isNull()).alias("null_actor_id"),
        F.count_if(kept & F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(late).alias("late_created"),
    )
    sums = ["lines", *ev.OUTCOMES, "null_repo_id", "null_repo_name", "null_actor_id", "null_created_at",
            "late_created"]
    per_file = per_id.groupBy("date", "file_name").agg(*[F.sum(c).alias(c) for c in sums])
    repeated = (per_id.where(F.col("id").isNotNull()).groupBy("date", "id").agg((F.sum("lines") - 1).alias("again"))
                .groupBy(F.col("date").alias("day")).agg(F.sum("again").alias("repeated")))
    per_day = (per_file.groupBy("date").agg(F.count("*").alias("files"), *[F.sum(c).cast("long").alias(c) for c in sums])
               # One row per day on either side.
               .join(F.broadcast(repeated), F.col("date").eqNullSafe(F.col("day")), "left")
               .withColumn("repeated", F.coalesce("repeated", F.lit(0)).cast("long")))
    return per_day.select("date", "files", "lines", "blank", "invalid_json", "not_object", "missing_key",
                          "other_type", "kept", "null_repo_id", "null_repo_name", "null_actor_id",
                          "null_created_at", "late_created", "repeated")


def hour_spine(lines: DataFrame) -> DataFrame:
    """Every (date, hour) from hour 0 of the first archive day to hour 23 of the last.

    Built from the span's two end points, so it holds days x 24 rows whatever the data size.
    """
    days = lines.select(ev.file_date(F.col("file_name")).alias("d")).agg(F.min("d").alias("lo"),
                                                                         F.max("d").alias("hi"))
    return _spine_from_span(days)


def _spine_from_span(span: DataFrame) -> DataFrame:
    dates = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))


def per_file_counts(classified: DataFrame) -> DataFrame:
    """Lines and kept events per archive file (date, hour)."""
    return classified.groupBy("date", "hour").agg(F.count("*").alias("lines"),
                                                  F.count_if(_kept()).alias("kept"))


def hourly_ingest_counts(classified: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Lines and kept events for every hour of every archive day; absent files flagged.

    The span of days comes from ``lines`` (the raw lines: a scan of ``file_name`` only, no
    parsing), so the parsed lines are aggregated in a single pass.
    """
    counts = per_file_counts(classified).withColumn("_present", F.lit(True))
    spine = hour_spine(lines if lines is not None else classified)
    joined = spine.join(F.broadcast(counts), ["date", "hour"], "left")
    return joined.select("date", F.col("hour").cast("int").alias("hour"),
                         F.coalesce(F.col("_present"), F.lit(False)).alias("file_present"),
                         F.coalesce(F.col("lines"), F.lit(0).cast("long")).alias("lines"),
                         F.coalesce(F.col("kept"), F.lit(0).cast("long")).alias("kept"))


def daily_ingest_counts(classified: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per archive day: kept events, repositories in gold, hour files present and missing.

    One aggregate over the parsed lines (the distinct counts share its single scan); the
    span of days comes from a ``file_name``-only scan of ``lines``.
    """
    kept = _kept()
    per_day = classified.groupBy("date").agg(
        F.count_if(kept).alias("events"),
        F.count_distinct("hour").alias("hours_present"),
        F.count_distinct(F.when(kept, F.col("repo_id"))).alias("repositories"))
    days = hour_spine(lines if lines is not None else classified).select("date").distinct()
    out = days.join(per_day, "date", "left")
    present = F.coalesce(F.col("hours_present"), F.lit(0))
    return out.select("date", F.coalesce(F.col("events"), F.lit(0).cast("long")).alias("events"),
                      F.coalesce(F.col("repositories"), F.lit(0).cast("long")).alias("repositories"),
                      present.cast("int").alias("hours_present"),
                      (F.lit(24) - present).cast("int").alias("hours_missing"))


def missing_hours(lines: DataFrame) -> DataFrame:
    """Archive hours inside the covered span that have no file."""
    present = lines.select(ev.file_date(F.col("file_name")).alias("date"),
                           ev.file_hour(F.col("file_name")).alias("hour")).distinct()
    gaps = hour_spine(lines).join(present, ["date", "hour"], "left_anti")
    return gaps.select("date", F.col("hour").cast("int").alias("hour"),
                       ev.archive_file_name(F.col("date"), F.col("hour")).alias("expected_file"))


def late_file_arrivals(lines: DataFrame, run_hour_utc: int = 6) -> DataFrame:
    """Files that landed after the daily run for their day started (06:00 UTC the next day).

    Reads only file_name and arrived_at; the line text is pruned from the scan.
    """
    per_file = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"),
                                              F.count("*").alias("lines"))
    date, hour = ev.file_date(F.col("file_name")), ev.file_hour(F.col("file_name"))
    arrived_us = F.unix_micros(F.col("arrived_at"))
    run_start_us = (F.unix_date(date).cast("long") + 1) * 86_400_000_000 + run_hour_utc * 3_600_000_000
    hour_end_us = ev.utc_hour_start_seconds(date, hour) * 1_000_000 + 3_600_000_000
    return (per_file.where(arrived_us > run_start_us)
            .select("file_name", date.alias("date"), hour.alias("hour"), "arrived_at",
                    ((arrived_us - hour_end_us) / F.lit(3_600_000_000.0)).alias("hours_late"), "lines"))


def arrival_delay_profile(lines: DataFrame, run_hour_utc: int = 6, accuracy: int = 10_000) -> DataFrame:
    """Per archive day: how long after the end of their hour the files landed.

    files, the median, 90th percentile and largest delay in hours (file arrival = latest
    arrived_at of its lines), and late_files = files that landed after the day's run started
    (06:00 UTC the next day). Two small aggregates: per file, then per day.
    """
    per_file = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    date, hour = ev.file_date(F.col("file_name")), ev.file_hour(F.col("file_name"))
    arrived_us = F.unix_micros(F.col("arrived_at"))
    hour_end_us = ev.utc_hour_start_seconds(date, hour) * 1_000_000 + 3_600_000_000
    run_start_us = (F.unix_date(date).cast("long") + 1) * 86_400_000_000 + run_hour_utc * 3_600_000_000
    delays = per_file.select(date.alias("date"), ((arrived_us - hour_end_us) / F.lit(3_600_000_000.0)).alias("delay"),
                             (arrived_us > run_start_us).alias("late"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (delays.groupBy("date").agg(F.count("*").alias("files"), q.alias("_q"), F.max("delay").alias("max_delay_hours"),
                                      F.count_if("late").alias("late_files"))
            .select("date", "files", F.col("_q")[0].alias("p50_delay_hours"), F.col("_q")[1].alias("p90_delay_hours"),
                    "max_delay_hours", "late_files"))


def late_events(silver: DataFrame) -> DataFrame:
    """Kept events created on another UTC day than the file that carried them."""
    created_date = ev.utc_date(F.col("created_at"))
    lag = ev.utc_hour_start_seconds(F.col("date"), F.col("hour")) - F.unix_seconds(F.col("created_at"))
    return (silver.where(F.col("created_at").isNotNull() & (created_date != F.col("date")))
            .select("line_id", "repo_id", "event_type", "created_at", F.col("date").alias("file_date"),
                    created_date.alias("created_date"), lag.cast("long").alias("lag_seconds")))


def duplicate_event_ids(classified: DataFrame) -> DataFrame:
    """Event ids found on two or more whole-object lines, with how many files carried them
    and whether every copy has the same text (compared by a 64-bit hash and the length)."""
    whole_objects = ~F.col("outcome").isin("blank", "invalid_json", "not_object")
    with_id = classified.where(whole_objects & F.col("event_id").isNotNull())
    h = F.xxhash64("value")
    n = F.length("value")
    per_file = with_id.groupBy("event_id", "file_name").agg(
        F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"),
        F.min(h).alias("h_lo"), F.max(h).alias("h_hi"), F.min(n).alias("n_lo"), F.max(n).alias("n_hi"))
    per_id = per_file.groupBy("event_id").agg(
        F.sum("lines").cast("long").alias("lines"), F.count("*").alias("files"),
        ((F.min("h_lo") == F.max("h_hi")) & (F.min("n_lo") == F.max("n_hi"))).alias("identical"),
        F.min("first_line_id").alias("first_line_id"))
    return per_id.where(F.col("lines") >= 2).select("event_id", "lines", "files", "identical", "first_line_id")


def event_type_daily_counts(classified: DataFrame) -> DataFrame:
    """Valid events per archive day and exact type value, before the type filter."""
    valid = classified.where(F.col("outcome").isin("other_type", "kept"))
    return (valid.groupBy("date", "event_type").agg(F.count("*").alias("events"))
            .select("date", "event_type", "events",
                    F.coalesce(F.col("event_type").isin(*KEPT_EVENT_TYPES), F.lit(False)).alias("kept")))
