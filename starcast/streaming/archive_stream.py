"""Structured Streaming over newly arrived archive files.

Arrived archive lines are dropped into a landing folder as Parquet files with the
``event_lines`` schema; ``readStream`` picks up each new file once, and the stream's
checkpoint records which files were processed, so a restart resumes where it stopped.

The three jobs keep their running results outside the stream's own state, in tables
written per micro-batch under ``batch=<id>`` folders. A batch that is replayed after a
failure replaces its own folder, so every batch counts exactly once; lateness is not
bounded by a watermark, so a file that lands days late still updates the days and hours
it belongs to, and no state grows inside the streaming engine.
"""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast import schemas
from starcast.functions import events as ev
from starcast.functions import features as fx
from starcast.operators import features, metrics, models, parsing
from starcast.sources import tables

ALERT_STARS = 20


def archive_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.EVENT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start the stream with a foreachBatch handler; with ``available_now`` process what
    has landed and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


# --- incremental ingest: silver per batch, gold recounted for every touched day ---------

def run_incremental_ingest(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                           available_now: bool = True):
    """Keep gold current as archive files arrive: each batch's lines are parsed once into
    silver (``silver/batch=<id>/date=...``) and gold is recounted for the days they touch."""
    silver_root, gold_root = f"{warehouse}/silver_batches", f"{warehouse}/gold"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parsing.silver_events(batch)
        tables.write_snapshot(rows, _batch_path(silver_root, batch_id), ("date",))
        touched = [r[0] for r in batch.select(ev.file_date(F.col("file_name")).alias("d")).distinct().collect()]
        touched = [d for d in touched if d is not None]
        if not touched:
            return
        all_silver = spark.read.parquet(silver_root).where(F.col("date").isin(touched))
        tables.replace_days(metrics.daily_metrics(all_silver), gold_root, touched)

    return _run(archive_stream(spark, landing), handle, checkpoint, available_now)


def incremental_gold(spark: SparkSession, warehouse: str) -> DataFrame:
    return tables.read_days(spark, f"{warehouse}/gold", schema=schemas.GOLD).select(*schemas.GOLD_COLUMNS)


# --- hourly activity windows by event time ------------------------------------------------

def run_hourly_activity(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                        available_now: bool = True):
    """Per batch, partial counts per repository and one-hour event-time window (UTC,
    start included) are written under ``batch=<id>``; the windows are their sums."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parsing.silver_events(batch).where(F.col("repo_id").isNotNull() & F.col("created_at").isNotNull())
        partial = (rows.groupBy("repo_id", F.window("created_at", "1 hour").start.alias("window_start"))
                   .agg(F.count("*").alias("events"),
                        F.count_if(F.col("event_type") == "WatchEvent").alias("stars"),
                        F.count_if(F.col("event_type") == "PushEvent").alias("pushes")))
        tables.write_snapshot(partial, _batch_path(out_root, batch_id))

    return _run(archive_stream(spark, landing), handle, checkpoint, available_now)


def _compacted(spark: SparkSession, out_root: str) -> tuple[str | None, int]:
    """The newest finished compaction and the last batch that it holds."""
    root = f"{out_root.rstrip('/')}/_compacted"
    done = [b for b in tables.children(spark, root) if b.startswith("through=") and tables.path_exists(spark, f"{root}/{b}/_SUCCESS")]
    last = max((int(b.removeprefix("through=")) for b in done), default=-1)
    return (f"{root}/through={last}" if done else None), last


def _later_batches(spark: SparkSession, out_root: str, last: int) -> dict[int, bool]:
    """The stored batches above ``last`` in order, and whether each was written to its end."""
    ids = sorted(int(b.removeprefix("batch=")) for b in tables.children(spark, out_root) if b.startswith("batch="))
    return {b: tables.path_exists(spark, f"{_batch_path(out_root, b)}/_SUCCESS") for b in ids if b > last}


def stored_hourly_activity(spark: SparkSession, out_root: str, through: int | None = None) -> DataFrame:
    """Rows as stored: the newest compaction and the partial counts of later batches.

    A batch counts once it is written to its end. ``through`` is the last batch to read, all by default.
    """
    path, last = _compacted(spark, out_root)
    later = [_batch_path(out_root, b) for b, done in _later_batches(spark, out_root, last).items()
             if done and (through is None or b <= through)]
    return spark.read.parquet(*([path] if path else []), *later)


def compact_hourly_activity(spark: SparkSession, out_root: str) -> None:
    """Sum what is stored so far into one row per repository and window.

    The sums are written beside the batches and count only once they are complete, so an
    interrupted run changes nothing. From then on the batches they hold are no longer read, also
    when the stream repeats one of them. A batch whose
    write was cut short is still to be repeated, so the sums end before the first such batch.
    """
    _, last = _compacted(spark, out_root)
    done = [b for b, _ in takewhile(lambda batch: batch[1], _later_batches(spark, out_root, last).items())]
    if done:
        tables.write_snapshot(_summed(stored_hourly_activity(spark, out_root, done[-1])), f"{out_root}/_compacted/through={done[-1]}")


def hourly_activity(spark: SparkSession, out_root: str) -> DataFrame:
    """The hourly windows so far: the stored counts, summed."""
    return _summed(stored_hourly_activity(spark, out_root))


def _summed(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("repo_id", "window_start")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("events", "stars", "pushes")]))


# --- one alert per repository and day when its stars reach the threshold ------------------

def run_viral_alerts(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                     threshold: int = ALERT_STARS, available_now: bool = True):
    """Raise an alert at the line that brings a repository-day's star count to ``threshold``.

    Running counts are per-batch partial counts under ``counts/batch=<id>``; a batch reads
    only the counts of earlier batches for the days it touches. Within a batch, lines are
    taken in (arrived_at, line_id) order and only each key's first ``threshold`` lines are
    ranked (a per-task pre-limited window), so a very busy repository never gathers all
    its stars in one task.
    """
    stars_root, counts_root, alerts_root = (f"{out_root}/{name}" for name in ("stars", "counts", "alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written once, the parsed stars serve the counts, the days and the ranks below.
        kept = (F.col("outcome") == "kept") & (F.col("event_type") == "WatchEvent") & F.col("repo_id").isNotNull()
        tables.write_snapshot(parsing.classify_lines(batch).where(kept).select("repo_id", "date", "line_id", "arrived_at"),
                              _batch_path(stars_root, batch_id))
        stars = spark.read.parquet(_batch_path(stars_root, batch_id))
        per_key = stars.groupBy("repo_id", "date").agg(F.count("*").alias("n"))
        tables.write_snapshot(per_key, _batch_path(counts_root, batch_id), ("date",))
        touched = [r[0] for r in stars.select("date").distinct().collect()]
        if not touched:
            return
        if tables.path_exists(spark, counts_root):
            earlier = (spark.read.parquet(counts_root).where((F.col("batch") < batch_id) & F.col("date").isin(touched))
                       .groupBy("repo_id", "date").agg(F.sum("n").alias("before")))
        else:
            earlier = per_key.limit(0).select("repo_id", "date", F.lit(0).cast("long").alias("before"))
        order = Window.partitionBy("repo_id", "date").orderBy("arrived_at", "line_id")
        first = stars.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= threshold)
        prior = F.coalesce(F.col("before"), F.lit(0))
        alerts = (first.join(earlier, ["repo_id", "date"], "left")
                  .where((prior < threshold) & (prior + F.col("pos") == threshold))
                  .select("repo_id", "date", F.col("arrived_at").alias("alert_at"),
                          F.col("line_id").alias("alert_line_id")))
        tables.write_snapshot(alerts, _batch_path(alerts_root, batch_id))

    return _run(archive_stream(spark, landing), handle, checkpoint, available_now)


def viral_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Alerts raised so far, with each repository-day's star count after all batches."""
    alerts = spark.read.parquet(f"{out_root}/alerts").drop("batch")
    totals = (spark.read.parquet(f"{out_root}/counts").groupBy("repo_id", "date")
              .agg(F.sum("n").cast("long").alias("final_stars")))
    return alerts.join(totals, ["repo_id", "date"], "left").select(
        "repo_id", "date", "alert_at", "alert_line_id", "final_stars")


# --- training table kept current by merging the rows an arrival changes -------------------

def _combined_gold(spark: SparkSession, stored_gold: DataFrame, warehouse: str) -> DataFrame:
    """Stored history plus archive gold; an archive day replaces a stored day."""
    archive = incremental_gold(spark, warehouse)
    archive_days = sorted(tables.stored_days(spark, f"{warehouse}/gold"))
    history = stored_gold.where(~F.col("date").isin(archive_days)) if archive_days else stored_gold
    return history.select(*schemas.GOLD_COLUMNS).unionByName(archive)


def upsert_training_days(spark: SparkSession, gold: DataFrame, training_root: str, days,
                         history_days: int = 7, horizon_days: int = 2) -> list:
    """Recompute the training rows of the dates that depend on ``days`` and replace those
    dates' partitions.

    These are the dates D-2..D+7 of each day, and every date whose eligibility changed: it goes by
    position among all stored dates, so a new day can move dates far from it in or out.
    """
    eligible = features.eligible_dates(gold, history_days, horizon_days).select("date")
    moved = {r[0] for r in eligible.collect()} ^ tables.stored_days(gold.sparkSession, training_root)
    near = {d + dt.timedelta(days=k) for d in days for k in range(-horizon_days, history_days + 1)}
    affected = sorted(near | moved)
    lo = affected[0] - dt.timedelta(days=history_days)
    hi = affected[-1] + dt.timedelta(days=horizon_days)
    local = gold.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    rows = (features.labelled_features(local, history_days, horizon_days, eligible=eligible)
            .where(F.col("date").isin(affected)).select(*schemas.TRAINING_COLUMNS))
    tables.replace_days(rows, training_root, affected)
    return affected


def run_training_upsert(spark: SparkSession, landing: str, stored_gold: DataFrame, warehouse: str,
                        checkpoint: str, available_now: bool = True):
    """Each batch of arrived files refreshes gold of the days it touches and merges the
    training rows those days change, by date partition. Replaying a batch rewrites the
    same partitions with the same rows, so applying an arrival twice changes nothing."""
    silver_root, gold_root = f"{warehouse}/silver_batches", f"{warehouse}/gold"
    training_root = f"{warehouse}/training"
    if not tables.path_exists(spark, training_root):
        initial = features.build_training_set(stored_gold)
        days = [r[0] for r in stored_gold.select("date").distinct().collect()]
        tables.replace_days(initial, training_root, days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parsing.silver_events(batch)
        tables.write_snapshot(rows, _batch_path(silver_root, batch_id), ("date",))
        touched = [r[0] for r in batch.select(ev.file_date(F.col("file_name")).alias("d")).distinct().collect()]
        touched = [d for d in touched if d is not None]
        if not touched:
            return
        all_silver = spark.read.parquet(silver_root).where(F.col("date").isin(touched))
        tables.replace_days(metrics.daily_metrics(all_silver), gold_root, touched)
        upsert_training_days(spark, _combined_gold(spark, stored_gold, warehouse), training_root, touched)

    return _run(archive_stream(spark, landing), handle, checkpoint, available_now)


def training_table(spark: SparkSession, warehouse: str) -> DataFrame:
    return tables.read_days(spark, f"{warehouse}/training").select(*schemas.TRAINING_COLUMNS)


# --- predictions rescored wherever an arrival changes their inputs ---------------------------

PREDICTIONS = ("repo_id long, stars long, avg_stars_7d double, star_velocity double, viral_prob double, viral_pred int, "
               "data_until timestamp, date date")


def rescore_days(spark: SparkSession, gold: DataFrame, arrivals: DataFrame, model, out_root: str, days) -> None:
    """Score every repository active on ``days`` anew and replace those days of the stored predictions.

    ``arrivals`` has, per repository and date, when the last file with its events landed.
    """
    first, last = min(days) - dt.timedelta(days=fx.HISTORY_DAYS), max(days)
    in_reach = F.col("date").between(F.lit(first), F.lit(last))
    inputs = features.with_feature_columns(gold.where(in_reach)).where(F.col("date").isin(days))
    scored = models.score(model, inputs, ["repo_id", "date", "stars", "avg_stars_7d", "star_velocity"], fx.PREDICTION_THRESHOLD)
    week = Window.partitionBy("repo_id").orderBy(F.unix_date("date")).rangeBetween(-fx.HISTORY_DAYS, 0)
    until = arrivals.where(in_reach).select("repo_id", "date", F.max("last_arrival").over(week).alias("data_until"))
    tables.replace_days(scored.join(until, ["repo_id", "date"]).select(
        "repo_id", "stars", "avg_stars_7d", "star_velocity", F.col("prob").alias("viral_prob"), F.col("pred").alias("viral_pred"),
        "data_until", "date"), out_root, days)


def run_predictions(spark: SparkSession, landing: str, stored_gold: DataFrame, model, warehouse: str, checkpoint: str,
                    available_now: bool = True):
    """Keep viral predictions current while archive files arrive.

    Each batch recounts gold of the days its files belong to, and scores those days and the seven
    after them again, whose means they enter. Repeating a batch writes the same days anew.
    """
    silver_root, gold_root, arrivals_root = (f"{warehouse}/{name}" for name in ("silver_batches", "gold", "arrivals"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_snapshot(parsing.classify_lines(batch).where("outcome = 'kept'").select(*parsing.SILVER_COLUMNS, "arrived_at"),
                              _batch_path(silver_root, batch_id), ("date",))
        touched = [r[0] for r in batch.select(ev.file_date(F.col("file_name")).alias("d")).distinct().collect() if r[0] is not None]
        if not touched:
            return
        silver = spark.read.parquet(silver_root).where(F.col("date").isin(touched))
        tables.replace_days(metrics.daily_metrics(silver), gold_root, touched)
        tables.replace_days(silver.where("repo_id IS NOT NULL").groupBy("repo_id", "date").agg(F.max("arrived_at").alias("last_arrival")),
                            arrivals_root, touched)
        behind = {day + dt.timedelta(days=k) for day in touched for k in range(fx.HISTORY_DAYS + 1)}
        changed = sorted(behind & (tables.stored_days(spark, gold_root) | set(touched)))
        rescore_days(spark, _combined_gold(spark, stored_gold, warehouse), tables.read_days(spark, arrivals_root), model,
                     f"{warehouse}/predictions", changed)

    return _run(archive_stream(spark, landing), handle, checkpoint, available_now)


def predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored predictions: one row per repository and archive day with events."""
    return tables.read_days(spark, f"{warehouse}/predictions", schema=PREDICTIONS)
