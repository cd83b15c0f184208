"""Daily per-repository metrics (gold) and other per-repository-day counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast import schemas
from starcast.functions.events import COUNTED_EVENT_TYPES


def per_name_counts(silver: DataFrame) -> DataFrame:
    """First step of gold: the five counts and the earliest time per (repo_id, date, name).

    A plain hash aggregate (string grouping keys are fine there), so a repository with a
    large share of all lines reduces to one partial row per task and name before the shuffle.
    """
    return (silver.where(F.col("repo_id").isNotNull())
            .groupBy("repo_id", "date", "repo_name")
            .agg(*event_counts(), F.min("created_at").alias("first_at")))


def earliest_name() -> Column:
    """Aggregate over per-name rows: the non-null name seen first (a name whose rows all lack
    created_at sorts last), ties broken by the smallest name in binary order; null when
    every name is null."""
    key = F.when(F.col("repo_name").isNotNull(),
                 F.struct(F.col("first_at").isNull().alias("late"), F.col("first_at").alias("ts"),
                          F.col("repo_name").alias("name")))
    return F.min(key).getField("name")


def event_counts() -> list[Column]:
    """Aggregates: the five daily counts. Repeated lines and actors all count."""
    return [F.count_if(F.col("event_type") == t).alias(c) for c, t in COUNTED_EVENT_TYPES.items()]


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Gold: one row per repository and archive day with at least one kept event.

    Two aggregates: counts per (repository, day, name) by hash, then per (repository, day)
    over those few rows, where the earliest-name rule needs a struct minimum (which Spark
    runs as a sort-based aggregate, so it only ever sorts the reduced rows).
    """
    return (per_name_counts(silver).groupBy("repo_id", "date")
            .agg(earliest_name().alias("repo_name"),
                 *[F.sum(c).cast("long").alias(c) for c in COUNTED_EVENT_TYPES])
            .select(*schemas.GOLD_COLUMNS))


def repo_names(silver: DataFrame) -> DataFrame:
    """Display name per repository and day, and how many distinct names it used."""
    return (per_name_counts(silver).groupBy("repo_id", "date")
            .agg(earliest_name().alias("repo_name"), F.count("repo_name").alias("names_seen"))
            .select("repo_id", "date", "repo_name", "names_seen"))


def repo_events(silver: DataFrame, repo_id: int, day) -> DataFrame:
    """One repository's validated events on one archive day."""
    return silver.where((F.col("repo_id") == F.lit(repo_id)) & (F.col("date") == F.lit(day).cast("date")))


def distinct_stargazers(silver: DataFrame) -> DataFrame:
    """Raw stars beside distinct starring users, per repository and day."""
    stars = silver.where((F.col("event_type") == "WatchEvent") & F.col("repo_id").isNotNull())
    return (stars.groupBy("repo_id", "date")
            .agg(F.count("*").alias("stars"),
                 F.count_distinct("actor_id").alias("stargazers"),
                 F.count_if(F.col("actor_id").isNull()).alias("null_actor_stars"))
            .select("repo_id", "date", "stars", "stargazers", "null_actor_stars"))


def approx_distinct_stargazers(silver: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct stargazers estimated by mergeable sketches with 2^lg_k cells.

    A sketch of a few ids is a few bytes and exact; only very popular repositories grow one to
    full size, with an error of about 1.04 / sqrt(2^lg_k)."""
    stars = silver.where((F.col("event_type") == "WatchEvent") & F.col("repo_id").isNotNull())
    return (stars.groupBy("repo_id", "date")
            .agg(F.count("*").alias("stars"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)), F.lit(0))
                 .cast("long").alias("stargazers_approx"))
            .select("repo_id", "date", "stars", "stargazers_approx"))


def repo_renames(silver: DataFrame) -> DataFrame:
    """Repositories seen under two or more exact names, with when each name was seen."""
    named = silver.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
    per_name = (named.groupBy("repo_id", "repo_name")
                .agg(F.min("created_at").alias("first_seen"),
                     F.max("created_at").alias("last_seen"),
                     F.count("*").alias("events")))
    # The window shuffles only the aggregated (repo, name) rows.
    names = F.count("*").over(Window.partitionBy("repo_id"))
    return (per_name.withColumn("_names", names).where(F.col("_names") >= 2)
            .select("repo_id", "repo_name", "first_seen", "last_seen", "events"))
