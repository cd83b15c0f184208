"""Rolling 7-day features, 2-day look-ahead and training labels over gold.

Gold is sparse (no row on an idle day), so every window is range-framed on the
calendar day number, never row-framed: a gap is a gap, not a neighbouring row.
All windows share one partitioning (repo_id) and one ordering (day number), so a
whole training table is one exchange, one sort and one Window operator; a window
partition holds at most one row per repository and day (plus exact repeats).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast import schemas
from starcast.functions import features as fx


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def _repo_days() -> Window:
    return Window.partitionBy("repo_id").orderBy(F.unix_date(F.col("date")))


def history_frame(days: int = fx.HISTORY_DAYS) -> Window:
    """The repository's rows dated 1..days calendar days before the row."""
    return _repo_days().rangeBetween(-days, -1)


def horizon_frame(days: int = fx.HORIZON_DAYS) -> Window:
    """The repository's rows dated 1..days calendar days after the row."""
    return _repo_days().rangeBetween(1, days)


def with_feature_columns(gold: DataFrame, history_days: int = fx.HISTORY_DAYS) -> DataFrame:
    """Adds baselines (0 without history), star velocity, fork ratio and activity score."""
    w = history_frame(history_days)
    base = gold.select(
        *schemas.GOLD_COLUMNS,
        *[F.coalesce(F.avg(c).over(w), F.lit(0.0)).alias(f"avg_{c}_7d") for c in ("stars", "forks", "pushes")],
    )
    return base.select(
        *schemas.GOLD_COLUMNS, *schemas.BASELINE_COLUMNS,
        fx.star_velocity(F.col("stars"), F.col("avg_stars_7d")).alias("star_velocity"),
        fx.fork_ratio(F.col("forks"), F.col("stars")).alias("fork_ratio"),
        fx.activity_score(F.col("pushes"), F.col("prs"), F.col("issues")).alias("activity_score"),
    )


def future_stars_column(horizon_days: int = fx.HORIZON_DAYS) -> Column:
    """Stars of the same repository on the next ``horizon_days`` calendar days; absent rows count 0."""
    return F.coalesce(F.sum("stars").over(horizon_frame(horizon_days)), F.lit(0)).cast("long")


def date_index(gold: DataFrame, history_days: int = fx.HISTORY_DAYS) -> DataFrame:
    """One row per stored date: position (1-based), total dates, and whether any stored
    date lies in its look-back window. Bounded by the number of calendar days, so the
    global (unpartitioned) windows here only ever see a few thousand rows."""
    dates = gold.select("date").distinct()
    day_no = F.unix_date(F.col("date"))
    ordered = Window.orderBy(day_no)
    return dates.select(
        "date",
        F.row_number().over(ordered).alias("position"),
        F.count("*").over(Window.partitionBy()).alias("total"),
        F.count("*").over(ordered.rangeBetween(-history_days, -1)).alias("history_dates"),
    )


def baseline_stats(gold: DataFrame, day, history_days: int = fx.HISTORY_DAYS) -> DataFrame:
    """Mean stars, forks and pushes per repository over the ``history_days`` before ``day``.

    Averages the rows that exist (a missing day is not a zero). Fails when no date of the
    window has any row.
    """
    d = as_date(day)
    window_rows = gold.where(F.col("date").between(F.lit(d - dt.timedelta(days=history_days)),
                                                   F.lit(d - dt.timedelta(days=1))))
    if window_rows.select("date").limit(1).count() == 0:
        raise ValueError(f"no stored gold in the {history_days} days before {d}")
    return (window_rows.groupBy("repo_id")
            .agg(*[F.avg(c).alias(f"avg_{c}_7d") for c in ("stars", "forks", "pushes")]))


def features_for_day(gold: DataFrame, day, history_days: int = fx.HISTORY_DAYS) -> DataFrame:
    """Scoring features for every repository active on ``day``.

    Reads only ``day`` and the week before it (the date filter reaches the scan). Fails
    when ``day`` has no rows or its whole look-back window is empty.
    """
    d = as_date(day)
    start = d - dt.timedelta(days=history_days)
    scoped = gold.where(F.col("date").between(F.lit(start), F.lit(d)))
    present = scoped.agg(
        F.max(F.when(F.col("date") == F.lit(d), 1)).alias("today"),
        F.max(F.when(F.col("date") < F.lit(d), 1)).alias("history"),
    ).first()
    if present["today"] is None:
        raise ValueError(f"no gold rows on {d}")
    if present["history"] is None:
        raise ValueError(f"no stored gold in the {history_days} days before {d}")
    return with_feature_columns(scoped, history_days).where(F.col("date") == F.lit(d))


def rolling_features(gold: DataFrame, first=None, last=None, history_days: int = fx.HISTORY_DAYS) -> DataFrame:
    """Features of every gold row dated in [first, last] in one pass.

    Dates whose look-back window holds no stored date are left out instead of failing.
    Rows dated after a row never influence it.
    """
    scoped = gold
    if first is not None:
        scoped = scoped.where(F.col("date") >= F.lit(as_date(first) - dt.timedelta(days=history_days)))
    if last is not None:
        scoped = scoped.where(F.col("date") <= F.lit(as_date(last)))
    feats = with_feature_columns(scoped, history_days)
    if first is not None:
        feats = feats.where(F.col("date") >= F.lit(as_date(first)))
    ok = date_index(scoped, history_days).where(F.col("history_dates") > 0).select("date")
    return feats.join(F.broadcast(ok), "date", "left_semi").select(*schemas.FEATURE_COLUMNS)


def future_stars(gold: DataFrame, horizon_days: int = fx.HORIZON_DAYS) -> DataFrame:
    """Stars each repository gains on the calendar days after each row's date."""
    return gold.select("repo_id", "date", "stars", future_stars_column(horizon_days).alias("future_stars"))


def eligible_dates(gold: DataFrame, history_days: int = fx.HISTORY_DAYS,
                   horizon_days: int = fx.HORIZON_DAYS) -> DataFrame:
    """Stored dates except the first ``history_days`` and last ``horizon_days`` by position.

    Position, not calendar: a missing day shifts the cut. Fails below
    history + horizon + 1 distinct dates.
    """
    index = date_index(gold, history_days)
    total = index.agg(F.max("total")).first()[0] or 0
    needed = history_days + horizon_days + 1
    if total < needed:
        raise ValueError(f"need at least {needed} stored dates, found {total}")
    return (index.where((F.col("position") > history_days) & (F.col("position") <= F.col("total") - horizon_days))
            .select("date", F.col("position").cast("int").alias("position")))


def labelled_features(gold: DataFrame, history_days: int = fx.HISTORY_DAYS,
                      horizon_days: int = fx.HORIZON_DAYS, eligible: DataFrame | None = None) -> DataFrame:
    """Features, future_stars and both labels for every eligible date, in one window pass.

    ``eligible`` (a ``date`` column) overrides the eligible dates, for callers that pass
    only a slice of gold but take eligibility from all stored dates.
    """
    if eligible is None:
        eligible = eligible_dates(gold, history_days, horizon_days)
    eligible = eligible.select("date")
    index = date_index(gold, history_days).where(F.col("history_dates") > 0).select("date")
    feats = with_feature_columns(gold.select(*schemas.GOLD_COLUMNS), history_days)
    with_future = feats.withColumn("future_stars", future_stars_column(horizon_days))
    labelled = with_future.select(
        *schemas.FEATURE_COLUMNS, "future_stars",
        fx.viral_label(F.col("future_stars")).alias("viral"),
        fx.trending_label(F.col("future_stars"), F.col("avg_stars_7d")).alias("trending"),
    )
    return (labelled.join(F.broadcast(eligible), "date", "left_semi")
            .join(F.broadcast(index), "date", "left_semi"))


def build_training_set(gold: DataFrame, history_days: int = fx.HISTORY_DAYS,
                       horizon_days: int = fx.HORIZON_DAYS) -> DataFrame:
    """The labelled training table (future_stars is not kept)."""
    return labelled_features(gold, history_days, horizon_days).select(*schemas.TRAINING_COLUMNS)


def label_hot(gold: DataFrame) -> DataFrame:
    """Training rows that are both viral and trending."""
    return (labelled_features(gold).where((F.col("viral") == 1) & (F.col("trending") == 1))
            .select("repo_id", "repo_name", "date", "stars", "avg_stars_7d", "star_velocity", "future_stars"))
