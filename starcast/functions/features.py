"""Feature and label formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default look-back and look-ahead, and the label thresholds.
HISTORY_DAYS = 7
HORIZON_DAYS = 2
VIRAL_STARS = 20
TRENDING_FACTOR = 3.0
TRENDING_MIN_STARS = 5
PREDICTION_THRESHOLD = 0.7
REPO_URL_PREFIX = "https://github.com/"


def star_velocity(stars: Column, avg_stars_7d: Column) -> Column:
    """Today's stars against the 7-day baseline."""
    return stars.cast("double") / (avg_stars_7d + F.lit(1.0))


def fork_ratio(forks: Column, stars: Column) -> Column:
    """Forks per star."""
    return forks.cast("double") / (stars.cast("double") + F.lit(1.0))


def activity_score(pushes: Column, prs: Column, issues: Column) -> Column:
    """Development activity: pushes, pull requests and issues."""
    return pushes + prs + issues


def viral_label(future_stars: Column, min_stars: int = VIRAL_STARS) -> Column:
    """1 when the next two days bring at least 20 stars."""
    return (future_stars >= F.lit(min_stars)).cast("int")


def trending_label(future_stars: Column, avg_stars_7d: Column, factor: float = TRENDING_FACTOR,
                   min_stars: int = TRENDING_MIN_STARS) -> Column:
    """1 when the next two days bring 3x the daily baseline and at least 5 stars."""
    grown = future_stars.cast("double") >= avg_stars_7d * F.lit(float(factor))
    return (grown & (future_stars >= F.lit(min_stars))).cast("int")


def threshold(prob: Column, t: float = PREDICTION_THRESHOLD) -> Column:
    """Probability to 0/1, inclusive of the threshold; null stays null."""
    return (prob >= F.lit(float(t))).cast("int")


def repo_url(repo_name: Column) -> Column:
    """Repository link; null when the name is null."""
    return F.concat(F.lit(REPO_URL_PREFIX), repo_name)
