"""Features and labels on the made-up gold series of December 2025."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starcast import schemas
from starcast.operators import features

# stars/forks per repository and day; an absent day has no row.
SERIES = {
    1: {1: (100, 0), 2: (2, 1), 8: (4, 3), 9: (8, 3), 10: (12, 0), 11: (8, 0)},
    2: {9: (0, 2), 11: (5, 0)},
    3: {8: (10, 0), 9: (10, 0), 10: (10, 0), 11: (9, 0)},
    4: {9: (1, 0), 12: (50, 0)},
    5: {7: (0, 0), 8: (4, 0), 9: (0, 0), 10: (6, 0)},
    6: {8: (10, 0), 9: (0, 0), 10: (25, 0)},
}


@pytest.fixture(scope="module")
def gold(spark):
    rows = [(r, f"o/r{r}", s, f, 0, 0, 0, dt.date(2025, 12, d)) for r, days in SERIES.items() for d, (s, f) in days.items()]
    return spark.createDataFrame(rows, schemas.GOLD)


EXPECTED = {  # repo: avg_stars_7d, star_velocity, fork_ratio, future_stars, viral, trending
    1: (3.0, 2.0, 0.333333, 20, 1, 1), 2: (0.0, 0.0, 2.0, 5, 0, 1), 3: (10.0, 0.909091, 0.0, 19, 0, 0),
    4: (0.0, 1.0, 0.0, 0, 0, 0), 5: (2.0, 0.0, 0.0, 6, 0, 1), 6: (10.0, 0.0, 0.0, 25, 1, 0),
}


def test_features_and_labels_on_day_9(gold):
    every_date = gold.select("date").distinct()
    rows = (features.labelled_features(gold, eligible=every_date)
            .where(F.col("date") == dt.date(2025, 12, 9)).collect())
    got = {r.repo_id: (round(r.avg_stars_7d, 6), round(r.star_velocity, 6), round(r.fork_ratio, 6),
                       r.future_stars, r.viral, r.trending) for r in rows}
    assert got == EXPECTED


def test_one_day_form_equals_window_form(gold):
    day = dt.date(2025, 12, 9)
    one = {r.repo_id: r.asDict() for r in features.features_for_day(gold, day).collect()}
    many = {r.repo_id: r.asDict() for r in features.rolling_features(gold).where(F.col("date") == day).collect()}
    assert one == many


def test_first_day_without_history_fails(gold):
    with pytest.raises(ValueError):
        features.features_for_day(gold, dt.date(2025, 12, 1))


def test_later_rows_never_change_features(gold, spark):
    extra = spark.createDataFrame([(1, "o/r1", 999, 9, 9, 9, 9, dt.date(2025, 12, 20))], schemas.GOLD)
    before = {(r.repo_id, r.date): r for r in features.rolling_features(gold).collect()}
    after = {(r.repo_id, r.date): r for r in features.rolling_features(gold.unionByName(extra)).collect()}
    assert all(after[k] == v for k, v in before.items())


def _dates(spark, days):
    rows = [(1, "o/r", 0, 0, 0, 0, 0, dt.date(2025, 12, d)) for d in days]
    return spark.createDataFrame(rows, schemas.GOLD)


def test_eligible_dates_by_position(spark):
    def eligible(days):
        return [r.date.day for r in features.eligible_dates(_dates(spark, days)).orderBy("date").collect()]
    assert eligible(range(1, 13)) == [8, 9, 10]
    assert eligible(range(1, 11)) == [8]
    assert eligible([d for d in range(1, 13) if d != 3]) == [9, 10]
    with pytest.raises(ValueError):
        eligible(range(1, 10))
