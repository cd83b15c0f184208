"""Dashboard queries on a small made-up prediction snapshot."""

from __future__ import annotations

import pytest

from starcast.operators import ranking

COLUMNS = "repo_id long, repo_name string, stars long, forks long, star_velocity double, viral_prob double, trending_prob double"
# Made up for the test: four scored repositories.
ROWS = [(1, "o/a", 50, 5, 12.5, 0.95, 0.80), (2, "o/b", 10, 0, 0.35, 0.70, 0.20),
        (3, "o/c", 5, 1, 2.0, 0.29, 0.90), (4, "o/d", 500, 40, 1.0, 0.95, 0.70)]
BOUNDS = dict(min_stars=0, max_stars=50)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def ids(df):
    return [r.repo_id for r in df.orderBy("rank").collect()]


def test_lists(scored):
    assert ids(ranking.top_viral(scored, **BOUNDS)) == [1, 2]
    assert ids(ranking.top_trending(scored, **BOUNDS)) == [3, 1]
    assert ids(ranking.top_hot(scored, **BOUNDS)) == [1]
    assert ids(ranking.top_viral(scored, sort_key="stars")) == [4, 1, 2]


def test_kpis(scored):
    row = ranking.dashboard_kpis(scored, **BOUNDS).first()
    assert (row.total, row.viral, row.trending, row.hot) == (4, 2, 3, 2)


def test_without_trending_column(scored):
    bare = scored.drop("trending_prob")
    row = ranking.dashboard_kpis(bare, **BOUNDS).first()
    assert (row.trending, row.hot) == (0, 0)
    assert ranking.top_trending(bare).count() == 0 and ranking.top_hot(bare).count() == 0


def test_cards(scored):
    cards = {r.repo_id: r for r in ranking.card_metrics(scored).collect()}
    assert cards[3].viral_pct == 28
    assert cards[1].bar_width == 100.0
    assert cards[2].velocity_text == "0.3"
    assert cards[4].stars_text == "500"


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id AS repo_id", "CAST((id * 7919) % 101 AS DOUBLE) / 100 AS viral_prob",
                                         "'n' AS repo_name", "0L AS stars", "0.0D AS star_velocity")
    got = [(r.rank, r.repo_id) for r in ranking.rank_predictions(df).orderBy("rank").collect()]
    want = sorted(((-r.viral_prob, r.repo_id) for r in df.collect()))
    assert [g[0] for g in got] == list(range(1, 1001))
    assert [g[1] for g in got] == [w[1] for w in want]


def test_top_lists_plan_without_full_sorts(spark, sf001):
    from starcast.plans import gold_reports, serving
    top = serving.top_viral(spark, sf001)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    board = gold_reports.daily_leaderboard(spark, sf001)
    assert "WindowGroupLimit" in board._jdf.queryExecution().executedPlan().toString()
