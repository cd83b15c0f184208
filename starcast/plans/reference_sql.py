"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each query reads the tables as views under their own names (``repo_daily``,
``scored_repos``, ``event_lines``). The SQL is written in the join form (self-joins
on date ranges) so it checks the window form used by the Spark jobs independently.
Single queries live in ``sql/<name>.sql``; those built on the training table wrap
``sql/training_set.sql`` or ``sql/rolling_features.sql`` as a CTE.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

STANDALONE = [
    "features_for_day", "baseline_stats", "future_stars", "eligible_dates", "rolling_features",
    "apply_retention", "filter_bounds", "dashboard_kpis", "top_viral", "top_trending", "top_hot",
    "rank_predictions", "threshold_predictions", "filter_ranges", "card_metrics", "missing_hours",
    "late_file_arrivals",
]

# Queries over the labelled training table, as the body after ``WITH training AS (...)``.
ON_TRAINING = {
    "build_training_set": "SELECT * EXCLUDE (future_stars) FROM training",
    "label_hot": ("SELECT repo_id, repo_name, date, stars, avg_stars_7d, star_velocity, future_stars "
                  "FROM training WHERE viral = 1 AND trending = 1"),
    "zero_activity_counts": ("SELECT count(*) AS rows, count(*) FILTER (WHERE stars = 0) AS zero_stars, "
                             "count(*) FILTER (WHERE activity_score = 0) AS zero_activity FROM training"),
    "label_prevalence": (
        "SELECT 'viral' AS label, count(*) AS rows, count(*) FILTER (WHERE viral = 1) AS positives, "
        "100.0 * count(*) FILTER (WHERE viral = 1) / nullif(count(*), 0) AS percent FROM training "
        "UNION ALL SELECT 'trending', count(*), count(*) FILTER (WHERE trending = 1), "
        "100.0 * count(*) FILTER (WHERE trending = 1) / nullif(count(*), 0) FROM training"),
    "label_distribution": (
        "SELECT 'viral' AS label, viral AS value, count(*) AS rows FROM training GROUP BY viral "
        "UNION ALL SELECT 'trending', trending, count(*) FROM training GROUP BY trending"),
    "label_examples": (
        "SELECT * FROM (SELECT 'viral' AS label, CAST(row_number() OVER (ORDER BY date, repo_id) AS INTEGER) AS rank, "
        "repo_id, date, repo_name, stars, avg_stars_7d, star_velocity, fork_ratio FROM training WHERE viral = 1) "
        "WHERE rank <= 20 UNION ALL "
        "SELECT * FROM (SELECT 'trending' AS label, CAST(row_number() OVER (ORDER BY date, repo_id) AS INTEGER) AS rank, "
        "repo_id, date, repo_name, stars, avg_stars_7d, star_velocity, fork_ratio FROM training WHERE trending = 1) "
        "WHERE rank <= 20"),
}

# Queries over rolling features of every stored date.
ON_ROLLING = {
    "daily_leaderboard": (
        "SELECT date, rank, repo_id, repo_name, stars, avg_stars_7d, star_velocity FROM ("
        "SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY star_velocity DESC, repo_id) AS INTEGER) AS rank "
        "FROM rolling) WHERE rank <= 10"),
    "velocity_leaders": (
        "SELECT CAST(row_number() OVER (ORDER BY star_velocity DESC, repo_id) AS INTEGER) AS rank, "
        "repo_id, repo_name, stars, avg_stars_7d, star_velocity FROM rolling "
        "WHERE date = (SELECT max(date) FROM repo_daily) ORDER BY star_velocity DESC, repo_id LIMIT 10"),
}


def read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Every query name mapped to its DuckDB reference SQL."""
    out = {name: read(name) for name in STANDALONE}
    training = read("training_set")
    out.update({name: f"WITH training AS ({training})\n{body}" for name, body in ON_TRAINING.items()})
    rolling = read("rolling_features")
    out.update({name: f"WITH rolling AS ({rolling})\n{body}" for name, body in ON_ROLLING.items()})
    return out
