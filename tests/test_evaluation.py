"""Laws of the audit, the metrics and the approximate aggregates on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starcast.operators import evaluation, metrics, parsing, stats
from starcast.plans import serving
from starcast.sources.archive import read_event_lines, read_repo_daily


def test_audit_sweep_and_metrics(spark, sf001):
    audit = serving.prediction_audit(spark, sf001).cache()
    assert audit.count() == spark.read.parquet(f"{sf001}/scored_repos.parquet").count()
    sweep = evaluation.threshold_sweep(audit).orderBy("threshold").collect()
    assert len(sweep) == 11
    assert all(a.predicted >= b.predicted for a, b in zip(sweep, sweep[1:]))
    for row in sweep:
        if row.precision + row.recall > 0:
            assert math.isclose(row.f1, 2 * row.precision * row.recall / (row.precision + row.recall))
    at = evaluation.binary_metrics(audit, 0.7).first()
    match = [r for r in sweep if abs(r.threshold - 0.7) < 1e-9][0]
    assert (at.tp, at.precision, at.recall) == (match.tp, match.precision, match.recall)
    report = {r.row: r for r in evaluation.classification_report(
        audit, (F.col("viral_prob") >= 0.7).cast("int"), F.col("actual_viral")).collect()}
    assert report["0"].support + report["1"].support == report["accuracy"].support == audit.count()


def test_approximate_quantiles_within_rank_error(spark, sf001):
    gold = read_repo_daily(spark, sf001)
    est = {r.date: r for r in stats.approx_star_quantiles(gold).collect()}
    values = {}
    for r in gold.select("date", "stars").collect():
        values.setdefault(r.date, []).append(r.stars)
    for day, stars in values.items():
        stars.sort()
        n = len(stars)
        row = est[day]
        assert row.rows == n and row.max_stars == stars[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, s in enumerate(stars) if s == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_stargazers_error(spark, sf001):
    silver = parsing.silver_events(read_event_lines(spark, sf001))
    exact = {(r.repo_id, r.date): r for r in metrics.distinct_stargazers(silver).collect()}
    approx = {(r.repo_id, r.date): r for r in metrics.approx_distinct_stargazers(silver).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k].stargazers_approx - e.stargazers) <= 0.05 * e.stargazers + 1 for k, e in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(e.stargazers + e.null_actor_stars <= e.stars for e in exact.values())
