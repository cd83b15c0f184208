"""Jobs that change stored data: rebuilt gold, gated models, merged training rows, compacted activity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starcast import schemas
from starcast.operators import features, models
from starcast.plans import gold_reports, ingest, monitoring, serving, training
from starcast.sources import tables
from starcast.sources.archive import read_event_lines
from starcast.streaming import archive_stream
from support import canonical


def test_rebuild_keeps_gold_of_purged_days(spark, sf001, tmp_path):
    lines, warehouse = spark.read.parquet(f"{sf001}/event_lines.parquet"), str(tmp_path)
    ingest.ingest_days(lines, "2026-03-01", "2026-03-02", warehouse)
    ingest.ingest_days(lines, "2026-03-02", "2026-03-02", warehouse, purge=True)
    before = canonical(ingest.read_gold(spark, warehouse).collect())
    report = ingest.rebuild_gold_from_silver(spark, "2026-03-01", "2026-03-02", warehouse)
    assert report == {"rebuilt": [dt.date(2026, 3, 1)], "skipped": [dt.date(2026, 3, 2)]}
    assert before and canonical(ingest.read_gold(spark, warehouse).collect()) == before


def test_a_day_reads_only_its_lines(spark, sf001):
    day = dt.date(2026, 3, 4)
    plan = read_event_lines(spark, sf001, day, day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,2026-03-04)" in plan and "LessThan(file_name,2026-03-05)" in plan
    audit = serving.archive_gold_for_days(spark, sf001, [day])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name" in audit
    assert {r[0] for r in serving.archive_gold_for_days(spark, sf001, [day]).select("date").distinct().collect()} == {day}


def _fit_quickly(split, label, model, scaler, threshold=0.5):
    fitted = models.fit(split.where("not is_test"), label, "logistic", "standard", max_iter=3)
    return fitted, models.score(fitted, split.where("is_test"), ["repo_id", F.col(label).alias("label")])


@pytest.mark.parametrize("missing", [2, 9, 16])
def test_late_day_gives_the_same_training_table_as_a_rebuild(spark, tmp_path, missing):
    """The day arrives last; eligibility of dates far from it moves."""
    rows = [(r, "n", (r * d) % 30, d % 3, 1, 0, 0, dt.date(2026, 2, 1) + dt.timedelta(days=d)) for r in range(4) for d in range(18)]
    full = spark.createDataFrame(rows, schemas.GOLD)
    late = dt.date(2026, 2, 1) + dt.timedelta(days=missing)
    root = str(tmp_path / "training")
    early = full.where(F.col("date") != F.lit(late))
    days = [r[0] for r in early.select("date").distinct().collect()]
    tables.replace_days(features.build_training_set(early), root, days)
    for _ in range(2):
        archive_stream.upsert_training_days(spark, full, root, [late])
        got = tables.read_days(spark, root).select(*schemas.TRAINING_COLUMNS)
        assert canonical(got.collect()) == canonical(features.build_training_set(full).collect())


def test_compaction_changes_no_total(spark, tmp_path):
    root = str(tmp_path / "hourly")
    day = dt.datetime(2026, 3, 1, 5)

    def deliver(batch: int, *rows):
        spark.createDataFrame([(r, day, n, n, 0) for r, n in rows], "repo_id long, window_start timestamp, events long, "
                              "stars long, pushes long").write.mode("overwrite").parquet(f"{root}/batch={batch}")

    def totals():
        return {r["repo_id"]: r["events"] for r in archive_stream.hourly_activity(spark, root).collect()}

    deliver(0, (1, 2), (2, 1))
    deliver(1, (1, 3))
    archive_stream.compact_hourly_activity(spark, root)
    assert totals() == {1: 5, 2: 1} and archive_stream.stored_hourly_activity(spark, root).count() == 2
    deliver(1, (1, 3))
    deliver(2, (1, 1), (3, 4))
    assert totals() == {1: 6, 2: 1, 3: 4}
    for _ in range(2):
        archive_stream.compact_hourly_activity(spark, root)
        assert totals() == {1: 6, 2: 1, 3: 4} and archive_stream.stored_hourly_activity(spark, root).count() == 3


def test_corrections_add_up_to_the_final_gold(spark, sf001):
    found = monitoring.gold_corrections(spark, sf001).collect()
    late = {r["date"] for r in _late_files(spark, sf001).collect()}
    assert found and {r["date"] for r in found} <= late
    assert all(min(r[f"{c}_added"] for c in schemas.COUNT_COLUMNS) >= 0 for r in found)


def _late_files(spark, root):
    from starcast.plans import archive_reports
    files = archive_reports.late_file_arrivals(spark, root)
    return files.select(F.to_date(F.substring("file_name", 1, 10)).alias("date"))


def test_weeks_and_bands(spark, sf001):
    weeks = monitoring.weekly_star_leaders(spark, sf001, k=3).collect()
    assert all(r["week_start"].weekday() == 0 and r["star_days"] <= r["days_stored"] <= 7 and r["rank"] <= 3 for r in weeks)
    bands = monitoring.probability_calibration(spark, sf001).collect()
    assert len(bands) == 20
    assert all(r["band"] / 10 - 1e-9 <= r["mean_prob"] <= r["band"] / 10 + 0.1 + 1e-9 for r in bands if r["rows"])
    published = serving.scored(spark, sf001)
    assert sum(r["rows"] for r in bands if r["label"] == "viral") == published.where("viral_prob IS NOT NULL").count()


def test_shuffled_rows_take_every_place_once(spark, sf001):
    first = gold_reports.shuffle_rows(spark, sf001).collect()
    assert sorted(r["position"] for r in first) == list(range(1, len(first) + 1))
    assert sorted(first) == sorted(gold_reports.shuffle_rows(spark, sf001).collect())
    assert sorted(first) != sorted(gold_reports.shuffle_rows(spark, sf001, seed=1).collect())


def test_dashboard_lists_pass_on_their_bounds(spark, sf001):
    bounds = dict(min_stars=1, max_stars=5)
    assert all(1 <= r["stars"] <= 5 for r in serving.top_viral(spark, sf001, t=0.0, **bounds).collect())
    inside = serving.filter_ranges(spark, sf001, **bounds).where("viral_prob >= 0.1").count()
    assert serving.dashboard_kpis(spark, sf001, t=0.1, **bounds).first()["viral"] == inside
