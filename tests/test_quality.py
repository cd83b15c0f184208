"""Archive health reports: outcome laws, hour grids, renames, repeats and late events."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from starcast import schemas
from starcast.operators import metrics, parsing, quality


def test_outcome_law_and_hour_grid(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    classified = parsing.classify_lines(lines)
    summary = quality.data_quality_summary(classified).collect()
    assert sum(r.lines for r in summary) == lines.count()
    for r in summary:
        assert r.lines == r.blank + r.invalid_json + r.not_object + r.missing_key + r.other_type + r.kept
    hours = quality.hourly_ingest_counts(classified)
    days = quality.daily_ingest_counts(classified).collect()
    assert hours.count() == 24 * len(days)
    missing = quality.missing_hours(lines).count()
    assert missing == hours.where(~F.col("file_present")).count() == sum(d.hours_missing for d in days)
    assert sum(d.events for d in days) == parsing.silver_from_classified(classified).count()


def _frame(spark, objects, file_name="2026-03-02-0.json.gz"):
    rows = [(i, file_name, dt.datetime(2026, 3, 2, 1), v if isinstance(v, str) else json.dumps(v))
            for i, v in enumerate(objects)]
    return spark.createDataFrame(rows, schemas.EVENT_LINES)


def _event(**kw):
    # Made up for the test: minimal archive events.
    base = {"id": "e1", "type": "WatchEvent", "repo": {"id": 7, "name": "o/a"}, "actor": {"id": 1},
            "created_at": "2026-03-02T00:10:00Z"}
    base.update(kw)
    return base


def test_renames_repeats_and_late_events(spark):
    objs = [
        _event(), _event(),  # the same event delivered twice
        _event(id="e2", repo={"id": 7, "name": "O/a"}, created_at="2026-03-02T00:20:00Z"),
        _event(id="e3", created_at="2026-03-01T23:59:30Z"),  # created the day before its file
        _event(id=5),  # a numeric id never counts as an event id
    ]
    classified = parsing.classify_lines(_frame(spark, objs))
    silver = parsing.silver_from_classified(classified)
    renames = {(r.repo_id, r.repo_name): r.events for r in metrics.repo_renames(silver).collect()}
    assert renames == {(7, "o/a"): 4, (7, "O/a"): 1}
    dups = quality.duplicate_event_ids(classified).collect()
    assert [(d.event_id, d.lines, d.files, d.identical, d.first_line_id) for d in dups] == [("e1", 2, 1, True, 0)]
    late = quality.late_events(silver).collect()
    assert [(r.line_id, r.created_date, r.lag_seconds) for r in late] == [(3, dt.date(2026, 3, 1), 30)]
    summary = quality.data_quality_summary(classified).first()
    assert (summary.kept, summary.repeated, summary.late_created) == (5, 1, 1)


def test_arrival_delay_profile_agrees_with_late_files(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    profile = quality.arrival_delay_profile(lines).collect()
    late = quality.late_file_arrivals(lines).collect()
    assert sum(r.late_files for r in profile) == len(late)
    assert sum(r.files for r in profile) == lines.select("file_name").distinct().count()
    worst = max(r.max_delay_hours for r in profile)
    assert abs(worst - max(r.hours_late for r in late)) < 1e-9
    assert all(r.p50_delay_hours <= r.p90_delay_hours <= r.max_delay_hours for r in profile)


def test_late_file_report_never_reads_line_text(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    plan = quality.late_file_arrivals(lines)._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schema and all("value" not in line.split("ReadSchema")[1] for line in read_schema)
