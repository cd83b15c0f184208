"""Line validation and gold counting on small made-up lines, and against a brute force."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from starcast import schemas
from starcast.operators import metrics, parsing

# Made up for the test: one clean event line and variations of it.
BASE = {"type": "WatchEvent", "repo": {"id": 1, "name": "a/x"}, "actor": {"id": 9}, "created_at": "2025-12-09T00:00:01Z"}


def line(**changes):
    obj = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        obj[k] = v
    return json.dumps(obj)


def frame(spark, values, file_name="2025-12-09-3.json.gz"):
    rows = [(i, file_name, dt.datetime(2025, 12, 9, 4), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.EVENT_LINES)


def outcomes(spark, values):
    return [r.outcome for r in parsing.classify_lines(frame(spark, values)).orderBy("line_id").collect()]


def test_line_outcomes(spark):
    values = [
        line(), line(extra=1), "", "   ", "{bad", json.dumps({k: v for k, v in BASE.items() if k != "actor"}),
        line(type="DeleteEvent"), line(type="watchevent"), line(repo=None), "[1]", "null", line() + "x",
        line() + " {}", line() + ",", '{"type":"DeleteEvent",' + line()[1:], line(repo={"id": None, "name": "a/x"}),
    ]
    assert outcomes(spark, values) == [
        "kept", "kept", "blank", "blank", "invalid_json", "missing_key", "other_type", "other_type",
        "missing_key", "not_object", "not_object", "invalid_json", "invalid_json", "invalid_json", "kept", "kept",
    ]


def test_repeated_key_takes_last_value(spark):
    rows = parsing.silver_events(frame(spark, ['{"type":"DeleteEvent",' + line()[1:]])).collect()
    assert [r.event_type for r in rows] == ["WatchEvent"]


def test_repeated_key_line_survives_a_self_join(spark):
    silver = parsing.silver_events(frame(spark, ['{"type":"DeleteEvent",' + line()[1:], line()]))
    per_repo = silver.groupBy("repo_id").count()
    assert silver.join(per_repo, "repo_id").count() == 2


def test_gold_counts_and_names(spark):
    values = [
        line(), line(),  # the same line twice counts twice
        line(type="CreateEvent", repo={"id": 2, "name": "c/z"}),
        line(repo={"id": None, "name": "n/a"}),
        line(created_at="2025-12-08T23:59:00Z"),  # previous day, counted on the file's day
        # names null, b/x, a/x in time order: the earliest non-null name wins
        line(repo={"id": 3, "name": None}, created_at="2025-12-09T00:00:00Z"),
        line(repo={"id": 3, "name": "b/x"}, created_at="2025-12-09T00:00:02Z"),
        line(repo={"id": 3, "name": "a/x"}, created_at="2025-12-09T00:00:03Z"),
    ]
    gold = {r.repo_id: r for r in metrics.daily_metrics(parsing.silver_events(frame(spark, values))).collect()}
    assert set(gold) == {1, 2, 3}
    assert gold[1].stars == 3 and gold[1].date == dt.date(2025, 12, 9)
    assert (gold[2].stars, gold[2].forks, gold[2].pushes, gold[2].prs, gold[2].issues) == (0, 0, 0, 0, 0)
    assert gold[3].repo_name == "b/x"


def test_silver_matches_python_json_on_archive(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    got = {r.line_id: (r.event_type, r.repo_id, r.repo_name, r.actor_id) for r in parsing.silver_events(lines).collect()}
    rejected = {r.line_id: r.reason for r in parsing.bad_line_quarantine(lines).collect()}
    want, want_rejected = {}, {}
    kept_types = {"WatchEvent", "ForkEvent", "PushEvent", "PullRequestEvent", "IssuesEvent", "CreateEvent"}
    for line_id, value in duckdb.connect().execute(
            f"SELECT line_id, value FROM '{sf001}/event_lines.parquet'").fetchall():
        if not value.strip():
            continue
        try:
            obj = json.loads(value)
        except ValueError:
            want_rejected[line_id] = "invalid_json"
            continue
        if not isinstance(obj, dict):
            want_rejected[line_id] = "not_object"
            continue
        repo, actor = obj.get("repo"), obj.get("actor")
        if not ("type" in obj and "created_at" in obj and isinstance(repo, dict) and isinstance(actor, dict)
                and "id" in repo and "name" in repo and "id" in actor):
            want_rejected[line_id] = "missing_key"
            continue
        if obj["type"] in kept_types:
            want[line_id] = (obj["type"], repo["id"], repo["name"], actor["id"])
    assert got == want
    assert rejected == want_rejected


@pytest.mark.parametrize("name,expected", [("2026-03-01-0.json.gz", (dt.date(2026, 3, 1), 0)),
                                           ("2026-03-10-23.json.gz", (dt.date(2026, 3, 10), 23))])
def test_file_name_day_and_hour(spark, name, expected):
    from starcast.functions import events as ev
    row = spark.range(1).select(ev.file_date(F.lit(name)).alias("d"), ev.file_hour(F.lit(name)).alias("h")).first()
    assert (row.d, row.h) == expected


def test_each_line_is_parsed_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet").repartition(4)
    silver = parsing.silver_events(lines)
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count('concat({"x":') == 1
    assert plan.index("Filter") < plan.index("Generate")
