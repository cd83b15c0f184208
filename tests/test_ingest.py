"""Ingest jobs: reruns replace days, backfill equals daily runs, landing keeps lines unchanged."""

from __future__ import annotations

import datetime as dt
import gzip
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from support import canonical
from starcast import schemas
from starcast.operators import metrics, parsing
from starcast.plans import ingest
from starcast.sources import tables


def _lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/event_lines.parquet")


def test_daily_ingest_rerun_replaces_the_day(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="starcast-test-")
    lines = _lines(spark, sf001)
    day = dt.date(2026, 3, 4)
    report = ingest.run_daily_ingest(lines, day, warehouse)
    first = canonical(ingest.read_gold(spark, warehouse).collect())
    ingest.run_daily_ingest(lines, day, warehouse)
    second = canonical(ingest.read_gold(spark, warehouse).collect())
    want = canonical(metrics.daily_metrics(parsing.silver_events(lines)).where(F.col("date") == day).collect())
    assert first == second == want
    assert report["with_data"] == [day]
    assert len(report["hours"]) + len(report["absent_hours"]) == 24


def test_backfill_equals_daily_runs_and_silver_rebuild(spark, sf001):
    lines = _lines(spark, sf001)
    one, many = tempfile.mkdtemp(prefix="starcast-test-"), tempfile.mkdtemp(prefix="starcast-test-")
    ingest.ingest_days(lines, "2026-03-01", "2026-03-03", one)
    for d in (1, 2, 3):
        ingest.run_daily_ingest(lines, dt.date(2026, 3, d), many)
    a = canonical(ingest.read_gold(spark, one).collect())
    assert a == canonical(ingest.read_gold(spark, many).collect())
    ingest.rebuild_gold_from_silver(spark, "2026-03-01", "2026-03-03", one)
    assert a == canonical(ingest.read_gold(spark, one).collect())


def test_days_without_lines_are_cleared_and_reported(spark, sf001):
    warehouse = tempfile.mkdtemp(prefix="starcast-test-")
    lines = _lines(spark, sf001)
    ingest.run_daily_ingest(lines, "2026-03-02", warehouse)
    empty = lines.where(F.lit(False))
    report = ingest.run_daily_ingest(empty, "2026-03-02", warehouse)
    assert report["without_data"] == [dt.date(2026, 3, 2)]
    assert ingest.read_gold(spark, warehouse).count() == 0


def test_land_bronze_round_trip(spark, sf001):
    bronze = tempfile.mkdtemp(prefix="starcast-test-")
    lines = _lines(spark, sf001)
    report = ingest.land_bronze(lines, bronze)
    ingest.land_bronze(lines, bronze)
    name = "2026-03-05-7.json.gz"
    want = [r.value for r in lines.where(F.col("file_name") == name).orderBy("line_id").collect()]
    files = list(Path(bronze, "year=2026", "month=03", "day=05", "hour=07").glob("*.gz"))
    got = []
    for f in sorted(files):
        with gzip.open(f, "rt", encoding="utf-8") as fh:
            got += fh.read().split("\n")[:-1]
    assert got == want
    row = report.where(F.col("file_name") == name).first()
    assert (row.year, row.month, row.day, row.hour, row.lines) == ("2026", "03", "05", "07", len(want))


def test_replace_days_leaves_other_days(spark):
    root = tempfile.mkdtemp(prefix="starcast-test-")
    rows = [(1, "a", 1, 0, 0, 0, 0, dt.date(2026, 3, d)) for d in (1, 2, 3)]
    tables.replace_days(spark.createDataFrame(rows, schemas.GOLD), root, [dt.date(2026, 3, d) for d in (1, 2, 3)])
    tables.replace_days(spark.createDataFrame(rows[1:2], schemas.GOLD).withColumn("stars", F.lit(9).cast("long")),
                        root, [dt.date(2026, 3, 2)])
    got = {r.date.day: r.stars for r in tables.read_days(spark, root).collect()}
    assert got == {1: 1, 2: 9, 3: 1}


def test_nothing_stored_is_deleted(spark, tmp_path):
    root, days = str(tmp_path / "gold"), [dt.date(2026, 3, d) for d in (1, 2)]
    written = []
    for stars in (1, 2):
        rows = [(1, "a", stars, 0, 0, 0, 0, day) for day in days]
        tables.replace_days(spark.createDataFrame(rows, schemas.GOLD), root, days)
        written += (tmp_path / "gold").glob("year=*/**/part-*.parquet")
    assert tables.drop_days(spark, root, [days[0], dt.date(2026, 3, 9)]) == [days[0]]
    assert [(r.date, r.stars) for r in tables.read_days(spark, root).collect()] == [(days[1], 2)]
    left = {p.name for p in (tmp_path / "gold").rglob("part-*.parquet")}
    assert len(written) == 4 and {p.name for p in written} == left


def test_a_snapshot_may_be_computed_from_the_one_it_replaces(spark, tmp_path):
    path = str(tmp_path / "numbers")
    tables.write_snapshot(spark.range(3), path)
    tables.write_snapshot(tables.read_snapshot(spark, path).where("id > 0"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]
    assert len(list((tmp_path / "_retired").glob("*/numbers/_SUCCESS"))) == 1


def test_retention_removes_only_when_switched_on(spark, sf001):
    from starcast.plans import gold_reports
    root = tempfile.mkdtemp(prefix="starcast-test-")
    gold = spark.read.parquet(f"{sf001}/repo_daily.parquet")
    days = [r[0] for r in gold.select("date").distinct().collect()]
    tables.replace_days(gold, root, days)
    dry = {r.date: r.rows for r in gold_reports.retention_job(spark, root, "2026-03-01").collect()}
    want = {r.date: r.rows for r in gold_reports.apply_retention(spark, sf001, "2026-03-01").collect()}
    assert dry == want and tables.stored_days(spark, root) == set(days)
    gold_reports.retention_job(spark, root, "2026-03-01", enabled=True)
    assert tables.stored_days(spark, root) == {d for d in days if d >= dt.date(2026, 2, 21)}


def test_scan_bronze_day_after_landing(spark, sf001):
    bronze = tempfile.mkdtemp(prefix="starcast-test-")
    lines = _lines(spark, sf001)
    ingest.land_bronze(lines, bronze)
    day = ingest.read_bronze(spark, bronze, "2026-03-04", "2026-03-04")
    want = lines.where(F.col("file_name").startswith("2026-03-04-"))
    assert sorted(r.value for r in day.collect()) == sorted(r.value for r in want.collect())
    assert {r.date for r in day.select("date").distinct().collect()} == {dt.date(2026, 3, 4)}
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
