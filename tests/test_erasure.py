"""Erasing users from a warehouse against one that never held their lines."""

from __future__ import annotations

import gzip
import json

import pytest
from pyspark.sql import functions as F

from starcast.operators import parsing
from starcast.plans import erasure, ingest
from starcast.sources import tables
from support import canonical

EVENT = {"type": "WatchEvent", "repo": {"id": 7, "name": "a/b"}, "actor": {"id": 1}, "created_at": "2026-03-01T05:10:00Z"}


def made_up_lines() -> list[tuple]:
    """Archive lines invented for the test: events of three users, odd ones and broken ones."""
    def event(**changes) -> str:
        return json.dumps({k: v for k, v in {**EVENT, **changes}.items() if v != "absent"})

    texts = [event(), event(), event(actor={"id": 2}), event(actor={"id": 1}, type="GollumEvent"), "", "[1]", event()[:-5],
             event(repo="absent"), event(repo={"id": 8, "name": None}), event(actor={"id": 2}, repo={"id": 8, "name": "c/d"}),
             event(actor={"id": 3}, type="PushEvent"), event(actor="absent"), event(actor={"id": None}), event() + " x",
             event(actor={"id": 2}, repo="absent"), "  " + event(actor={"id": 2}, payload="é  tab\t")]
    files = ["2026-03-01-5.json.gz", "2026-03-01-16.json.gz", "2026-03-03-0.json.gz"]
    lines = [(100 * i + j, name, t) for i, name in enumerate(files) for j, t in enumerate(texts)]
    return lines + [(900, "2026-03-02-3.json.gz", event(actor={"id": 3}))]


@pytest.fixture
def warehouse(spark, tmp_path):
    lines = spark.createDataFrame(made_up_lines(), "line_id long, file_name string, value string").withColumn(
        "arrived_at", F.lit("2026-03-04").cast("timestamp"))
    return lines, _build(lines, str(tmp_path / "full"))


def _build(lines, root: str) -> str:
    ingest.land_bronze(lines, f"{root}/bronze")
    ingest.ingest_days(lines, "2026-03-01", "2026-03-03", root)
    return root


def _bronze(root: str, tmp_path) -> dict[str, list[str]]:
    """The lines of every landed hour of the table, in order."""
    out: dict[str, list[str]] = {}
    for part in sorted((tmp_path / root / "bronze").glob("year=*/month=*/day=*/hour=*/part-*.gz")):
        text = gzip.decompress(part.read_bytes()).decode()
        out.setdefault(str(part.parent.relative_to(tmp_path / root)), []).extend(text.split("\n")[:-1])
    return {hour: lines for hour, lines in out.items() if lines}


@pytest.mark.parametrize("users", [[1, 2], [3], [99]])
def test_nothing_of_the_users_stays_and_all_else_does(spark, tmp_path, warehouse, users):
    lines, root = warehouse
    theirs = F.coalesce(F.col("actor_id").isin(users) & ~F.col("outcome").isin("blank", "invalid_json", "not_object"), F.lit(False))
    classified = parsing.classify_lines(lines)
    others = _build(classified.where(~theirs).select(*lines.columns), str(tmp_path / "others"))
    gold_before = {(r["repo_id"], r["date"]): r for r in ingest.read_gold(spark, root).collect()}

    receipt = {r["date"]: r for r in erasure.erase(spark, root, f"{root}/bronze", users).collect()}
    for read in (ingest.read_silver, ingest.read_quarantine, ingest.read_gold):
        assert canonical(read(spark, root).collect()) == canonical(read(spark, others).collect())
    assert _bronze("full", tmp_path) == _bronze("others", tmp_path)

    removed = classified.where(theirs).groupBy("date").agg(
        F.count("*").alias("lines"), F.count_if(F.col("outcome") == "kept").alias("events"),
        F.count_if((F.col("outcome") == "kept") & (F.col("event_type") == "WatchEvent") & F.col("repo_id").isNotNull()).alias("stars"))
    assert {d: (r["lines_removed"], r["events_removed"], r["stars_removed"]) for d, r in receipt.items()} == {
        r["date"]: (r["lines"], r["events"], r["stars"]) for r in removed.collect()}
    gold_after = {(r["repo_id"], r["date"]): r for r in ingest.read_gold(spark, root).collect()}
    for day, r in receipt.items():
        old = {k: v for k, v in gold_before.items() if k[1] == day}
        assert r["repos_removed"] == sum(k not in gold_after for k in old)
        assert r["repos_changed"] == sum(k in gold_after and gold_after[k] != v for k, v in old.items())
    assert erasure.erase(spark, root, f"{root}/bronze", users).count() == 0


def test_only_lines_that_may_be_theirs_are_parsed(spark, tmp_path, monkeypatch):
    # Made up for the test: one user's id in every spelling that JSON allows, among lines of another user.
    ids = ["1234", '"1234"', "1234.0", "1.234e3", '"\\u00312\\u00334"']
    texts = [json.dumps({**EVENT, "actor": {"id": "ID"}}).replace('"ID"', i) for i in [*ids, *["77"] * 50]]
    lines = spark.createDataFrame([(i, "2026-03-01-5.json.gz", t) for i, t in enumerate(texts)], "line_id long, file_name string, value string")
    root = _build(lines.withColumn("arrived_at", F.lit("2026-03-04").cast("timestamp")), str(tmp_path / "spelled"))
    theirs = parsing.classify_lines(lines).where("actor_id = 1234").count()
    parsed, classify = [], parsing.classify_lines
    monkeypatch.setattr(parsing, "classify_lines", lambda df: parsed.append(df.where("value IS NOT NULL").count()) or classify(df))
    assert [r["lines_removed"] for r in erasure.erase(spark, root, f"{root}/bronze", [1234]).collect()] == [theirs]
    assert theirs >= 3 and max(parsed) == len(ids)
    assert len(_bronze("spelled", tmp_path)["bronze/year=2026/month=03/day=01/hour=05"]) == len(texts) - theirs


def test_a_purged_day_keeps_its_gold(spark, warehouse):
    _, root = warehouse
    before = canonical(ingest.read_gold(spark, root).collect())
    for layer in ("silver", "bronze"):
        tables.drop_days(spark, f"{root}/{layer}", tables.stored_days(spark, f"{root}/{layer}"))
    receipt = erasure.erase(spark, root, f"{root}/bronze", [1]).collect()
    # Only the quarantine still held lines of theirs.
    assert sum(r["lines_removed"] for r in receipt) == 3 and all(r["events_removed"] == r["repos_changed"] == 0 for r in receipt)
    assert canonical(ingest.read_gold(spark, root).collect()) == before


def test_the_busiest_user_is_the_default(spark, sf001):
    silver = parsing.silver_events(spark.read.parquet(f"{sf001}/event_lines.parquet"))
    counts = {r["actor_id"]: r["count"] for r in silver.groupBy("actor_id").count().collect() if r["actor_id"] is not None}
    assert erasure.busiest_user(silver) == min(counts, key=lambda a: (-counts[a], a))
    assert erasure.busiest_user(silver.limit(0)) is None
