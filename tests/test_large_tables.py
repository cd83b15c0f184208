"""Ranks, splits and neighbours on more rows than one task orders."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from starcast.operators import knn, ranking, sampling
from starcast.schemas import MODEL_INPUTS
from starcast.session import checkpoint_root


def test_ranks_have_no_gaps(spark):
    rows = spark.range(0, 300_000, numPartitions=3).selectExpr(
        "id AS repo_id", "CAST((id * 7919) % 1013 AS DOUBLE) / 1013 AS viral_prob", "'n' AS repo_name", "0L AS stars",
        "0.0D AS star_velocity")
    ranked = ranking.rank_predictions(rows).persist()
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first() == (300_000, 1, 300_000)
    for r in ranked.where("rank % 50021 = 1").collect():
        same = F.col("viral_prob") == r["viral_prob"]
        before = rows.where((F.col("viral_prob") > r["viral_prob"]) | (same & (F.col("repo_id") < r["repo_id"])))
        assert before.count() == r["rank"] - 1
    ranked.unpersist()


def test_stratified_quota_with_all_columns(spark):
    rows = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "id AS repo_id", "DATE'2026-02-01' AS date", "CAST(id % 7 = 0 AS INT) AS trending", "repeat('x', 50) AS more")
    split = sampling.with_stratified_test_flag(rows, "trending")
    got = {r["trending"]: (r["n"], r["t"]) for r in split.groupBy("trending").agg(
        F.count("*").alias("n"), F.count_if("is_test").alias("t")).collect()}
    assert got == {0: (51_428, 10_286), 1: (8_572, 1_714)}
    assert "more" in split.columns


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    known = np.floor(rng.exponential(3, (400, len(MODEL_INPUTS))))
    asked = np.vstack([np.floor(rng.exponential(3, (60, len(MODEL_INPUTS)))), np.full((2, len(MODEL_INPUTS)), 1e6),
                       np.full((1, len(MODEL_INPUTS)), -5000.0)])
    labels = rng.integers(0, 2, 400)
    schema = "repo_id long, date date, viral int, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)
    day = spark.sql("SELECT DATE'2026-02-01'").first()[0]
    frame = lambda x, y: spark.createDataFrame([(i, day, int(b), *map(float, a)) for i, (a, b) in enumerate(zip(x, y))], schema)
    got = {r["repo_id"]: r["prob"] for r in knn.classify(frame(known, labels), frame(asked, np.zeros(len(asked))), "viral").collect()}
    assert len(got) == len(asked)
    for i, q in enumerate(asked):
        far = np.sqrt(((known - q) ** 2).sum(1))
        assert got[i] == labels[np.lexsort((np.arange(400), far))[:5]].mean(), i


def test_neighbour_search_stores_known_rows_once(spark):
    n = 4000
    values = ", ".join(f"CAST(pmod(xxhash64(id, {i}), 100000) AS DOUBLE) AS {c}" for i, c in enumerate(MODEL_INPUTS))
    rows = spark.sql(f"SELECT id AS repo_id, DATE'2026-02-01' AS date, CAST(id % 2 AS INT) AS viral, {values} FROM range({n})")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = stored()
    found = knn.classify(rows, rows.where("repo_id < 20"), "viral", k=1).collect()
    assert {r["repo_id"]: r["prob"] for r in found} == {i: i % 2 for i in range(20)}
    assert 0 < stored() - before < n * 150


def test_fewer_known_rows_than_neighbours(spark):
    schema = "repo_id long, date date, viral int, " + ", ".join(f"{c} double" for c in MODEL_INPUTS)
    day = spark.sql("SELECT DATE'2026-02-01'").first()[0]
    known = spark.createDataFrame([(i, day, i, *[float(i)] * len(MODEL_INPUTS)) for i in range(2)], schema)
    asked = spark.createDataFrame([(9, day, 0, *[1000.0] * len(MODEL_INPUTS))], schema)
    assert [r["prob"] for r in knn.classify(known, asked, "viral").collect()] == [0.5]
