"""Breakouts, lockstep stars and input importance against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starcast import schemas
from starcast.operators import evaluation, lockstep, models
from starcast.plans import monitoring

DAY = dt.date(2026, 3, 1)


def on(day: int) -> dt.date:
    return DAY + dt.timedelta(days=day)


def test_breakouts_and_lead_times(spark):
    rng = random.Random(1)
    stars = {(repo, day): rng.choice([0, 0, 3, 9, 12, 25]) for repo in range(30) for day in range(12) if rng.random() < 0.7}
    runs = {(repo, day): rng.random() for repo, day in stars if rng.random() < 0.8}
    gold = spark.createDataFrame([(r, on(d), s) for (r, d), s in stars.items()], "repo_id long, date date, stars long")
    said = spark.createDataFrame([(r, on(d), p, int(p >= 0.7)) for (r, d), p in runs.items()],
                                 "repo_id long, date date, viral_prob double, viral_pred int")
    expected = set()
    for repo in range(30):
        for day in range(2, 12):
            now, before = (sum(stars.get((repo, d), 0) for d in (x - 1, x)) for x in (day, day - 1))
            if now >= 20 > before:
                probs = {ahead: runs[repo, day - ahead] for ahead in (1, 2) if (repo, day - ahead) in runs}
                lead = max((ahead for ahead, p in probs.items() if p >= 0.7), default=0)
                expected.add((repo, on(day), now, len(probs), max(probs.values(), default=None), lead))
    found = monitoring.lead_times(monitoring.breakouts(gold, on(2), on(11)), said).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_lockstep_pairs_equal_a_comparison_of_all_pairs(spark, least):
    # Stars made up for the test: some accounts follow others, one repository is starred by all.
    rng = random.Random(least)
    start = dt.datetime(2026, 3, 1)
    stars = [(repo, actor, start + dt.timedelta(minutes=rng.choice([0, 30, 60, 61, 500, 1440]) + rng.randint(0, 2)))
             for actor in range(40) for repo in {0, *rng.sample(range(12), rng.randint(0, 6))}]
    odd = [*stars[:20], (None, 1, start), (1, None, start), (1, 2, None), (3, 5, start), (3, 5, start + dt.timedelta(days=1))]
    table = spark.createDataFrame(stars + odd, "repo_id long, actor_id long, created_at timestamp")
    times: dict = {}
    for repo, actor, at in stars + odd:
        if None not in (repo, actor, at):
            times.setdefault(actor, {}).setdefault(repo, set()).add(at)
    expected = set()
    for a, b in combinations(sorted(times), 2):
        met = sum(any(abs(x - y) <= dt.timedelta(hours=1) for x in times[a][repo] for y in times[b][repo]) for repo in times[a].keys() & times[b].keys())
        if met >= least:
            expected.add((a, b, met, len(times[a]), len(times[b]), met / min(len(times[a]), len(times[b]))))
    found = lockstep.lockstep_pairs(table, 60, least).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_areas_count_pairs(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 6) / 7, int(rng.random() < 0.3)) for g in "ab" for _ in range(200)] + [("one class", 0.5, 1)]
    found = {r["g"]: r["area"] for r in evaluation.ranking_areas(spark.createDataFrame(rows, "g string, prob double, label int").repartition(7), "g").collect()}
    for g in "ab":
        good, bad = ([p for h, p, y in rows if h == g and y == label] for label in (1, 0))
        won = sum((p > q) + (p == q) / 2 for p in good for q in bad)
        assert found[g] == pytest.approx(won / len(good) / len(bad), abs=1e-12)
    assert found["one class"] is None


def test_an_input_counts_only_if_the_model_uses_it(spark):
    rng = random.Random(4)
    rows = [(i, on(0), stars, *[rng.randint(0, 9) for _ in schemas.MODEL_INPUTS[2:]], 7, int(stars > 5)) for i in range(400) for stars in [rng.randint(0, 9)]]
    names = ["stars", *schemas.MODEL_INPUTS[2:], "forks"]
    table = spark.createDataFrame(rows, "repo_id long, date date, " + ", ".join(f"{c} long" for c in names) + ", viral int")
    model = models.fit(table, "viral", "logistic", "standard", max_iter=20)
    first = {r["feature"]: r["area"] for r in monitoring.scrambled_areas(table.repartition(3), model).collect()}
    again = {r["feature"]: r["area"] for r in monitoring.scrambled_areas(table.repartition(5), model).collect()}
    assert first == again and set(first) == {"", *schemas.MODEL_INPUTS}
    assert first[""] > 0.99 and first["stars"] < 0.7 and first["forks"] == first[""]
    assert all(first[c] > 0.95 for c in schemas.MODEL_INPUTS if c != "stars")
    assert table.where(F.col("viral") == 1).count() > 0
