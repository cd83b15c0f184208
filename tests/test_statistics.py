"""Correlations, VIF, scaling, metrics and nearest neighbours on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.operators import evaluation, knn, scaling, stats

ABC = [(1, 2, 1), (2, 1, 0), (3, 5, 2), (4, 3, 1), (5, 8, 7), (6, 4, 2)]


@pytest.fixture(scope="module")
def abc(spark):
    return spark.createDataFrame([tuple(float(v) for v in row) for row in ABC], "a double, b double, c double")


def test_correlation(abc):
    corr = {(r.a, r.b): r.corr for r in stats.correlation_matrix(abc, ["a", "b", "c"]).collect()}
    assert round(corr[("a", "b")], 6) == 0.624222 and round(corr[("b", "a")], 6) == 0.624222
    assert round(corr[("a", "c")], 6) == 0.538122 and round(corr[("b", "c")], 6) == 0.945946
    assert corr[("a", "a")] == 1.0


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, 3.0)], "k double, x double")
    corr = {(r.a, r.b): r.corr for r in stats.correlation_matrix(df, ["k", "x"]).collect()}
    assert corr[("k", "x")] is None and corr[("k", "k")] is None and corr[("x", "x")] == 1.0


def test_vif(abc):
    plain = {r.feature: round(r.vif, 6) for r in stats.variance_inflation(abc, ["a", "b", "c"]).collect()}
    assert plain == {"a": 8.094424, "b": 27.208918, "c": 12.137758}
    centred = {r.feature: round(r.vif, 6) for r in stats.variance_inflation_centred(abc, ["a", "b", "c"]).collect()}
    assert centred == {"a": 1.711491, "b": 11.559359, "c": 9.930997}


def test_vif_of_dependent_inputs_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "a double, b double")
    assert all(r.vif is None for r in stats.variance_inflation(df, ["a", "b"]).collect())


def test_scaling(spark):
    train = spark.createDataFrame([(0.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "x double, k double")
    test = spark.createDataFrame([(8.0, 5.0)], "x double, k double")
    mm = scaling.minmax_stats(train, ["x", "k"])
    assert [r.x for r in scaling.apply_minmax(train, mm, []).collect()] == [0.0, 0.5, 1.0]
    assert scaling.apply_minmax(test, mm, []).first().x == 2.0
    assert {r.k for r in scaling.apply_minmax(train, mm, []).collect()} == {0.0}
    st = scaling.standard_stats(train, ["x", "k"])
    assert [round(r.x, 6) for r in scaling.apply_standard(train, st, []).collect()] == [-1.224745, 0.0, 1.224745]


def test_binary_metrics_and_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 0), (0, 0)], "y int, p int")
    report = {r.row: r for r in evaluation.classification_report(df, F.col("p"), F.col("y")).collect()}
    assert (report["1"].precision, report["1"].recall, round(report["1"].f1, 6)) == (1.0, 0.5, 0.666667)
    assert (report["0"].precision, report["0"].recall, round(report["0"].f1, 6)) == (0.8, 1.0, 0.888889)
    assert round(report["accuracy"].f1, 6) == 0.833333 and report["accuracy"].precision is None
    assert round(report["macro avg"].f1, 6) == 0.777778 and round(report["weighted avg"].f1, 6) == 0.814815
    none = evaluation.binary_metrics_from_counts(
        evaluation.confusion_counts(df, F.lit(0), F.col("y"))).first()
    assert (none.precision, none.f1) == (0.0, 0.0)


def test_knn_example(spark):
    train = spark.createDataFrame([(i, float(x), 0 if x < 5 else 1) for i, x in enumerate([0, 1, 2, 10, 11, 12])],
                                  "repo_id long, x double, viral int").withColumn("date", F.current_date())
    test = spark.createDataFrame([(100, 3.0, 0), (101, 9.0, 1)], "repo_id long, x double, viral int") \
        .withColumn("date", F.current_date())
    for c in ["stars", "forks", "pushes", "prs", "issues", "avg_stars_7d", "avg_forks_7d", "avg_pushes_7d",
              "star_velocity", "fork_ratio"]:
        train = train.withColumn(c, F.col("x") if c == "stars" else F.lit(0.0))
        test = test.withColumn(c, F.col("x") if c == "stars" else F.lit(0.0))
    probs = {r.repo_id: r.prob for r in knn.classify(train, test, "viral").collect()}
    assert probs == {100: 0.4, 101: 0.6}
