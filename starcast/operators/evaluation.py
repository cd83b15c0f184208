"""Checking predictions against outcomes: audit, confusion counts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast.functions import features as fx
from starcast.session import checkpoint_root

# The dashboard's threshold range, swept in steps of 0.05, plus its top value.
SWEEP_THRESHOLDS = [round(0.50 + 0.05 * i, 2) for i in range(10)] + [0.99]


def gold_days_after(scored: DataFrame, horizon_days: int = fx.HORIZON_DAYS):
    """The calendar days the audit needs gold for: D+1..D+horizon of every scored date.

    The scored dates are a handful of days (one per snapshot), so they are read as
    literals; filtering gold on them lets the predicate reach the archive scan.
    """
    days = sorted({r[0] for r in scored.select("date").distinct().collect()})
    return sorted({d + dt.timedelta(days=k) for d in days for k in range(1, horizon_days + 1)})


def prediction_audit(scored: DataFrame, gold: DataFrame, horizon_days: int = fx.HORIZON_DAYS,
                     t: float = fx.PREDICTION_THRESHOLD) -> DataFrame:
    """Each published prediction beside the stars its repository actually gained next."""
    ahead = scored.select("repo_id", "date", F.explode(F.sequence(
        F.date_add("date", 1), F.date_add("date", horizon_days))).alias("gold_date"))
    later = gold.select("repo_id", F.col("date").alias("gold_date"), "stars")
    future = (ahead.join(later, ["repo_id", "gold_date"], "left")
              .groupBy("repo_id", "date")
              .agg(F.coalesce(F.sum("stars"), F.lit(0)).cast("long").alias("future_stars")))
    joined = scored.join(future, ["repo_id", "date"], "left")
    fs = F.coalesce(F.col("future_stars"), F.lit(0).cast("long"))
    return joined.select(
        "repo_id", "viral_prob",
        fx.threshold(F.col("viral_prob"), t).alias("viral_pred"),
        fs.alias("future_stars"),
        fx.viral_label(fs).alias("actual_viral"),
        fx.trending_label(fs, F.col("avg_stars_7d")).alias("actual_trending"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den in double; 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(F.lit(2.0) * precision * recall, precision + recall)


def confusion_counts(df: DataFrame, pred: Column, truth: Column) -> DataFrame:
    """One row: tp, fp, fn, tn."""
    p, y = pred == 1, truth == 1
    return df.agg(F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"),
                  F.count_if(~p & y).alias("fn"), F.count_if(~p & ~y).alias("tn"))


def binary_metrics_from_counts(counts: DataFrame) -> DataFrame:
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select("*", precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", _f1(F.col("precision"), F.col("recall")))


def binary_metrics(audit: DataFrame, t: float = fx.PREDICTION_THRESHOLD, prob: str = "viral_prob",
                   truth: str = "actual_viral") -> DataFrame:
    """Precision, recall and F1 of class 1 at threshold t (ratios are 0 when undefined)."""
    counts = confusion_counts(audit, fx.threshold(F.col(prob), t), F.col(truth))
    return binary_metrics_from_counts(counts).select(
        F.lit(float(t)).alias("threshold"), "tp", "fp", "fn", "precision", "recall", "f1")


def classification_report(df: DataFrame, pred: Column, truth: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = confusion_counts(df, pred, truth)
    p1, r1 = _ratio(F.col("tp"), F.col("tp") + F.col("fp")), _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _ratio(F.col("tn"), F.col("tn") + F.col("fn")), _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    m = c.select("*", p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"))
    m = m.select("*", _f1(F.col("p1"), F.col("r1")).alias("f1_1"), _f1(F.col("p0"), F.col("r0")).alias("f1_0"),
                 (F.col("tp") + F.col("fn")).alias("s1"), (F.col("tn") + F.col("fp")).alias("s0"))
    m = m.withColumn("n", F.col("s0") + F.col("s1"))

    def weighted(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = [
        ("'0'", "p0", "r0", "f1_0", "s0"),
        ("'1'", "p1", "r1", "f1_1", "s1"),
    ]
    m = m.select(
        "*",
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("acc"),
        ((F.col("p0") + F.col("p1")) / 2).alias("mp"), ((F.col("r0") + F.col("r1")) / 2).alias("mr"),
        ((F.col("f1_0") + F.col("f1_1")) / 2).alias("mf"),
        weighted("p0", "p1").alias("wp"), weighted("r0", "r1").alias("wr"), weighted("f1_0", "f1_1").alias("wf"),
    )
    parts = ", ".join(f"{name}, {p}, {r}, {f}, {s}" for name, p, r, f, s in rows)
    stack = (f"stack(5, {parts}, 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n, "
             f"'macro avg', mp, mr, mf, n, 'weighted avg', wp, wr, wf, n) "
             f"AS (row, precision, recall, f1, support)")
    return m.selectExpr(stack).select("row", "precision", "recall", "f1", F.col("support").cast("long"))


def threshold_sweep(audit: DataFrame, thresholds=None, prob: str = "viral_prob",
                    truth: str = "actual_viral") -> DataFrame:
    """Predicted count, tp, precision, recall and F1 at each threshold, from one pass."""
    thresholds = thresholds or SWEEP_THRESHOLDS
    y = F.col(truth) == 1
    aggs = [F.count_if(y).alias("positives")]
    for i, t in enumerate(thresholds):
        p = F.col(prob) >= F.lit(float(t))
        aggs += [F.count_if(p).alias(f"pred_{i}"), F.count_if(p & y).alias(f"tp_{i}")]
    wide = audit.agg(*aggs)
    parts = ", ".join(f"CAST({float(t)!r} AS DOUBLE), pred_{i}, tp_{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("positives", f"stack({len(thresholds)}, {parts}) AS (threshold, predicted, tp)")
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("positives"))
    return long.select("threshold", "predicted", "tp", precision.alias("precision"),
                       recall.alias("recall")).withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def predicted_vs_actual(audit: DataFrame) -> DataFrame:
    """Predicted viral, actually viral and both, over the audited rows."""
    p, a = F.col("viral_pred") == 1, F.col("actual_viral") == 1
    return audit.agg(F.count("*").alias("rows"), F.count_if(p).alias("predicted"),
                     F.count_if(a).alias("actual"), F.count_if(p & a).alias("both"))


def ranking_areas(scored: DataFrame, group: str, prob: str = "prob", truth: str = "label") -> DataFrame:
    """Per group, the chance that a random positive row has a higher probability than a random negative one.

    Equal probabilities count half; the area is null where a class is missing. Rows are first counted
    per distinct probability. Those counts are summed up in order range by range, with what lies in
    the ranges before, so no task orders a whole group; all sums are of whole numbers.
    """
    checkpoint_root(scored.sparkSession)
    y = F.col(truth) == 1
    counts = scored.groupBy(group, prob).agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    # Range borders are sampled anew on every run, so rows and sums must come from the same one.
    laid = counts.repartitionByRange(group, prob).withColumn("part", F.spark_partition_id()).checkpoint()
    sum_before = lambda c, keys, order: F.coalesce(F.sum(c).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = laid.groupBy(group, "part").agg(F.sum("neg").alias("neg_here"))
    parts = parts.select(group, "part", sum_before("neg_here", [group], "part").alias("neg_earlier"))
    placed = laid.withColumn("neg_below", sum_before("neg", [group, "part"], prob)).join(parts, [group, "part"])
    whole = lambda c: c.cast("decimal(38,0)")
    won = F.sum(whole(F.col("pos")) * (2 * (F.col("neg_earlier") + F.col("neg_below")) + F.col("neg")))
    pairs = 2 * F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return placed.groupBy(group).agg(F.try_divide(won.cast("double"), pairs).alias("area"))
