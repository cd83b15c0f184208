"""Profiles of the training table: label counts, correlations, VIF, ranges, quantiles.

Each statistic is one aggregate pass over the table; only the fixed-size result
(a handful of numbers per column) ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from starcast.operators.features import as_date
from starcast.operators.ranking import top_k
from starcast.schemas import LABEL_COLUMNS, MODEL_INPUTS

CORRELATION_COLUMNS = MODEL_INPUTS + ["activity_score"] + LABEL_COLUMNS

def label_examples(training: DataFrame, k: int = 20) -> DataFrame:
    """The first k positives of each label by (date, repo_id)."""
    parts = []
    for label in LABEL_COLUMNS:
        rows = training.where(F.col(label) == 1)
        best = top_k(rows, [F.col("date").asc(), F.col("repo_id").asc()], k)
        parts.append(best.select(F.lit(label).alias("label"), "rank", "repo_id", "date", "repo_name", "stars",
                                 "avg_stars_7d", "star_velocity", "fork_ratio"))
    return parts[0].unionByName(parts[1])


def zero_activity_counts(training: DataFrame) -> DataFrame:
    """Training rows, rows with no stars and rows with no development activity."""
    return training.agg(F.count("*").alias("rows"), F.count_if(F.col("stars") == 0).alias("zero_stars"),
                        F.count_if(F.col("activity_score") == 0).alias("zero_activity"))


def label_prevalence(training: DataFrame) -> DataFrame:
    """Rows, positives and positive percentage of each label."""
    wide = training.agg(F.count("*").alias("rows"),
                        *[F.count_if(F.col(c) == 1).alias(f"pos_{c}") for c in LABEL_COLUMNS])
    parts = ", ".join(f"'{c}', pos_{c}" for c in LABEL_COLUMNS)
    long = wide.selectExpr("rows", f"stack({len(LABEL_COLUMNS)}, {parts}) AS (label, positives)")
    percent = F.try_divide(F.lit(100.0) * F.col("positives"), F.col("rows").cast("double"))
    return long.select("label", "rows", "positives", percent.alias("percent"))


def label_distribution(training: DataFrame) -> DataFrame:
    """Rows per class value of each label (only values that occur)."""
    aggs = [F.count_if(F.col(c) == v).alias(f"{c}_{v}") for c in LABEL_COLUMNS for v in (0, 1)]
    wide = training.agg(*aggs)
    parts = ", ".join(f"'{c}', {v}, {c}_{v}" for c in LABEL_COLUMNS for v in (0, 1))
    long = wide.selectExpr(f"stack({2 * len(LABEL_COLUMNS)}, {parts}) AS (label, value, rows)")
    return long.where(F.col("rows") > 0).select("label", F.col("value").cast("int"), "rows")


def correlation_matrix(training: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair; null where a column is constant.

    Population co-moments (numerically stable, mergeable partial aggregates) for each
    unordered pair, computed once and emitted in both orders.
    """
    cols = columns or CORRELATION_COLUMNS
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.stddev_pop(x[c]).alias(f"sd_{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_pop(x[a], x[b]).alias(f"cv_{i}_{j}")
             for (i, a), (j, b) in combinations(enumerate(cols), 2)]
    wide = training.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = f"CASE WHEN sd_{i} > 0 THEN CAST(1.0 AS DOUBLE) END"
            else:
                lo, hi = min(i, j), max(i, j)
                value = f"CASE WHEN sd_{i} > 0 AND sd_{j} > 0 THEN try_divide(cv_{lo}_{hi}, sd_{i} * sd_{j}) END"
            entries.append(f"'{a}', '{b}', {value}")
    return wide.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) AS (a, b, corr)")


def _gram(training: DataFrame, cols: list[str], centred: bool):
    """The inputs' cross-product (or covariance) matrix from one aggregate pass."""
    x = {c: F.col(c).cast("double") for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    if centred:
        aggs = [F.covar_pop(x[cols[i]], x[cols[j]]) for i, j in pairs]
    else:
        aggs = [F.sum(x[cols[i]] * x[cols[j]]) for i, j in pairs]
    row = training.agg(*[a.alias(f"g_{i}_{j}") for a, (i, j) in zip(aggs, pairs)]).first()
    g = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        value = row[f"g_{i}_{j}"]
        g[i, j] = g[j, i] = np.nan if value is None else value
    return g


def _vif_from_matrix(g: np.ndarray) -> list[float | None]:
    """VIF_i = G_ii * (G^-1)_ii, which equals 1 / (1 - R_i^2) of regressing input i on
    the rest. Scaled to unit diagonal first; a (near-)singular matrix gives all nulls."""
    n = g.shape[0]
    if n == 0 or np.isnan(g).any():
        return [None] * n
    d = np.sqrt(np.diag(g))
    if (d <= 0).any():
        return [None] * n
    r = g / np.outer(d, d)
    if np.linalg.matrix_rank(r, tol=1e-10) < n:
        return [None] * n
    inv = np.linalg.inv(r)
    return [float(v) for v in np.diag(inv)]


def _vif_frame(spark, cols: list[str], values: list[float | None]) -> DataFrame:
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])
    df = spark.createDataFrame(list(zip(cols, values)), schema)
    order = Window.orderBy(F.col("vif").asc_nulls_last(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def variance_inflation(training: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Uncentred VIF (no intercept) of each input, ranked ascending."""
    cols = columns or MODEL_INPUTS
    values = _vif_from_matrix(_gram(training, cols, centred=False))
    return _vif_frame(training.sparkSession, cols, values)


def variance_inflation_centred(training: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """VIF with an intercept in every fit; a constant input gets null."""
    cols = columns or MODEL_INPUTS
    cov = _gram(training, cols, centred=True)
    keep = [i for i in range(len(cols)) if not np.isnan(cov[i, i]) and cov[i, i] > 0]
    values: list[float | None] = [None] * len(cols)
    if keep:
        sub = _vif_from_matrix(cov[np.ix_(keep, keep)])
        for i, v in zip(keep, sub):
            values[i] = v
    return _vif_frame(training.sparkSession, cols, values)


def feature_range_drift(training: DataFrame, period_1=("2026-02-08", "2026-02-16"),
                        period_2=("2026-02-18", "2026-02-26"), columns: list[str] | None = None) -> DataFrame:
    """Each input's min and max in two date ranges, side by side, from one pass."""
    cols = columns or MODEL_INPUTS
    aggs = []
    for p, (a, b) in enumerate((period_1, period_2), start=1):
        inside = F.col("date").between(F.lit(as_date(a)), F.lit(as_date(b)))
        for i, c in enumerate(cols):
            v = F.when(inside, F.col(c).cast("double"))
            aggs += [F.min(v).alias(f"min_{p}_{i}"), F.max(v).alias(f"max_{p}_{i}")]
    wide = training.agg(*aggs)
    parts = ", ".join(f"'{c}', min_1_{i}, max_1_{i}, min_2_{i}, max_2_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (feature, min_1, max_1, min_2, max_2)")


def approx_star_quantiles(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact rows and max, approximate p50/p90/p99 of stars (mergeable sketches)."""
    q = F.percentile_approx("stars", [0.5, 0.9, 0.99], accuracy)
    per_day = gold.groupBy("date").agg(F.count("*").alias("rows"), q.alias("_q"), F.max("stars").alias("max_stars"))
    return per_day.select("date", "rows", *[F.col("_q")[i].cast("long").alias(n) for i, n in
                                             enumerate(("p50", "p90", "p99"))], "max_stars")


def expiring_days(gold: DataFrame, as_of, keep_days: int = 8) -> DataFrame:
    """Stored days earlier than as_of - keep_days (that day itself stays), with row counts."""
    cutoff = as_date(as_of) - dt.timedelta(days=keep_days)
    return gold.where(F.col("date") < F.lit(cutoff)).groupBy("date").agg(F.count("*").alias("rows"))
