"""Exact min-max and standard scaling of the model inputs.

The statistics are one aggregate pass (two numbers per input); the scaling itself is
plain column arithmetic with those numbers as literals, so it stays inside generated
code and needs no join. A constant input scales to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.schemas import MODEL_INPUTS


def minmax_stats(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[float, float]]:
    cols = columns or MODEL_INPUTS
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def standard_stats(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each input."""
    cols = columns or MODEL_INPUTS
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(cols)}


def apply_minmax(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    out = []
    for c, (lo, hi) in stats.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*keep, *out)


def apply_standard(df: DataFrame, stats: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    out = []
    for c, (mean, sd) in stats.items():
        x = F.col(c).cast("double")
        if mean is None or sd is None or sd == 0:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(*keep, *out)


def minmax_scale(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The inputs scaled to the table's own range."""
    return apply_minmax(df, minmax_stats(df), keep or ["repo_id", "date"])


def standard_scale(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The inputs standardised by the table's mean and population deviation."""
    return apply_standard(df, standard_stats(df), keep or ["repo_id", "date"])
