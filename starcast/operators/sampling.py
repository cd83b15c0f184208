"""Repeatable sampling and splitting keyed on (repo_id, date).

Each row's draw is a hash of its key, the seed and a purpose-specific salt, mapped to
[0, 1). It does not depend on partitioning, task order or reruns, and sampling and
splitting use different salts so they are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast.operators.ranking import global_rank

SEED = 42
NEGATIVE_FRACTION = 0.02
TEST_FRACTION = 0.2
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
STRATIFY_SALT = "stratify"
SHUFFLE_SALT = "shuffle"


def key_uniform(seed: int, salt: str, key: list[str] | None = None) -> Column:
    """A uniform draw in [0, 1): the first 32 bits of md5(salt|seed|repo_id|date) / 2^32."""
    key = key or ["repo_id", "date"]
    text = F.concat_ws("|", F.lit(salt), F.lit(str(seed)), *[F.col(k).cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def downsample_negatives(training: DataFrame, label: str = "viral", fraction: float = NEGATIVE_FRACTION,
                         seed: int = SEED) -> DataFrame:
    """Every positive row and each negative row with probability ``fraction``."""
    keep = (F.col(label) == 1) | (key_uniform(seed, SAMPLE_SALT) < F.lit(float(fraction)))
    return training.where(keep)


def with_test_flag(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Adds is_test, true with probability ``test_fraction`` per key."""
    return df.withColumn("is_test", key_uniform(seed, SPLIT_SALT) < F.lit(float(test_fraction)))


def shuffled(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds position, from 1: a random order of the rows that only their keys and the seed decide."""
    drawn = df.withColumn("_u", key_uniform(seed, SHUFFLE_SALT))
    return global_rank(drawn, [F.col("_u").asc(), F.col("repo_id").asc(), F.col("date").asc()], "position").drop("_u")


def with_stratified_test_flag(df: DataFrame, label: str, test_fraction: float = TEST_FRACTION,
                              seed: int = SEED) -> DataFrame:
    """Adds is_test: in each class of ``label`` with c rows, exactly round(fraction * c)
    rows (half up), chosen by the keyed draw.

    The within-class position comes from a distributed global rank over (class, draw,
    key), so no class is ever gathered into a single task.
    """
    drawn = df.withColumn("_u", key_uniform(seed, STRATIFY_SALT))
    order = [F.col(label).asc(), F.col("_u").asc(), F.col("repo_id").asc(), F.col("date").asc()]
    ranked = global_rank(drawn, order, "_pos")
    classes = drawn.groupBy(label).agg(F.count("*").alias("_c"))
    before = F.coalesce(F.sum("_c").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = classes.select(label, "_c", before.alias("_before"))
    quota = F.floor(F.col("_c") * F.lit(float(test_fraction)) + F.lit(0.5))
    joined = ranked.join(F.broadcast(classes), label)
    is_test = (F.col("_pos") - F.col("_before")) <= quota
    return joined.withColumn("is_test", is_test).drop("_u", "_pos", "_c", "_before")
