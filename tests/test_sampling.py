"""Sampling and splits are repeatable and do not depend on partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starcast.operators import features, sampling
from starcast.sources.archive import read_repo_daily


def test_downsample_and_split_ignore_partitioning(spark, sf001):
    training = features.build_training_set(read_repo_daily(spark, sf001))
    a = sampling.with_test_flag(sampling.downsample_negatives(training)).select("repo_id", "date", "is_test")
    b = sampling.with_test_flag(sampling.downsample_negatives(training.repartition(3))).select(
        "repo_id", "date", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    negatives = training.where(F.col("viral") == 0).count()
    kept = a.join(training.where(F.col("viral") == 0), ["repo_id", "date"]).count()
    assert abs(kept - negatives * 0.02) <= 4 * math.sqrt(negatives * 0.02 * 0.98) + 1
    assert training.where(F.col("viral") == 1).join(a, ["repo_id", "date"], "left_anti").count() == 0


def test_stratified_split_takes_exact_quota(spark, sf001):
    training = features.build_training_set(read_repo_daily(spark, sf001))
    sampled = sampling.downsample_negatives(training, "trending")
    split = sampling.with_stratified_test_flag(sampled, "trending")
    again = sampling.with_stratified_test_flag(sampled.repartition(5), "trending")
    assert sorted(split.select("repo_id", "date", "is_test").collect()) == \
        sorted(again.select("repo_id", "date", "is_test").collect())
    for row in split.groupBy("trending").agg(F.count("*").alias("c"), F.count_if("is_test").alias("t")).collect():
        assert row.t == math.floor(0.2 * row.c + 0.5)
