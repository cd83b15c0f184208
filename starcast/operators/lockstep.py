"""Accounts that star the same repositories at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators import ranking

WINDOW_MINUTES = 60
LEAST_MEETINGS = 3


def _near(seconds: int) -> Column:
    return F.abs(F.unix_micros("at_a") - F.unix_micros("at_b")) <= seconds * 1_000_000


def lockstep_pairs(stars: DataFrame, minutes: int = WINDOW_MINUTES, least: int = LEAST_MEETINGS) -> DataFrame:
    """Pairs of accounts that starred at least ``least`` repositories within ``minutes`` of each other.

    ``stars`` has repo_id, actor_id and created_at; rows lacking one are ignored and repeats change
    nothing. Comparing all who starred a popular repository in the same hour would grow with its
    square, and is not needed: of the repositories at which a pair meets, one is not among the
    ``least - 1`` most starred of either account. Pairs are therefore looked for only there, and
    then counted over all their repositories.
    """
    seconds = minutes * 60
    stars = stars.select("repo_id", "actor_id", F.col("created_at").alias("at")).dropna().distinct()
    visits = stars.select("repo_id", "actor_id").distinct()
    starred = visits.groupBy("actor_id").agg(F.count("*").alias("starred"))
    visits = visits.join(starred.where(F.col("starred") >= least), "actor_id")
    fans = visits.groupBy("repo_id").agg(F.count("*").alias("fans"))
    visits = visits.join(fans, "repo_id")
    if least > 1:
        popular = ranking.top_k_per_group(visits, "actor_id", [F.desc("fans"), F.asc("repo_id")], least - 1)
        telling = visits.join(popular.select("actor_id", "repo_id"), ["actor_id", "repo_id"], "left_anti")
    else:
        telling = visits
    # Times are dealt into slots as long as the window, so two that are near lie in one slot or in neighbours.
    telling = stars.join(telling.where("fans > 1").select("actor_id", "repo_id"), ["actor_id", "repo_id"]).withColumn(
        "slot", F.floor(F.unix_micros("at") / F.lit(seconds * 1_000_000)))
    first = telling.select("repo_id", "slot", F.col("actor_id").alias("actor_a"), F.col("at").alias("at_a"))
    second = telling.select("repo_id", F.explode(F.array(*[F.col("slot") + k for k in (-1, 0, 1)])).alias("slot"),
                            F.col("actor_id").alias("actor_b"), F.col("at").alias("at_b"))
    pairs = (first.join(second, ["repo_id", "slot"]).where((F.col("actor_a") < F.col("actor_b")) & _near(seconds))
             .select("actor_a", "actor_b").distinct())

    sizes = [starred.select(F.col("actor_id").alias(f"actor_{x}"), F.col("starred").alias(f"starred_{x}")) for x in "ab"]
    pairs = pairs.join(sizes[0], "actor_a").join(sizes[1], "actor_b")
    # The account with fewer stars leads, so that one that stars everything costs no more than its partners.
    swap = F.col("starred_a") > F.col("starred_b")
    led = pairs.select("*", F.when(swap, F.col("actor_b")).otherwise(F.col("actor_a")).alias("few"),
                       F.when(swap, F.col("actor_a")).otherwise(F.col("actor_b")).alias("many"))
    met = (led.join(stars.select(F.col("actor_id").alias("few"), "repo_id", F.col("at").alias("at_a")), "few")
           .join(stars.select(F.col("actor_id").alias("many"), "repo_id", F.col("at").alias("at_b")), ["many", "repo_id"])
           .where(_near(seconds)))
    key = ["actor_a", "actor_b", "starred_a", "starred_b"]
    return (met.select(*key, "repo_id").distinct().groupBy(*key).agg(F.count("*").alias("meetings")).where(F.col("meetings") >= least)
            .select("actor_a", "actor_b", "meetings", "starred_a", "starred_b",
                    (F.col("meetings") / F.least("starred_a", "starred_b")).alias("share")))
