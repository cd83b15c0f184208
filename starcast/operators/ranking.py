"""Leaderboards, top-k lists, dashboard filters, KPIs and card display values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast.functions import features as fx
from starcast.session import checkpoint_root

DASHBOARD_TOP = 50
LEADERBOARD_TOP = 10
SORT_KEYS = ("viral_prob", "stars", "star_velocity")


def top_k(df: DataFrame, order: list[Column], k: int, rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its own top k
    and only those rows reach the final merge, so no full sort happens. The rank window
    afterwards sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based rank.

    A rank window filtered to k becomes a WindowGroupLimit: each task pre-filters to its
    own top k per group before the shuffle, so a group never ships more than k rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """A dense 1-based position over the whole table, computed without a single-task window.

    Range partitioning sorts the rows across tasks; each task numbers its own rows with
    ``monotonically_increasing_id`` (partition index in the high bits, position in the low
    bits); per-partition row counts (one row per partition) give every partition's offset,
    which reaches the rows through a broadcast of that tiny table. The partitioned rows are
    checkpointed: range borders are sampled anew on every run, so rows and counts must come
    from the same one.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id() - (F.col("_pid").cast("long") * F.lit(1 << 33)))
             .checkpoint())
    counts = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    ranked = local.join(F.broadcast(offsets), "_pid")
    rank = F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(1)
    return ranked.withColumn(rank_col, rank.cast("long")).drop("_pid", "_local", "_off")


def range_filter(df: DataFrame, min_stars: int = 0, max_stars: int | None = None,
                 min_forks: int = 0, max_forks: int | None = None) -> DataFrame:
    """Inclusive bounds on stars and forks. An absent upper bound means the table's largest
    value, which no row exceeds, so it needs no pass over the data to find it."""
    cond = (F.col("stars") >= F.lit(min_stars)) & (F.col("forks") >= F.lit(min_forks))
    if max_stars is not None:
        cond = cond & (F.col("stars") <= F.lit(max_stars))
    if max_forks is not None:
        cond = cond & (F.col("forks") <= F.lit(max_forks))
    return df.where(cond)


def filter_bounds(scored: DataFrame) -> DataFrame:
    """The largest stars and forks: the range filter's default upper bounds."""
    return scored.agg(F.max("stars").alias("max_stars"), F.max("forks").alias("max_forks"))


def _has(df: DataFrame, name: str) -> bool:
    return name in df.columns


def dashboard_kpis(scored: DataFrame, t: float = fx.PREDICTION_THRESHOLD, min_stars: int = 0,
                   max_stars: int | None = None, min_forks: int = 0, max_forks: int | None = None) -> DataFrame:
    """Total, viral (range filter and t), trending and hot (fixed 0.7, no filter) in one pass."""
    in_range = (F.col("stars") >= F.lit(min_stars)) & (F.col("forks") >= F.lit(min_forks))
    if max_stars is not None:
        in_range = in_range & (F.col("stars") <= F.lit(max_stars))
    if max_forks is not None:
        in_range = in_range & (F.col("forks") <= F.lit(max_forks))
    fixed = fx.PREDICTION_THRESHOLD
    viral = F.count_if(in_range & (F.col("viral_prob") >= F.lit(float(t))))
    if _has(scored, "trending_prob"):
        trending = F.count_if(F.col("trending_prob") >= F.lit(fixed))
        hot = F.count_if((F.col("viral_prob") >= F.lit(fixed)) & (F.col("trending_prob") >= F.lit(fixed)))
    else:
        trending = hot = F.lit(0).cast("long")
    total = F.count("*")
    if _has(scored, "total_repos_analyzed"):
        total = F.coalesce(F.first("total_repos_analyzed", ignorenulls=True), total)
    return scored.agg(total.cast("long").alias("total"), viral.alias("viral"),
                      trending.cast("long").alias("trending"), hot.cast("long").alias("hot"))


DASHBOARD_COLUMNS = ["rank", "repo_id", "repo_name", "stars", "forks", "star_velocity", "viral_prob", "trending_prob"]


def _dashboard_rows(df: DataFrame) -> DataFrame:
    if not _has(df, "trending_prob"):
        df = df.withColumn("trending_prob", F.lit(None).cast("double"))
    return df


def top_viral(scored: DataFrame, t: float = fx.PREDICTION_THRESHOLD, sort_key: str = "viral_prob",
              k: int = DASHBOARD_TOP, **bounds) -> DataFrame:
    """The k repositories passing the filters with viral_prob >= t, by the chosen key."""
    if sort_key not in SORT_KEYS:
        raise ValueError(f"sort key must be one of {SORT_KEYS}")
    rows = range_filter(_dashboard_rows(scored), **bounds).where(F.col("viral_prob") >= F.lit(float(t)))
    return top_k(rows, [F.col(sort_key).desc(), F.col("repo_id").asc()], k).select(*DASHBOARD_COLUMNS)


def top_trending(scored: DataFrame, t: float = fx.PREDICTION_THRESHOLD, k: int = DASHBOARD_TOP,
                 **bounds) -> DataFrame:
    """The k repositories passing the filters with trending_prob >= t; empty without that column."""
    rows = range_filter(_dashboard_rows(scored), **bounds).where(F.col("trending_prob") >= F.lit(float(t)))
    return top_k(rows, [F.col("trending_prob").desc(), F.col("repo_id").asc()], k).select(*DASHBOARD_COLUMNS)


def top_hot(scored: DataFrame, t: float = fx.PREDICTION_THRESHOLD, k: int = DASHBOARD_TOP, **bounds) -> DataFrame:
    """The k repositories passing the filters with both probabilities >= t, by viral_prob."""
    rows = range_filter(_dashboard_rows(scored), **bounds).where(
        (F.col("viral_prob") >= F.lit(float(t))) & (F.col("trending_prob") >= F.lit(float(t))))
    return top_k(rows, [F.col("viral_prob").desc(), F.col("repo_id").asc()], k).select(*DASHBOARD_COLUMNS)


def rank_predictions(scored: DataFrame) -> DataFrame:
    """Every scored repository with its position by viral_prob (desc), ties by repo_id."""
    order = [F.col("viral_prob").desc(), F.col("repo_id").asc()]
    ranked = global_rank(scored.select("repo_id", "repo_name", "stars", "star_velocity", "viral_prob"), order)
    return ranked.select("rank", "repo_id", "repo_name", "stars", "star_velocity", "viral_prob")


def threshold_predictions(scored: DataFrame, t: float = fx.PREDICTION_THRESHOLD) -> DataFrame:
    """Yes/no viral prediction at t (inclusive) and the repository link."""
    return scored.select("repo_id", "viral_prob",
                         fx.threshold(F.col("viral_prob"), t).alias("viral_pred"),
                         fx.repo_url(F.col("repo_name")).alias("github_url"))


def card_metrics(scored: DataFrame) -> DataFrame:
    """Display values of each repository card.

    Percentages truncate toward zero (0.29 shows 28); velocity shows one decimal rounded
    half-even from the exact binary value; counts get thousands separators.
    """
    trending = F.col("trending_prob") if _has(scored, "trending_prob") else F.lit(None).cast("double")
    return scored.select(
        "repo_id",
        fx.repo_url(F.col("repo_name")).alias("github_url"),
        (F.col("viral_prob") * F.lit(100.0)).cast("int").alias("viral_pct"),
        F.coalesce((trending * F.lit(100.0)).cast("int"), F.lit(0)).alias("trending_pct"),
        F.least(F.col("star_velocity") * F.lit(10.0), F.lit(100.0)).alias("bar_width"),
        F.expr("format_number(star_velocity, '0.0')").alias("velocity_text"),
        F.expr("format_number(stars, '#,##0')").alias("stars_text"),
        F.expr("format_number(forks, '#,##0')").alias("forks_text"),
    )


def velocity_leaders(features: DataFrame, k: int = LEADERBOARD_TOP) -> DataFrame:
    """The k rows with the highest star velocity, ties by repo_id."""
    order = [F.col("star_velocity").desc(), F.col("repo_id").asc()]
    return top_k(features, order, k).select("rank", "repo_id", "repo_name", "stars", "avg_stars_7d", "star_velocity")


def daily_leaderboard(features: DataFrame, k: int = LEADERBOARD_TOP) -> DataFrame:
    """Per date, the k rows with the highest star velocity, ties by repo_id."""
    order = [F.col("star_velocity").desc(), F.col("repo_id").asc()]
    return (top_k_per_group(features, "date", order, k)
            .select("date", F.col("rank").cast("int").alias("rank"), "repo_id", "repo_name", "stars",
                    "avg_stars_7d", "star_velocity"))
