"""Jobs that watch the data and the model over time: corrections, calibration, drift, replays, backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas
from starcast.functions import features as fx
from starcast.operators import evaluation, features, lockstep, metrics, models, parsing, ranking, sampling
from starcast.operators.features import as_date
from starcast.plans import scoring, serving, training
from starcast.session import scratch_path
from starcast.sources import model_store, tables
from starcast.sources.archive import read_event_lines, read_repo_daily, read_scored_repos

RUN_HOUR = 6  # a day's run starts at this hour (UTC) of the next day
REPLAY_DAYS = ("2026-03-01", "2026-03-10")
REFIT_DAYS = ("2026-02-16", "2026-02-23", "2026-03-02")
BANDS = 10
BREAKOUT_STARS = 20
BREAKOUT_DAYS = ("2026-03-03", "2026-03-10")
UNSEEN_FROM = "2026-03-01"  # the model's training rows end before this day


def _events_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Validated events with the time their file landed, parsed once and written."""
    path = scratch_path(spark, "arrived-events")
    parsing.classify_lines(read_event_lines(spark, root)).where("outcome = 'kept'").drop("value").write.parquet(path)
    return spark.read.parquet(path)


def _gold(events: DataFrame) -> DataFrame:
    return metrics.daily_metrics(parsing.silver_from_classified(events))


def _run_start(day) -> F.Column:
    return F.to_timestamp(F.date_add(day, 1)) + F.make_dt_interval(hours=F.lit(RUN_HOUR))


def all_gold(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily metrics and, for the dates they lack, those counted from the archive."""
    stored = read_repo_daily(spark, root)
    dates = [r[0] for r in stored.select("date").distinct().collect()]
    path = scratch_path(spark, "archive-gold")
    metrics.daily_metrics(parsing.silver_events(read_event_lines(spark, root))).write.parquet(path)
    return stored.unionByName(spark.read.parquet(path).where(~F.col("date").isin(dates)))


def gold_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Repositories and days whose metrics changed once late files were counted, and by how much."""
    events = _events_with_arrival(spark, root)
    counts = schemas.COUNT_COLUMNS
    old = _gold(events.where(F.col("arrived_at") <= _run_start(F.col("date")))).select(
        "repo_id", "date", F.col("repo_name").alias("old_name"), F.lit(False).alias("is_new"),
        *[F.col(c).alias(f"old_{c}") for c in counts])
    both = _gold(events).join(old, ["repo_id", "date"], "left").withColumn("is_new", F.coalesce("is_new", F.lit(True)))
    added = [(F.col(c) - F.coalesce(f"old_{c}", F.lit(0))).alias(f"{c}_added") for c in counts]
    changed = F.col("is_new") | ~F.col("repo_name").eqNullSafe(F.col("old_name"))
    for c in counts:
        changed = changed | (F.col(c) != F.col(f"old_{c}"))
    return both.where(changed).select("repo_id", "date", "is_new", "old_name", "repo_name", *added)


def weekly_star_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k repositories with the most stars of each calendar week (Monday to Sunday)."""
    gold = all_gold(spark, root).withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    totals = gold.groupBy("week_start", "repo_id").agg(
        F.sum("stars").alias("stars_7d"), F.count_distinct(F.when(F.col("stars") > 0, F.col("date"))).cast("int").alias("star_days"),
        F.expr("max_by(repo_name, date) FILTER (WHERE repo_name IS NOT NULL)").alias("repo_name"))
    days = gold.groupBy("week_start").agg(F.count_distinct("date").cast("int").alias("days_stored"))
    best = ranking.top_k_per_group(totals.where("stars_7d > 0"), "week_start", [F.desc("stars_7d"), F.asc("repo_id")], k)
    # One row per week.
    return best.join(F.broadcast(days), "week_start").select(
        "week_start", F.col("rank").cast("int").alias("rank"), "repo_id", "repo_name", "stars_7d", "star_days", "days_stored")


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Published probability beside the share that came true, per label and band of a tenth."""
    audit = serving.prediction_audit(spark, root).join(
        read_scored_repos(spark, root).select("repo_id", "trending_prob"), "repo_id")
    pairs = audit.select(F.explode(F.array(
        F.struct(F.lit("viral").alias("label"), F.col("viral_prob").alias("p"), F.col("actual_viral").alias("truth")),
        F.struct(F.lit("trending").alias("label"), F.col("trending_prob").alias("p"), F.col("actual_trending").alias("truth"))
    )).alias("x")).select("x.*").where("p IS NOT NULL")
    # Bounds are compared as doubles, so 0.3 lies in the band that starts at 3 / 10.
    band = F.lit(0)
    for b in range(1, BANDS):
        band = band + (F.col("p") >= F.lit(b / BANDS)).cast("int")
    found = pairs.groupBy("label", band.alias("band")).agg(
        F.count("*").alias("rows"), F.avg("p").alias("mean_prob"), F.avg("truth").alias("actual_share"),
        F.avg((F.col("p") - F.col("truth")) ** 2).alias("brier"))
    every = spark.range(BANDS).select(F.explode(F.array(F.lit("viral"), F.lit("trending"))).alias("label"),
                                      F.col("id").cast("int").alias("band"))
    return every.join(found, ["label", "band"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def viral_model(spark: SparkSession, root: str, store: str | None = None):
    """The newest saved viral model; without one, the retrain job runs first."""
    store = training.models_root(spark, store)
    if model_store.newest_path(spark, store, training.VIRAL_MODEL) is None:
        training.run_retrain(spark, read_repo_daily(spark, root), training.DEFAULT_RUN_DAY, store)
    return model_store.load_newest(spark, store, training.VIRAL_MODEL)


def score_drift(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Published probabilities beside those of the newest model on the stored and on fresh inputs."""
    model = viral_model(spark, root, store)
    snapshot = read_scored_repos(spark, root)
    day = snapshot.agg(F.max("date")).first()[0]
    fresh_inputs = features.features_for_day(scoring.gold_window(spark, root, day), day)

    def scored(rows: DataFrame, prob: str, prefix: str, *more: str) -> DataFrame:
        out = models.score(model, rows, ["repo_id", *more, *schemas.MODEL_INPUTS])
        return out.select("repo_id", *more, F.col("prob").alias(prob), *[F.col(c).alias(prefix + c) for c in schemas.MODEL_INPUTS])

    both = scored(snapshot, "rescored_prob", "old_", "viral_prob").join(
        scored(fresh_inputs, "fresh_prob", "new_"), "repo_id", "full")
    changed = F.lit(False)
    for c in schemas.MODEL_INPUTS:
        a, b = F.col(f"old_{c}").cast("double"), F.col(f"new_{c}").cast("double")
        changed = changed | (F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)))
    missing = F.col("rescored_prob").isNull() | F.col("fresh_prob").isNull()
    return both.select(
        "repo_id", F.col("viral_prob").alias("published_prob"), "rescored_prob", "fresh_prob",
        (F.col("rescored_prob") - F.col("viral_prob")).alias("model_drift"),
        (F.col("fresh_prob") - F.col("rescored_prob")).alias("feature_drift"),
        F.when(missing, True).otherwise(F.coalesce(changed, F.lit(True))).alias("inputs_changed"))


def replay_daily_runs(spark: SparkSession, root: str, first=REPLAY_DAYS[0], last=REPLAY_DAYS[1], store: str | None = None,
                      history: str | None = None) -> DataFrame:
    """The scoring run of each day as it would have gone with the files that had landed by then.

    Every day's predictions are stored under ``history`` by date, replacing only that day's on a
    rerun, and come back beside what happened on the two days after.
    """
    model = viral_model(spark, root, store)
    history = history or scratch_path(spark, "prediction-history")
    events = _events_with_arrival(spark, root)
    span = events.agg(F.min("date"), F.max("date")).first()
    stored = read_repo_daily(spark, root)
    day = as_date(first)
    while day <= as_date(last):
        seen = events.where((F.col("arrived_at") <= _run_start(F.lit(day)))
                            & F.col("date").between(F.lit(day - dt.timedelta(days=fx.HISTORY_DAYS)), F.lit(day)))
        if seen.where(F.col("date") == F.lit(day)).limit(1).count():
            path = scratch_path(spark, "replay-gold")
            _gold(seen).unionByName(stored.where(F.col("date") < F.lit(span[0]))).write.parquet(path)
            inputs = features.features_for_day(spark.read.parquet(path), day)
            out = models.score(model, inputs, ["repo_id", "date", "stars", "avg_stars_7d", "star_velocity"])
            tables.replace_days(out.drop("pred").withColumnRenamed("prob", "viral_prob"), history, [day])
        day += dt.timedelta(days=1)
    runs = tables.read_days(spark, history, as_date(first), as_date(last))
    final = _gold(events).select("repo_id", "date", "stars")
    ahead = final.select("repo_id", F.explode(F.array(*[F.date_sub("date", k) for k in range(1, fx.HORIZON_DAYS + 1)]))
                         .alias("date"), F.col("stars").alias("later")).groupBy("repo_id", "date").agg(F.sum("later").alias("later"))
    known = F.date_add("date", fx.HORIZON_DAYS) <= F.lit(span[1])
    future = F.when(known, F.coalesce("later", F.lit(0)).cast("long"))
    return runs.join(ahead, ["repo_id", "date"], "left").select(
        "repo_id", "date", "stars", "avg_stars_7d", "star_velocity", "viral_prob",
        fx.threshold(F.col("viral_prob")).alias("viral_pred"), future.alias("future_stars"),
        F.when(known, fx.viral_label(future)).alias("actual_viral"))


def walk_forward_backtest(spark: SparkSession, root: str, refit_days=REFIT_DAYS) -> DataFrame:
    """Each week's predictions by a model fitted only on rows whose labels were known before it."""
    path = scratch_path(spark, "backtest-table")
    features.build_training_set(all_gold(spark, root)).write.parquet(path)
    table = spark.read.parquet(path)
    weeks = []
    for start in map(as_date, refit_days):
        known = table.where(F.col("date") <= F.lit(start - dt.timedelta(days=fx.HORIZON_DAYS + 1)))
        sample = sampling.downsample_negatives(known)
        classes = [r[0] for r in sample.select("viral").distinct().collect()]
        week = table.where(F.col("date").between(F.lit(start), F.lit(start + dt.timedelta(days=6))))
        if len(classes) == 2:
            scored = models.score(models.fit(sample, "viral", "mlp", "minmax"), week, ["date", "viral"], fx.PREDICTION_THRESHOLD)
        else:
            scored = week.select("date", "viral", F.lit(max(classes, default=0)).alias("pred"))
        weeks.append(scored.select("date", F.lit(start).alias("refit_day"), "viral", "pred"))
    rows = weeks[0]
    for week in weeks[1:]:
        rows = rows.unionByName(week)
    hit, said = F.col("viral") == 1, F.col("pred") == 1
    counts = rows.groupBy("date", "refit_day").agg(
        F.count("*").alias("rows"), F.count_if(hit).alias("actual"), F.count_if(said).alias("predicted"),
        F.count_if(hit & said).alias("tp"), F.count_if(~hit & said).alias("fp"), F.count_if(hit & ~said).alias("fn"))
    return evaluation.binary_metrics_from_counts(counts).drop("fp", "fn")


def breakouts(gold: DataFrame, first, last, threshold: int = BREAKOUT_STARS) -> DataFrame:
    """Repositories and days in [first, last] on which the stars of two days reach ``threshold`` anew.

    The two days are the row's date and the one before it; their stars lay below the threshold when
    counted a day earlier. Days without a row count no stars.
    """
    # A day's stars belong to the sum of its own date and of the next, and to the earlier sums of the two after.
    shifted = gold.select("repo_id", "stars", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("ago"), F.col("date").alias("day"))
    sums = (shifted.select("repo_id", F.date_add("day", F.col("ago")).alias("date"), "ago", "stars")
            .where(F.col("date").between(F.lit(as_date(first)), F.lit(as_date(last)))).groupBy("repo_id", "date")
            .agg(F.sum(F.when(F.col("ago") < 2, F.col("stars")).otherwise(0)).alias("stars_2d"),
                 F.sum(F.when(F.col("ago") > 0, F.col("stars")).otherwise(0)).alias("earlier")))
    return sums.where((F.col("stars_2d") >= threshold) & (F.col("earlier") < threshold)).select("repo_id", "date", "stars_2d")


def lead_times(found: DataFrame, runs: DataFrame) -> DataFrame:
    """Breakouts with what the scoring runs of the two days before said, and how early one predicted them."""
    said = runs.select("repo_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("ahead"), F.col("date").alias("run_date"), "viral_prob", "viral_pred")
    said = said.select("repo_id", F.date_add("run_date", F.col("ahead")).alias("date"), "ahead", "viral_prob", "viral_pred")
    per_day = said.groupBy("repo_id", "date").agg(
        F.count("*").alias("scored_days"), F.max("viral_prob").alias("top_prob"),
        F.max(F.when(F.col("viral_pred") == 1, F.col("ahead")).otherwise(0)).alias("lead_days"))
    return found.join(per_day, ["repo_id", "date"], "left").select(
        "repo_id", "date", "stars_2d", F.coalesce("scored_days", F.lit(0)).cast("int").alias("scored_days"), "top_prob",
        F.coalesce("lead_days", F.lit(0)).cast("int").alias("lead_days"))


def breakout_lead_time(spark: SparkSession, root: str, first=BREAKOUT_DAYS[0], last=BREAKOUT_DAYS[1], store: str | None = None) -> DataFrame:
    """Every newly popular repository, and how many days ahead the daily scoring runs had predicted it."""
    runs = replay_daily_runs(spark, root, store=store)
    return lead_times(breakouts(all_gold(spark, root), first, last), runs)


def lockstep_stargazers(spark: SparkSession, root: str, minutes: int = lockstep.WINDOW_MINUTES,
                        least: int = lockstep.LEAST_MEETINGS) -> DataFrame:
    """Pairs of accounts that keep starring the same repositories within an hour: a mark of bought stars."""
    path = scratch_path(spark, "stars")
    (parsing.silver_events(read_event_lines(spark, root)).where("event_type = 'WatchEvent'")
     .select("repo_id", "actor_id", "created_at").write.parquet(path))
    return lockstep.lockstep_pairs(spark.read.parquet(path), minutes, least)


def scrambled_areas(table: DataFrame, model, label: str = "viral", seed: int = sampling.SEED) -> DataFrame:
    """The model's ranking area on labelled rows, as they are and with one input at a time scrambled.

    Every row has another as its donor, drawn by a random order that only the keys and the seed
    decide. An input is scrambled by taking each row's value from its donor.
    """
    path = scratch_path(table.sparkSession, "scrambled")
    inputs = F.struct(*schemas.MODEL_INPUTS)
    rows = ranking.global_rank(table.select("repo_id", "date", F.col(label).alias("label"), inputs.alias("own")),
                               [F.asc("repo_id"), F.asc("date")], "position")
    donors = sampling.shuffled(table.select("repo_id", "date", inputs.alias("donor")), seed).select("position", "donor")
    rows.join(donors, "position").write.parquet(path)
    rows = table.sparkSession.read.parquet(path)
    variants = [F.struct(F.lit(name).alias("feature"), *[F.col("donor" if c == name else "own")[c].alias(c) for c in schemas.MODEL_INPUTS])
                for name in ["", *schemas.MODEL_INPUTS]]
    scored = models.score(model, rows.select("label", F.inline(F.array(*variants))), ["feature", "label"])
    return evaluation.ranking_areas(scored, "feature")


def input_importance(spark: SparkSession, root: str, since=UNSEEN_FROM, store: str | None = None) -> DataFrame:
    """How much worse the viral model ranks rows it never saw once one of its inputs is scrambled."""
    model = viral_model(spark, root, store)
    path = scratch_path(spark, "unseen-rows")
    features.build_training_set(all_gold(spark, root)).where(F.col("date") >= F.lit(as_date(since))).write.parquet(path)
    # Eleven areas: one for each input, and the base.
    areas = {r["feature"]: r["area"] for r in scrambled_areas(spark.read.parquet(path), model).collect()}
    base = areas.get("")
    drop = lambda area: None if base is None or area is None else base - area
    rows = [(name, base, areas.get(name), drop(areas.get(name))) for name in schemas.MODEL_INPUTS]
    rows.sort(key=lambda r: (-r[3] if r[3] is not None else 0.0, r[0]))
    return spark.createDataFrame([(*row, i + 1) for i, row in enumerate(rows)],
                                 "feature string, base_area double, scrambled_area double, area_drop double, rank int")
