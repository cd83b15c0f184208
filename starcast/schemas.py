"""Declared schemas of the stored tables and the fixed model inputs."""

from pyspark.sql import types as T

# One row per line of an hourly archive file, exactly as delivered.
EVENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

# The event fields the jobs read from a raw archive line; everything else is ignored.
RAW_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("repo", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])),
    T.StructField("actor", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("created_at", T.StringType()),
])

# The five event fields the jobs use, flattened, plus the archive file's day and hour.
SILVER = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])

COUNT_COLUMNS = ["stars", "forks", "pushes", "prs", "issues"]

# Daily per-repository counts, key (repo_id, date).
GOLD = T.StructType(
    [T.StructField("repo_id", T.LongType()), T.StructField("repo_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField("date", T.DateType())]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

BASELINE_COLUMNS = ["avg_stars_7d", "avg_forks_7d", "avg_pushes_7d"]
FEATURE_COLUMNS = GOLD_COLUMNS + BASELINE_COLUMNS + ["star_velocity", "fork_ratio", "activity_score"]
LABEL_COLUMNS = ["viral", "trending"]
TRAINING_COLUMNS = FEATURE_COLUMNS + LABEL_COLUMNS

# The ten model inputs, in the order every model sees them.
MODEL_INPUTS = [
    "stars", "forks", "pushes", "prs", "issues",
    "avg_stars_7d", "avg_forks_7d", "avg_pushes_7d",
    "star_velocity", "fork_ratio",
]

# Published prediction snapshot as stored.
SCORED_COLUMNS = GOLD_COLUMNS + BASELINE_COLUMNS + ["star_velocity", "fork_ratio", "viral_prob", "trending_prob"]
