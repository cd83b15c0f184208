"""Reading the stored tables: raw archive lines, stored daily metrics, snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table under ``root``; pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


# How many tasks parse the archive lines. Unset, the files' own splits decide; set it when an
# archive is stored as a few large row groups, since parsing costs far more than scanning.
PARSE_PARTITIONS = "spark.starcast.parsePartitions"


def read_event_lines(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Raw archive lines: line_id, file_name, arrived_at, value.

    ``first`` and ``last`` (days, inclusive) bound the file names. File names start with their
    day, so the bounds reach the scan, which then skips the row groups of other days.
    """
    lines = read_table(spark, root, "event_lines").select(*[f.name for f in schemas.EVENT_LINES.fields])
    if first is not None:
        lines = lines.where(F.col("file_name") >= F.lit(str(first)))
    if last is not None:
        lines = lines.where(F.col("file_name") < F.lit(str(last + dt.timedelta(days=1))))
    parts = spark.conf.get(PARSE_PARTITIONS, None)
    return lines.repartition(int(parts)) if parts else lines


def read_repo_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily metrics (gold) written by earlier daily runs."""
    return read_table(spark, root, "repo_daily").select(*schemas.GOLD_COLUMNS)


def read_scored_repos(spark: SparkSession, root: str) -> DataFrame:
    """The published prediction snapshot."""
    return read_table(spark, root, "scored_repos")
