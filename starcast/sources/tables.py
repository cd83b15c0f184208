"""Writing and maintaining stored tables: snapshots and day-partitioned tables.

Day-partitioned tables (silver, gold, quarantine) live under ``<root>/year=YYYY/
month=MM/day=DD/`` with zero-padded string values, so a filter on the partition
columns prunes directories. A day is replaced, never appended to: new rows are written
once to a staging folder and each day's directory is swapped in through the Hadoop
FileSystem API (the same calls on HDFS, object stores and local disks); a day that
became empty is cleared.

Nothing stored is deleted. What a job replaces or clears moves to ``_retired/<id>/`` beside it,
which Spark's readers pass over; it can be moved back, and its owner decides when it goes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_PARTITIONS = ["year", "month", "day"]


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``df`` as the whole content of ``path`` (features, a training table, one delivery); what was there is retired."""
    replace_folder(df.sparkSession, path, lambda fresh: df.write.partitionBy(*partition_by).parquet(fresh))


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Put what ``write`` makes at the folder it is given in the place of ``path``, once it is complete."""
    root, name = path.rstrip("/").rsplit("/", 1)
    staging = staging_path(root)
    write(f"{staging}/{name}")
    swap_partitions(spark, staging, root, [name])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_day_partitions(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.select("*", F.date_format(d, "yyyy").alias("year"), F.date_format(d, "MM").alias("month"),
                     F.date_format(d, "dd").alias("day"))


def day_partition_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/year={day:%Y}/month={day:%m}/day={day:%d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def staging_path(root: str) -> str:
    """A new folder under ``root`` for rows on their way to their place; readers of ``root`` pass over it."""
    return f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging or scratch folder that the running job made under a name of its own."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, making the folder it goes to."""
    fs, p = _fs(spark, source)
    to = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(to.getParent())
    if not fs.rename(p, to):
        raise OSError(f"could not move {source} to {target}")


def retire(spark: SparkSession, root: str, partition: str, run: str) -> bool:
    """Move a partition folder of ``root`` to ``_retired/<run>``; whether there was one."""
    root, partition = root.rstrip("/"), partition.strip("/")
    there = path_exists(spark, f"{root}/{partition}")
    if there:
        move(spark, f"{root}/{partition}", f"{root}/_retired/{run}/{partition}")
    return there


def replace_days(df: DataFrame, root: str, days, date_col: str = "date") -> set[dt.date]:
    """Replace exactly ``days`` of a day-partitioned table with the rows of ``df``.

    The rows are computed and written once, to a staging folder beside the table; then
    each requested day's partition is swapped in by a directory rename. A requested day
    without rows is cleared, and days not requested are never touched, so a rerun gives
    the same table. Returns the days that received rows.
    """
    spark = df.sparkSession
    wanted = sorted({d for d in days})
    staging = staging_path(root)
    rows = df.where(F.col(date_col).isin(wanted)) if wanted else df.limit(0)
    # Rebalanced by day, a day's rows come in a few files of even size rather than one from every task.
    (with_day_partitions(rows, date_col).drop(date_col).hint("rebalance", *DAY_PARTITIONS).write
     .partitionBy(*DAY_PARTITIONS).parquet(staging))
    filled = swap_partitions(spark, staging, root, [day_partition_path("", day) for day in wanted])
    return {day for day in wanted if day_partition_path("", day) in filled}


def swap_partitions(spark: SparkSession, staging: str, root: str, partitions: list[str]) -> set[str]:
    """Put each partition folder of ``staging`` in the place of that of ``root``, then remove the staging folder.

    Old partitions are retired, also those that ``staging`` lacks. Returns those that it has.
    """
    filled, run = set(), uuid.uuid4().hex[:12]
    for partition in partitions:
        target, fresh = (f"{top.rstrip('/')}/{partition.strip('/')}" for top in (root, staging))
        retire(spark, root, partition, run)
        if path_exists(spark, fresh):
            move(spark, fresh, target)
            filled.add(partition)
    remove_own(spark, staging)
    return filled


def read_days(spark: SparkSession, root: str, first=None, last=None, schema=None) -> DataFrame:
    """A day-partitioned table with ``date`` rebuilt; the range filter prunes directories.

    A table that does not exist yet, or holds no day, reads as empty with ``schema``
    (when given).
    """
    if schema is not None and not stored_days(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", root).parquet(root)
    date = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    if first is not None:
        df = df.where(date >= F.lit(first))
    if last is not None:
        df = df.where(date <= F.lit(last))
    return df.withColumn("date", date).drop(*DAY_PARTITIONS)


def partitions(spark: SparkSession, root: str, columns: list[str]) -> list[str]:
    """The partition folders of a table partitioned by ``columns``, from its directory listing only."""
    found = [""]
    for column in columns:
        found = [f"{parent}/{name}" for parent in found for name in children(spark, root + parent) if name.startswith(f"{column}=")]
    return sorted(found)


def stored_days(spark: SparkSession, root: str) -> set[dt.date]:
    """Days present in a day-partitioned table."""
    return {dt.date(*[int(part.split("=")[1]) for part in day.strip("/").split("/")])
            for day in partitions(spark, root.rstrip("/"), DAY_PARTITIONS)}


def drop_days(spark: SparkSession, root: str, days) -> list[dt.date]:
    """Take whole days out of the table (retention, purges) and retire them; returns the days that it had."""
    run = uuid.uuid4().hex[:12]
    return [day for day in sorted(days) if retire(spark, root, day_partition_path("", day), run)]
