"""Splitting a corpus into shards of near-equal bytes by histogram sort.

Documents are ordered by a key, and the shard borders are the keys that cut the total bytes
evenly. The borders are found by counting, not by sampling: each round counts the exact bytes
and rows between candidate keys over all partitions, keeps the narrow interval that holds each
border, and places new candidates there, until every border meets the tolerance. Only then do
the documents move, once.

The key is (hash of the text, hash of the id): equal texts lie next to each other and are
parted only where a border falls among them, so a group of copies of any size is split evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.common import free_name, stored
from starcast.sources.archive import read_table

RECORD_OVERHEAD = 16
PROBES_PER_BORDER = 31
TOLERANCE = 0.001
ROWS_PER_TASK = 1_000_000
HALF = 1 << 63


@dataclass
class Border:
    """An interval of keys that holds one border, and what lies below its ends."""

    target: float
    low: int = 0
    high: int = 1 << 128
    key: int | None = None
    rows_below: int = 0


def _halves(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """128-bit keys as two arrays of signed 64-bit integers in the same order."""
    return (np.array([(k >> 64) - HALF for k in keys], np.int64),
            np.array([(k & (2 * HALF - 1)) - HALF for k in keys], np.int64))


def _bins(first: np.ndarray, second: np.ndarray, keys: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each row, how many of the sorted ``keys`` are not above its (first, second)."""
    n = len(keys[0])
    is_row = np.repeat(np.array([0, 1]), [n, len(first)])
    order = np.lexsort((is_row, np.concatenate([keys[1], second]), np.concatenate([keys[0], first])))
    below = np.empty(len(order), np.int64)
    below[order] = np.cumsum(is_row[order] == 0)
    return below[n:]


def _histogram(sizes: DataFrame, keys: list[int]) -> list:
    """Bytes, rows, smallest and largest key between neighbouring ``keys``, over all rows."""
    at = _halves(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, size = (batch.column(i).to_numpy() for i in range(3))
            bins = _bins(first, second, at)
            order = np.lexsort((second, first, bins))
            bins = bins[order]
            starts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]]) if len(bins) else np.array([], np.int64)
            ends = np.r_[starts[1:], len(bins)] - 1 if len(bins) else starts
            total = np.add.reduceat(size[order], starts) if len(bins) else starts
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (bins[starts], total, ends - starts + 1, first[order][starts],
                                       second[order][starts], first[order][ends], second[order][ends])],
                names=["bin", "bytes", "n", "first_low", "second_low", "first_high", "second_high"])

    counted = sizes.mapInArrow(count, "bin long, bytes long, n long, first_low long, second_low long, "
                                      "first_high long, second_high long")
    return counted.groupBy("bin").agg(
        F.sum("bytes").alias("bytes"), F.sum("n").alias("n"),
        F.min(F.struct("first_low", "second_low")).alias("low"),
        F.max(F.struct("first_high", "second_high")).alias("high")).orderBy("bin").collect()


def _number(pair) -> int:
    return ((pair[0] + HALF) << 64) | (pair[1] + HALF)


def find_borders(sizes: DataFrame, shards: int, rows_per_task: int = ROWS_PER_TASK,
                 tolerance: float = TOLERANCE) -> tuple[list[Border], int]:
    """Keys that cut the rows of ``sizes`` (two key halves, bytes) into parts of equal bytes.

    A shard consists of one or more parts, so that no task has to order more than about
    ``rows_per_task`` rows. Returns the inner borders and the number of parts per shard. The
    tolerance is a share of a part's bytes; a single row that is larger is never cut.
    """
    total = sizes.agg(F.sum(sizes.columns[2]), F.count("*")).first()
    if not total[1]:
        return [], 1
    parts = -(-total[1] // (shards * rows_per_task))
    n = shards * parts
    slack = tolerance * total[0] / n
    borders = [Border(total[0] * i / n) for i in range(1, n)]
    while open_ := [b for b in borders if b.key is None]:
        step = PROBES_PER_BORDER + 1
        keys = sorted({b.low + (b.high - b.low) * i // step for b in open_ for i in range(step + 1)} - {1 << 128})
        bytes_below, rows_below, bins = 0, 0, []
        for r in _histogram(sizes, keys):
            bins.append((bytes_below, bytes_below + r["bytes"], rows_below, rows_below + r["n"],
                         _number(r["low"]), _number(r["high"])))
            bytes_below, rows_below = bins[-1][1], bins[-1][3]
        upper = np.array([b[1] for b in bins])
        for b in open_:
            before, after, rows_before, rows_after, low, high = bins[int(np.searchsorted(upper, b.target, "left"))]
            near_low = b.target - before <= after - b.target
            if low == high or min(b.target - before, after - b.target) <= slack:
                b.key, b.rows_below = (low, rows_before) if near_low else (high + 1, rows_after)
            else:
                b.low, b.high = low, high + 1
    return borders, parts


def text_bytes(text: Column) -> Column:
    """A document's size in a shard: its UTF-8 bytes and a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
          rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (the row's place in it, from 0).

    Shards hold near-equal bytes. Null texts count as empty. Rows that repeat both id and text
    share one key and stay in one shard. Existing columns of these two names are replaced. A
    table without rows gives no rows.
    """
    keys = [F.xxhash64(F.col(text_col)), F.xxhash64(F.col(id_col))]
    sizes = stored(docs.select(keys[0].alias("k1"), keys[1].alias("k2"), text_bytes(F.col(text_col)).alias("bytes")),
                   "shard-sizes")
    borders, parts = find_borders(sizes, shards, rows_per_task)
    at = _halves([b.key for b in borders])
    first_row = np.array([0, *[b.rows_below for b in borders]], np.int64)
    base = first_row - first_row[np.arange(len(first_row)) // parts * parts]

    @F.arrow_udf("struct<part:int,base:long>")
    def place(first: pa.Array, second: pa.Array) -> pa.Array:
        part = _bins(first.to_numpy(), second.to_numpy(), at)
        return pa.StructArray.from_arrays([pa.array(part.astype(np.int32)), pa.array(base[part])], ["part", "base"])

    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    k1, k2, to = (free_name(docs, n) for n in ("_k1", "_k2", "_to"))
    placed = docs.select(*kept, keys[0].alias(k1), keys[1].alias(k2)).withColumn(to, place(k1, k2))
    in_part = Window.partitionBy(F.col(to)["part"]).orderBy(k1, k2)
    return placed.withColumn("slot", F.col(to)["base"] + F.row_number().over(in_part) - 1).select(
        *kept, F.floor(F.col(to)["part"] / parts).cast("int").alias("shard"), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows with one folder per shard."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard and place of every document, with its size and a checksum of its text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    docs = docs.withColumns({"size": text_bytes(F.col("text")), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
    return shard(docs, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
