"""Exact top-k search by inner product with block-at-a-time pruning.

The vectors are dealt into parts, and a part into blocks. A block keeps the largest and the
smallest value of every component, which bound the score that a query can reach inside it.
Each query visits the blocks of a part in the order of their bounds, scores a block through
its stored vectors, and stops when the next bound lies below its k-th best score. The best of
all parts together are the answer; nothing is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.common import stored
from starcast.sources.archive import read_table

ROWS_PER_PART = 16_384
BLOCK_ROWS = 128
QUERIES_AT_ONCE = 2048
SORTING_COMPONENTS = 8
EXACT_FLOAT = float(1 << 53)


class BlockIndex:
    """The vectors of one part in blocks, each with the range of every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors that agree in the signs of the most varied components go into the same blocks.
        varied = np.argsort(-vectors.std(0))[:SORTING_COMPONENTS]
        signs = (vectors[:, varied] > np.median(vectors[:, varied], axis=0)) @ (1 << np.arange(len(varied)))
        order = np.lexsort((ids, signs))
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high = np.maximum.reduceat(self.vectors, starts, axis=0)
        self.low = np.minimum.reduceat(self.vectors, starts, axis=0)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query's position, vector id, score) of each query's k best vectors other than itself."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        ranked = np.take_along_axis(bounds, order, 1)
        kth = np.full(len(queries), -np.inf)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.vectors.dtype))
        begin, end = 0, 1
        while begin < order.shape[1]:
            # A vector that ties with the k-th score may still win by its smaller id.
            wanted = ranked[:, begin:end] >= kth[:, None]
            if not wanted.any():
                break
            query, block = np.nonzero(wanted)[0], order[:, begin:end][wanted]
            found = [best]
            by_block = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[by_block])) + 1
            for group in np.split(by_block, cuts):
                at, rows = query[group], slice(block[group[0]] * BLOCK_ROWS, (block[group[0]] + 1) * BLOCK_ROWS)
                scores = queries[at] @ self.vectors[rows].T
                i, j = np.nonzero((scores >= kth[at][:, None]) & (self.ids[rows] != ids[at][:, None]))
                found.append((at[i], self.ids[rows][j], scores[i, j]))
            best = _top(*(np.concatenate(x) for x in zip(*found)), k)
            counts = np.bincount(best[0], minlength=len(queries))
            full = np.flatnonzero(counts >= k)
            kth[full] = best[2][np.cumsum(counts)[full] - 1]
            begin, end = end, end * 3
        return best


def _top(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query, best first, ties by the smaller id; repeated rows count once."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1])
    query, ids, scores = query[new], ids[new], scores[new]
    starts = np.searchsorted(query, query)
    kept = np.arange(len(query)) - starts < k
    return query[kept], ids[kept], scores[kept]


def _search_parts(k: int):
    """Rows arrive sorted by (size, part, is_query): a part's vectors, then all queries against it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, index, ids, vectors = None, None, [], []
        for batch in batches:
            size, part, is_query, vec_id = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            flat = batch.column(4).flatten().to_numpy()
            ends = np.cumsum(size)
            change = (np.diff(size) != 0) | (np.diff(part) != 0) | np.diff(is_query)
            cuts = np.r_[0, np.flatnonzero(change) + 1, len(size)] if len(size) else np.array([0])
            for a, b in zip(cuts[:-1], cuts[1:]):
                if key != (size[a], part[a]):
                    key, index, ids, vectors = (size[a], part[a]), None, [], []
                values = flat[ends[a] - size[a]:ends[b - 1]].reshape(b - a, size[a])
                if not is_query[a]:
                    ids.append(vec_id[a:b])
                    vectors.append(values)
                    continue
                if not ids:
                    continue
                if index is None:
                    index = BlockIndex(np.concatenate(ids), np.concatenate(vectors))
                    largest = float(np.abs(index.vectors).max(initial=0))
                for start in range(0, b - a, QUERIES_AT_ONCE):
                    q_ids, q = vec_id[a:b][start:start + QUERIES_AT_ONCE], values[start:start + QUERIES_AT_ONCE]
                    # Whole numbers below 2^53 are exact as floats, which multiply much faster.
                    exact = largest * float(np.abs(q).max(initial=0)) * max(1, size[a]) < EXACT_FLOAT
                    kind = np.float64 if exact else np.int64
                    if index.vectors.dtype != kind:
                        index.vectors, index.high, index.low = (x.astype(kind) for x in (index.vectors, index.high, index.low))
                    at, found, score = index.search(q_ids, q.astype(kind), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(q_ids[at]), pa.array(found), pa.array(score.astype(np.int64))],
                        names=["query_id", "vec_id", "score"])
    return run


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * scale)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """For each row that ``is_query`` selects, the k other rows with the largest inner product.

    ``vectors`` holds ``vec_id`` and ``values`` (whole numbers); rows where either is null take no
    part, and only vectors of equal length are compared. Ties go to the smaller vec_id. Rows that
    repeat a vec_id are each searched as candidates but never found by their own id. Scores must
    fit 64-bit integers. Returns query_id, rank (from 1), vec_id and score.
    """
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("values").isNotNull())
                  .select(F.size("values").alias("size"), F.col("vec_id").cast("long").alias("vec_id"), "values",
                          is_query.alias("asks")), "search-vectors")
    parts = max(1, -(-rows.count() // rows_per_part))
    cells = rows.select("size", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                        F.lit(False).alias("is_query"), "vec_id", "values")
    # Every query meets every part once; the vectors of a part never leave it.
    asked = rows.where("asks").select("size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                      F.lit(True).alias("is_query"), "vec_id", "values")
    met = (cells.unionByName(asked).repartition(parts, "size", "part")
           .sortWithinPartitions("size", "part", "is_query"))
    found = met.mapInArrow(_search_parts(k), "query_id long, vec_id long, score long").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k best matches of every embedding whose vec_id is divisible by ``every``, among all others."""
    rows = read_table(spark, root, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 1024).alias("values"))
    return top_k(rows, F.col("vec_id") % every == 0, k)
