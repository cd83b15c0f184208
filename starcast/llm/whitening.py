"""Whitening vectors: their leading principal components, each scaled to variance one.

Tasks centre their vectors and multiply them into partial covariance matrices, which Spark adds
up row by row. Only the finished matrix, the size of one vector's components squared, reaches the
driver, which finds its leading eigenvectors. They go out to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import free_name, stored
from starcast.llm.eigen import leading_components
from starcast.llm.vector_search import whole_numbers
from starcast.sources.archive import read_table

COMPONENTS = 32
# Components with less than this share of the largest variance are rounding errors, not directions.
LEAST_VARIANCE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned: how many vectors, their sums, and the components with their variances."""

    n: int
    sums: list
    total_variance: float
    variances: np.ndarray
    components: np.ndarray  # one column each

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, without nulls, as rows."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def _totals(vectors: DataFrame) -> tuple[int, list]:
    """Count and component sums of the vectors of the commonest length (of several, the largest).

    ``vectors`` has one column, ``v``. Sums of whole numbers are exact; one that exceeds 64 bits fails.
    """
    kind = vectors.schema["v"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            column = batch.column(0)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part = _matrix(column.filter(pa.array(sizes == size)))
                n, total = sums.get(size, (0, 0))
                sums[size] = n + len(part), total + part.sum(0)
        yield pa.RecordBatch.from_arrays([
            pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()),
            pa.array([total.tolist() for _, total in sums.values()], batch_type)], names=["size", "n", "sums"])

    batch_type = pa.list_(pa.int64() if kind == "array<bigint>" else pa.float64())
    parts = stored(vectors.mapInArrow(add, f"size int, n long, sums {kind}"), "vector-sums")
    best = parts.where("size > 0").groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return 0, []
    sums = (parts.where(F.col("size") == best["size"]).select(F.posexplode("sums"))
            .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return best["n"], [r["total"] for r in sums]


def covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of the vectors ``v`` (as many components as ``mean``) with divisor ``n``."""
    size = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column(0)) - mean if batch.num_rows else np.zeros((0, size))
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["row", "products"])

    def add(parts: pa.Table) -> pa.Table:
        total = _matrix(parts.column("products").combine_chunks()).sum(0)
        return pa.table({"row": parts.column("row")[:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "row int, products array<double>"
    rows = (vectors.where(F.size("v") == size).mapInArrow(multiply, schema)
            .groupBy("row").applyInArrow(add, schema).orderBy("row").collect())
    return np.array([r["products"] for r in rows]).reshape(size, size) / max(n, 1)


def _usable(vector: Column, kind: str) -> Column:
    """The vector as whole numbers or doubles; null if it is null or holds null or non-finite entries."""
    element = kind.removeprefix("array<").removesuffix(">")
    if element in ("tinyint", "smallint", "int", "bigint"):
        return F.when(F.forall(vector, lambda x: x.isNotNull()), vector.cast("array<bigint>"))
    finite = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, vector.cast("array<double>"))


def fit(rows: DataFrame, vector_col: str, k: int = COMPONENTS) -> Whitening:
    """Mean and leading components of all vectors in ``vector_col``.

    Vectors that are null or hold null or non-finite entries take no part, nor do vectors of another
    length than most have. Repeated rows all count. There are at most ``k`` components, and fewer
    if the vectors vary in fewer directions; none for an empty table or equal vectors.
    """
    kind = rows.schema[vector_col].dataType.simpleString()
    vectors = rows.select(_usable(F.col(vector_col), kind).alias("v")).where("v IS NOT NULL")
    n, sums = _totals(vectors)
    if not n:
        return Whitening(0, [], 0.0, np.zeros(0), np.zeros((0, 0)))
    spread = covariance(vectors, n, np.array([s / n for s in sums]))
    variances, components = leading_components(spread, k)
    real = variances > LEAST_VARIANCE * max(variances[0], 0)
    return Whitening(n, sums, float(np.trace(spread)), variances[real], components[:, real])


def whiten(rows: DataFrame, model: Whitening, vector_col: str, result: str = "whitened") -> DataFrame:
    """``rows`` with the vector's place along each component, in units of its standard deviation.

    The new column ``result`` replaces one of that name. It is null where the vector took no part in
    ``fit``, by the rules there.
    """
    size, mean = len(model.sums), model.mean if model.n else np.zeros(0)
    scaled = model.components / np.sqrt(model.variances)
    kind = pa.list_(pa.float64())

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            there = vectors.is_valid()
            placed = iter((_matrix(vectors.filter(there)) - mean) @ scaled if there.true_count else ())
            yield pa.array([next(placed) if ok else None for ok in there.to_pylist()], kind)

    vector = free_name(rows, "_vector")
    usable = _usable(F.col(vector_col), rows.schema[vector_col].dataType.simpleString())
    return (rows.withColumn(vector, F.when(F.size(usable) == size, usable) if size else F.lit(None).cast("array<double>"))
            .withColumn(result, project(vector)).drop(vector))


def identity_error(whitened: DataFrame, result: str = "whitened") -> float:
    """The largest entry, by size, of the whitened vectors' covariance minus the identity matrix."""
    vectors = whitened.select(F.col(result).alias("v")).where(F.size("v") > 0)
    n, sums = _totals(vectors)
    if not n:
        return 0.0
    return float(np.abs(covariance(vectors, n, np.array(sums) / n) - np.eye(len(sums))).max())


def whitened_embeddings(spark: SparkSession, root: str, scale: int = 64, base: int = 1_000_000) -> DataFrame:
    """Every embedding along each leading component, with figures that show how good the whitening is.

    Entries are first turned into whole numbers: ``scale`` times the entry, rounded down, plus ``base``.
    """
    whole = F.transform(whole_numbers(F.col("embedding"), scale), lambda x: x + base)
    rows = read_table(spark, root, "embeddings").select("vec_id", whole.alias("x"))
    model = fit(rows, "x")
    sums = F.array(*map(F.lit, model.sums)).cast("array<bigint>")
    off = F.zip_with("x", sums, lambda x, s: model.n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: total + d * d)
    out = stored(whiten(rows, model, "x").where("whitened IS NOT NULL")
                 .select("vec_id", deviation.alias("deviation"), "whitened"), "whitened")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    error = identity_error(out)
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
