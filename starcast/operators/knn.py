"""Exact k-nearest-neighbour classification without comparing every pair.

The known rows are dealt into blocks: a sample of at most about ``SAMPLE`` rows decides where space is
halved, each time across the input that spreads most, and every known row falls into one block.
A query first searches the block it lies in. Its k-th distance there bounds the true one, so a
second search visits only the blocks whose bounding box reaches that close: the answer is exact
whatever the sample was (ties broken by the known row's (date, repo_id)).

There are about as many blocks as a block has rows. Within a task the known rows of one block are
held at a time and its queries stream past them. Repeated known vectors are folded first,
keeping each vector's k smallest keys, and equal queries are searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starcast.operators import scaling
from starcast.schemas import MODEL_INPUTS
from starcast.session import checkpoint_root, scratch_path

K = 5
SAMPLE = 100_000
MOST_HALVINGS = 12  # 4096 blocks: every task gets the list of their boxes
NEIGHBOURS = "qid long, dist double, r_date date, r_repo_id long, r_label int"


def _scaled(train: DataFrame, test: DataFrame, scaler: str, keep: list):
    if scaler == "minmax":
        stats = scaling.minmax_stats(train)
        return scaling.apply_minmax(train, stats, keep), scaling.apply_minmax(test, stats, keep)
    if scaler == "standard":
        stats = scaling.standard_stats(train)
        return scaling.apply_standard(train, stats, keep), scaling.apply_standard(test, stats, keep)
    cast = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_INPUTS]
    return train.select(*keep, *cast), test.select(*keep, *cast)


def _halvings(sample: np.ndarray, depth: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where space is halved: axis and value of every node of a binary tree, children of i at 2i + 1 and 2i + 2.

    Both halves keep ``least`` sample rows; a node that cannot be halved so sends everything left.
    """
    axis, value = np.zeros(2 ** depth - 1, dtype=int), np.full(2 ** depth - 1, np.inf)

    def halve(node: int, rows: np.ndarray) -> None:
        if node >= len(axis) or len(rows) < 2 * least:
            return
        for a in np.argsort(-rows.std(axis=0)):
            x = np.sort(rows[:, a])
            middle = x[len(x) // 2]
            # Equal values stay together, below or above the cut.
            cuts = [(np.searchsorted(x, middle), middle)]
            above = np.searchsorted(x, middle, side="right")
            if above < len(x):
                cuts.append((above, x[above]))
            below, cut = min(cuts, key=lambda c: abs(2 * c[0] - len(x)))
            if least <= below <= len(x) - least:
                axis[node], value[node] = a, cut
                right = rows[:, a] >= cut
                halve(2 * node + 1, rows[~right])
                halve(2 * node + 2, rows[right])
                return

    halve(0, sample)
    return axis, value


def _with_block(df: DataFrame, cols: list[str], axis: np.ndarray, value: np.ndarray) -> DataFrame:
    """Adds the block that each row lies in."""
    def place(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
            node = np.zeros(len(x), dtype=np.int64)
            while len(axis) and len(x) and node[0] < len(axis):
                node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] >= value[node])
            yield batch.append_column("block", pa.array(node))

    return df.mapInArrow(place, df.withColumn("block", F.lit(0).cast("long")).schema)


def _other_blocks(asked: DataFrame, cols: list[str], boxes: list) -> DataFrame:
    """Each query once for every block, but its own, whose box lies within its ``reach``."""
    ids = np.array([b["block"] for b in boxes])
    low, high = (np.array([[b[f"{end}_{c}"] for c in cols] for b in boxes]) for end in ("lo", "hi"))

    def visit(batches):
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
            # A little wider than the distance itself, so that rounding never loses a block right on it.
            reach = batch.column("reach").to_numpy(zero_copy_only=False) * (1 + 1e-9)
            home = batch.column("block").to_numpy(zero_copy_only=False)
            for start in range(0, len(x), 200):
                part = slice(start, start + 200)
                gap = np.zeros((len(x[part]), len(ids)))
                for c in range(len(cols)):
                    q = x[part, c, None]
                    gap += np.maximum(np.maximum(low[:, c] - q, q - high[:, c]), 0.0) ** 2
                row, block = np.nonzero((np.sqrt(gap) <= reach[part, None]) & (ids != home[part, None]))
                visits = batch.take(pa.array(row + start))
                yield visits.set_column(visits.schema.get_field_index("block"), "block", pa.array(ids[block]))

    return asked.mapInArrow(visit, asked.schema)


def _search(known: DataFrame, asked: DataFrame, k: int, cols: list[str]) -> DataFrame:
    """The k nearest known rows within ``reach`` of every query, among those of the query's block."""
    rows = known.select("block", F.lit(False).alias("asks"), "date", "repo_id", "label", *cols).unionByName(
        asked.select("block", F.lit(True).alias("asks"), "qid", "reach", *cols), allowMissingColumns=True)
    # A number of its own keeps small tables, whose search takes long for their size, from ending up in one task.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(tasks, "block").sortWithinPartitions("block", "asks", "date", "repo_id")
    names = [f.split()[0] for f in NEIGHBOURS.split(", ")]

    def near(batches):
        current, parts, held, r = None, [], None, None
        for batch in batches:
            block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            ends = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *ends], [*ends, len(block)]):
                if start == end:
                    continue
                run = batch.slice(start, end - start)
                if block[start] != current:
                    current, parts, held = block[start], [], None
                if not asks[start]:
                    parts.append(run)
                    continue
                if not parts:
                    continue
                if held is None:
                    held = pa.Table.from_batches(parts).combine_chunks()
                    r = np.column_stack([held.column(c).to_numpy() for c in cols])
                x = np.column_stack([run.column(c).to_numpy(zero_copy_only=False) for c in cols])
                reach, qid = (run.column(c).to_numpy(zero_copy_only=False) for c in ("reach", "qid"))
                step = max(1, 500_000 // len(r))
                for s in range(0, len(x), step):
                    far = np.zeros((len(x[s:s + step]), len(r)))
                    for c in range(len(cols)):
                        far += (r[:, c] - x[s:s + step, c, None]) ** 2
                    far = np.sqrt(far)
                    most = reach[s:s + step, None]
                    if len(r) > k:
                        most = np.minimum(most, np.partition(far, k - 1, axis=1)[:, k - 1:k])
                    i, j = np.nonzero(far <= most)
                    order = np.lexsort((j, far[i, j], i))
                    i, j = i[order], j[order]
                    first = np.arange(len(i)) - np.searchsorted(i, i) < k
                    i, j = i[first], j[first]
                    found = held.select(["date", "repo_id", "label"]).take(pa.array(j)).combine_chunks()
                    columns = [pa.array(qid[s + i].astype(np.int64)), pa.array(far[i, j]),
                               *[pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in found.columns]]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return dealt.mapInArrow(near, NEIGHBOURS)


def nearest(known: DataFrame, queries: DataFrame, k: int = K, cols: list[str] | None = None) -> DataFrame:
    """For every query row (``qid`` plus inputs), its k nearest known rows
    (``date``, ``repo_id``, ``label`` plus inputs): qid, dist, r_date, r_repo_id, r_label."""
    cols = cols or MODEL_INPUTS
    spark = known.sparkSession
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]
    per_vector = Window.partitionBy(*cols).orderBy("date", "repo_id")
    folded = scratch_path(spark, "known-vectors")
    (known.select("date", "repo_id", F.col("label").cast("int").alias("label"), *inputs)
     .withColumn("_n", F.row_number().over(per_vector)).where(F.col("_n") <= k).drop("_n").write.parquet(folded))
    ref = spark.read.parquet(folded)
    n_ref = ref.count()
    if not n_ref:
        return spark.createDataFrame([], NEIGHBOURS)

    every = max(1, n_ref // SAMPLE)
    sample = ref.where(F.pmod(F.xxhash64(*cols), F.lit(every)) == 0).select(*cols).toPandas().to_numpy(dtype=float)
    axis, value = _halvings(sample, min(MOST_HALVINGS, math.ceil(math.log2(n_ref) / 2)), 2 * k)
    ref = _with_block(ref, cols, axis, value)
    boxes = ref.groupBy("block").agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).collect()

    asked = _with_block(queries.select("qid", *inputs), cols, axis, value)
    at_home = scratch_path(spark, "near-vectors")
    _search(ref, asked.withColumn("reach", F.lit(math.inf)), k, cols).write.parquet(at_home)
    found = spark.read.parquet(at_home)
    if len(boxes) == 1:
        return found
    reach = found.groupBy("qid").agg(F.when(F.count("*") >= k, F.max("dist")).alias("reach"))
    asked = asked.join(reach, "qid", "left").withColumn("reach", F.coalesce("reach", F.lit(math.inf)))
    both = found.unionByName(_search(ref, _other_blocks(asked, cols, boxes), k, cols))
    rank = Window.partitionBy("qid").orderBy("dist", "r_date", "r_repo_id")
    return both.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k).drop("_rank")


def classify(train: DataFrame, test: DataFrame, label: str, k: int = K, scaler: str = "none") -> DataFrame:
    """Share of label 1 among each test row's k nearest training rows: repo_id, date, label, prob."""
    keep = ["repo_id", "date", F.col(label).cast("int").alias("label")]
    checkpoint_root(train.sparkSession)
    ref, qry = _scaled(train, test, scaler, keep)
    # Most repositories have small counts, so many query rows are equal; each vector is searched once.
    qry = qry.select("repo_id", "date", "label", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MODEL_INPUTS])
    vectors = qry.select(*MODEL_INPUTS).distinct().withColumn("qid", F.monotonically_increasing_id()).checkpoint()
    neighbours = nearest(ref, vectors, k)
    votes = neighbours.groupBy("qid").agg((F.sum("r_label") / F.count("*")).alias("prob"))
    answers = vectors.join(votes, "qid", "left").drop("qid")
    return qry.join(answers, MODEL_INPUTS).select("repo_id", "date", "label", F.col("prob").cast("double"))
