"""Connected components of a link table, by large-star and small-star contraction.

Each round links every node to the smallest neighbour it knows, so chains fold up in a number
of rounds that grows with the logarithm of their length. No node's neighbours are ever gathered
in one place: a hub with very many links is a minimum and a join, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: links (node, to) with to < node."""
    if large:
        sides = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    else:
        sides = links
    least = stored(sides.groupBy("node").agg(F.min("to").alias("least"))
                   .select("node", F.least("node", "least").alias("least")), "star-centres")
    moved = sides.join(least, "node")
    if large:
        out = moved.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        out = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            least.select("node", F.col("least").alias("to")))
    return stored(out.where("node > to").distinct(), "star-links")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Nodes are longs. Loops and repeated links are allowed; a table without links gives no rows.
    """
    pairs = links.where("a is not null and b is not null")
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    now = stored(pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(),
                 "star-links")
    state = None
    while True:
        now = _star(_star(now, large=True), large=False)
        # Every contraction moves links to smaller nodes; when nothing moves, each node points at its component.
        after = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if after == state:
            return nodes.join(now, "node", "left").select("node", F.coalesce("to", "node").alias("component"))
        state = after
