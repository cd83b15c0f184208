"""A manifest of a dataset: one digest for all rows, and for every row a proof that it belongs there.

Each row's digest is a leaf. In every group, and then over the groups, runs of three neighbours are
hashed into one node until a single root is left. A row's proof holds the neighbours on its way up,
so that anyone can recompute the root from the row alone.

The leaves are stored in even parts, in order. A part hashes what it can by itself and hands on only
the few nodes at its edges, from which the nodes above the parts follow. For the proofs, a part
names the smallest set of nodes that it lacks for all its leaves together, gets each of them once,
derives the nodes they share and writes every leaf's proof from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcast.llm.common import stored
from starcast.sources.archive import read_table

RUN = 3
PART_BITS = 14  # a part has at most 2 ** PART_BITS leaves
PROOF = "array<struct<before: string, after: string>>"
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
NODE = "group string, n long, level int, place long, digest string, is_root boolean"
_NODE = pa.schema([("group", pa.string()), ("n", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("digest", pa.string()),
                   ("is_root", pa.bool_())])

Nodes = dict[tuple[int, int], str]  # digest by level (0: leaves) and place in the level


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(*values: Column) -> Column:
    """Digest of several values, each written with its length, so that no two records are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _widths(n: int) -> list[int]:
    """How many nodes each level has above ``n`` leaves."""
    widths = [n]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // RUN))
    return widths


def missing_nodes(first: int, end: int, n: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that leaves ``first`` to ``end`` (excluded) of ``n`` need from others."""
    out = []
    for level, width in enumerate(_widths(n)[:-1]):
        low, high = first // RUN * RUN, min(-(-end // RUN) * RUN, width)
        out += [(level, i) for i in (*range(low, first), *range(end, high))]
        first, end = low // RUN, -(-high // RUN)
    return out


def _complete(leaves: list[str], first: int, n: int) -> Nodes:
    """The largest nodes that neighbouring leaves, from place ``first`` on, form without others."""
    out: Nodes = {}
    for level, width in enumerate(_widths(n)):
        while leaves and first % RUN and width > 1:
            out[level, first] = leaves[0]
            leaves, first = leaves[1:], first + 1
        while leaves and (first + len(leaves)) % RUN and first + len(leaves) < width:
            out[level, first + len(leaves) - 1] = leaves[-1]
            leaves = leaves[:-1]
        if width == 1 and leaves:
            out[level, 0] = leaves[0]
        leaves = [digest(*leaves[i:i + RUN]) for i in range(0, len(leaves), RUN)]
        first //= RUN
    return out


def _with_parents(nodes: Nodes, n: int) -> Nodes:
    """``nodes`` and all that follow from them."""
    nodes, widths = dict(nodes), _widths(n)
    by_level: list[set[int]] = [set() for _ in widths]
    for level, place in nodes:
        by_level[level].add(place)
    for level, width in enumerate(widths[:-1]):
        for run in {place // RUN for place in by_level[level]}:
            members = range(run * RUN, min(run * RUN + RUN, width))
            if (level + 1, run) not in nodes and by_level[level].issuperset(members):
                nodes[level + 1, run] = digest(*[nodes[level, i] for i in members])
                by_level[level + 1].add(run)
    return nodes


def _proofs(nodes: Nodes, first: int, end: int, n: int) -> Iterable[list[dict[str, str]]]:
    """The proof of each leaf from ``first`` to ``end`` (excluded), from nodes that hold all its neighbours."""
    steps: list[dict[int, dict[str, str]]] = []
    for level, width in enumerate(_widths(n)[:-1]):
        step = {}
        for run in range(first // RUN ** (level + 1), (end - 1) // RUN ** (level + 1) + 1):
            members = [nodes.get((level, i), "") for i in range(run * RUN, min(run * RUN + RUN, width))]
            for i in range(len(members)):
                step[run * RUN + i] = {"before": "".join(members[:i]), "after": "".join(members[i + 1:])}
        steps.append(step)
    for leaf in range(first, end):
        yield [step[leaf // RUN ** level] for level, step in enumerate(steps)]


def _shares(rows: pa.Table, shares: pa.Table) -> Iterator[tuple[dict, pa.Table]]:
    """Each group's share of a part, with its leaves in order."""
    rows, start = rows.sort_by("at"), 0
    for share in shares.sort_by("begins").to_pylist():
        yield share, rows.slice(start, share["n_here"])
        start += share["n_here"]


def _node_rows(group: str, n: int, nodes: Nodes) -> list[dict]:
    top = len(_widths(n)) - 1
    return [{"group": group, "n": n, "level": level, "place": place, "digest": value, "is_root": level == top}
            for (level, place), value in nodes.items()]


def _edge_nodes(rows: pa.Table, shares: pa.Table) -> pa.Table:
    """The largest nodes that a part forms by itself; a group that lies in one part has only its root."""
    return pa.Table.from_pylist([
        row for share, leaves in _shares(rows, shares)
        for row in _node_rows(share["group"], share["n"], _complete(leaves.column("leaf").to_pylist(), share["first"], share["n"]))], _NODE)


def _upper_nodes(edges: pa.Table) -> pa.Table:
    """The edge nodes of one group and all nodes above them."""
    rows = edges.to_pylist()
    nodes = _with_parents({(r["level"], r["place"]): r["digest"] for r in rows}, rows[0]["n"])
    return pa.Table.from_pylist(_node_rows(rows[0]["group"], rows[0]["n"], nodes), _NODE)


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each part needs from others, for each share."""
    for batch in batches:
        rows = [(s["part"], s["group"], level, place) for s in batch.to_pylist()
                for level, place in missing_nodes(s["first"], s["first"] + s["n_here"], s["n"])]
        part, group, level, place = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(group, pa.string()), pa.array(level, pa.int32()),
                                          pa.array(place, pa.int64())], names=["part", "group", "level", "place"])


def _part_proofs(rows: pa.Table, shares: pa.Table) -> pa.Table:
    """The leaves of a part with their proofs, from the nodes that the part got and those it forms."""
    out = []
    for share, leaves in _shares(rows, shares):
        first, end = share["first"], share["first"] + share["n_here"]
        nodes = {(r["level"], r["place"]): r["digest"] for r in share["fetched"] or ()}
        nodes.update(((0, first + i), leaf) for i, leaf in enumerate(leaves.column("leaf").to_pylist()))
        above = share["above"] or []
        proofs = [own + above for own in _proofs(_with_parents(nodes, share["n"]), first, end, share["n"])]
        for name in ("subroot", "root"):
            leaves = leaves.append_column(name, pa.array([share[name]] * len(leaves), pa.string()))
        out.append(leaves.append_column("proof", pa.array(proofs, _PROOF)))
    return pa.concat_tables(out)


def _prove(leaves: DataFrame, part_bits: int, over_groups: bool) -> DataFrame:
    """``row`` and ``leaf`` of each leaf with ``subroot``, ``root`` and ``proof``.

    ``leaves`` has ``group`` (never null), ``order``, ``leaf`` and ``row``. Without ``over_groups`` every
    group's tree ends at its own root.
    """
    # Rows that repeat differ in their place in the input, so that ranges can part them too.
    order, at = ["group", "order", "leaf", "copy"], F.monotonically_increasing_id()
    laid = stored(leaves.withColumn("copy", at).repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("group", "leaf", "row", at.alias("at")).withColumn("part", F.shiftright("at", part_bits)), "manifest-leaves")
    # Where each part's share of a group lies among all the group's leaves.
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = stored(laid.groupBy("part", "group").agg(F.count("*").alias("n_here"), F.min("at").alias("begins"))
                    .withColumn("first", F.coalesce(F.sum("n_here").over(earlier), F.lit(0)).cast("long"))
                    .withColumn("n", F.sum("n_here").over(group).cast("long")), "manifest-shares")

    edges = stored(laid.select("part", "at", "leaf").groupBy("part").cogroup(shares.groupBy("part"))
                   .applyInArrow(_edge_nodes, NODE), "manifest-edges")
    upper = stored(edges.where("NOT is_root").groupBy("group").applyInArrow(_upper_nodes, NODE), "manifest-nodes")
    roots = edges.unionByName(upper).where("is_root").select("group", F.col("digest").alias("subroot"))
    if over_groups:
        tops = _prove(roots.select(F.lit("").alias("group"), F.col("group").alias("order"), F.col("subroot").alias("leaf"),
                                   F.struct("group").alias("row")), part_bits, False)
        tops = tops.select("row.group", F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above"))
    else:
        tops = roots.select("*", F.col("subroot").alias("root"), F.array().cast(PROOF).alias("above"))

    lacking = shares.where("n_here < n").select("part", "group", "first", "n_here", "n").mapInArrow(
        _missing, "part long, group string, level int, place long")
    fetched = (lacking.join(upper.select("group", "level", "place", "digest"), ["group", "level", "place"])
               .groupBy("part", "group").agg(F.collect_list(F.struct("level", "place", "digest")).alias("fetched")))
    known = shares.join(tops, "group").join(fetched, ["part", "group"], "left")
    schema = T.StructType([*laid.schema, *T._parse_datatype_string(f"subroot string, root string, proof {PROOF}")])
    return (laid.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_part_proofs, schema)
            .select("row", "leaf", "subroot", "root", "proof"))


def prove(rows: DataFrame, leaf: Column, group_col: str = "source", order_col: str = "doc_id", result: str = "manifest",
          part_bits: int = PART_BITS) -> DataFrame:
    """``rows`` with their ``leaf`` digests in one tree per group, and the groups' roots in one tree above.

    Leaves stand in the order of ``order_col``, groups in that of ``group_col`` (text, by its bytes); nulls
    come first in both and are a group like any other. Rows that share a place in the order are sorted by
    digest, and equal ones all count. The new column ``result`` (replacing one of that name) holds
    ``leaf``, ``subroot`` (the group's root), ``root`` and ``proof``: for each node from the leaf to below the
    root, the digests ``before`` and ``after`` it in its run, joined. An empty table stays empty.

    All columns of ``rows`` travel with the leaves, so pass those that are needed and not the texts.
    """
    group = F.col(group_col).cast("string")
    leaves = rows.drop(result).select(F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("group"),
                                      F.col(order_col).alias("order"), leaf.alias("leaf"), F.struct("*").alias("row"))
    return _prove(leaves, part_bits, True).select("row.*", F.struct("leaf", "subroot", "root", "proof").alias(result))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's digest and proof in the manifest, and whether the proof notices an altered text.

    Half of the documents, chosen by a checksum of their id, are checked against a copy without line feeds.
    """
    docs = read_table(spark, root, "documents")
    before = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(altered & F.contains("text", F.lit("\n")), record_digest(*map(F.col, before), F.replace("text", F.lit("\n"), F.lit(""))))
    digests = docs.select("doc_id", "source", record_digest(*map(F.col, before), F.col("text")).alias("own"), received.alias("received"))
    proven = prove(digests, F.col("own"))
    found = F.col("manifest")
    siblings = F.array_join(F.transform(found["proof"], lambda run: F.concat(run["before"], run["after"])), "")
    return (proven.withColumn("folded_root", fold(F.coalesce("received", "own"), found["proof"]))
            .select("doc_id", "manifest.leaf", "manifest.subroot", "manifest.root", F.sha2(siblings, 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == found["root"]).alias("verified")))
