"""Roots and proofs against trees built whole in memory."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starcast.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf the digests beside it, level by level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for leaf, place in enumerate(at):
            run = runs[place // 3]
            proofs[leaf].append("".join(run[:place % 3] + run[place % 3 + 1:]))
        at, level = [place // 3 for place in at], [h(*run) for run in runs]
    return level[0], proofs


def made_up_rows() -> list[tuple]:
    """Rows of one large and many small sources, with nulls and repeated rows."""
    rng = random.Random(8)
    sources = ["big"] * 300 + [None] * 7 + ["é", "z", "Z", ""] * 3 + [f"s{i}" for i in range(40)]
    rows = [(i, s, f"text {rng.randint(0, 50)}") for i, s in enumerate(sources)]
    return rows + [(5, "big", "text")] * 30 + [(None, "big", None), (None, None, "x")]


@pytest.mark.parametrize("part_bits", [manifest.PART_BITS, 3, 0])
def test_roots_and_proofs_equal_a_whole_tree(spark, part_bits):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    found = manifest.prove(table, manifest.record_digest(F.col("doc_id"), F.col("text")), part_bits=part_bits)
    found = found.withColumn("folded", manifest.fold(F.col("manifest.leaf"), F.col("manifest.proof"))).collect()

    def leaf(row: tuple) -> str:
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0, leaf(row)), leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([digest for _, digest in sorted(groups[s])]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    expected = sorted((str(s), digest, trees[s][0], "".join(own + above[names.index(s)]))
                      for s in names for (_, digest), own in zip(sorted(groups[s]), trees[s][1]))
    assert expected == sorted((str(r["source"]), r["manifest"]["leaf"], r["manifest"]["subroot"],
                               "".join(p["before"] + p["after"] for p in r["manifest"]["proof"])) for r in found)
    assert {r["manifest"]["root"] for r in found} == {r["folded"] for r in found} == {root}


def test_missing_nodes_are_the_fewest_that_suffice():
    for n in range(1, 30):
        for first in range(n):
            for end in range(first + 1, n + 1):
                covered = {(0, i) for i in range(first, end)}
                for level, place in manifest.missing_nodes(first, end, n):
                    below = range(place * 3 ** level, min(n, (place + 1) * 3 ** level))
                    assert not covered & {(0, i) for i in below}
                    covered |= {(0, i) for i in below}
                assert len(covered) == n


def test_one_row_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "s")], "doc_id long, source string")
    found = manifest.prove(one, F.sha2("source", 256)).first()["manifest"]
    assert found["leaf"] == found["subroot"] == found["root"] == h("s") and found["proof"] == []
    assert manifest.prove(one.limit(0), F.sha2("source", 256)).count() == 0


def test_an_altered_text_is_noticed(spark, tmp_path):
    # Texts made up for the test; the copy that is checked lacks its line feeds.
    texts = ["a\nb", "no line feed", None, "", "\n\n"] * 4
    (spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(str(tmp_path / "documents.parquet")))
    import zlib
    for r in manifest.document_proofs(spark, str(tmp_path)).collect():
        altered = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and "\n" in (texts[r["doc_id"]] or "")
        assert r["verified"] == (not altered) == (r["folded_root"] == r["root"])
