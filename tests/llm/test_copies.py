"""Near duplicates, repeated passages, vector search and shards against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from starcast.llm import components, repeats, sharding, similarity_join, vector_search
from starcast.llm.similarity_join import Likeness

TEXTS = "doc_id long, text string"


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def groups_by_brute_force(rows: list[tuple], like: Likeness) -> set:
    sets = [(i, shingles(t, like.words)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= like.percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(i, len(s), group[i]) for i, s in sets}


def copied_texts(seed: int) -> list[tuple]:
    """Groups of made-up texts whose members differ in none to a tenth of their words."""
    rng = random.Random(seed)
    vocabulary = [rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 9)) for _ in range(60)]
    rows = [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "ONE "), (905, "É x"), (906, "é x"), (None, "one")]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 4, 5, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 5, 30])):
            words = list(base)
            for _ in range(int(len(words) * rng.choice([0, 0.01, 0.03, 0.05, 0.1]))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("like", [Likeness(4, 85), Likeness(5, 80)])
def test_near_duplicates_equal_brute_force(spark, like):
    rows = copied_texts(like.words)
    got = similarity_join.near_duplicates(spark.createDataFrame(rows, TEXTS).repartition(3), like)
    assert {tuple(r) for r in got.collect()} == groups_by_brute_force(rows, like)


def test_large_regions_are_dealt_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CHUNK_DOCS", 12)
    rows = copied_texts(9)
    got = similarity_join.near_duplicates(spark.createDataFrame(rows, TEXTS), Likeness(4, 85))
    assert {tuple(r) for r in got.collect()} == groups_by_brute_force(rows, Likeness(4, 85))


def test_near_duplicates_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")], TEXTS)
    assert sorted(map(tuple, similarity_join.near_duplicates(docs).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert similarity_join.near_duplicates(docs.limit(0)).count() == 0


def test_a_set_does_not_depend_on_what_comes_before_it():
    alone, _ = similarity_join.shingle_sets(["one two three four five"], 4)
    for before in ([], [None], ["", None, " \n "]):
        for space in ("", " ", "\n" * 40):
            flat, sizes = similarity_join.shingle_sets([*before, space + "one two three four five"], 4)
            assert sizes.tolist() == [0] * len(before) + [2]
            assert flat.tolist() == alone.tolist()


def test_near_duplicates_after_white_space_and_missing_texts(spark):
    words = [f"w{k}" for k in range(60)]
    near = " ".join([*words[:-1], "other"])
    rows = [(1, None), (2, " ".join(words)), (3, "\n  " + near), (4, ""), (5, " " + " ".join(words)), (6, " x y"), (7, " x y"), (2, None)]
    docs = spark.createDataFrame(rows, TEXTS).coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.near_duplicates(docs).where("n_shingles > 0").collect()}
    assert got == {2: 2, 3: 2, 5: 2, 6: 6, 7: 6}
    pair = spark.createDataFrame([(1, "  " + " ".join(words)), (2, "\t" + near)], TEXTS).repartition(2)
    assert {r["component_id"] for r in similarity_join.near_duplicates(pair).collect()} == {1}


def test_a_set_that_comes_without_its_text_is_an_error():
    packed = zstandard.ZstdCompressor().compress(b"one two three four five")
    table = pa.table({"set_id": pa.array([1], pa.int64()), "text": pa.array([packed], pa.binary())})
    with pytest.raises(ValueError, match="without its text"):
        similarity_join._join_region(Likeness())(table)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (300, 300), (None, 4), (1, 0)], "a long, b long")
    got = dict(map(tuple, components.components(links).collect()))
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, 300: 300}
    assert components.components(links.limit(0)).count() == 0


def repeats_by_brute_force(rows: list[tuple]) -> list[tuple]:
    raw = [(i, (t or "").encode()) for i, t in rows]
    smallest: dict = {}
    for i, b in raw:
        for k in range(len(b) - 49) if i is not None else ():
            smallest[b[k:k + 50]] = min(smallest.get(b[k:k + 50], i), i)
    out = []
    for i, b in raw:
        gone = bytearray(len(b))
        for k in range(len(b) - 49) if i is not None else ():
            if smallest[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, x in zip(b, gone) if not x)
        out.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdé \n") for _ in range(3000))

    def part() -> str:
        at = rng.randint(0, 2900)
        return rng.choice([base[at:at + rng.choice([30, 49, 50, 51, 90])], "x" * rng.randint(1, 120), str(rng.random())])

    rows = [(i, "".join(part() for _ in range(rng.randint(0, 12)))) for i in range(200)]
    rows += [(None, base), (7, base[:200]), (7, base[100:300]), (400, None), (401, ""), (402, base), (403, base)]
    docs = spark.createDataFrame(rows, TEXTS).withColumn("id", F.lit("x")).repartition(4)
    got = repeats.remove_repeats(docs).select("doc_id", "repeats.*").withColumn("kept", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(repeats_by_brute_force(rows), key=repr)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_frequent_phrases_are_dealt_by_longer_grams(spark):
    rng = random.Random(12)
    letters = [chr(c) for c in range(97, 123)]

    def noise(n: int) -> str:
        return "".join(rng.choice(letters) for _ in range(n))

    # Phrases of 20, 40 and 70 letters in changing surroundings: the last one repeats, the others are too short.
    phrases = [noise(20), noise(40), noise(70)]
    rows = [(i, "".join(noise(rng.randint(20, 60)) + p for p in phrases) + noise(30)) for i in range(300)]
    rows += [(300 + i, rows[i][1][10:150]) for i in range(40)]
    docs = spark.createDataFrame(rows, TEXTS).repartition(6)

    def spans(frequent_runs: int) -> set[tuple]:
        found = repeats.repeated_spans(docs, frequent_runs=frequent_runs).collect()
        return {(r["id"], k) for r in found for k in range(r["begin"], r["end"])}

    usual = spans(repeats.FREQUENT_RUNS)
    assert len(usual) == sum(r[2] for r in repeats_by_brute_force(rows))
    for frequent_runs in (1, 20, 200):
        assert spans(frequent_runs) == usual

    texts = [t.encode() for _, t in rows]
    data = np.frombuffer(b"".join(texts) + bytes(2 * repeats.SPAN), np.uint8)
    ends = np.cumsum([len(t) for t in texts])

    def largest_group(frequent: tuple) -> int:
        """Most different runs that meet under one gram."""
        start, count, _, gram = repeats.find_runs(data, ends, 1, frequent)
        different = np.unique(np.stack([gram, repeats._run_hashes(repeats._words(data), start, count)]), axis=1)
        return int(np.unique(different[0], return_counts=True)[1].max())

    frequent = repeats._frequent_grams(docs.selectExpr("doc_id", "0L", "encode(text, 'UTF-8')"), int(ends[-1]), 1, 100)
    assert len(frequent) == 2
    assert largest_group(()) > 250
    assert largest_group(frequent) < 100


def test_long_texts_are_searched_in_overlapping_parts(monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 300)
    rng = random.Random(6)
    long = "".join(rng.choice("abcdefgh") for _ in range(2000))
    rows = [(1, long), (2, long[280:700]), (3, long[1000:1049] + "z")]
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([0] * 3), pa.array([r[1].encode() for r in rows])],
                                       names=["id", "version", "text"])
    dealt = pa.Table.from_batches(list(repeats._deal_runs(4)(iter([batch]))))
    covered = set()
    for bucket in set(dealt.column("bucket").to_pylist()):
        table = repeats._repeated_in_bucket(dealt.filter(pa.compute.equal(dealt.column("bucket"), bucket)))
        for r in table.to_pylist():
            covered |= {(r["id"], k) for k in range(r["begin"], r["end"])}
    assert covered == {(2, k) for k in range(420)}


def test_kept_bytes_can_be_text(spark):
    shared = "é" * 60
    docs = spark.createDataFrame([(1, "a" + shared), (2, "ü" + shared + "è")], TEXTS)
    got = repeats.remove_repeats(docs, whole_characters=True).where("doc_id = 2").first()["repeats"]
    # The last letter's first byte is part of a repeated string, so its second byte goes too.
    assert bytes(got["kept"]).decode() == "ü"


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 12)).round(1)
    vectors[50:90] = vectors[40]
    rows = [(i * 7, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(10_000, None), (10_100, [None] * 12), (10_200, [float("nan")] * 12), (10_300, [float("inf")] * 12), (None, [1.0] * 12),
           (10_400, [1.0]), (10_500, [2.0]), (10_600, [])]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(5)
    whole = df.select("vec_id", vector_search.whole_numbers(F.col("embedding"), 1024).alias("values"))
    want = {(10_400, 1, 10_500, 2048 * 1024), (10_500, 1, 10_400, 2048 * 1024)}
    numbers, ids = np.floor(vectors * 1024).astype(int), np.arange(700) * 7
    for q in np.flatnonzero(ids % 100 == 0):
        scores = numbers @ numbers[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:10]
        want |= {(int(ids[q]), k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(best)}
    for rows_per_part in (100, 10_000):
        got = vector_search.top_k(whole, F.col("vec_id") % 100 == 0, 10, rows_per_part)
        assert {tuple(r) for r in got.collect()} == want
    assert vector_search.top_k(whole.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    df = spark.createDataFrame([(1, [1]), *[(2, [9])] * 5, (3, [8]), (4, [7])], "vec_id long, values array<long>")
    got = vector_search.top_k(df, F.col("vec_id") == 1, 3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 9), (3, 8), (4, 7)]


def test_scores_beyond_exact_floats(spark):
    big = 3_000_000_001
    df = spark.createDataFrame([(1, [big, 1]), (2, [big, 0]), (3, [big, 2])], "vec_id long, values array<long>")
    got = vector_search.top_k(df, F.col("vec_id") == 1, 2).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, big * big + 2), (2, big * big)]


def test_shards_hold_near_equal_bytes(spark):
    rng = random.Random(8)
    rows = [(i, "copy" * 20 if i % 3 == 0 else "x" * rng.randint(0, 300)) for i in range(6000)] + [(None, None), (6001, "")]
    docs = spark.createDataFrame(rows, TEXTS).withColumn("slot", F.lit("old")).repartition(5)
    for rows_per_task in (1_000_000, 100):
        placed = sharding.shard(docs, 7, rows_per_task=rows_per_task)
        assert placed.columns == ["doc_id", "text", "shard", "slot"]
        got = placed.withColumn("size", sharding.text_bytes(F.col("text"))).collect()
        assert len(got) == len(rows)
        by_shard = {s: [r for r in got if r["shard"] == s] for s in range(7)}
        sizes = [sum(r["size"] for r in part) for part in by_shard.values()]
        assert max(sizes) - min(sizes) <= 2 * 316
        for part in by_shard.values():
            assert sorted(r["slot"] for r in part) == list(range(len(part)))
    assert sharding.shard(docs.limit(0), 7).count() == 0
