"""Encoding, decoding and packing against the public tokenizer libraries."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm import byte_bpe, packing, pieces


def odd_texts() -> list[str | None]:
    rng = random.Random(2)
    letters = "ab c1'_ .½é\n\t日ſ²\xa0\x1f s t"
    return [None, "", "  ", "a" * 5000, "ab" * 700 + "x", "½²Ⅷ 12½", "a\x1cb \x85 c\xa0\xa0d", "日本語 テスト  です",
            "'s't're'x x'LL don't", "\n\n  \t x  ", "<|endoftext|> hi", "👩‍👩‍👧 family ", "Ωmega ςigma ١٢٣",
            "word " * 300_000 + "x  y" * 10, "a" + " " * 250_000 + "b",
            *("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(800))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string").repartition(3)


def test_ids_equal_the_library_and_decode_to_the_text(docs):
    ranks = byte_bpe.read_ranks()
    library = tiktoken.Encoding("test", pat_str=pieces.PATTERN, mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks,
                                special_tokens={})
    texts = odd_texts()
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select("doc_id", "token_ids", "decoded").collect()
    assert len(rows) == len(texts)
    both = byte_bpe.round_trip(docs, ranks).select("doc_id", "coded.*").collect()
    assert sorted(map(repr, both)) == sorted(map(repr, rows))
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert bytes(r["decoded"]) == text.encode()


def test_encoding_replaces_a_column_of_its_name_and_takes_empty_tables(spark):
    ranks = byte_bpe.read_ranks()
    rows = spark.createDataFrame([("x", "hi"), ("x", "hi")], "token_ids string, text string")
    assert byte_bpe.encode(rows, ranks).distinct().count() == 1
    assert byte_bpe.encode(rows.limit(0), ranks).count() == 0


def test_every_id_lies_in_one_piece_of_power_of_two_length(docs):
    library = Tokenizer.from_str(packing.read_tokenizer())
    library.encode_special_tokens = True
    texts, found = odd_texts(), {}
    rows = packing.pack(docs, packing.read_tokenizer()).collect()
    for r in rows:
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= packing.SEQUENCE_TOKENS and r["offset"] == 0
        assert len(r["ids"]) == 4 * r["length"]
        found.setdefault(r["doc_id"], []).append((r["start"], bytes(r["ids"]), r["doc_tokens"]))
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert found.keys() == set(range(len(texts)))
    for doc_id, parts in found.items():
        parts.sort()
        want = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(b"".join(p for _, p, _ in parts), "<u4").tolist() == want
        assert [s for s, _, _ in parts] == np.cumsum([0, *(len(p) // 4 for _, p, _ in parts)])[:-1].tolist()
        assert {n for _, _, n in parts} == {len(want)}
        # As few pieces as the length allows.
        assert len(parts) == len(want) // 2048 + bin(len(want) % 2048).count("1")


def test_packing_keeps_other_columns(spark, tmp_path):
    rows = [(None, "a b c", "in"), (None, "a b c", "in"), (3, None, "x")]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length string"), packing.read_tokenizer())
    assert packed.columns[:3] == ["doc_id", "start", "length"] and packed.count() == 3
    packing.write_buckets(packed, str(tmp_path / "buckets"))
    assert {p.name for p in (tmp_path / "buckets").glob("length=*")} == {"length=1", "length=4"}
    assert packed.where(F.crc32("ids") == zlib.crc32((1).to_bytes(4, "little"))).count() == 1
