"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many full
sequences as fit, then one piece per binary digit of the rest. Every piece is a sequence of
its own, so no sequence crosses documents and none needs padding. Training reads the
sequences bucket by bucket, each bucket holding one length.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcast.llm.common import binary_batches, free_name
from starcast.llm.pieces import PATTERN, segments
from starcast.sources.archive import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1

# tiktoken's pattern engine runs out of stack on longer runs of white space.
_LONG_GAP = re.compile(r"\s{100000}")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level tokenizer file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, have the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """The ids that the ``tokenizers`` library gives for a byte-level tokenizer file, several times as fast.

    Tokens of such a file are numbered in the order of their merges, which is all that tiktoken needs.
    """

    def __init__(self, tokenizer_json: str):
        letters = _byte_letters()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items()}
        self._fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._json = tokenizer_json

    def _slow(self, text: str) -> list[int]:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; none for null."""
        parts = []
        for part in segments(text or ""):
            odd = len(part) > 100_000 and _LONG_GAP.search(part)
            parts.append(array("I", self._slow(part) if odd else self._fast.encode_ordinary(part)).tobytes())
        return b"".join(parts)


_loaded: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """The tokenizer, built once per Python worker."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded[key] = TextEncoder(tokenizer_json)
    return _loaded[key]


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pack(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> DataFrame:
    """One row per sequence: the columns of ``docs`` but the text, and the sequence.

    New columns (replacing any of the same names): ``start`` (tokens of the document before the
    piece), ``length`` (a power of two up to SEQUENCE_TOKENS), ``ids`` (packed little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (unique) and ``offset`` (always 0). Every
    document ends with END_ID, so a null or empty text still gives one sequence of one token.
    """
    end = END_ID.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_json)
        for texts in batches:
            yield from binary_batches(encoder.encode(t.as_py()) + end for t in texts)

    made = {"start", "length", "ids", "doc_tokens", "sequence_id", "offset"}
    kept = [c for c in docs.columns if c != text_col and c.lower() not in made]
    all_ids, piece = free_name(docs, "_ids"), free_name(docs, "_piece")
    n = F.expr(f"octet_length({all_ids}) div 4")
    full = F.expr(f"octet_length({all_ids}) div {4 * SEQUENCE_TOKENS}")
    rest = n % SEQUENCE_TOKENS
    lengths = F.concat(
        F.array_repeat(F.lit(SEQUENCE_TOKENS), full.cast("int")),
        F.filter(F.array(*[F.lit(SEQUENCE_TOKENS >> k) for k in range(1, SEQUENCE_TOKENS.bit_length())]),
                 lambda size: rest.bitwiseAND(size.cast("long")) > 0))
    # A piece starts after the full sequences before it and the larger binary digits of the rest.
    start = lambda size, i: F.when(i < full, i * F.lit(SEQUENCE_TOKENS).cast("long")).otherwise(
        n - rest + rest - rest % (2 * size))
    pieces = F.transform(lengths, lambda size, i: F.struct(start(size, i).alias("start"), size.cast("long").alias("length")))
    cut = F.transform(pieces, lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"),
        F.substring(F.col(all_ids), (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids")))
    return (docs.select(*kept, ids(F.col(text_col)).alias(all_ids))
            .select(*kept, n.alias("doc_tokens"), F.explode(cut).alias(piece))
            .select(*kept, f"{piece}.start", f"{piece}.length", f"{piece}.ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, the buckets that training reads."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pack(docs, read_tokenizer(tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
