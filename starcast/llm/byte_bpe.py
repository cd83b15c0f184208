"""Byte-level BPE over a public rank file: encoding whole documents and decoding them back.

The merges of a piece follow a segment tree over its byte positions. A leaf holds the rank
of the pair that starts at that position, an inner node the smallest rank below it, leftmost
first, so the root names the next merge. A merge changes the pairs of two live neighbours and
removes one position: three leaf updates, each logarithmic in the piece's length. Short
pieces are merged many at a time, one tree per row of an array; long ones on their own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import binary_batches
from starcast.llm.pieces import Ids, PieceEncoder
from starcast.sources.archive import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
NONE = np.int64(1) << 60
LONG_PIECE = 128
ROWS_AT_ONCE = 1 << 15


def read_tokens(rank_file: bytes) -> list[bytes]:
    """Every token at the place of its rank."""
    rows = [line.split() for line in rank_file.splitlines() if line]
    tokens = [b""] * (max(int(rank) for _, rank in rows) + 1)
    for token, rank in rows:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary:
    """The rank of every token and of every pair of tokens that may merge."""

    def __init__(self, rank_file: bytes):
        ranks = {token: rank for rank, token in enumerate(read_tokens(rank_file)) if token}
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pair_ranks = pairs
        self._keys = np.array(sorted(pairs), np.int64)
        self._values = np.array([pairs[k] for k in self._keys.tolist()], np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair; NONE where the pair can't merge or ``right`` is absent (-1)."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[at] == keys) & (right >= 0), self._values[at], NONE)


def _merge_rows(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> list[bytes]:
    """Merge pieces of at most ``width`` bytes (a power of two), one segment tree per row."""
    n = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
    inside = np.arange(width) < lengths[:, None]
    ids = np.where(inside, vocabulary.of_byte[raw], -1)
    # Position -1 stands for "none": a spare last column takes what is written there.
    ids = np.hstack([ids, np.full((n, 1), -1)])
    after = np.where(np.arange(width + 1) + 1 < lengths[:, None], np.arange(width + 1) + 1, width)
    before = np.tile(np.arange(-1, width), (n, 1))

    tree = np.full((n, 2 * width), NONE)
    pair = vocabulary.ranks_of(ids[:, :-1], ids[:, 1:])
    tree[:, width:] = np.where(pair < NONE, pair * width + np.arange(width), NONE)
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

    def put(rows, at, rank):
        node = at + width
        tree[rows, node] = np.where(rank < NONE, rank * width + at, NONE)
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.flatnonzero(tree[:, 1] < NONE)
    while len(rows):
        best = tree[rows, 1]
        at, rank = best % width, best // width
        gone = after[rows, at]
        following = after[rows, gone]
        ids[rows, at], ids[rows, gone] = rank, -1
        after[rows, at] = following
        before[rows, following] = at
        put(rows, gone, np.full(len(rows), NONE))
        put(rows, at, vocabulary.ranks_of(rank, ids[rows, following]))
        back = before[rows, at]
        some = back >= 0
        if some.any():
            put(rows[some], back[some], vocabulary.ranks_of(ids[rows[some], back[some]], rank[some]))
        rows = rows[tree[rows, 1] < NONE]
    live = ids >= 0
    packed, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
    return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _merge_long(vocabulary: Vocabulary, piece: bytes) -> bytes:
    """Merge one long piece with one segment tree over all its positions."""
    n, pair_ranks = len(piece), vocabulary.pair_ranks
    width = 1 << (n - 1).bit_length()
    none = int(NONE)
    ids = vocabulary.of_byte[np.frombuffer(piece, np.uint8)].tolist()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(at: int) -> int:
        rank = pair_ranks.get((ids[at] << 32) | ids[after[at]]) if after[at] < n else None
        return none if rank is None else rank * width + at

    tree = [none] * (2 * width)
    tree[width:width + n] = map(leaf, range(n))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, value: int) -> None:
        node = at + width
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < none:
        rank, at = divmod(tree[1], width)
        gone = after[at]
        ids[at], ids[gone] = rank, -1
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        put(gone, none)
        put(at, leaf(at))
        if before[at] >= 0:
            put(before[at], leaf(before[at]))
    return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def merge_pieces(vocabulary: Vocabulary, pieces: list[str]) -> Ids:
    """Ids of each piece, every piece encoded by itself."""
    out: list[bytes] = [b""] * len(pieces)
    by_width: dict[int, list[int]] = {}
    raw = [p.encode() for p in pieces]
    for i, piece in enumerate(raw):
        whole = vocabulary.ranks.get(piece)
        if whole is not None:
            out[i] = whole.to_bytes(4, "little")
        elif len(piece) > LONG_PIECE:
            out[i] = _merge_long(vocabulary, piece)
        elif piece:
            by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
    for width, at in by_width.items():
        for start in range(0, len(at), ROWS_AT_ONCE):
            part = at[start:start + ROWS_AT_ONCE]
            for i, packed in zip(part, _merge_rows(vocabulary, [raw[i] for i in part], width)):
                out[i] = packed
    return np.frombuffer(b"".join(out), "<u4"), np.array([len(p) // 4 for p in out], np.int64)


_loaded: dict[int, tuple[Vocabulary, PieceEncoder]] = {}


def _load(rank_file: bytes) -> tuple[Vocabulary, PieceEncoder]:
    """The vocabulary and its piece cache, built once per Python worker."""
    key = hash(rank_file)
    if key not in _loaded:
        vocabulary = Vocabulary(rank_file)
        _loaded[key] = vocabulary, PieceEncoder(lambda pieces: merge_pieces(vocabulary, pieces))
    return _loaded[key]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_file: bytes, text_col: str = "text", result: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Special tokens' names in a text are ordinary text.
    Repeated rows are encoded alike; the result column replaces one of the same name.
    """
    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _load(rank_file)[1]
        for texts in batches:
            yield from binary_batches(encoder.encode(t.as_py() for t in texts))

    return docs.withColumn(result, ids(F.col(text_col)))


def _decoded(packed: bytes | None, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def decode(docs: DataFrame, rank_file: bytes, ids_col: str = "token_ids", result: str = "decoded") -> DataFrame:
    """``docs`` with the UTF-8 bytes that each row's packed ids stand for; null ids give no bytes."""
    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = read_tokens(rank_file)
        for packed in batches:
            yield from binary_batches(_decoded(p.as_py(), tokens) for p in packed)

    return docs.withColumn(result, text(F.col(ids_col)))


def round_trip(docs: DataFrame, rank_file: bytes, text_col: str = "text", result: str = "coded") -> DataFrame:
    """``docs`` with each text's packed ``token_ids`` and the bytes ``decoded`` from them, as ``encode`` and ``decode`` give them.

    One worker does both, so the ids needn't travel in between. ``result`` replaces a column of its name.
    """
    kind = pa.struct([("token_ids", pa.binary()), ("decoded", pa.binary())])

    @F.arrow_udf("struct<token_ids: binary, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = _load(rank_file)[1], read_tokens(rank_file)
        for texts in batches:
            for packed in binary_batches(encoder.encode(t.as_py() for t in texts)):
                decoded = pa.array([_decoded(p.as_py(), tokens) for p in packed], pa.binary())
                yield pa.StructArray.from_arrays([packed, decoded], fields=list(kind))

    return docs.withColumn(result, both(F.col(text_col)))


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many tokens, a digest of its ids, and a digest of the text decoded from them."""
    ranks = read_ranks(tokenizer_dir)
    coded = round_trip(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", F.expr("octet_length(coded.token_ids) div 4").alias("n_tokens"),
                        F.sha2("coded.token_ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))
