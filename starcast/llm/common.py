"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.session import scratch_path

# White space that separates words: tab, line feed, vertical tab, form feed, return, space.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later jobs read the files instead of recomputing the plan, on any executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use, for a helper column."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name += "_"
    return name


def binary_batches(values: Iterable[bytes | None], size: int = 4 << 20) -> Iterator[pa.Array]:
    """``values`` as Arrow arrays of about ``size`` bytes, so that a task holds little at a time."""
    held: list[bytes | None] = []
    total = 0
    for value in values:
        held.append(value)
        total += len(value or b"")
        if total >= size:
            yield pa.array(held, pa.binary())
            held, total = [], 0
    yield pa.array(held, pa.binary())


def compressed(text: Column) -> Column:
    """The UTF-8 bytes of ``text`` for the way through a shuffle; ``expand`` gives them back."""
    @F.arrow_udf("binary")
    def shrink(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shrunk = zstandard.ZstdCompressor(level=3, write_content_size=True)
        for texts in batches:
            yield from binary_batches(None if t.as_py() is None else shrunk.compress(t.as_py().encode()) for t in texts)

    return shrink(text)


def expand(packed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed)
