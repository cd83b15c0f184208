"""Removing passages that repeat across documents, found by sorting suffixes.

A byte goes when it lies in a string of SPAN bytes that also starts in a document with a
smaller id. The suffixes of the corpus are dealt into buckets so that equal strings always
meet: every SPAN-byte string belongs to its smallest hashed gram, and a run of neighbouring
strings with the same smallest gram travels as one piece of text. A bucket is sorted deep and
shallow: multikey quicksort orders the suffixes by their first bytes, eight at a time, and
blind tries, which look only at the places where strings part, order the groups that remain.

Before anything is sent, equal runs within a batch of documents are reduced to those of the
smallest id, so a passage that very many documents share doesn't fill one bucket. A short phrase
that very many documents hold in different surroundings would still do so: grams are counted
first, and the strings of a frequent one are dealt by a longer gram, at last by their whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import compressed, expand, free_name
from starcast.sources.archive import read_table

SPAN = 50
GRAM = 12
# A string goes by its smallest gram of the first length, or of the next one where that is frequent.
GRAMS = (GRAM, 28, SPAN)
SIDE = (SPAN - GRAM) // 2
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20
# Runs of one gram that fill about half a bucket make it frequent.
FREQUENT_RUNS = BUCKET_BYTES // 128
# At most 2 to this power grams are frequent, as every task gets the list: of larger corpora only the most frequent ones.
LIST_BITS = 23
CELLS_PER_BUCKET = 8192
COUNTED_RUNS = 4_000_000
POSITION_BITS = 23
SHALLOW = (0, 8, 16)
DEEP = (24, 32, 40, SPAN - 8)
RUN_COLUMNS = ("id", "place", "count", "anchor")  # count and anchor are below SPAN
SPAN_SCHEMA = "id long, version long, begin long, end long"
# A start and a version share one number: a version tells documents with the same id apart.
VERSION_SHIFT = 40

MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position of ``data`` as one number that sorts as they do."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(31))) * MIX[0] + b * MIX[1]
    return (h ^ (h >> np.uint64(29))) * MIX[2]


def _run_hashes(words: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the text of each run, which is SPAN + count - 1 bytes long."""
    h = count.astype(np.uint64) * MIX[3]
    end = start + count + (SPAN - 1)
    for k in range(6):
        h = _mixed(h, words[start + 8 * k].astype(np.uint64))
    for k in range(1, 6):
        h = _mixed(h, words[end - 8 * k].astype(np.uint64))
    return h


def _least_by(key: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each row, the smallest ``value`` among the rows with the same ``key``."""
    order = np.lexsort((value, key))
    first = np.r_[True, key[order][1:] != key[order][:-1]] if len(key) else np.empty(0, bool)
    out = np.empty_like(value)
    out[order] = value[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    return out


def _smallest_grams(words: np.ndarray, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For the string at each of ``n`` positions, the place and the hash of its smallest gram of ``size`` bytes."""
    gram = words[:n].astype(np.uint64)
    for offset in (*range(8, size - 8, 8), size - 8):
        gram = _mixed(gram, words[offset:n + offset].astype(np.uint64))
    mask = np.uint64((1 << POSITION_BITS) - 1)
    least = np.concatenate([(gram & ~mask) | np.arange(n, dtype=np.uint64), np.full(SPAN, ~np.uint64(0))])
    width, wanted = 1, SPAN - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[:n] & mask).astype(np.int64)
    return at, gram


def _cells(gram: np.ndarray, buckets: int) -> np.ndarray:
    return (gram % np.uint64(buckets * CELLS_PER_BUCKET)).astype(np.int64)


def find_runs(data: np.ndarray, ends: np.ndarray, buckets: int = 1,
              frequent: tuple[np.ndarray, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with a common smallest gram: (start, count, gram's start, gram's hash).

    ``data`` holds texts that end at ``ends``, then at least SPAN spare bytes; strings don't
    cross texts. ``frequent`` lists, for each length of gram but the last, the cells of frequent
    grams; their strings go by the next length.
    """
    n = int(ends[-1]) if len(ends) else 0
    words = _words(data)
    inside = np.ones(n, bool)
    begin = 0
    for end in ends.tolist():
        inside[max(begin, end - SPAN + 1):end] = False
        begin = end
    start = np.flatnonzero(inside)
    at, gram = _smallest_grams(words, n, GRAM)
    at = at[start]
    gram = gram[at]
    rows = np.arange(len(start))
    for size, cells in zip(GRAMS[1:], frequent):
        rows = rows[np.isin(_cells(gram[rows], buckets), cells)]
        if not len(rows):
            break
        longer_at, longer = _smallest_grams(words, n, size)
        at[rows] = longer_at[start[rows]]
        gram[rows] = longer[at[rows]]
    apart = (at[1:] != at[:-1]) | (gram[1:] != gram[:-1]) | (np.diff(start) != 1)
    first = np.flatnonzero(np.r_[True, apart]) if len(start) else start
    return start[first], np.diff(first, append=len(start)), at[first], gram[first]


def _pack(values: np.ndarray | bytes) -> bytes:
    """Compressed bytes; of numbers, the steps from one to the next, byte by byte, which are mostly zeros."""
    raw = values if isinstance(values, bytes) else np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()
    return zstandard.ZstdCompressor(level=3).compress(raw)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(expand(packed), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _spans_batch(id_: np.ndarray, place: np.ndarray, length: np.ndarray) -> dict[str, pa.Array]:
    begin = place & ((1 << VERSION_SHIFT) - 1)
    return {"id": pa.array(id_), "version": pa.array(place >> VERSION_SHIFT), "begin": pa.array(begin),
            "end": pa.array(begin + length)}


def _texts(data: np.ndarray, start: np.ndarray, count: np.ndarray) -> bytes:
    """The text of each run, end to end."""
    size = count + (SPAN - 1)
    stop = np.cumsum(size)
    return data[np.repeat(start - stop + size, size) + np.arange(stop[-1])].tobytes()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents (id, version, text) a few megabytes at a time: ids, places, text lengths, texts end to end."""
    def joined():
        return (np.array(ids, np.int64), np.array(places, np.int64), np.array([len(t) for t in texts]),
                np.frombuffer(b"".join(texts) + bytes(2 * SPAN), np.uint8))

    ids, places, texts, held = [], [], [], 0
    for batch in batches:
        for id_, version, text in zip(*(batch.column(i) for i in range(3))):
            raw = text.as_py()
            # A long text goes in parts that overlap by one byte less than a string.
            for begin in range(0, max(1, len(raw) - SPAN + 1), BATCH_BYTES):
                part = raw[begin:begin + BATCH_BYTES + SPAN - 1]
                ids.append(id_.as_py())
                places.append((version.as_py() << VERSION_SHIFT) + begin)
                texts.append(part)
                held += len(part)
                if held >= BATCH_BYTES // 2:
                    yield joined()
                    ids, places, texts, held = [], [], [], 0
    if texts:
        yield joined()


def _count_grams(buckets: int, frequent: tuple[np.ndarray, ...], share: float):
    """Turns documents into counts of runs by cell of grams, leaving out counts up to ``share`` of the bytes read."""
    def counts(cells: list[np.ndarray], read: int) -> pa.RecordBatch:
        cell, runs = np.unique(np.concatenate(cells), return_counts=True)
        many = runs > share * read
        return pa.RecordBatch.from_arrays([pa.array(cell[many]), pa.array(runs[many])], names=["cell", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held, read = [], 0, 0
        for ids, _, lengths, data in _parts(batches):
            ends = np.cumsum(lengths)
            start, count, _, gram = find_runs(data, ends, buckets, frequent)
            id_ = ids[np.searchsorted(ends, start, "right")]
            sent = id_ <= _least_by(_run_hashes(_words(data), start, count), id_)
            cells.append(_cells(gram[sent], buckets))
            held += len(cells[-1])
            read += int(lengths.sum())
            if held >= COUNTED_RUNS:
                yield counts(cells, read)
                cells, held, read = [], 0, 0
        if cells:
            yield counts(cells, read)
    return run


def _frequent_grams(texts: DataFrame, total: int, buckets: int, frequent_runs: int) -> tuple[np.ndarray, ...]:
    """Cells of the grams with ``frequent_runs`` runs or more, for each length of gram but the last.

    Each count leaves out at most half of ``frequent_runs`` over the whole corpus, so none is missed.
    """
    least = max(frequent_runs, total >> (LIST_BITS - 1))
    frequent = ()
    for _ in GRAMS[1:]:
        counted = texts.mapInArrow(_count_grams(buckets, frequent, least / (2 * max(1, total))), "cell long, runs long")
        cells = counted.groupBy("cell").agg(F.sum("runs").alias("runs")).where(F.col("runs") * 2 >= least).select("cell").toArrow()
        if not cells.num_rows:
            break
        frequent += (cells.column("cell").to_numpy(),)
    return frequent


def _deal_runs(buckets: int, frequent: tuple[np.ndarray, ...] = ()):
    """Turns documents (id, version, text) into rows of packed runs by bucket, and spans settled on the way."""
    names = ["bucket", *RUN_COLUMNS, "text"]

    def deal(ids: np.ndarray, places: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum(lengths)
        start, count, anchor, gram = find_runs(data, ends, buckets, frequent)
        doc = np.searchsorted(ends, start, "right")
        id_ = ids[doc]
        place = places[doc] + start - (ends - lengths)[doc]
        again = id_ > _least_by(_run_hashes(_words(data), start, count), id_)
        if again.any():
            # Bucket -1: whole runs that repeat a smaller id of this batch, sent on as they are.
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), *[pa.array([_pack(x[again])]) for x in (id_, place, count, count)],
                 pa.array([b""])], names=names)
        start, count, anchor, gram, id_, place = (x[~again] for x in (start, count, anchor, gram, id_, place))
        bucket = (gram % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        start, count, anchor, id_, place = (x[order] for x in (start, count, anchor, id_, place))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
        columns = [[_pack(x[cuts[b]:cuts[b + 1]]) for b in full] for x in (id_, place, count, anchor - start)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), *[pa.array(c, pa.binary()) for c in columns],
             pa.array([_pack(_texts(data, start[cuts[b]:cuts[b + 1]], count[cuts[b]:cuts[b + 1]])) for b in full],
                      pa.binary())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield from deal(*part)
    return run


def _split_groups(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by (group, keys) and drop those that are then alone: (rows kept, their new groups)."""
    order = np.lexsort((*reversed(keys), group))
    differs = np.zeros(max(0, len(order) - 1), bool)
    for k in (group, *keys):
        differs |= k[order][1:] != k[order][:-1]
    first = np.r_[True, differs][:len(order)]
    label = np.cumsum(first) - 1
    shared = np.bincount(label, minlength=1)[label] > 1
    return order[shared], label[shared]


def sort_suffixes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the suffixes at ``at`` that agree in SPAN bytes: (rows of ``at``, group of each).

    Suffixes that equal no other are left out.
    """
    rows, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in SHALLOW:
        kept, group = _split_groups(group, words[at[rows] + depth].astype(np.uint64))
        rows = rows[kept]
    done_rows, done_groups, labels = [], [], 0
    while len(rows):
        # A trie's first path is that of its first suffix; the others leave it where they first differ.
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        leader = at[rows[first]][np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1]
        leaves_at, word = np.full(len(rows), len(DEEP)), np.zeros(len(rows), np.uint64)
        for k in reversed(range(len(DEEP))):
            own = words[at[rows] + DEEP[k]].astype(np.uint64)
            apart = own != words[leader + DEEP[k]].astype(np.uint64)
            leaves_at[apart], word[apart] = k, own[apart]
        same = leaves_at == len(DEEP)
        done_rows.append(rows[same])
        done_groups.append(group[same] + labels)
        labels += int(group[-1]) + 1
        rest = np.flatnonzero(~same)
        kept, new_group = _split_groups(group[rest], leaves_at[rest], word[rest])
        rows, group = rows[rest][kept], new_group
    return (np.concatenate(done_rows), np.concatenate(done_groups)) if done_rows else (rows, group)


def _shared(group: np.ndarray, id_: np.ndarray) -> np.ndarray:
    """Rows whose group holds more than one id."""
    return (_least_by(group, id_) != id_) | (_least_by(group, -id_) != -id_)


def _repeated_in_bucket(table: pa.Table) -> pa.Table:
    """Spans of the bucket's documents that repeat text of a smaller id."""
    columns = {c: np.concatenate([_unpack(x.as_py()) for x in table.column(c)]) for c in RUN_COLUMNS}
    id_, place, count, anchor = (columns[c] for c in RUN_COLUMNS)
    if table.column("bucket")[0].as_py() < 0:
        return pa.table(_spans_batch(id_, place, count + SPAN - 1))
    data = np.frombuffer(b"".join(expand(x.as_py()) for x in table.column("text")) + bytes(SPAN), np.uint8)
    words = _words(data)
    size = count + SPAN - 1
    start = np.cumsum(size) - size
    gram = _mixed(words[start + anchor].astype(np.uint64), words[start + anchor + GRAM - 8].astype(np.uint64))
    kept = np.flatnonzero(_shared(gram, id_))
    again = id_[kept] > _least_by(_run_hashes(words, start[kept], count[kept]), id_[kept])
    whole, kept = kept[again], kept[~again]

    # A string reaches at least SIDE bytes beyond its gram on one side, where it must be shared too.
    side = {}
    for name, offsets, whole_side in (("right", (0, 8, SIDE - 4, SIDE + GRAM - 8), count[kept] + SPAN - 1 - anchor[kept] >= SIDE + GRAM),
                                      ("left", (-SIDE, 8 - SIDE, -4, GRAM - 8), anchor[kept] >= SIDE)):
        h, at = np.zeros(len(kept), np.uint64), start[kept] + anchor[kept]
        for offset in offsets:
            h = _mixed(h, words[np.maximum(at + offset, 0)].astype(np.uint64))
        side[name] = whole_side.copy()
        side[name][whole_side] = _shared(h[whole_side], id_[kept][whole_side])
    some = side["right"] | side["left"]
    kept, right, left = kept[some], side["right"][some], side["left"][some]

    run = np.repeat(np.arange(len(kept)), count[kept])
    within = np.arange(len(run)) - np.repeat(np.cumsum(count[kept]) - count[kept], count[kept])
    likely = np.where(anchor[kept][run] - within <= SIDE, right[run], left[run])
    run, within = kept[run[likely]], within[likely]
    rows, group = sort_suffixes(words, start[run] + within)
    rows = np.sort(rows[id_[run[rows]] > _least_by(group, id_[run[rows]])])
    run, within = run[rows], within[rows]
    # Covered strings of a run that touch make one span.
    first = np.r_[True, (run[1:] != run[:-1]) | (np.diff(within) > SPAN)][:len(run)]
    begin, last = np.flatnonzero(first), np.flatnonzero(np.r_[first[1:], True][:len(run)])
    return pa.table({k: pa.concat_arrays([a, b]) for (k, a), b in zip(
        _spans_batch(id_[whole], place[whole], size[whole]).items(),
        _spans_batch(id_[run[begin]], place[run[begin]] + within[begin], within[last] - within[begin] + SPAN).values())})


def _version(text) -> F.Column:
    return F.crc32(text).bitwiseAND(F.lit((1 << (63 - VERSION_SHIFT)) - 1))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   frequent_runs: int = FREQUENT_RUNS) -> DataFrame:
    """Byte ranges of each document that repeat a smaller id: id, version, begin, end; ranges may overlap.

    Strings whose smallest gram has ``frequent_runs`` runs or more are dealt by longer grams, with the same result.
    """
    text = F.encode(F.col(text_col), "UTF-8")
    rows = docs.where(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= SPAN))
    total = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    texts = rows.select(F.col(id_col).cast("long"), _version(F.col(text_col)), text)
    frequent = _frequent_grams(texts, total, buckets, frequent_runs)
    dealt = texts.mapInArrow(
        _deal_runs(buckets, frequent), "bucket int, id binary, place binary, count binary, anchor binary, text binary")
    # Settled spans need no common task.
    spread = F.when(F.col("bucket") < 0, F.crc32("place")).otherwise(F.lit(0))
    return dealt.groupBy("bucket", spread.alias("spread")).applyInArrow(_repeated_in_bucket, SPAN_SCHEMA)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   result: str = "repeats", whole_characters: bool = False) -> DataFrame:
    """``docs`` with a struct ``result``: ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Strings are compared on the texts as given, never across documents. Null texts count as
    empty. Rows without an id are left whole and match nothing; rows that share an id don't
    match each other. A range may start or end inside a character; its other bytes stay, unless
    ``whole_characters`` asks for bytes that are text.
    """
    id_, version, spans, own, packed = (free_name(docs, n) for n in ("_id", "_version", "_spans", "_own", "_packed"))
    found = repeated_spans(docs, id_col, text_col).groupBy(F.col("id").alias(id_), F.col("version").alias(version)).agg(
        F.collect_list(F.struct("begin", "end")).alias(spans))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found_ in zip(texts, ranges):
            raw, kept, at, n = expand(text.as_py()) if text.is_valid else b"", [], 0, 0
            end = -1
            for r in sorted((x["begin"], x["end"]) for x in found_.as_py() or ()):
                if r[0] > end:
                    n += 1
                    kept.append(raw[at:r[0]])
                end = at = max(end, r[1])
            kept.append(raw[at:])
            if whole_characters and n:
                kept = [part.decode("utf-8", "ignore").encode() for part in kept]
            removed = len(raw) - sum(map(len, kept))
            out.append((len(raw), removed, n, b"".join(kept)))
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["n_bytes", "n_removed", "n_spans", "kept"])

    # The text travels compressed; where only the result is used, it does not travel twice.
    rows = docs.withColumns({own: _version(F.col(text_col)), packed: compressed(F.col(text_col))})
    joined = rows.join(found, (F.col(id_col).cast("long") == F.col(id_)) & (F.col(own) == F.col(version)), "left")
    return joined.withColumn(result, cut(F.col(packed), F.col(spans))).drop(id_, version, spans, own, packed)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats text of documents with smaller ids, and a digest of what is left."""
    r = F.col("repeats")
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", r["n_bytes"].alias("n_bytes"), r["n_removed"].alias("n_removed"), r["n_spans"].alias("n_spans"),
        F.sha2(r["kept"], 256).alias("kept_sha256"))
