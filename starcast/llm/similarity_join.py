"""Near-duplicate documents by an exact Jaccard join in metric space.

A document is the set of its word shingles; 1 - Jaccard similarity is a metric. Documents gather
in regions around pivots. A document joins the region of every pivot that a near duplicate of
it may share: two sets that are close enough agree in several of their smallest shingles, and
the smallest document that holds a shingle is the pivot of all that hold it. Documents that have
too few such shingles in common with others have no near duplicate and go nowhere.

Inside a region the join is recursive. Regions around new pivots, formed by the shingles that
are rarest in the region, part documents that only share a common passage. Otherwise pivots
split it into Voronoi cells by exact distance; a cell also takes the documents near its border
(by the triangle inequality none farther than twice the threshold beyond their own pivot can
matter). Small cells are compared in full.
Only links that connect separate groups are looked for, so many copies of one text cost no
more than a comparison with a pivot each. A region too large for one task is dealt into chunks
that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.llm.common import compressed, expand, stored
from starcast.llm.components import components
from starcast.sources.archive import read_table

BYTES_AT_ONCE = 1 << 20
CHUNK_DOCS = 4000
PIVOTS = 6
SMALL_CELL = 24
SHOWN_MORE = 16
WORTH_PARTING = 0.75  # of the comparisons among all

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


@dataclass(frozen=True)
class Likeness:
    """Two sets are near duplicates when 100 * |both| >= percent * |either|."""

    words: int = 5
    percent: int = 80

    @property
    def radius(self) -> float:
        return 1 - self.percent / 100

    def linked(self, both: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * both >= self.percent * (a + b - both)

    def signature(self, sizes: np.ndarray) -> np.ndarray:
        """How many of its smallest shingles each set shows.

        A near duplicate lacks at most (100 - percent) percent of a set's shingles. Sets that show
        ``agreed`` shingles more than that agree in as many of those that both show.
        """
        return np.where(sizes > 0, sizes + (-self.percent * sizes // 100) + self.agreed(sizes), 0)

    def agreed(self, sizes):
        """Grows with the size: one, and one more for every SHOWN_MORE shingles."""
        return 1 + sizes // SHOWN_MORE

    def least_agreed(self, size):
        """Shingles that a set of ``size`` shows in common with any near duplicate, the smallest included."""
        return 1 + F.floor(F.ceil(size * self.percent / 100) / SHOWN_MORE)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed distinct shingles of each text, sorted and end to end, and how many each text has.

    Words are parted by ASCII white space. A text with fewer words than a shingle has one
    shingle of all its words; one without words has none.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)  # texts are parted, and the last ends, by a space
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    space = _IS_SPACE[data]
    word_start = np.flatnonzero(~space & np.r_[True, space[:-1]])
    n_texts = len(raw)
    if not len(word_start):
        return np.empty(0, np.uint64), np.zeros(n_texts, np.int64)
    word_end = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    # Each byte's place in its word; only white space comes before the first word.
    place = np.arange(len(data)) - np.repeat(word_start, np.diff(np.r_[0, word_start[1:], len(data)]))
    longest = int((word_end - word_start).max())
    powers = np.multiply.accumulate(np.full(max(longest, 1), _STEP, np.uint64))
    terms = np.where(space, np.uint64(0), _BYTE[data] * powers[np.clip(place, 0, longest - 1)])
    word = _mix(np.add.reduceat(terms, word_start))
    text = np.searchsorted(text_ends, word_start, "right")
    n_words = np.bincount(text, minlength=n_texts)
    # Hashes of the shingles that start at each word; those that run past the text's end are dropped below.
    padded = np.concatenate([word, np.zeros(words, np.uint64)])
    left = (np.cumsum(n_words))[text] - np.arange(len(word))
    shingle = np.zeros(len(word), np.uint64)
    for k in range(words):
        shingle = np.where(left > k, _mix(shingle * _STEP + padded[k:k + len(word)]), shingle)
    first = left == n_words[text]
    kept = (left >= words) | (first & (n_words[text] < words))
    shingle, text = shingle[kept], text[kept]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])]
    return shingle[new], np.bincount(text[new], minlength=n_texts)


def _set_ids(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each sorted set; 0 for an empty one."""
    ends = np.cumsum(sizes)
    place = np.arange(len(flat)) - np.repeat(ends - sizes, sizes)
    total = np.r_[np.uint64(0), np.cumsum(_mix(flat + (place + 1).astype(np.uint64) * _STEP))]
    return np.where(sizes > 0, _mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)), 0).view(np.int64)


def _in_groups(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(group[-1] or "")
        if held >= BYTES_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


class _Groups:
    """Which documents of a region are known to be connected."""

    def __init__(self, n: int):
        self.of = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def connect(self, a: int, others: np.ndarray) -> None:
        for group in np.unique(self.of[others]):
            if group != self.of[a]:
                self.links.append((a, int(others[self.of[others] == group][0])))
                self.of[self.of == group] = self.of[a]


class RegionJoin:
    """Finds links that connect all near duplicates among a region's sets."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray, likeness: Likeness):
        self._flat, self._sizes, self._like = flat, sizes, likeness
        self._starts = np.cumsum(sizes) - sizes
        self.groups = _Groups(len(sizes))

    def _gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self._sizes[rows]
        ends = np.cumsum(size)
        at = np.repeat(self._starts[rows] - ends + size, size) + np.arange(ends[-1])
        return self._flat[at], ends - size

    def _distances(self, pivot: int, elements: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact distances of ``rows`` to ``pivot``; those near enough are connected."""
        own = self._flat[self._starts[pivot]:self._starts[pivot] + self._sizes[pivot]]
        found = own[np.minimum(np.searchsorted(own, elements), len(own) - 1)] == elements
        both = np.add.reduceat(found.astype(np.int64), starts)
        near = self._like.linked(both, self._sizes[pivot], self._sizes[rows])
        self.groups.connect(pivot, rows[near])
        return 1 - both / (self._sizes[pivot] + self._sizes[rows] - both)

    def _possible(self, rows: np.ndarray) -> np.ndarray:
        """Rows with enough shingles that some other row has as well."""
        while len(rows) > 1:
            elements, starts = self._gather(rows)
            order = np.argsort(elements, kind="stable")
            same = elements[order][1:] == elements[order][:-1]
            shared = np.zeros(len(elements), bool)
            shared[order] = np.r_[same, False] | np.r_[False, same]
            count = np.add.reduceat(shared.astype(np.int64), starts)
            kept = 100 * count >= self._like.percent * self._sizes[rows]
            if kept.all():
                return rows
            rows = rows[kept]
        return rows[:0]

    def _regions(self, rows: np.ndarray) -> list[np.ndarray]:
        """Regions of ``rows`` around the pivots of their rarest shingles; near duplicates share one."""
        elements, starts = self._gather(rows)
        sizes = self._sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, kind, count = np.unique(elements, return_inverse=True, return_counts=True)
        order = np.lexsort((kind, count[kind], owner))
        shown = np.arange(len(order)) - starts[owner] <= sizes[owner] + (-self._like.percent * sizes[owner] // 100)
        at = order[shown]
        at = at[count[kind[at]] > 1]
        pivot = np.full(len(count), len(rows))
        np.minimum.at(pivot, kind[at], owner[at])
        member = np.unique(pivot[kind[at]] * len(rows) + owner[at])
        cuts = np.flatnonzero(np.diff(member // len(rows))) + 1
        return [rows[part % len(rows)] for part in np.split(member, cuts) if len(part) > 1]

    def run(self, rows: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Links (row, row) that connect every pair of near duplicates among ``rows``."""
        todo = [np.arange(len(self._sizes)) if rows is None else rows]
        while todo:
            rows = self._possible(todo.pop())
            if len(rows) < 2 or (self.groups.of[rows] == self.groups.of[rows[0]]).all():
                continue
            elements, starts = self._gather(rows)
            if len(rows) <= SMALL_CELL:
                for pivot in rows:
                    self._distances(pivot, elements, starts, rows)
                continue
            regions = self._regions(rows)
            if sum(len(r) ** 2 for r in regions) <= WORTH_PARTING * len(rows) ** 2:
                todo.extend(regions)
                continue
            # Pivots far from each other; each is the row farthest from those before it.
            pivots, apart = [rows[0]], []
            while True:
                apart.append(self._distances(pivots[-1], elements, starts, rows))
                nearest = np.min(apart, axis=0)
                if len(pivots) == PIVOTS or nearest.max() == 0:
                    break
                pivots.append(rows[int(np.argmax(nearest))])
            apart = np.array(apart)
            cell = np.argmin(apart, axis=0)
            reach = nearest + 2 * self._like.radius + 1e-9
            cells = [rows[(cell == i) | (apart[i] <= reach)] for i in range(len(pivots)) if (cell == i).any()]
            if sum(len(c) ** 2 for c in cells) <= WORTH_PARTING * len(rows) ** 2:
                todo.extend(cells)
                continue
            # Nothing parts these rows: most are alike by now. Compare those outside the largest group with all
            # that they are still apart from.
            groups, count = np.unique(self.groups.of[rows], return_counts=True)
            for pivot in rows[self.groups.of[rows] != groups[np.argmax(count)]]:
                other = self.groups.of[rows] != self.groups.of[pivot]
                if other.any():
                    some = rows[other]
                    self._distances(pivot, *self._gather(some), some)
        return self.groups.links


def _describe(likeness: Likeness):
    """Per text: how many shingles, and a fingerprint of the set."""
    @F.arrow_udf("struct<n:long,set_id:long>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, ids = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for group in _in_groups(t.as_py() for t in texts):
            flat, size = shingle_sets(group, likeness.words)
            sizes.append(size)
            ids.append(_set_ids(flat, size))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(ids))], ["n", "set_id"])

    return describe


def _show(likeness: Likeness):
    """Rows (shingle, set_id) of every set's signature; a set repeated nearby is shown once."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _in_groups(t.as_py() for t in batch.column(0)):
                flat, sizes = shingle_sets(group, likeness.words)
                ids = _set_ids(flat, sizes)
                _, first = np.unique(ids, return_index=True)
                shown = likeness.signature(sizes[first])
                ends = np.cumsum(shown)
                at = np.repeat((np.cumsum(sizes) - sizes)[first] - ends + shown, shown) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays([pa.array(flat[at].view(np.int64)), pa.array(np.repeat(ids[first], shown))],
                                                 names=["shingle", "set_id"])
    return show


def _join_region(likeness: Likeness):
    def join(table: pa.Table) -> pa.Table:
        texts = (expand(t.as_py()).decode() for t in table.column("text"))
        flat, sizes = map(np.concatenate, zip(*(shingle_sets(group, likeness.words) for group in _in_groups(texts))))
        ids = _set_ids(flat, sizes)
        wanted = table.column("set_id").to_numpy()
        # Rows that share an id with another text may have brought that text's set along.
        _, rows = np.unique(np.where(ids == wanted, ids, 0), return_index=True)
        rows = rows[ids[rows] == wanted[rows]]
        if not np.isin(wanted, ids[rows]).all():
            raise ValueError("a set of shingles came without its text")
        links = RegionJoin(flat, sizes, likeness).run(rows)
        return pa.table({"a": pa.array(ids[[a for a, _ in links]] if links else [], pa.int64()),
                         "b": pa.array(ids[[b for _, b in links]] if links else [], pa.int64())})
    return join


def near_duplicates(docs: DataFrame, likeness: Likeness = Likeness(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every document that has an id.

    ``component_id`` is the smallest id that links lead to, the document's own included. Equal
    sets are linked; documents without words are linked with nothing. Shingles are compared by
    64-bit hashes. Rows that repeat an id appear as often as they are given.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = stored(texts.select("id", _describe(likeness)(F.col("text")).alias("s")).select("id", "s.*"), "shingles")
    # Copies collapse to one set, which the smallest of their ids stands for.
    sets = stored(known.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n")), "sets")
    shown = stored(texts.select("text").mapInArrow(_show(likeness), "shingle long, set_id long"), "shown")
    pivots = stored(shown.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last"))
                    .where("pivot < last").drop("last"), "pivots")
    # Near duplicates agree in ``least`` shown shingles. So a set may leave out the regions that it has fewest
    # shingles in, less than half of that number together: one that both keep remains.
    near = shown.join(pivots, "shingle").groupBy("set_id", "pivot").agg(F.count("*").alias("agreed"))
    own = Window.partitionBy("set_id").orderBy("agreed", "pivot")
    least = likeness.least_agreed(F.col("n"))
    regions = stored(near.withColumns({"so_far": F.sum("agreed").over(own),
                                       "all": F.sum("agreed").over(Window.partitionBy("set_id"))}).join(sets, "set_id")
                     .where((F.col("all") >= least) & (2 * F.col("so_far") > least - 1)).select("id", "set_id", "pivot"), "regions")
    chunks = (regions.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1")
              .select("pivot", F.ceil(F.col("members") / CHUNK_DOCS).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("set_id"), F.col("chunks")).cast("int")
    # A chunk meets itself and every other one: it goes to each pair that it is part of.
    met = regions.join(chunks, "pivot").select("id", "set_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(
            "pivot", F.least(c, chunk).alias("low"), F.greatest(c, chunk).alias("high")))).alias("cell"))
    members = met.groupBy("id", "set_id").agg(F.collect_list("cell").alias("cells"))
    placed = (texts.where(F.col("text").isNotNull()).select("id", compressed(F.col("text")).alias("text")).join(members, "id")
              .select("set_id", "text", F.explode("cells").alias("cell")))
    links = placed.groupBy("cell").applyInArrow(_join_region(likeness), "a long, b long")

    joined = components(stored(links, "links"))
    named = sets.join(joined, sets["set_id"] == joined["node"], "left").select(
        "set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = stored(named.join(smallest, "component").select("set_id", "component_id"), "set-components")
    return known.join(labels, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by at least 85 percent."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), Likeness(4, 85))
