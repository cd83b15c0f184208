"""Finding text of test questions and answers in a corpus.

All windows of consecutive words of the test items go into one Aho-Corasick automaton. Words are
normalised (letters a to z in lower case, punctuation and white space dropped) and stand in the
automaton as one character each, so a document is scanned once, word by word, for all items
together. Matches come back as places in the text as it was before normalisation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import free_name, stored
from starcast.sources.archive import read_table

WINDOW_WORDS = 10
# Words of test items in one automaton, which then takes a few hundred megabytes at most.
AUTOMATON_WORDS = 400_000
SECTION_WORDS = 512

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What lies between words: ASCII characters other than digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same on UTF-8 bytes: word bytes in lower case, any other byte a space.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = ("struct<n_words: long, n_hit: long, items: array<string>, words: array<struct<first: int, last: int>>, "
         "spans: array<struct<start: int, end: int>>>")
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                    ("words", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


class WindowAutomaton:
    """Every window of the given sections of test items, ready to scan texts."""

    def __init__(self, sections: Iterable[tuple[str, str]], window: int):
        """``sections``: (item, words with a space between them); one shorter than a window is a window itself."""
        self._letters: dict[bytes, str] = {}
        items: dict[str, set[str]] = {}
        for item, section in sections:
            letters = "".join(map(self._letter, section.encode().split(b" ")))
            for i in range(max(1, len(letters) - window + 1)):
                items.setdefault(letters[i:i + window], set()).add(item)
        self._automaton = ahocorasick.Automaton()
        for letters, found in items.items():
            self._automaton.add_word(letters, (len(letters), tuple(found)))
        self._automaton.make_automaton()

    def _letter(self, word: bytes) -> str:
        """The character that stands for a word; surrogates are left out, 0 stands for all unknown words."""
        n = len(self._letters) + 1
        return self._letters.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def scan(self, text: str) -> tuple[int, list[tuple[int, int, tuple[str, ...]]]]:
        """How many words ``text`` has, and (first word, last word, items) of every window found."""
        words = text.encode().translate(_NORMAL).split()
        if not self._letters:
            return len(words), []
        letters = "".join(map(self._letters.get, words, repeat("\0")))
        return len(words), [(end - n + 1, end, items) for end, (n, items) in self._automaton.iter(letters)]


def _joined(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words that overlap or touch, as one each."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _found(text: str | None, earlier: dict | None, automaton: WindowAutomaton) -> dict:
    """What ``text`` shares with the items of ``automaton``, together with what was found before."""
    n_words, matches = automaton.scan(text or "")
    items = {item for _, _, found in matches for item in found}
    runs = [(first, last) for first, last, _ in matches]
    if earlier:
        items.update(earlier["items"])
        runs += [(run["first"], run["last"]) for run in earlier["words"]]
    runs = _joined(runs)
    places = [m.span() for m in _WORD.finditer(text)] if runs else []
    return {"n_words": n_words, "n_hit": sum(last - first + 1 for first, last in runs), "items": sorted(items),
            "words": [{"first": first, "last": last} for first, last in runs],
            "spans": [{"start": places[first][0], "end": places[last][1]} for first, last in runs]}


def _scanner(automaton: Broadcast):
    """A function of the text and of what was found in it before."""
    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield pa.array([_found(t.as_py(), e.as_py(), automaton.value) for t, e in zip(texts, earlier)], _FOUND)

    return scan


def item_sections(items: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """The words of every test item in sections that hold each window once; items without words have none."""
    words = F.filter(F.split(F.translate(text_col, CAPITALS, SMALL), GAP), lambda w: w != "")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(SECTION_WORDS))
    return (items.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start"))
            .select("item", "start", F.slice("words", F.col("start") + 1, SECTION_WORDS + window - 1).alias("words"))
            .select("item", "start", F.size("words").alias("n"), F.array_join("words", " ").alias("section")))


def find_overlap(docs: DataFrame, items: DataFrame, result: str = "overlap", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                 automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with what each whole text shares with test items.

    A document word is hit if it lies in an occurrence of ``window`` consecutive words of an item,
    or of a whole item with fewer words. The new column ``result`` (replacing one of that name)
    holds ``n_words``, ``n_hit``, the ``items`` found (as strings, sorted), and the hit passages as
    ``words`` (first and last word, from 0) and ``spans`` (character offsets in the text, end
    excluded). Null and empty texts have no words; items without an id or words find nothing; rows
    that repeat are judged alike.

    The items' words are counted first. Beyond ``automaton_words`` they are dealt over several
    automata, and the documents are scanned once for each.
    """
    spark = docs.sparkSession
    sections = stored(item_sections(items, window, item_col, item_text_col), "item-sections")
    parts = max(1, -(-(sections.agg(F.sum("n")).first()[0] or 0) // automaton_words))
    part_of = F.pmod(F.xxhash64("item", "start"), F.lit(parts))
    earlier = free_name(docs, "_earlier")
    out = docs.drop(result).withColumn(earlier, F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = sections.where(part_of == part).select("item", "section").collect()
        automaton = spark.sparkContext.broadcast(WindowAutomaton(map(tuple, rows), window))
        out = out.withColumn(earlier, _scanner(automaton)(text_col, earlier))
        if part < parts - 1:
            # Written in between, so that a worker holds one automaton at a time.
            out = stored(out, "overlap-so-far")
    return out.withColumnRenamed(earlier, result)


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those that also stand in the benchmark, and a digest of the items concerned."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = F.col("overlap")
    return find_overlap(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"))
