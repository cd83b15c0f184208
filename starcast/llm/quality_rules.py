"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Each rule bounds one ratio of a text (length, symbols, stop words, lines). The whole table
becomes column expressions of a single projection: no user functions, no shuffle, and every
text is judged whole and on its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.common import WORD_BREAK, let
from starcast.sources.archive import read_table

# Function words, frequent in any running text, matched in lower case: English, German, French, Spanish, Italian,
# Portuguese, Dutch, Swedish, Danish, Polish, Czech, Turkish, Finnish, Hungarian, Romanian, Indonesian, Vietnamese,
# Russian, Ukrainian, Greek, Arabic, Persian and Hindi.
STOP_WORDS = (
    "the of and to in is that for it with as was be by on are this "
    "der die und das den von zu mit ist des nicht ein eine auf "
    "le la les de et des un une que est pour qui dans "
    "el los las y en del se por con para no su "
    "il di che è per non sono della "
    "do da em um uma não os dos "
    "het een van niet dat op te zijn "
    "och att det som på är av "
    "og at er til af ikke "
    "nie na się jest że przez "
    "je že pro jako jsou "
    "ve bir bu için ile olarak "
    "ja on ei että oli "
    "és hogy egy nem az "
    "și care este nu cu "
    "yang dan di untuk dengan "
    "và của là có trong "
    "не на что как это по из "
    "та що не на як "
    "και το να της του "
    "في من على أن إلى "
    "در به از که این "
    "के है में की और"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high`` (an open end is None)."""

    measure: str
    low: float | None = None
    high: float | None = None


# Bounds in use for web text: well-formed prose lies far inside each of them.
RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.3),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
    Rule("shouted_word_ratio", None, 0.3),
)

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _repeated_words(words: Column) -> Column:
    """Words that lie in a WINDOW-word run found at least twice in the text.

    Runs are compared by 64-bit hash. Sorting (hash, position) pairs puts equal runs side
    by side; only texts with a repeat pay for that sort.
    """
    n = F.size(words)

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(pairs, lambda p: let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, k: (F.get(p, k - 1)["h"].eqNullSafe(x["h"]))
                         | (F.get(p, k + 1)["h"].eqNullSafe(x["h"]))),
                lambda x: x["i"])),
            # Each repeated run adds the words up to the next repeated run, at most its own length.
            lambda at: F.aggregate(
                F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))),
                F.lit(0), lambda total, x: total + x)))

    def joined(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long: each run with the one that starts ``step`` words later."""
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        runs = joined(runs, step)
    return F.when(n <= WINDOW, 0).otherwise(let(F.slice(runs, F.lit(1), n - (WINDOW - 1)), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def _measure(text: Column, words: Column, lines: Column) -> Column:
    """The struct of every count that rules and reports use, for one text."""
    n_words = F.size(words).cast("long")
    has_word = r"[^\x20\x09-\x0D]"
    filled = F.filter(lines, lambda x: x.rlike(has_word))
    return let(filled, lambda f: F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(f).cast("long").alias("n_lines"),
        (F.size(f) - F.size(F.array_distinct(f))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit(r"[A-ZÀ-ÖØ-Þ]{2,}")).cast("long").alias("n_shouted"),
        F.size(F.filter(f, lambda x: x.rlike(r"^\s*[-*•]"))).cast("long").alias("n_bullets"),
        F.size(F.filter(f, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).cast("long").alias("n_ellipses"),
    ))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _measures(m: Column) -> dict[str, Column]:
    """The measures that rules can name, over the struct of counts."""
    return {
        "mean_word_length": _ratio(m["word_chars"], m["n_words"]),
        "symbols_per_word": _ratio(m["n_symbols"], m["n_words"]),
        "stop_word_ratio": _ratio(m["n_stop_words"], m["n_words"]),
        "duplicate_line_ratio": _ratio(m["n_dup_lines"], m["n_lines"]),
        "bullet_line_ratio": _ratio(m["n_bullets"], m["n_lines"]),
        "ellipsis_line_ratio": _ratio(m["n_ellipses"], m["n_lines"]),
        "shouted_word_ratio": _ratio(m["n_shouted"], m["n_words"]),
    }


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
          result: str = "quality_rules") -> DataFrame:
    """``docs`` with one more column: a struct of counts, ``base_failed``, ``failed`` and ``kept``.

    ``failed`` lists the rules of the table that the text breaks. A null text counts as empty;
    an empty text has no words and fails the base rule. Repeated rows are judged alike. Stop words
    of the languages named at STOP_WORDS count; pass ``rules`` without that rule for texts in others,
    and note that scripts without spaces between words have too few words to pass. The result column
    replaces an existing column of that name; all others pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = let(text, lambda t: let(
        F.array_remove(F.split(t, WORD_BREAK), ""), lambda w: _measure(t, w, F.split(t, "\n"))))

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        measures = _measures(m)
        broken = []
        for r in rules:
            value = measures[r.measure]
            out = F.lit(False)
            if r.low is not None:
                out = out | (value < r.low)
            if r.high is not None:
                out = out | (value > r.high)
            broken.append(F.when(out, F.lit(r.measure)))
        failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                        base.alias("base_failed"), failed.alias("failed"))

    judged = let(counts, lambda m: let(verdict(m), lambda v: v.withField(
        "kept", ~v["base_failed"] & (F.size(v["failed"]) == 0))))
    return docs.withColumn(result, judged)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the rules for every document."""
    judged = judge(read_table(spark, root, "documents").select("doc_id", "text"))
    q = F.col("quality_rules")
    return judged.select("doc_id", *[q[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")])
