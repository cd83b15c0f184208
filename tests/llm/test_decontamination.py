"""Overlap with test items against a search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest

from starcast.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(text: str | None, items: list[tuple], window: int) -> tuple[int, list[int], list[str]]:
    """Words, the places of those hit, and the items found."""
    words, hit, found = WORD.findall(lower(text or "")), set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text or ""))
        if item is None or not own:
            continue
        for i in range(max(1, len(own) - window + 1)):
            part = own[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def made_up_tables() -> tuple[list, list]:
    """Texts of few different words, so that windows recur, and items cut from them."""
    rng = random.Random(5)
    words = ["Eins", "zwei,", "DREI", "été", "ÉTÉ", "x1", "x-1", "..", "東京", "a"]
    texts = [rng.choice([" ", "\n", " -- "]).join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    items = [(i, rng.choice(texts)[rng.randint(0, 20):]) for i in range(25)]
    items += [(90, None), (91, ""), (92, "..."), (None, texts[0]), (93, "drei"), (93, "東京 x 1"), (10, items[10][1])]
    docs = [*texts, None, "", "?!", texts[3], "drei", "Drei " * 3000]
    return [(i % 100, t, "kept") for i, t in enumerate(docs)], items


@pytest.mark.parametrize("automaton_words", [decontamination.AUTOMATON_WORDS, 200])
def test_overlap_equals_a_search_of_every_window(spark, automaton_words):
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows, "doc_id long, text string, overlap string").repartition(3)
    found = decontamination.find_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), window=4,
                                         automaton_words=automaton_words).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    answers = {text: expected(text, items, 4) for _, text, _ in rows}
    assert any(hit and len(hit) < n for n, hit, _ in answers.values())
    for r in found:
        n_words, hit, names = answers[r["text"]]
        overlap = r["overlap"]
        assert (overlap["n_words"], overlap["n_hit"], overlap["items"]) == (n_words, len(hit), names)
        assert [i for run in overlap["words"] for i in range(run["first"], run["last"] + 1)] == hit
        passages = [WORD.findall(lower(r["text"][s["start"]:s["end"]])) for s in overlap["spans"]]
        words = WORD.findall(lower(r["text"] or ""))
        assert [w for p in passages for w in p] == [words[i] for i in hit]


def test_long_items_keep_every_window(spark):
    words = [f"w{i}" for i in range(3 * decontamination.SECTION_WORDS + 7)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(words[i:i + 10])) for i in range(len(words) - 8)], "doc_id long, text string")
    hits = {r["doc_id"]: r["overlap"]["n_hit"] for r in decontamination.find_overlap(docs, items).collect()}
    assert hits == {i: 10 if i + 10 <= len(words) else 0 for i in range(len(words) - 8)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_overlap(docs, items).first()["overlap"]["n_words"] == 2
    assert decontamination.find_overlap(docs.limit(0), items).count() == 0
