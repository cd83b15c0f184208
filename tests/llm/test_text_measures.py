"""Quality rules against counts made in plain Python, and the classifier on held-out documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import quality_model, quality_rules

SCHEMA = "doc_id long, text string"


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict = {}
    for k in range(len(words) - 7):
        places.setdefault(tuple(words[k:k + 8]), []).append(k)
    covered = {i for at in places.values() if len(at) > 1 for k in at for i in range(k, k + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), failed)


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    words = ["a", "bé", "c#", "|", "DD", "the", "of"]
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "a " * 40, "x\x0by\x0cz\x85w é\xa0ü", "\n\nline\nline\n line\n"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(5, 90)))
              for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = quality_rules.judge(docs.union(docs.limit(3))).select("doc_id", "quality_rules.*").collect()
    assert len(got) == len(texts) + 3
    for r in got:
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed")) == plain_counts(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert r["kept"] == (not r["base_failed"] and not r["failed"])


def test_rules_keep_prose_and_name_what_fails(spark):
    prose = "The river was low in the summer and the boats lay on the sand for weeks, so we walked to the village."
    rows = [(1, prose), (2, " ".join(w + "###" for w in prose.split())), (3, prose.upper())]
    got = {r["doc_id"]: r["quality_rules"] for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1]["kept"]
    assert "symbols_per_word" in got[2]["failed"] and not got[2]["kept"]
    assert "shouted_word_ratio" in got[3]["failed"]


def test_rules_need_no_python(spark):
    docs = spark.createDataFrame([(1, "x")], "quality_rules string, text string")
    judged = quality_rules.judge(docs)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert judged.columns == ["quality_rules", "text"]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    counts = np.array([1, 3, 2])
    x, labels = rng.normal(size=(6, quality_model.FEATURES)), np.array([0.0, 1.0, 1.0])
    model = quality_model.fit([], np.array([]))
    model.score[:] = rng.normal(size=len(model.score))

    def loss():
        p = model.forward(x, counts)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weights, gradient in zip(model.weights(), model.gradients(x, counts, labels)):
        at = tuple(s // 2 for s in weights.shape)
        before = weights[at]
        weights[at] = before + 1e-5
        up = loss()
        weights[at] = before - 1e-5
        down = loss()
        weights[at] = before
        assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_classifier_on_held_out_documents(spark, data_dir):
    root = str(data_dir / "sf0.1")
    scored = quality_model.document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    rows = scored.join(labels, "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    right = sum(r["quality"] == r["predicted"] for r in rows) / len(rows)
    good_kept = [r["predicted"] for r in rows if r["quality"] == 1]
    assert right > 0.95 and sum(good_kept) / len(good_kept) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_classifier_takes_odd_rows(spark):
    model = quality_model.fit([], np.array([]))
    rows = [(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "x" * 300_000, "c"), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = quality_model.score(docs, model)
    assert got.columns == ["doc_id", "text", "score"]
    assert [r["score"] for r in got.collect()] == [0.5] * 5
    assert quality_model.score(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.train(docs, labels).bias[0] == 0
    assert quality_model.score(docs, quality_model.train(docs, labels), result="p").where(F.col("p") == 0.5).count() == 5


def test_a_text_is_encoded_alike_in_any_company():
    texts = ["", "ab", "abcabcabc" * 400, None, "é", "x" * 17, "abc"]
    together, counts = quality_model.encode_passages(texts)
    alone = [quality_model.encode_passages([t])[0] for t in texts]
    assert [len(x) for x in alone] == counts.tolist()
    assert np.array_equal(together, np.concatenate(alone))


@pytest.mark.parametrize("prose", [
    "Latem rzeka była płytka i łodzie leżały na piasku przez wiele tygodni, więc szliśmy do wsi pieszo, bo to nie jest daleko od nas.",
    "Летом река обмелела, и лодки неделями лежали на песке, так что мы ходили в деревню пешком, потому что это не так далеко от нас.",
    "Yazın nehir alçaktı ve tekneler haftalarca kumda yattı, bu yüzden köye yürüyerek gittik çünkü orası bizim için çok uzak bir yer değildi."])
def test_rules_keep_prose_of_further_languages(spark, prose):
    assert quality_rules.judge(spark.createDataFrame([(1, prose)], SCHEMA)).first()["quality_rules"]["kept"]
