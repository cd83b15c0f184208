"""From raw documents to training sequences: five stages, each working on what the last one kept.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes each result as
Parquet and reads it back as the next stage's input. All stages but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import packing, quality_model, quality_rules, repeats, similarity_join
from starcast.llm.common import free_name, stored
from starcast.sources.archive import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels under ``root``, takes for good ones."""
    name = free_name(docs, "_score")
    scored = quality_model.score(docs, quality_model.fit_on_labels(spark, root), result=name)
    return scored.where(F.col(name) >= 0.5).drop(name)


def keep_well_formed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    name = free_name(docs, "_rules")
    return quality_rules.judge(docs, result=name).where(F.col(name)["kept"]).drop(name)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    Rows that repeat an id are one document, and rows without an id belong to no group.
    """
    groups = similarity_join.near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that documents with smaller ids have; nothing left, no document."""
    name, absent = free_name(docs, "_repeats"), free_name(docs, "_absent")
    left = repeats.remove_repeats(docs.withColumn(absent, F.col("text").isNull()), result=name, whole_characters=True)
    # Exploded, the result is computed once; the filter below would otherwise ask for it a second time.
    left = left.withColumn(name, F.explode(F.array(name)))
    # Every text is taken from what is left of it, so that the original need not travel as well.
    cut = F.col(name)["n_removed"] > 0
    left = left.withColumn("text", F.when(~F.col(absent), F.decode(F.col(name)["kept"], "UTF-8")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")))
    return left.where(~cut | (F.trim("text") != "")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of the remaining documents, with their token ids."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
