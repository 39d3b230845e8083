"""Turns raw documents into training sequences, one written stage after another.

``STAGES`` lists the stages in order. Each takes the documents that the one
before it kept and returns those that it keeps; the last returns the pieces of
the training sequences. ``run`` writes every stage's result to the shared
scratch folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import drop_leaked
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.queries import fold
from footfall.llm.repeated_text import without_repeats
from footfall.llm.text_tools import read_table, stored, tokenizer_file
from footfall.llm.toxicity import drop_toxic, fit_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    labels = read_table(spark, tables_dir, "labels").filter(fold(5) != 0)
    return drop_toxic(docs, fit_toxicity(docs, labels))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document, or place, already has."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
