"""Corpus preparation over a folder of tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import find_leaks
from footfall.llm.language_model import score_documents
from footfall.llm.license_scan import scan_licenses
from footfall.llm.main_text import extract_main_text
from footfall.llm.near_duplicates import near_duplicate_groups
from footfall.llm.packing import pack_documents, piece_digests
from footfall.llm.quality_rules import judge_quality
from footfall.llm.repeated_text import removal_digests, remove_repeats
from footfall.llm.text_tools import read_table, tokenizer_file
from footfall.llm.token_counts import document_token_counts
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.session import scratch_path


def fold(parts: int) -> Column:
    """Deals documents into ``parts`` folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, learnt from six of seven folds."""
    documents = read_table(spark, tables_dir, "documents")
    return score_documents(documents, fold(7) == 2, tokenizer_file("word_bpe_49k.json"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages found earlier in the corpus."""
    return removal_digests(remove_repeats(read_table(spark, tables_dir, "documents")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are prose worth keeping, with the counts behind the verdict."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four of five folds."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(fold(5) != 0)
    held_out = (fold(5) == 0).alias("held_out")
    return score_toxicity(documents, fit_toxicity(documents, labels)).select("doc_id", held_out, "score", "predicted")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, counted once per distinct content."""
    return document_token_counts(
        read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "token-counts")
    )


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages that documents contain."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
