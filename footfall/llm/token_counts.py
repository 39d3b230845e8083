"""Token counts per document, remembered by content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.text_tools import PieceCache, hold_caches, load_tokenizer, run_encoder, texts_of, whole_text

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"
BATCH_ROWS = 256


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: any change of it starts new counts."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


@lru_cache(maxsize=4)
def _counts(path: str) -> PieceCache:
    tokenizer = load_tokenizer(path)
    encode_run = run_encoder(tokenizer)

    def count(piece: str, _: bool) -> int:
        if piece.isascii() and piece.isalpha():
            return len(encode_run(piece.lower()))
        return len(tokenizer.encode(piece, add_special_tokens=False).ids)

    return PieceCache(count)


def count_tokens(text: str, path: str) -> int:
    """Tokens of a text for a tokenizer that lower-cases and drops white space.

    No token reaches across white space, so the count is the sum over words.
    """
    return sum(map(_counts(path).__getitem__, text.replace("\n", " ").split(" ")))


def cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """The stored counts; an unused folder holds none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_path)


def document_token_counts(
    docs: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 2048
) -> DataFrame:
    """Count the tokens of every text in ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens). Texts are keyed by a digest of their content,
    with all white space read as spaces, and by the tokenizer's version. Only
    contents without a stored count are encoded, each once however many copies
    it has, and their counts are appended to ``cache_path``. A lost write or two
    jobs at once can store a count twice; readers take one.

    A null text counts as empty and has no tokens. Repeated rows are returned
    as often as they come, an empty table gives no rows, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    texts = docs.select("doc_id", whole_text().alias("text"))
    content = F.trim(F.regexp_replace("text", "[\\x09-\\x0D]", " "))
    keyed = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(content, 256).alias("digest"))
    stored = cached_counts(spark, cache_path).filter(F.col("tokenizer") == version)
    missing = (
        keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        .join(stored, "digest", "left_anti")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        hold_caches(_counts(tokenizer_path))
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                counts = [count_tokens(text, tokenizer_path) for text in texts_of(part)]
                _counts(tokenizer_path).trim()
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                    names=["digest", "tokenizer", "n_tokens"],
                )

    texts.join(missing, "doc_id").select("digest", "text").mapInArrow(encode, CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)

    counts = (
        cached_counts(spark, cache_path).filter(F.col("tokenizer") == version)
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
