"""Helpers shared by the text operators: columns, tokenizers and scratch tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from footfall.session import scratch_path

# Characters that tokenizers join to one token or run when they follow letters.
PUNCTUATION = ".,;:!?#*$%&|"
# Words that a cache in a Python worker holds before it is shortened.
CACHED_WORDS = 100_000


def whole_text(column: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: str) -> list[str]:
    """Runs of characters other than ASCII white space."""
    # Bytes split at exactly these characters, strings at many more.
    joined = b" ".join(text.encode().split()).decode()
    return joined.split(" ") if joined else []


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only, as other letters can change their length."""
    return text.encode().lower().decode()


def stored(frame: DataFrame, label: str, *folders: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder, in ``folders`` by these columns, and read it back.

    Later steps then restart from the written table when an executor is lost,
    and a frame that several steps use is computed once.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.partitionBy(*folders).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """One tokenizer per Python worker and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


_AS_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def run_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Ids of a run that the tokenizer's own splitting would leave whole.

    Calling the byte-level model directly skips the splitting and the offsets,
    which take most of the time of a single word.
    """
    tokenize = tokenizer.model.tokenize

    def encode(run: str) -> list[int]:
        if run.isascii():
            run = run.replace(" ", "\u0120")  # how byte-level vocabularies write a space
        else:
            run = _AS_BYTES.pre_tokenize_str(run)[0][0]
        return [token.id for token in tokenize(run)]

    return encode


_HELD: list[dict] = []


def hold_caches(*caches: dict) -> None:
    """Empty the word caches that other operators left in this Python worker.

    Spark reuses its workers from job to job, so the caches of a whole chain of operators
    would otherwise add up. Emptying one changes no result. What Arrow still keeps of earlier
    batches goes back to the system too.
    """
    for held in _HELD:
        if not any(held is cache for cache in caches):
            held.clear()
    _HELD[:] = caches
    pa.default_memory_pool().release_unused()


def shorten(cache: dict, limit: int = CACHED_WORDS) -> None:
    """Drop the later half of a word cache that holds more than ``limit`` words.

    Frequent words come early in any text, so they stay, and a small cache answers almost as
    often as a large one.
    """
    if len(cache) > limit:
        for word in list(islice(reversed(cache), len(cache) // 2)):
            del cache[word]


class PieceCache(dict):
    """Remembers what ``encode`` gives for a piece of text.

    Words repeat so often that a lookup replaces almost every call of the
    tokenizer. ``trim`` shortens the cache once it holds ``limit`` pieces, which
    bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[str], Any], limit: int = CACHED_WORDS):
        super().__init__()
        self._encode = encode
        self._limit = limit
        self._endings: dict[str, Any] = {}

    def __missing__(self, piece: str) -> Any:
        # A tokenizer that splits letters from punctuation gives the same for
        # "word," as for "word" followed by ",".
        stem = piece.rstrip(PUNCTUATION)
        if stem != piece and stem.isalpha():
            ending = piece[len(stem) :]
            if ending not in self._endings:
                self._endings[ending] = self._encode(ending, True)
            value = self[stem] + self._endings[ending]
        else:
            value = self._encode(piece, False)
        self[piece] = value
        return value

    def clear(self) -> None:
        super().clear()
        self._endings.clear()

    def trim(self) -> None:
        shorten(self, self._limit)
        shorten(self._endings, self._limit)


def arrow_rows(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Apply ``function`` to each Arrow batch of a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield function(batch)

    return run


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    return [text or "" for text in batch.column(column).to_pylist()]


def remix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
