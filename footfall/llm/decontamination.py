"""Finds benchmark passages in training documents, also where words were exchanged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.text_tools import ascii_lower, hold_caches, remix, shorten, stored, texts_of, whole_text, words_of

# Words at the positions marked 1 are hashed, those at 0 may differ.
SEED_MASKS = ("1110111", "11011011", "110010111")
# Matching words that make an overlap, and words of the shortest passage looked for.
LEAST_MATCHES = 10
SHORTEST_PASSAGE = 8
# What a differing word takes from the run of matches around it.
MISMATCH = 2
FILTER_BITS = 1 << 24
EDGES = "\"'.,;:!?()[]"


class WordHashes(dict):
    """64-bit hash of each word without the punctuation at its ends."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxh3_64_intdigest(word.strip(EDGES))
        return value

    def of(self, text: str) -> np.ndarray:
        shorten(self)
        words = words_of(ascii_lower(text))
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_HASHES = WordHashes()


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, the hash at every start that has room for it."""
    found = []
    for number, mask in enumerate(SEED_MASKS, 1):
        starts = max(len(words) - len(mask) + 1, 0)
        total = np.full(starts, number, dtype=np.uint64)
        for place, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + starts]
        found.append(remix(total))
    return found


def best_overlap(passage: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start in ``words``, length and matches of the best run with the passage laid at ``shift``."""
    first, last = max(-shift, 0), min(len(passage), len(words) - shift)
    if last <= first:
        return 0, 0, 0
    same = passage[first:last] == words[first + shift : last + shift]
    sums = np.r_[0, np.cumsum(np.where(same, 1, -MISMATCH))]
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    begin = int(sums[: end + 1].argmin())
    return first + shift + begin, end - begin, int(same[begin:end].sum())


def _passage_seeds(benchmark: DataFrame) -> DataFrame:
    """``item_id, passage`` (word hashes) and ``seeds`` of each distinct passage long enough."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold_caches(_HASHES)
        for batch in batches:
            ids, passages, seeds = [], [], []
            for item, text in zip(batch.column("item_id").to_pylist(), texts_of(batch)):
                words = _HASHES.of(text)
                if len(words) >= SHORTEST_PASSAGE:
                    ids.append(item)
                    passages.append(words.tobytes())
                    seeds.append([
                        {"seed": int(h), "place": i}
                        for hashes in seed_hashes(words) for i, h in enumerate(hashes.view(np.int64))
                    ])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(passages, pa.binary()),
                pa.array(seeds, pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int32())]))),
            ], names=["item_id", "passage", "seeds"])

    return (
        benchmark.select(F.col("item_id").cast("long"), whole_text().alias("text")).distinct()
        .mapInArrow(hashed, "item_id long, passage binary, seeds array<struct<seed:long,place:int>>")
    )


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bits of the seeds' hashes: two megabytes, however many passages there are."""
    bit = F.expr(f"seed & {FILTER_BITS - 1}") + 1
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in seeds.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    ).collect():
        part = np.frombuffer(row.bits, dtype=np.uint8)
        bits[(row.bucket - 1) * 4096 :][: len(part)] = part
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of the texts in ``docs`` (``doc_id, text``) with those in ``benchmark`` (``item_id, text``).

    Returns one row per document and passage: ``doc_id``, ``item_id``,
    ``start_word``, ``n_words`` and ``n_matched`` of the best overlap. Words are
    compared without case and outer punctuation. An overlap has at least
    ``LEAST_MATCHES`` matching words, or all words of a shorter passage, and a
    differing word is worth two matching ones.

    Seeds of all documents are joined to the passages' seeds. A fixed-size bit
    filter drops most seeds that no passage has before they are shuffled; those
    it lets through by chance find no partner in the join.

    Null and empty texts, and passages under ``SHORTEST_PASSAGE`` words, match
    nothing. Repeated rows count once, empty tables give no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    passages = stored(_passage_seeds(benchmark), "passages")
    # Where a seed repeats inside a passage, its first place stands for all.
    seeds = passages.select("item_id", F.inline("seeds")).groupBy("seed", "item_id").agg(F.min("place").alias("place"))
    bits = spark.sparkContext.broadcast(_seed_filter(seeds))
    longest = passages.agg(F.max(F.octet_length("passage"))).first()[0] or 0
    reach = longest // 8

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold_caches(_HASHES)
        known = bits.value
        for batch in batches:
            ids, starts, windows, hits = [], [], [], []
            for document, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                words = _HASHES.of(text)
                found = []
                for hashes in seed_hashes(words):
                    bit = hashes & np.uint64(FILTER_BITS - 1)
                    places = np.flatnonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    found += zip(places.tolist(), hashes[places].view(np.int64).tolist())
                found.sort()
                # Seeds near each other share the stretch of words that they are verified on.
                last = None
                for place, seed in found:
                    if last is None or place - last > reach:
                        ids.append(document)
                        starts.append(max(place - reach, 0))
                        windows.append(None)
                        hits.append([])
                    last = place
                    hits[-1].append({"seed": seed, "place": place})
                    windows[-1] = (words, place + reach + 1)
            for i, (words, end) in enumerate(windows):
                windows[i] = words[starts[i] : end].tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(windows, pa.binary()),
                pa.array(hits, pa.list_(pa.struct([("seed", pa.int64()), ("place", pa.int32())]))),
            ], names=["doc_id", "first", "words", "hits"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "item_id", "first", "shift", "words", "passage")]
            for document, item, first, shift, words, passage in zip(*columns):
                passage = np.frombuffer(passage, np.uint64)
                start, size, matched = best_overlap(passage, np.frombuffer(words, np.uint64), shift - first)
                if matched >= min(LEAST_MATCHES, len(passage)):
                    rows.append((document, item, first + start, size, matched))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(column), pa.int64()) for column in (zip(*rows) if rows else [[]] * 5)],
                names=["doc_id", "item_id", "start_word", "n_words", "n_matched"],
            )

    found = stored(
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
        .mapInArrow(regions, "doc_id long, first int, words binary, hits array<struct<seed:long,place:int>>"),
        "seed-hits",
    )
    votes = (
        found.select("doc_id", "first", F.inline("hits"))
        .join(seeds.withColumnRenamed("place", "passage_place"), "seed")
        .select("doc_id", "first", "item_id", (F.col("place") - F.col("passage_place")).alias("shift")).distinct()
    )
    overlaps = (
        votes.join(found.select("doc_id", "first", "words"), ["doc_id", "first"])
        .join(passages.select("item_id", "passage"), "item_id")
        .mapInArrow(verify, "doc_id long, item_id long, start_word long, n_words long, n_matched long")
    )
    best = F.max_by(F.struct("start_word", "n_words", "n_matched"), F.struct("n_matched", -F.col("start_word")))
    return overlaps.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, all columns kept."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
