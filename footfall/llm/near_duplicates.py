"""Groups of near-duplicate documents by b-bit MinHash and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.components import connected_components
from footfall.llm.text_tools import ascii_lower, hold_caches, remix, shorten, stored, texts_of, whole_text, words_of

SHINGLE_WORDS = 5
# Two documents are linked when their shingle sets overlap by this many hundredths.
LEAST_PERCENT = 75
HASHES = 256
# A pair of similarity 0.75 misses all bands once in 200,000 times.
BANDS, BAND_ROWS = 32, 4
KEPT_BITS = 4
# Pairs estimated below this are not compared in full: 2.8 standard errors under 0.75.
LEAST_ESTIMATE = 0.67
BLOCK = 256
# Parts of the hash range whose smallest values make the finer sketch, and pairs checked by it at once.
PARTS, CHECKED = 1024, 4096
_NIBBLE = 0x1111111111111111
_FACTORS = (remix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


class _Words(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxh3_64_intdigest(word)
        return value


_WORDS = _Words()


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five lower-cased words.

    A shorter text is one shingle, a text without words has none.
    """
    shorten(_WORDS)
    words = words_of(ascii_lower(text))
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + len(total)]
    return np.unique(remix(total))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    small = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for first in range(0, len(small), 512):
        np.minimum(least, (small[first : first + 512, None] * _FACTORS).min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, sixteen to a 64-bit integer."""
    bits = (least & np.uint32((1 << KEPT_BITS) - 1)).astype(np.uint64).reshape(-1, 16)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(KEPT_BITS))).sum(axis=1, dtype=np.uint64)


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least[: BANDS * BAND_ROWS].astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in rows.T:
        keys = remix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys


def fine_sketch(found: np.ndarray) -> bytes:
    """A byte for the smallest of the sorted hashes in each part of the hash range, 0 where there is none.

    It holds nearly all of a short text's set, at a cost that does not grow with ``PARTS``.
    """
    sketch = np.zeros(PARTS, dtype=np.uint8)
    parts, first = np.unique(found >> np.uint64(54), return_index=True)
    sketch[parts.astype(np.int64)] = found[first] % np.uint64(255) + np.uint64(1)
    return sketch.tobytes()


def finely_close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of fine sketches can overlap by 0.75: those within four standard errors of it."""
    filled = np.maximum(np.count_nonzero(a | b, axis=1), 1)
    equal = np.count_nonzero((a == b) & (a > 0), axis=1)
    # The filled parts are a sample of the union, whose size follows from how many are filled.
    union = -PARTS * np.log(np.maximum(1 - filled / PARTS, 1e-9))
    error = np.sqrt(0.75 * 0.25 * np.maximum(1 / filled - 1 / union, 0))
    return equal / filled >= LEAST_PERCENT / 100 - 4 * error - 1 / filled


def _estimate(a: Column, b: Column) -> Column:
    """Similarity from equal low bits, corrected for bits that are equal by chance."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(_NIBBLE)))

    unequal = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, x: total + x)
    chance = 2.0**-KEPT_BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, two hashes of the whole set, ``bands``, ``bits`` and ``fine`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold_caches(_WORDS)
        for batch in batches:
            sizes, ones, twos, bands, bits, fine = [], [], [], [], [], []
            for text in texts_of(batch):
                found = shingles(text)
                least = minima(found)
                sizes.append(len(found))
                ones.append(int(remix(found).sum(dtype=np.uint64).astype(np.int64)))
                twos.append(int(remix(~found).sum(dtype=np.uint64).astype(np.int64)))
                bands.append(band_keys(least).view(np.int64))
                bits.append(signature(least).view(np.int64))
                fine.append(fine_sketch(found))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ones, pa.int64()),
                 pa.array(twos, pa.int64()), pa.array(bands, longs), pa.array(bits, longs), pa.array(fine, pa.binary())],
                names=["doc_id", "n_shingles", "set_one", "set_two", "bands", "bits", "fine"],
            )

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_one long, set_two long, bands array<long>, bits array<long>, fine binary"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_b, set_b = None, None
        for batch in batches:
            keep = []
            columns = [batch.column(name).to_pylist() for name in ("b", "text_a", "text_b")]
            for b, text_a, text_b in zip(*columns):
                if b != last_b:
                    last_b, set_b = b, shingles(text_b)
                set_a = shingles(text_a)
                both = len(set_a) + len(set_b) - len(np.union1d(set_a, set_b))
                keep.append(100 * both >= LEAST_PERCENT * (len(set_a) + len(set_b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _across(members: DataFrame, signatures: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b, estimate`` that share a bucket but not a group.

    Buckets are cut into blocks of bounded size and compared block by block, so
    no bucket is held whole. Only pairs that both sketches find promising become
    rows, each in the first band that its two documents share.
    """
    placed = members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    mixed = (
        placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
        .filter("n > 2 AND low < high").select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    blocks = stored(
        placed.join(mixed, "bucket").join(signatures, "doc_id")
        .groupBy("bucket", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "group", "bits", "bands", "fine")).alias("rows")),
        "bucket-blocks",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, left, right in zip(*(batch.column(name) for name in ("bucket", "left", "right"))):
                sides, bands, fine = [], [], []
                for side in (left.values, right.values):
                    bits = side.field("bits").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    sides.append((side.field("doc_id").to_numpy(), side.field("group").to_numpy(), bits.reshape(len(side), -1)))
                    fine.append(np.frombuffer(b"".join(side.field("fine").to_pylist()), np.uint8).reshape(len(side), -1))
                    bands.append(side.field("bands").flatten().to_numpy(zero_copy_only=False).reshape(len(side), -1))
                (a, group_a, bits_a), (b, group_b, bits_b) = sides
                unequal = np.zeros((len(a), len(b)), dtype=np.uint16)
                for part in range(bits_a.shape[1]):
                    x = bits_a[:, None, part] ^ bits_b[None, :, part]
                    x |= x >> np.uint64(1)
                    x |= x >> np.uint64(2)
                    unequal += np.bitwise_count(x & np.uint64(_NIBBLE))
                estimate = (1 - unequal / HASHES - 2.0**-KEPT_BITS) / (1 - 2.0**-KEPT_BITS)
                i, j = np.nonzero((estimate >= LEAST_ESTIMATE) & (group_a[:, None] != group_b[None, :]))
                keys = bands[0][i]
                shared = keys[np.arange(len(i)), (keys == bands[1][j]).argmax(axis=1)]
                new = (shared == bucket.as_py())
                i, j = i[new], j[new]
                close = [
                    finely_close(fine[0][i[k : k + CHECKED]], fine[1][j[k : k + CHECKED]]) for k in range(0, len(i), CHECKED)
                ]
                close = np.concatenate([np.zeros(0, bool), *close])
                i, j = i[close], j[close]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.maximum(a[i], b[j])), pa.array(np.minimum(a[i], b[j])), pa.array(estimate[i, j])],
                    names=["a", "b", "estimate"],
                )

    left = blocks.select("bucket", F.col("block").alias("one"), F.col("rows").alias("left"))
    right = blocks.select("bucket", F.col("block").alias("two"), F.col("rows").alias("right"))
    return (
        left.join(right, "bucket").filter("one <= two").select("bucket", "left", "right")
        .mapInArrow(compare, "a long, b long, estimate double").distinct()
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id, text``) that are linked directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (the document has that id). Two texts are linked when
    their sets of five-word shingles, compared in full, overlap by 75 percent.

    1. Equal sets are one class, known by its smallest id; only that one goes on.
    2. Banded MinHash puts similar classes in common buckets. Each is compared
       with the smallest one of its buckets, so a large group costs no more
       comparisons per document than a small one.
    3. Pairs in a common bucket that are still in different groups are estimated
       from the signatures and the promising ones compared in full.

    A text without words, or null, is in a group of its own. Rows that repeat an
    id form one group with its first text's copies. An empty table gives no
    rows, and other columns are ignored.
    """
    signed = stored(_signatures(docs), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("set_one", "set_two").agg(F.min("doc_id").alias("class_id"))
    firsts = stored(
        signed.join(classes, ["set_one", "set_two"]).filter("doc_id = class_id")
        .dropDuplicates(["doc_id"]).select("doc_id", "bands", "bits", "fine"),
        "classes",
    )
    bits = firsts.select("doc_id", "bits")
    buckets = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = stored(buckets.join(leaders, "bucket").select("bucket", "doc_id", "leader"), "buckets")

    pairs = stored(
        members.filter("doc_id > leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
        .join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
        .select("a", "b", _estimate(F.col("bits_a"), F.col("bits_b")).alias("estimate"))
        .filter(F.col("estimate") >= LEAST_ESTIMATE),
        "pairs",
    )
    # Texts of every class that has a promising partner, in any of its buckets.
    near = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 2")
    wanted = (
        pairs.select("a").union(pairs.select("b")).union(members.join(near, "bucket", "left_semi").select("doc_id"))
        .distinct().toDF("doc_id")
    )
    texts = stored(
        docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).join(wanted, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"]), "candidate-texts",
    )
    tried = stored(
        pairs.groupBy("a").agg(F.min("b").alias("first"), F.max_by("b", "estimate").alias("closest"))
        .select("a", F.explode(F.array_distinct(F.array("first", "closest"))).alias("b")),
        "tried-pairs",
    )
    links = stored(_confirmed(tried, texts), "links")
    groups = connected_components(links)

    rest = _across(members.select("bucket", "doc_id"), firsts, groups).select("a", "b", "estimate").union(pairs).distinct()
    for _ in range(2):
        known = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
        apart = stored(
            rest.join(tried, ["a", "b"], "left_anti").join(known[0], "a", "left").join(known[1], "b", "left")
            .withColumns({"group_a": F.coalesce("group_a", "a"), "group_b": F.coalesce("group_b", "b")})
            .filter("group_a != group_b"),
            "pairs-apart",
        )
        if apart.isEmpty():
            break
        # The closest pair of each document first: most groups then are whole, and few pairs are left.
        chosen = apart.select("a", "b")
        if _ == 0:
            chosen = apart.groupBy("a").agg(F.max_by("b", "estimate").alias("b"))
        chosen = stored(chosen, "chosen-pairs")
        links = links.union(stored(_confirmed(chosen, texts), "links"))
        tried = tried.union(chosen)
        groups = connected_components(links)

    return (
        signed.join(classes, ["set_one", "set_two"], "left")
        .join(groups.toDF("class_id", "group"), "class_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("group", "class_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, all columns kept."""
    kept = near_duplicate_groups(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
