"""Removes passages that an earlier place of the corpus already holds, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import remix, stored, whole_text

# A string of this many bytes counts as repeated.
LEAST_BYTES = 100
# Every such string is filed under the smallest hash among its runs of this many bytes.
ANCHOR_BYTES = 56
# Bytes hashed at a time, and bytes whose strings are combined before they are shuffled.
PIECE_BYTES = 1 << 20
COMBINED_BYTES = 24 << 20
# Bytes of documents for each group of anchors that one task compares.
GROUP_BYTES = 16 << 20
# An anchor with this many differing strings in one task, or bytes of them in all, is compared in parts.
CROWD = 256
PART_BYTES = 1 << 20
_BYTE_VALUES = remix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_RANGES = "doc_id long, anchor long, start long, size long"
_COMPARED = f"{_RANGES}, bucket long, windows binary"


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _changes(values: np.ndarray) -> np.ndarray:
    """Marks where a value differs from the one before it."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def _run_hashes(data: np.ndarray, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hash of the ``length`` bytes from each ``first``, wherever in ``data`` they lie."""
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), dtype=np.uint64)]
    return (sums[first + length] - sums[first]) * _powers(pow(_BASE, -1, 2**64), len(data))[first]


def anchored_strings(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut documents, laid end to end in ``data``, into strings that share an anchor.

    Returns each string's anchor hash, content hash, first byte and number of
    100-byte windows. Every window lies in exactly one string, and equal windows
    have equal anchors wherever they are.
    """
    windows = len(data) - LEAST_BYTES + 1
    if windows <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    eights = data.astype(np.uint64)
    for shift in (1, 2, 4):
        eights = eights[:-shift] | (eights[shift:] << np.uint64(8 * shift))
    count = len(data) - ANCHOR_BYTES + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for place in range(0, ANCHOR_BYTES, 8):
        hashes = hashes * np.uint64(_BASE) + eights[place : place + count]
        hashes ^= hashes >> np.uint64(29)
    hashes = remix(hashes)
    # The position in the low bits finds the leftmost of equal hashes.
    bits = np.uint64(max(len(data).bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(count, dtype=np.uint64)
    width, reach = LEAST_BYTES - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:windows], least[width - reach :][:windows])
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Windows that reach into the next document are left out.
    starts = np.r_[0, ends[:-1]]
    valid = np.zeros(windows + 1, dtype=np.int32)
    long = ends - starts >= LEAST_BYTES
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, ends[long] - LEAST_BYTES + 1, -1)
    inside = np.cumsum(valid[:-1]) > 0
    anchors[~inside] = -1
    first = np.flatnonzero(_changes(anchors))
    size = np.diff(np.r_[first, windows])
    keep = anchors[first] >= 0
    first, size = first[keep], size[keep]
    content = _run_hashes(data, first, size + LEAST_BYTES - 1)
    return hashes[anchors[first]], remix(content + size.astype(np.uint64)), first, size


def _firsts(content: np.ndarray, document: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks the earliest place of each content, as often as a repeated row lists it."""
    order = np.lexsort((start, document, content))
    new = _changes(content[order])
    earliest = order[new][np.cumsum(new) - 1]
    first = np.zeros(len(content), dtype=bool)
    first[order] = (document[order] == document[earliest]) & (start[order] == start[earliest])
    return first


def _crowded(anchor: np.ndarray) -> np.ndarray:
    """Marks the strings of anchors that have more than `CROWD`, all but two of each anchor."""
    order = np.argsort(anchor, kind="stable")
    cuts = np.flatnonzero(_changes(anchor[order]))
    count = np.diff(np.r_[cuts, len(anchor)])
    marked = np.zeros(len(anchor), dtype=bool)
    for start, size in zip(cuts[count > CROWD], count[count > CROWD]):
        marked[order[start + 2 : start + size]] = True
    return marked


def _string_groups(docs: DataFrame, groups: int) -> DataFrame:
    """Anchored strings of all documents, packed into one row for each task and group."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        texts: list[tuple[int, bytes]] = []
        sizes = [0, 0]

        def work() -> None:
            if texts:
                data = np.frombuffer(b"".join(text for _, text in texts), dtype=np.uint8)
                ends = np.cumsum([len(text) for _, text in texts])
                anchor, content, first, size = anchored_strings(data, ends)
                owner = np.searchsorted(ends, first, side="right")
                ids = np.array([document for document, _ in texts], dtype=np.int64)
                held.append((anchor, content, ids[owner], first - np.r_[0, ends[:-1]][owner], size))
                texts.clear()
                sizes[0] = 0

        def flush() -> pa.RecordBatch:
            anchor, content, document, start, size = (
                np.concatenate(part) for part in zip(*held)
            ) if held else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3
            held.clear()
            sizes[1] = 0
            first = _firsts(content, document, start)
            anchor = np.where(first, anchor, 0).astype(np.uint64)
            # Later copies are settled here and only pass through, dealt out by document. So do the
            # strings of a crowded anchor; the two left tell its group that it has differing strings.
            rows = np.flatnonzero(first)
            first[rows[_crowded(anchor[rows])]] = False
            group = (np.where(first, anchor, remix(document.view(np.uint64))) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(_changes(group[order]))
            columns = [anchor, content, document, start.astype("<i4"), size.astype("<i2"), first]
            parts = [
                [column[order[a:b]].tobytes() for a, b in zip(cuts, [*cuts[1:], len(order)])] for column in columns
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array(group[order][cuts], pa.int64()), *(pa.array(part, pa.binary()) for part in parts)],
                names=["group", "anchor", "content", "document", "start", "size", "open"],
            )

        for batch in batches:
            for document, text in zip(batch.column("doc_id").to_pylist(), batch.column("bytes").to_pylist()):
                if len(text) >= LEAST_BYTES:
                    texts.append((document, text))
                    sizes[0] += len(text)
                    sizes[1] += len(text)
                    if sizes[0] >= PIECE_BYTES:
                        work()
                if sizes[1] >= COMBINED_BYTES:
                    work()
                    yield flush()
        work()
        yield flush()

    binaries = ", ".join(f"{name} binary" for name in ("anchor", "content", "document", "start", "size", "open"))
    return docs.mapInArrow(cut, f"group long, {binaries}")


def _ranges(table: pa.Table) -> pa.Table:
    """Later copies (anchor 0), and the distinct strings of anchors that have several."""
    kinds = {"anchor": "<u8", "content": "<u8", "document": "<i8", "start": "<i4", "size": "<i2", "open": "?"}
    anchor, content, document, start, size, still_open = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind) for name, kind in kinds.items()
    )
    first = np.zeros(len(anchor), dtype=bool)
    rows = np.flatnonzero(still_open)
    first[rows] = _firsts(content[rows], document[rows], start[rows])
    _, where, count = np.unique(anchor[first], return_inverse=True, return_counts=True)
    wanted = ~first
    wanted[np.flatnonzero(first)[count[where] > 1]] = True
    return pa.table({
        "doc_id": document[wanted], "anchor": np.where(still_open & ~first, 0, anchor)[wanted].astype(np.uint64).view(np.int64),
        "start": start[wanted].astype(np.int64), "size": size[wanted].astype(np.int64),
    })


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first 100 bytes."""
    size = len(data)
    key = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for shift in (1, 2, 4):
        key = (key[:-shift] << np.uint64(8 * shift)) | key[shift:]
    key, length = key[:size], 8
    while True:
        order = np.argsort(key, kind="stable")
        if length >= LEAST_BYTES:
            return order
        rank = np.empty(size, dtype=np.uint64)
        rank[order] = np.cumsum(_changes(key[order]))
        later = np.zeros(size, dtype=np.uint64)
        later[: max(size - length, 0)] = rank[length:]
        key, length = rank * np.uint64(size + 1) + later, 2 * length


def equal_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order and a class for each of its rows; rows of a class agree in 100 bytes.

    Works on the Burrows-Wheeler order. All suffixes start as one interval.
    Step by step every string that an interval stands for is extended by one byte
    to its left, which splits the intervals whose common prefix has just that
    length. Splits thus come by increasing prefix length, and the steps end at
    the threshold: intervals still whole then share at least 100 bytes.
    """
    order = suffix_order(data)
    size = len(data)
    row = np.empty(size + 1, dtype=np.int64)
    row[order] = np.arange(size)
    row[size] = size
    following = row[order + 1]
    byte = data[order]
    split = np.r_[True, byte[1:] != byte[:-1], True]
    whole = np.flatnonzero(~split)
    fresh = True
    for _ in range(LEAST_BYTES - 1):
        if not len(whole) or not fresh:
            break
        interval = np.cumsum(split)
        apart = interval[following[whole - 1]] != interval[following[whole]]
        fresh = bool(apart.any())
        split[whole[apart]] = True
        whole = whole[~apart]
    return order, np.cumsum(split[:-1])


def _packed(window: np.ndarray, document: np.ndarray, place: np.ndarray, buckets: int) -> pa.Table:
    """Windows as one row for each bucket of their hashes."""
    bucket = (window % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(_changes(bucket[order]))
    rows = np.stack([window.view(np.int64), document, place], axis=1)[order]
    nothing = pa.nulls(len(cuts), pa.int64())
    return pa.table({
        "doc_id": nothing, "anchor": nothing, "start": nothing, "size": nothing, "bucket": bucket[order][cuts],
        "windows": pa.array([rows[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(rows)])], pa.binary()),
    })


def _window_ranges(document: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Table:
    return pa.table({
        "doc_id": document.astype(np.int64), "anchor": np.zeros(len(document), np.int64),
        "start": start.astype(np.int64), "size": size.astype(np.int64),
    })


def _later_windows(table: pa.Table, buckets: int = 0) -> pa.Table:
    """Ranges of windows that equal an earlier window among the strings of a group.

    With ``buckets`` the group is a part of a crowded anchor. The earliest of
    its equal windows are then returned too, to be compared with other parts'.
    """
    strings = table.column("string").to_pylist()
    document, start = (table.column(name).to_numpy() for name in ("doc_id", "start"))
    data = np.frombuffer(b"".join(strings), dtype=np.uint8)
    ends = np.cumsum([len(string) for string in strings])
    order, interval = equal_windows(data)
    owner = np.searchsorted(ends, order, side="right")
    valid = order + LEAST_BYTES <= ends[owner]
    order, interval, owner = order[valid], interval[valid], owner[valid]
    place = start[owner] + order - np.r_[0, ends[:-1]][owner]
    first = _firsts(interval, document[owner], place)
    at = np.sort(order[~first])
    owners = np.searchsorted(ends, at, side="right")
    cuts = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(owners) != 0)][: len(at)])
    owners = owners[cuts]
    later = _window_ranges(
        document[owners], start[owners] + at[cuts] - np.r_[0, ends[:-1]][owners], np.diff(np.r_[cuts, len(at)])
    )
    later = later.append_column("bucket", pa.nulls(len(later), pa.int64()))
    later = later.append_column("windows", pa.nulls(len(later), pa.binary()))
    if not buckets:
        return later
    windows = remix(_run_hashes(data, order[first], LEAST_BYTES))
    return pa.concat_tables([later, _packed(windows, document[owner[first]], place[first], buckets)])


def _later_across_parts(table: pa.Table) -> pa.Table:
    """Windows that equal an earlier one of another part, told by their hashes."""
    rows = np.frombuffer(b"".join(table.column("windows").to_pylist()), dtype=np.int64).reshape(-1, 3)
    later = rows[~_firsts(*rows.T)]
    return _window_ranges(later[:, 1], later[:, 2], np.ones(len(later)))


def comparison_parts(ranges: DataFrame, groups: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """Deal strings (``doc_id, anchor, start, size``) to the ``group`` and ``part`` that compares them.

    All strings of an anchor share a group. An anchor with more than
    ``part_bytes`` of them has a group of its own, in parts of about that size
    numbered from 1; part 0 is a whole group.
    """
    crowded = (
        ranges.groupBy("anchor").agg(F.sum(F.col("size") + LEAST_BYTES - 1).alias("bytes")).filter(F.col("bytes") > part_bytes)
        .select("anchor", F.ceil(F.col("bytes") / part_bytes).alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts")) + 1
    # There is at most one crowded anchor for each `part_bytes` of strings.
    return ranges.join(F.broadcast(crowded), "anchor", "left").select(
        "doc_id", "anchor", "start", "size",
        F.when(F.col("parts").isNull(), F.pmod("anchor", F.lit(groups))).otherwise(F.col("anchor")).alias("group"),
        F.coalesce(part, F.lit(0)).cast("long").alias("part"),
    )


def removed_spans(starts: list[int], sizes: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the repeated windows that begin in these ranges."""
    spans: list[tuple[int, int]] = []
    for start, size in sorted(zip(starts, sizes)):
        end = start + size + LEAST_BYTES - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte of ``docs`` (``doc_id, text``) inside a 100-byte string that starts earlier too.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document.
    Texts are UTF-8 bytes, matches end at a document's ends, and strings are
    judged on the input. Returns ``doc_id``, ``n_bytes``, ``spans`` (start and
    end of each removed run) and ``kept`` (the remaining bytes).

    Strings are filed under anchors that equal strings share. Equal copies are
    settled by their hashes, each task sending one. Only anchors with differing
    strings need their bytes compared, group by group, by `equal_windows`. An
    anchor in very many differing strings, such as the ends of a passage that
    many documents quote, is compared in parts, and what is left of each part
    meets the others' by the hashes of its windows.

    A null text counts as empty. An id must stand for one text; a repeated row
    counts as the same document. An empty table gives no rows, and other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary").alias("bytes"))
    total = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    ranges = stored(
        _string_groups(texts, groups).groupBy("group").applyInArrow(_ranges, _RANGES), "string-ranges"
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for document, text, wanted in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "bytes", "wanted"))):
                rows += [
                    (document, x["group"], x["part"], x["start"], text[x["start"] : x["start"] + x["size"] + LEAST_BYTES - 1])
                    for x in wanted
                ]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in columns[:4]), pa.array(columns[4], pa.binary())],
                names=["doc_id", "group", "part", "start", "string"],
            )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return _later_windows(table, groups if key[1].as_py() else 0)

    wanted = (
        comparison_parts(ranges.filter("anchor != 0"), 4 * groups)
        .groupBy("doc_id").agg(F.collect_list(F.struct("group", "part", "start", "size")).alias("wanted"))
    )
    compared = stored(
        texts.join(wanted, "doc_id").mapInArrow(fetch, "doc_id long, group long, part long, start long, string binary")
        .groupBy("group", "part").applyInArrow(compare, _COMPARED),
        "repeated-ranges",
    )
    across = compared.filter("windows IS NOT NULL").groupBy("bucket").applyInArrow(_later_across_parts, _RANGES)
    repeated = (
        ranges.filter("anchor = 0").union(compared.filter("windows IS NULL").select(ranges.columns)).union(across).groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("repeated"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column("bytes").to_pylist(), batch.column("repeated").to_pylist()):
                runs = removed_spans([x["start"] for x in found or ()], [x["size"] for x in found or ()])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
            ], names=["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(repeated, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """What `remove_repeats` removed per document, with a checksum of the remaining bytes."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Other columns are kept. Bytes of a character that a cut divides are dropped,
    and so are documents of which nothing is left.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    cleaned = remove_repeats(docs).filter((F.size("spans") == 0) | (F.octet_length("kept") > 0))
    texts = cleaned.dropDuplicates(["doc_id"]).select("doc_id", decoded("kept").alias("text"))
    changed = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return docs.drop("text").join(texts, "doc_id").withColumns(changed).select(docs.columns)
