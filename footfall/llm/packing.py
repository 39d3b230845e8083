"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import PieceCache, hold_caches, load_tokenizer, run_encoder, texts_of, whole_text

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
# Pieces after a space whose ids a worker remembers. They are most of any text, and their ids are short.
CACHED_PIECES = 500_000
# A split at a single space between two other characters never cuts a token:
# the tokenizer puts such a space at the start of the next one.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACES = re.compile(r" \s|\s ")
PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


@lru_cache(maxsize=4)
def _pieces(path: str) -> tuple[PieceCache, PieceCache]:
    """Ids, as little-endian 32-bit integers, of texts and of texts after a space."""
    tokenizer = load_tokenizer(path)

    encode_run = run_encoder(tokenizer)

    def packed(ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}I", *ids)

    def encode(text: str) -> bytes:
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    def following(piece: str, attached: bool) -> bytes:
        if attached:
            return encode(piece)
        if piece.isalpha():
            return packed(encode_run(f" {piece}"))
        # A lone line break is a token of its own, so the words around it are looked up apart.
        before, _, after = piece.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return later[before] + first["\n"] + first[after]
        return encode(f" {piece}")

    first = PieceCache(lambda piece, _: packed(encode_run(piece)) if piece.isalpha() else encode(piece))
    later = PieceCache(following, limit=CACHED_PIECES)
    return first, later


def token_ids(text: str, path: str) -> bytes:
    """The ids of a whole text as the tokenizer file gives them."""
    first, later = _pieces(path)
    parts = _CUT.split(text) if _SPACES.search(text) else text.split(" ")
    head = first[parts[0]] if parts[0] else b""
    return head + b"".join(map(later.__getitem__, parts[1:]))


class SumOfSquaresPacker:
    """Places pieces one at a time into windows of ``width`` tokens.

    ``levels[f]`` counts the open windows filled to ``f``. A piece goes to the
    fill level, or to a new window, that leaves the smallest sum of squared
    counts, so no fill level piles up and later pieces find a fitting gap.
    Full windows leave at once. ``finish`` cuts what the open windows hold into
    full windows, and the last rest into lengths that are powers of two, which
    need no padding.
    """

    def __init__(self, width: int):
        self.width = width
        self.levels = np.zeros(width + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.closed: list[list[tuple]] = []

    def add(self, piece: tuple, size: int) -> None:
        """``piece`` is (document, start, ids, document's tokens)."""
        if size == self.width:
            self.closed.append([piece])
            return
        levels, top = self.levels, self.width - size
        # Change of the sum when a window moves from level f to f + size.
        change = 2 * (levels[size : self.width + 1] - levels[: top + 1]) + 2
        change[0] = 2 * levels[size] + 1
        change[top] = 1 - 2 * levels[top]
        change[1:][levels[1 : top + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.open[level].pop() if level else []
        levels[level] -= level > 0
        window.append(piece)
        if level + size == self.width:
            self.closed.append(window)
        else:
            levels[level + size] += 1
            self.open.setdefault(level + size, []).append(window)

    def finish(self) -> None:
        rest = [piece for windows in self.open.values() for window in windows for piece in window]
        left = sum(len(piece[2]) // 4 for piece in rest)
        window: list[tuple] = []
        room = size = 0
        for document, start, ids, total in rest:
            while ids:
                if not room:
                    room = size = self.width if left >= self.width else 1 << (left.bit_length() - 1)
                    window = []
                    self.closed.append(window)
                part, ids = ids[: 4 * room], ids[4 * room :]
                taken = len(part) // 4
                window.append((document, start, part, total))
                start, room, left = start + taken, room - taken, left - taken
        self.open.clear()
        self.levels[:] = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, width: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the ``doc_id, text`` rows of ``docs`` into sequences of ``width`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A document is its ids and a
    closing id 0. Documents longer than a window are cut into full windows and
    one rest; rests are placed by `SumOfSquaresPacker`.

    Each task packs its own input split and keeps only open windows in memory,
    so nothing is shuffled. A null or empty text is the closing id alone, a
    repeated row is packed again, an empty table gives no rows, and other
    columns are ignored.
    """
    if width & (width - 1):
        raise ValueError("width must be a power of two")

    def pack_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(width)
        sequence = TaskContext.get().partitionId() << 40
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

        def emit() -> pa.RecordBatch:
            nonlocal sequence
            rows: list[tuple] = []
            for window in packer.closed:
                offset = 0
                for document, start, ids, total in window:
                    rows.append((document, start, len(ids) // 4, ids, total, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            packer.closed = []
            columns = zip(*rows) if rows else [[]] * len(PIECE_SCHEMA)
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), f.type) for c, f in zip(columns, PIECE_SCHEMA)], schema=PIECE_SCHEMA
            )

        hold_caches(*_pieces(tokenizer_path))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                for document, text in zip(part.column("doc_id").to_pylist(), texts_of(part)):
                    ids = token_ids(text, tokenizer_path) + end
                    total = len(ids) // 4
                    for start in range(0, total, width):
                        piece = ids[4 * start : 4 * (start + width)]
                        packer.add((document, start, piece, total), len(piece) // 4)
                for cache in _pieces(tokenizer_path):
                    cache.trim()
                yield emit()
        packer.finish()
        yield emit()

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        pack_split,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum (CRC-32) in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
