"""Stretches of a text that repeat with a fixed period, as in "la la la" or a block pasted many times.

A run is a stretch of consecutive words in which every word equals the one a
period before it. It has to hold its smallest period twice and twelve words at
least, and reaches as far as the repetition does.

Every word of such a run occurs in it twice or more. A word that occurs
once in a segment of the text therefore belongs to no run and splits the
segment; words that were frequent enough before can be too rare in the parts, so splitting
goes on until nothing changes. Ordinary prose falls apart completely this way. Only
what survives is compared with itself at growing lags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import texts_of, whole_text, words_of

MIN_WORDS = 12
MIN_REPEATS = 2
# Documents are handled together until they have this many words; longer ones are handled alone.
GROUP_WORDS = 200_000
# Points of a stretch that are compared first at a long lag.
PROBES = 8

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the texts in which every word occurs often enough to be in a run.

    ``words`` holds the numbered words of several texts, one after another;
    ``bounds`` holds the start of each text and the end of the last.
    """
    places = np.arange(len(words))
    segments = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    done: list[tuple[int, int]] = []
    while len(places):
        _, kinds, counts = np.unique(
            segments * (words.max() + 1) + words[places], return_inverse=True, return_counts=True
        )
        kept = counts[kinds] >= MIN_REPEATS
        split = np.zeros(segments.max() + 1, dtype=bool)
        split[segments[~kept]] = True
        starts = np.flatnonzero(np.diff(segments, prepend=-1))
        ends = np.append(starts[1:], len(places))
        whole = ~split[segments[starts]] & (ends - starts >= MIN_WORDS)
        done += [(int(places[a]), int(places[b - 1]) + 1) for a, b in zip(starts[whole], ends[whole])]
        # Go on with what is left of the segments that were split.
        left = kept & split[segments]
        places, old = places[left], segments[left]
        segments = np.cumsum((np.diff(places, prepend=-2) != 1) | (np.diff(old, prepend=-1) != 0)) - 1
        if len(places):
            long = np.bincount(segments)[segments] >= MIN_WORDS
            places, segments = places[long], np.unique(segments[long], return_inverse=True)[1]
    return sorted(done)


def _stretches(equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of every unbroken stretch of ``least`` or more true values."""
    edges = np.flatnonzero(np.diff(equal.view(np.int8), prepend=0, append=0))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= least:
            yield start, end


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in one segment, by start and period.

    At lag ``q`` a run shows as at least ``q`` equal pairs in a row. Long lags
    are tried at a few points per ``q`` words first, so that all lags together look at
    about n log n pairs. Multiples of a run's period find the same run again; those are
    skipped where the run is known to cover them.
    """
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    known_end, known_period = np.zeros(n, dtype=np.int64), np.ones(n, dtype=np.int64)
    for lag in range(1, n // MIN_REPEATS + 1):
        pairs = max(MIN_WORDS - lag, lag * (MIN_REPEATS - 1))
        step = max(1, pairs // PROBES)
        equal = words[: n - lag : step] == words[lag::step]
        if np.count_nonzero(equal) < pairs // step:
            continue
        for first, last in _stretches(equal, pairs // step):
            low, high = first * step, (last - 1) * step
            if lag % known_period[low] == 0 and known_end[low] >= high + lag:
                continue
            # A stretch goes on for less than a step beyond the points that were tried.
            low, high = max(0, low - step + 1), min(n - lag, high + step)
            for start, end in _stretches(words[low:high] == words[low + lag : high + lag], pairs):
                start, end = low + start, low + end + lag
                if found.setdefault((start, end), lag) == lag:
                    shorter = known_end[start:end] < end
                    known_end[start:end][shorter], known_period[start:end][shorter] = end, lag
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapse(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs of each text, and its words without the repetitions."""
    numbers: dict[str, int] = {}
    words = [words_of(text) for text in texts]
    bounds = np.cumsum([0] + [len(of_text) for of_text in words])
    ids = np.array([numbers.setdefault(word, len(numbers)) for of_text in words for word in of_text], dtype=np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in surviving_segments(ids, bounds):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        offset = start - int(bounds[text])
        runs[text] += [(offset + at, length, period) for at, length, period in runs_of(ids[start:end])]
    for of_text, of_runs in zip(words, runs):
        if of_runs:
            kept = np.ones(len(of_text), dtype=bool)
            for at, length, period in of_runs:
                kept[at + period : at + length] = False
            of_text = [of_text[i] for i in np.flatnonzero(kept)]
        yield of_runs, " ".join(of_text)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text) // 5
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [result for group in _groups(texts_of(batch)) for result in _collapse(group)]
        runs = [[dict(zip(("start", "length", "period"), run)) for run in of_text] for of_text, _ in done]
        columns = [batch.column("doc_id"), pa.array(runs, pa.list_(_ARROW_RUN)), pa.array([text for _, text in done], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of every document (``doc_id, text``) and its text without the repetitions.

    ``runs`` lists start (word number from 0), length and period, all in words, by start
    and period. ``collapsed`` joins by one space the words that no run has after
    its first period. Documents are judged one by one, whatever their
    number or length, and nothing is shuffled. Null and empty texts have no runs
    and an empty ``collapsed``; repeated rows each keep a row; an empty
    table gives none. Other columns are ignored.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(
        _find, f"doc_id {doc_id}, runs array<{RUN_TYPE}>, collapsed string"
    )


def longest_run(runs: Column) -> Column:
    """The longest run, the first of equal ones; null if there is none."""
    ranked = F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"]))
    best = F.array_min(ranked)
    return F.when(
        F.size(runs) > 0, F.struct((-best["col1"]).alias("length"), best["start"].alias("start"), best["period"].alias("period"))
    )
