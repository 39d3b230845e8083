"""Periodic runs against a comparison of every word with every other, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from footfall.llm.periodic_runs import longest_run, periodic_runs, runs_of


def brute_force(words):
    """Runs as (start, length, period), by testing every lag at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def made_up_texts():
    draw = random.Random(7)
    texts = [[], ["la"] * 11, ["la"] * 12, ["a", "b"] * 40 + ["c"] + ["a", "b"] * 40, list("abcdefghijkl") * 2]
    for _ in range(400):
        size, kinds = draw.randint(0, 120), draw.choice([1, 2, 3, 6, 40])
        words = [f"w{draw.randrange(kinds)}" for _ in range(size)]
        for _ in range(draw.randint(0, 3)):
            start, period = draw.randint(0, size), draw.randint(1, 25)
            for i in range(start + period, draw.randint(start, max(start, size))):
                words[i] = words[i - period]
        texts.append(words)
    return texts


def test_runs_are_those_of_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, " \n".join(words), "x", 0) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, start int")
    found = periodic_runs(docs).withColumn("best", longest_run(F.col("runs"))).collect()
    assert len(found) == len(texts)
    listed = 0
    for row in found:
        words, runs = texts[row.doc_id], [tuple(run) for run in row.runs]
        assert runs == brute_force(words)
        assert row.collapsed == collapsed(words, runs)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        assert best == (row.best and (row.best.start, row.best.length, row.best.period))
        listed += len(runs)
    assert listed > 200


def test_long_texts_take_time_in_proportion(spark):
    words = np.arange(400_000) % 130_000
    assert runs_of(words) == [(0, 400_000, 130_000)]
    prose = " ".join(f"w{i} x{i % 1000}" for i in range(200_000))
    docs = spark.createDataFrame([(1, prose), (2, "ha " * 20_000)], "doc_id long, text string")
    found = {row.doc_id: row for row in periodic_runs(docs).collect()}
    assert found[1].runs == [] and found[1].collapsed == prose
    assert [tuple(run) for run in found[2].runs] == [(0, 20_000, 1)] and found[2].collapsed == "ha"


def test_null_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, " \t"), (2, "so " * 12)], "doc_id long, text string")
    found = sorted((row.doc_id or 0, len(row.runs), row.collapsed) for row in periodic_runs(docs).collect())
    assert found == [(0, 0, ""), (1, 0, ""), (1, 0, ""), (2, 1, "so")]
    assert periodic_runs(docs.limit(0)).count() == 0
