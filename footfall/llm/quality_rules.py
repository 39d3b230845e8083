"""Quality rules for documents, applied as a cascade that rejects cheaply first."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import whole_text

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Rows that rule costs and selectivities are measured on.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition, over the statistics of `text_statistics` or the text, that rejects a document."""

    name: str
    rejects: Column


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Equal windows are found by sorting their hashes. Only texts that have some
    sort the positions too, and add up how many new words each window covers.
    """
    count = F.size(words)
    starts = F.when(count > 2, F.sequence(F.lit(0), count - 3)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    pairs = F.array_sort(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    # One-element arrays act as local variables, so that each step is computed once.
    positions = F.flatten(F.transform(F.array(pairs), lambda p: F.array_sort(F.transform(
        F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])),
        lambda x: x["i"]))))
    covered = F.flatten(F.transform(F.array(positions), lambda p: F.transform(
        p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(total)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that the rules judge, one row per input row.

    ``n_words`` (runs of characters other than ASCII white space),
    ``word_chars`` (code points in them), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in three-word windows found twice or
    more in the text).
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")
    return (
        docs.select("doc_id", whole_text().alias("text"))
        # A generator keeps later filters from splitting the text once more for each use.
        .select("doc_id", "text", F.inline(F.array(F.struct(_words(text).alias("words"), lines.alias("lines")))))
        .select(
            "doc_id", "text", F.inline(F.array(F.struct(
                F.size("words").cast("long").alias("n_words"),
                F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                _repeat_words(F.col("words")).alias("n_repeat_words"),
            ))),
        )
    )


def base_rules() -> list[Rule]:
    """Too short, or mostly repeated phrases."""
    return [
        Rule("short", F.col("n_words") < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ]


def cascade_rules() -> list[Rule]:
    """Further signs of text that is not prose."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.length("text") - F.regexp_count("text", F.lit("\\p{L}"))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("word_length", ~(F.col("word_chars") / words).between(2.0, 15.0)),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 7 * F.size(F.split("text", "\n"))),
        Rule("few_letters", letters > 0.45 * F.length("text")),
        Rule("shouting", F.regexp_count("text", F.lit("\\p{Lu}")) > 0.5 * F.length("text")),
    ]


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected rows per second, measured on ``sample_rows`` of ``docs``.

    Each rule is timed alone over the cached sample. A row is kept only if no rule
    rejects it, so the order changes the work and never the verdict. A rule that
    rejects nothing in the sample goes last.
    """
    sample = text_statistics(docs.limit(sample_rows)).cache()
    sample.count()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge_quality(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id, text``) by a short-circuit cascade.

    Returns ``doc_id``, the counts of `text_statistics`, ``base_failed`` (one of
    `base_rules` rejects), ``kept`` and ``rejected_by``, the first rule in the
    cascade's order that rejects, else null. A document that fails a base rule
    skips the cascade, and each later rule runs only on what the earlier ones
    kept. ``rules`` defaults to `cascade_rules`.

    A null text counts as empty and fails as too short. Repeated rows are judged
    each, an empty table gives no rows, and other columns are ignored.
    """
    statistics = text_statistics(docs)
    rules = cascade_rules() if rules is None else list(rules)
    cascade = base_rules() + (order_rules(docs, rules, sample_rows) if rules else [])
    verdict = F.lit(None).cast("string")
    for rule in reversed(cascade):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    base = [rule.name for rule in base_rules()]
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        verdict.alias("rejected_by"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce(F.col("rejected_by").isin(base), F.lit(False)).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"), "rejected_by",
    )
