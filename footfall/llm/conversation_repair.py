r"""Repairs the turn order of conversations with the fewest edits.

A whole conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with an assistant. Rows are kept, given
another role, deleted, or joined by inserted empty turns; every edit has a cost, and
among the cheapest repairs the one whose audit, its edits' initials in order, comes first
in byte order is taken.

The repair is a weighted parse of intervals. A nonterminal names the last turn
before a span of rows and the last turn in it, once the span is repaired, so that the grammar has
rules of two kinds only: a span of one row, with any insertions around it, and
``(p, q) -> (p, r) (r, q)`` for a span of two parts. Each cell holds the cheapest
(cost, audit) of one nonterminal and span. Cells are combined bottom-up by span
length. A derivation can be cut at any row, so every split of a span gives the
same cell, and one is enough: a conversation of n turns takes about 2n
combinations, not the n\ :sup:`3` of a grammar that ties a cell to one split.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_tools import words_of

# The role initial that may follow each one; "" is the beginning of the conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NEIGHBOURS = {before + role for before, roles in FOLLOWS.items() if before for role in roles}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REROLE_COST = 2
DELETE_COST = 3
INSERT_COST = 2
TRUNCATED_COST = 1

Cell = dict[tuple[str, str], tuple[int, str]]


def _combine(left: Cell, right: Cell) -> Cell:
    """The cheapest repairs of two neighbouring spans, taken as one span."""
    cell: Cell = {}
    for (before, middle), (cost, audit) in left.items():
        for after in FOLLOWS:
            found = right.get((middle, after))
            if found is not None:
                repair = (cost + found[0], audit + found[1])
                if (before, after) not in cell or repair < cell[before, after]:
                    cell[before, after] = repair
    return cell


def _insertions() -> Cell:
    """What insertions alone can bridge, closed under repetition."""
    cell: Cell = {(last, last): (0, "") for last in FOLLOWS}
    for before, roles in FOLLOWS.items():
        for role in set(roles) & set(ROLES):
            cell[before, role] = (INSERT_COST, "I")
    while (wider := _combine(cell, cell)) != cell:
        cell = wider
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=1024)
def _row_cell(initial: str, fault: str) -> Cell:
    """The repairs of one row, with any insertions before and after it."""
    row: Cell = {(last, last): (DELETE_COST, "D") for last in FOLLOWS}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for before, roles in FOLLOWS.items():
            for role in roles:
                if role == initial:
                    row[before, role] = (extra, "K")
                elif role in ROLES:
                    row[before, role] = (REROLE_COST + extra, "R")
    return _combine(_combine(INSERTIONS, row), INSERTIONS)


@lru_cache(maxsize=10_000)
def cheapest_repair(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and audit for rows given as (role initial, first fault or "")."""
    cells = [_row_cell(initial, fault) for initial, fault in rows] or [INSERTIONS]
    while len(cells) > 1:
        pairs = [_combine(cells[i], cells[i + 1]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return min(cells[0]["", last] for last in COMPLETE if ("", last) in cells[0])


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none ("")."""
    seen, faults = set(), []
    for turn in turns:
        words = words_of(turn[1])
        if not words:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if words[-1][-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The conversation after the edits that ``audit`` lists."""
    rows, last, repaired = iter(turns), "", []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            # No edit makes a system turn, so only one role can follow.
            role = ROLES[FOLLOWS[last][-1]]
        last = role[0]
        repaired.append((role, text))
    return repaired


_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, audits, repairs = [], [], []
        for rows in batch.column("turns"):
            turns = [(row["role"], row["text"]) for row in rows.as_py()]
            initials, faults = [role[:1] for role, _ in turns], faults_of(turns)
            cost, audit = cheapest_repair(tuple(zip(initials, faults)))
            illegal = sum(before + after not in NEIGHBOURS for before, after in zip(initials, initials[1:]))
            counts.append([*map(faults.count, _COUNTS[:3]), illegal, cost])
            audits.append(audit)
            repairs.append([dict(zip(("role", "text"), turn)) for turn in apply_audit(turns, audit)])
        columns = {name: batch.column(name) for name in ("conv_id", "gaps")}
        columns |= {name: pa.array([row[i] for row in counts], pa.int64()) for i, name in enumerate(_COUNTS)}
        columns |= {"audit": pa.array(audits, pa.string()), "repaired": pa.array(repairs, pa.list_(_TURN))}
        yield pa.RecordBatch.from_pydict(columns)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault, ``illegal``
    the neighbours whose roles may not follow one another. ``cost`` and ``audit`` describe
    the repair, ``repaired`` holds the turns after it (role, text). Blank and
    duplicate rows are always deleted.

    Rows are read by turn, nulls first; rows with the same turn follow by role and text. Null
    roles and texts count as one space, so such a text is blank. Turn numbers
    that are null make no gap. Rows without a conv_id form one conversation. Other
    columns are ignored, and an empty table gives no rows. A
    conversation is brought together by its id in the only shuffle.
    """
    conv_id = conversations.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    missing = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select("conv_id", F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), "turns").mapInArrow(
        _repair,
        f"conv_id {conv_id}, gaps bigint, {', '.join(f'{name} bigint' for name in _COUNTS)}, "
        "audit string, repaired array<struct<role: string, text: string>>",
    )
