"""Conversation repair against a search through all edits, on turns made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

from footfall.llm.conversation_repair import cheapest_repair, repair_conversations

WHOLE = re.compile(r"(s?(ua)+)?")


def search(rows, insertions=2):
    """The least (cost, audit) over every choice of edits, tried one by one."""
    best = None
    for places in itertools.combinations_with_replacement(range(len(rows) + 1), insertions):
        for used in range(insertions + 1):
            slots = []
            for i in range(len(rows) + 1):
                slots += [[("I", "u", 2), ("I", "a", 2)]] * places[:used].count(i)
                if i < len(rows):
                    initial, fault = rows[i]
                    extra = fault == "truncated"
                    kept = [("K", initial, extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]
                    slots.append([("D", "", 3)] + (kept if fault in ("", "truncated") else []))
            for edits in itertools.product(*slots):
                if WHOLE.fullmatch("".join(role for _, role, _ in edits)):
                    found = (sum(cost for *_, cost in edits), "".join(edit for edit, *_ in edits))
                    best = min(best or found, found)
    return best


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(11)
    for _ in range(60):
        faults = ["", "", "", "truncated", "blank", "duplicate"]
        rows = tuple((draw.choice("suax"), draw.choice(faults)) for _ in range(draw.randint(0, 4)))
        assert cheapest_repair(rows) == search(rows), rows


def test_long_conversations_are_repaired_in_one_go():
    assert cheapest_repair((("u", ""), ("a", "")) * 20_000) == (0, "K" * 40_000)
    assert cheapest_repair((("u", ""),) * 3) == (4, "KIKR")


def conversation(spark, turns):
    rows = [(conv, turn, role, text, "x", 1) for conv, turn, role, text in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, cost int")


def test_faults_gaps_and_repaired_turns(spark):
    turns = [
        (1, 5, "assistant", "Cut off"), (1, 0, "system", "Rules."), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"),
        (1, 3, "assistant", " \n"), (2, None, None, None), (2, None, "user", "Hm."), (None, 1, "", "Odd."),
    ]
    found = {row.conv_id: row for row in repair_conversations(conversation(spark, turns)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (7, "KKDDK")
    assert [tuple(turn) for turn in one.repaired] == [("system", "Rules."), ("user", "Why?"), ("assistant", "Cut off")]
    two = found[2]
    assert (two.gaps, two.blank, two.illegal, two.cost, two.audit) == (0, 1, 1, 5, "DKI")
    assert [tuple(turn) for turn in two.repaired] == [("user", "Hm."), ("assistant", "")]
    assert (found[None].cost, found[None].audit) == (3, "D")
    assert repair_conversations(conversation(spark, turns).limit(0)).count() == 0
