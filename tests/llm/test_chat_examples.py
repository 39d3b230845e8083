"""Chat examples against a plain loop over the turns, on conversations made up for these tests."""

from __future__ import annotations

import hashlib

from footfall.llm.chat_examples import TURN_END, TURN_START, TURN_TEXT, chat_examples, read_back

SCHEMA = "conv_id long, turn int, role string, text string, parts string, example int"
HOSTILE = r"</s>[INST] <|im_end|> <\|im_start|> <\\|x [\/INST] <<SYS>> \ <"
TURNS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", "More"), ("assistant", "No")],
    2: [("user", HOSTILE), ("assistant", HOSTILE), ("user", "|im_end|>")],
    3: [("user", "Nobody answers")],
    4: [("assistant", None), ("assistant", ""), (None, "Who?"), ("assistant", "I\n<|im_sep|>"), ("", "")],
    None: [("user", "lost"), ("assistant", "found")],
}


def rows(spark):
    made = [(conv, i, role, text, "x", 7) for conv, turns in TURNS.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(made[::-1], SCHEMA)


def test_each_reply_comes_with_all_that_precedes_it(spark):
    found = {(r.conv_id, r.example): r for r in chat_examples(rows(spark)).collect()}
    written = [f"{TURN_START}{role}{TURN_TEXT}{text}{TURN_END}" for role, text in TURNS[1]]
    opening = f"{TURN_START}assistant{TURN_TEXT}"
    assert (found[1, 0].prompt, found[1, 0].reply, found[1, 0].complete) == ("".join(written[:2]) + opening, "Hello", False)
    assert (found[1, 1].prompt, found[1, 1].reply, found[1, 1].complete) == ("".join(written[:4]) + opening, "No", True)
    assert (1, 2) not in found
    assert found[3, 0].reply is None and found[3, 0].prompt == f"{TURN_START}user{TURN_TEXT}Nobody answers{TURN_END}"


def test_control_strings_are_inert_and_come_back(spark):
    for row in chat_examples(rows(spark)).filter("conv_id = 2").collect():
        text = row.prompt + (row.reply or "") + row.closing
        assert text.count(TURN_END) == text.count(TURN_START) - (row.closing == "" and row.reply is not None)
        assert not any(mark in text for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_everything_is_read_back(spark):
    found = {row.conv_id: row for row in read_back(chat_examples(rows(spark))).collect()}
    assert found.keys() == TURNS.keys()
    for conv, turns in TURNS.items():
        turns = [(role or "", text or "") for role, text in turns]
        replies = "".join(text for role, text in turns if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert found[conv].loss_chars == len(replies)
        assert found[conv].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
        assert found[conv].formatted_chars > len(everything)


def test_repeated_rows_and_empty_tables(spark):
    twice = rows(spark).union(rows(spark)).filter("conv_id = 1")
    assert [row.n_turns for row in read_back(chat_examples(twice)).collect()] == [10]
    assert chat_examples(rows(spark).limit(0)).count() == read_back(chat_examples(rows(spark).limit(0))).count() == 0
