r"""Chat training examples: every assistant turn with all that came before it.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each assistant
turn becomes an example of its own: the prompt holds every earlier turn and the
opening of this one, and only the reply is trained on. Replies of earlier turns
are thus never trained on twice.

Texts and roles may hold control strings, of this template or of others in use.
They are escaped with one backslash after their first character (``<\|im_end|>``,
``[\/INST]``), and a string that looks escaped already gets one more, so
that ``unescape`` gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_TEXT = "<|im_sep|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# What follows the first character of a control string: <|name|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; reversed by ``unescape``."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id, example`` (numbered from 0 in each conversation),
    ``prompt`` (all earlier turns, then the opening of this one), ``reply``
    (the only part to train on; null if there is none), ``closing`` and
    ``complete`` (the example holds every turn). Prompt, reply and closing, joined,
    are the example's text. Turns after the last reply are in no example; they
    make up one last row without a reply, as does a conversation without an
    assistant, so that nothing is lost.

    Turns are read in the order of ``turn``, nulls first; rows with the same turn
    follow by role and text, and repeated rows count as turns of their own.
    Null roles and texts are written as empty. Rows without a conv_id
    form one conversation. An empty table gives no rows.

    A conversation is brought together once, by its id, and its turns are
    written before that. Prompts are as long as the conversation so far; they are made row
    by row behind the only shuffle, and not at all where they are not selected.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    trained = role == TRAINED_ROLE
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.concat(F.lit(TURN_START), escape(role), F.lit(TURN_TEXT)).alias("opening"),
            escape(text).alias("body"),
            trained.alias("trained"),
        ).alias("part"),
    )
    parts = F.col("parts")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    numbers = F.sequence(F.lit(1), F.size(parts))
    replies = F.filter(numbers, lambda i: F.element_at(parts, i)["trained"])
    rest = F.when(F.element_at(parts, -1)["trained"], F.array().cast("array<int>")).otherwise(
        F.array(F.size(parts) + 1)
    )
    written = whole.select(
        "conv_id",
        F.transform(parts, lambda p: F.concat(p["opening"], p["body"], F.lit(TURN_END))).alias("written"),
        parts["opening"].alias("openings"),
        parts["body"].alias("bodies"),
        F.concat(replies, rest).alias("places"),
    )
    targets = written.select(
        "conv_id", "written", "openings", "bodies", F.posexplode("places").alias("example", "place")
    )
    place = F.col("place")
    return targets.select(
        "conv_id",
        F.col("example").cast("long").alias("example"),
        F.concat(
            F.array_join(F.slice("written", F.lit(1), place - 1), ""), F.coalesce(F.get("openings", place - 1), F.lit(""))
        ).alias("prompt"),
        F.get("bodies", place - 1).alias("reply"),
        F.when(place <= F.size("written"), F.lit(TURN_END)).otherwise(F.lit("")).alias("closing"),
        (place >= F.size("written")).alias("complete"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What ``chat_examples`` wrote, read from its examples: one row per conversation.

    ``n_turns``; ``turns_sha256`` over role, line feed, text, line feed of every
    turn; ``loss_chars`` and ``loss_sha256`` of the replies trained on, joined;
    ``formatted_chars``, the length of all examples together. The examples of
    a conversation already lie together, so nothing is shuffled again.
    """
    text = F.concat("prompt", F.coalesce("reply", F.lit("")), "closing")
    # Of all prompts, only the complete one is kept.
    measured = examples.select(
        "conv_id",
        F.struct("example", unescape(F.col("reply")).alias("reply")).alias("trained"),
        F.length(text).cast("long").alias("chars"),
        F.when(F.col("complete"), text).alias("text"),
    )
    by_conversation = measured.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list("trained"))["reply"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.max("text").alias("text"),
    )
    after_first_mark = F.substring("text", len(TURN_START) + 1, 2**31 - 1)
    turns = F.split(after_first_mark, r"\Q" + TURN_START + r"\E", -1)
    plain = F.transform(
        turns, lambda turn: unescape(F.replace(F.replace(turn, F.lit(TURN_TEXT), F.lit("\n")), F.lit(TURN_END), F.lit("\n")))
    )
    return by_conversation.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
