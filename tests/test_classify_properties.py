"""Line statuses against a plain-Python statement of the rules, on
generated lines full of separators, padding, signs and odd characters."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.operators.validate import classify_lines

TRIM = "".join(chr(c) for c in range(0x21))
DIGITS = re.compile(r"[+-]?[0-9]+", re.ASCII)


def expected(value: str | None) -> tuple:
    line = (value or "").strip(TRIM)
    if line == "":
        return ("blank", None, None)
    if line.startswith("store_id"):
        return ("header", None, None)
    fields = line.split(",")
    if len(fields) < 5:
        return ("too_few_fields", len(fields), None)
    store_id, region, raw = (f.strip(TRIM) for f in fields[:3])
    if store_id == "":
        return ("missing_store_id", len(fields), None)
    if region == "":
        return ("missing_region", len(fields), None)
    if not DIGITS.fullmatch(raw) or not -(2**63) <= int(raw) < 2**63:
        return ("invalid_visitors", len(fields), None)
    if int(raw) < 0:
        return ("negative_visitors", len(fields), int(raw))
    return ("valid", len(fields), int(raw))


# Pieces that made-up test lines are built from: separators, padding, control and
# Unicode space characters, signs, digits in and out of ASCII, header text.
PIECES = st.sampled_from(
    [",", ",", ",", " ", "\t", "\x00", "\x1f", "\xa0", " ", "+", "-", "−", "0", "7", "42",
     "9223372036854775807", "9223372036854775808", "٣", "1e3", "1.0", "store_id", "STORE_ID",
     "North", "north", '"', "﻿", "x", "\n", "\r", "\x7f"]
)
LINES = st.one_of(st.none(), st.lists(PIECES, max_size=14).map("".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(LINES, min_size=1, max_size=60))
def test_statuses_match_the_rules(spark, lines_frame, batch):
    got = classify_lines(lines_frame(batch)).orderBy("line_id").collect()
    assert [(r.status, r.field_count, r.visitors) for r in got] == [expected(v) for v in batch]
