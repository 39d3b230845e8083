"""String expressions that mirror how the report job reads a text line.

Lines are trimmed the way the JVM's ``String.trim`` does it: every leading and
trailing character from U+0000 to U+0020 goes (spaces, tabs, control
characters), while a no-break space (U+00A0) and other Unicode spaces stay.
``F.trim`` only removes ASCII spaces, so it cannot be used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 through U+0020, removed by trimming.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# A UTF-8 byte-order mark as it appears once the bytes are decoded.
BYTE_ORDER_MARK = "﻿"


def control_trim(col: Column) -> Column:
    """Strip leading and trailing characters U+0000..U+0020 from ``col``.

    Most text has nothing to strip, so the trim only runs when the first or
    last character is at most U+0020: one-character substrings compared by
    their UTF-8 bytes, where every other character sorts above ' ' (and the
    empty string below it).
    """
    space = F.lit(" ")
    padded = (F.substring(col, 1, 1) <= space) | (F.substring(col, -1, 1) <= space)
    return F.when(padded, F.btrim(col, F.lit(TRIM_CHARS))).otherwise(col)


def strip_byte_order_mark(col: Column) -> Column:
    """Remove one leading byte-order mark, leaving any other text untouched."""
    return F.when(col.startswith(BYTE_ORDER_MARK), F.substring(col, 2, 2**31 - 1)).otherwise(col)


def last_path_segment(col: Column) -> Column:
    """The part of a '/'-separated path after its last '/'."""
    return F.substring_index(col, "/", -1)


def is_hidden_name(name: Column) -> Column:
    """True for file names a Hadoop-style reader skips: those starting with '_' or '.'."""
    base = last_path_segment(name)
    return base.startswith("_") | base.startswith(".")
