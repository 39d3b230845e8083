"""Numeric expressions: strict integer parsing, overflow-checked sums and
the two-decimal average used by the text report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, matched over the whole text.
# \A and \z are used instead of ^ and $ because $ also matches before a
# trailing line separator.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def parse_signed_long(raw: Column) -> Column:
    """Parse ``raw`` as a signed 64-bit integer, or null if it is not one.

    Accepted: an optional '+' or '-' and one or more ASCII digits, leading
    zeros allowed ('+007' is 7, '-0' is 0). Rejected (null): empty text,
    decimals, exponents, hex, spaces, non-ASCII digits and values outside
    the signed 64-bit range. The regex guard keeps the cast strict whatever
    the session's ANSI setting; ``try_cast`` turns overflow into null.
    """
    return F.when(raw.rlike(SIGNED_DIGITS), raw.try_cast("long"))


def checked_sum(values: Column, what: str = "total visitors") -> Column:
    """Exact 64-bit sum that fails the query instead of wrapping on overflow.

    ``try_sum`` yields null once a partial or final sum leaves the 64-bit
    range; a null sum over at least one value is therefore an overflow and
    raises. Partial (map-side) aggregation stays in place.
    """
    total = F.try_sum(values)
    return F.when(
        total.isNull() & (F.count(values) > 0),
        F.raise_error(F.lit(f"{what} exceeds the signed 64-bit range")),
    ).otherwise(total)


def sum_of_checked_sums(partials: Column, what: str = "total visitors") -> Column:
    """Re-aggregate sums built with ``try_sum``; a null partial means overflow."""
    total = F.try_sum(partials)
    overflow = (F.count_if(partials.isNull()) > 0) | (total.isNull() & (F.count(F.lit(1)) > 0))
    return F.when(
        overflow, F.raise_error(F.lit(f"{what} exceeds the signed 64-bit range"))
    ).otherwise(total)


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` as a double, 0.0 when ``count`` is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double")).otherwise(F.lit(0.0))


def two_decimals_half_up(total: Column, count: Column) -> Column:
    """The ratio ``total / count`` as text with exactly two decimals.

    Rounds half up from the exact integer ratio, not from a double:
    cents = floor((200 * total + count) / (2 * count)). The whole part and
    the remainder are taken with integer division first, and the remainder
    step runs in DECIMAL(38, 0), so nothing leaves the 64-bit range. '.' is
    the separator and no digit grouping is used. A zero count gives 0.00.
    Expects a non-negative total and count.
    """
    n = count.cast("long")
    t = total.cast("long")
    whole = F.call_function("div", t, n)
    rem = t % n
    wide_n = n.cast("decimal(38,0)")
    cents = F.call_function("div", rem.cast("decimal(38,0)") * F.lit(200) + wide_n, wide_n * F.lit(2))
    carry = (cents >= 100).cast("long")
    text = F.concat(
        (whole + carry).cast("string"),
        F.lit("."),
        F.lpad((cents - carry * 100).cast("string"), 2, "0"),
    )
    return F.when(n > 0, text).otherwise(F.lit("0.00"))
