"""Line validation: give every store line exactly one status.

A store line is meant to read ``store_id,region,visitors,daily_revenue,opening_date``.
The checks run in a fixed order and the first one a line fails is its status:

===================  =========================================================
``blank``            empty after trimming (a null line counts as empty)
``header``           starts with ``store_id`` (case-sensitive, anywhere in a file)
``too_few_fields``   fewer than five comma-separated fields
``missing_store_id`` trimmed field 1 is empty
``missing_region``   trimmed field 2 is empty
``invalid_visitors`` trimmed field 3 is not a signed 64-bit integer
``negative_visitors`` field 3 is below zero
``valid``            everything else; any region text is accepted
===================  =========================================================

Blank and header lines are ignored silently; the five statuses in between
are rejects ("skipped"), and valid lines are "processed". Fields are split at
every comma with no quoting, trailing empty fields kept; fields beyond the
third are never checked.

Everything here is built-in projections, filters and one single-row
Generate, so it fuses into the scan's code-generated stage and never leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import parse_signed_long
from footfall.functions.text import control_trim

BLANK = "blank"
HEADER = "header"
TOO_FEW_FIELDS = "too_few_fields"
MISSING_STORE_ID = "missing_store_id"
MISSING_REGION = "missing_region"
INVALID_VISITORS = "invalid_visitors"
NEGATIVE_VISITORS = "negative_visitors"
VALID = "valid"

# Every status in check order.
STATUSES = (
    BLANK,
    HEADER,
    TOO_FEW_FIELDS,
    MISSING_STORE_ID,
    MISSING_REGION,
    INVALID_VISITORS,
    NEGATIVE_VISITORS,
    VALID,
)
# Statuses that count a line as skipped.
REJECT_STATUSES = (TOO_FEW_FIELDS, MISSING_STORE_ID, MISSING_REGION, INVALID_VISITORS, NEGATIVE_VISITORS)
# Statuses of lines that are dropped silently and counted nowhere.
IGNORED_STATUSES = (BLANK, HEADER)

HEADER_PREFIX = "store_id"
MIN_FIELDS = 5

_FIELDS = "__fields"
_PARSED_COLUMNS = ("field_count", "store_id", "region", "visitors_raw", "__parsed")


def trim_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``line``: the value trimmed of U+0000..U+0020, a null value as ''."""
    return lines.withColumn("line", control_trim(F.coalesce(F.col(value_col), F.lit(""))))


def _with_fields(trimmed: DataFrame) -> DataFrame:
    """Split ``line`` at every comma once and derive the first three fields.

    Adds ``field_count`` (the number of fields), ``store_id``, ``region``,
    ``visitors_raw`` (fields 1-3 trimmed, null when the line is shorter) and
    ``__parsed`` (field 3 as a signed 64-bit integer, else null).

    The parsed columns are re-emitted through a one-row ``inline``
    Generate. Catalyst pushes a filter through a projection by copying the
    projected expressions into it, so without this a filter on the status
    would repeat the trim, split and regex work several times per line. A
    filter on generated columns stays above the Generate, and each line is
    parsed exactly once in code-generated projections however many filters
    follow.
    """
    split = trimmed.withColumn(_FIELDS, F.split(F.col("line"), ",", -1))
    fields = F.col(_FIELDS)
    parts = split.select(
        *trimmed.columns,
        F.size(fields).alias("field_count"),
        control_trim(F.get(fields, 0)).alias("store_id"),
        control_trim(F.get(fields, 1)).alias("region"),
        control_trim(F.get(fields, 2)).alias("visitors_raw"),
    ).withColumn("__parsed", parse_signed_long(F.col("visitors_raw")))
    parsed = F.struct(*[F.col(c) for c in _PARSED_COLUMNS])
    return parts.select(*trimmed.columns, F.inline(F.array(parsed)))


def _status(line: Column, field_count: Column, store_id: Column, region: Column, visitors: Column,
            header_prefix: str, min_fields: int) -> Column:
    return (
        F.when(line == "", F.lit(BLANK))
        .when(line.startswith(header_prefix), F.lit(HEADER))
        .when(field_count < min_fields, F.lit(TOO_FEW_FIELDS))
        .when(store_id == "", F.lit(MISSING_STORE_ID))
        .when(region == "", F.lit(MISSING_REGION))
        .when(visitors.isNull(), F.lit(INVALID_VISITORS))
        .when(visitors < 0, F.lit(NEGATIVE_VISITORS))
        .otherwise(F.lit(VALID))
    )


def classify_lines(
    lines: DataFrame,
    value_col: str = "value",
    header_prefix: str = HEADER_PREFIX,
    min_fields: int = MIN_FIELDS,
) -> DataFrame:
    """Give each line its status and parsed fields; all input columns are kept.

    Adds ``line``, ``field_count`` (null for blank and header lines),
    ``store_id``, ``region``, ``visitors_raw`` (null for blank, header and
    too-short lines), ``visitors`` (the integer for valid and negative lines,
    else null) and ``status``. One output row per input row, repeats kept.
    """
    fielded = _with_fields(trim_lines(lines, value_col))
    line = F.col("line")
    ignored = (line == "") | line.startswith(header_prefix)
    short = ignored | (F.col("field_count") < min_fields)
    parsed = F.col("__parsed")
    staged = fielded.select(
        *[c for c in lines.columns if c != "line"],
        line,
        F.when(~ignored, F.col("field_count")).alias("field_count"),
        F.when(~short, F.col("store_id")).alias("store_id"),
        F.when(~short, F.col("region")).alias("region"),
        F.when(~short, F.col("visitors_raw")).alias("visitors_raw"),
        F.when(~short, parsed).alias("__parsed"),
    )
    status = _status(
        line,
        F.col("field_count"),
        F.col("store_id"),
        F.col("region"),
        F.col("__parsed"),
        header_prefix,
        min_fields,
    )
    return staged.withColumn("status", status).select(
        *[c for c in staged.columns if c != "__parsed"],
        F.when(F.col("status").isin(VALID, NEGATIVE_VISITORS), F.col("__parsed")).alias("visitors"),
        "status",
    )


def valid_records(classified: DataFrame) -> DataFrame:
    """Valid lines only (the processed records)."""
    return classified.where(F.col("status") == VALID)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines with a rejecting status (the skipped records)."""
    return classified.where(F.col("status").isin(*REJECT_STATUSES))


# The validation steps one by one. Each takes the output of the previous one,
# so a chain of them keeps exactly the lines that pass every step so far.


def drop_blank_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep lines that are not empty after trimming; ``line`` holds the trimmed text."""
    return trim_lines(lines, value_col).where(F.col("line") != "")


def drop_header_lines(trimmed: DataFrame, header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every trimmed line starting with the header prefix, wherever it occurs."""
    return trimmed.where(~F.col("line").startswith(header_prefix))


def split_fields(trimmed: DataFrame) -> DataFrame:
    """Add ``field_count`` and the trimmed fields 1-3 (null when absent)."""
    return _with_fields(trimmed)


def require_field_count(fielded: DataFrame, min_fields: int = MIN_FIELDS) -> DataFrame:
    """Keep lines with at least ``min_fields`` fields; extra fields are fine."""
    return fielded.where(F.col("field_count") >= min_fields)


def require_store_id(fielded: DataFrame) -> DataFrame:
    """Keep lines whose trimmed store id is not empty."""
    return fielded.where(F.col("store_id") != "")


def require_region(fielded: DataFrame) -> DataFrame:
    """Keep lines whose trimmed region is not empty; any other text is accepted."""
    return fielded.where(F.col("region") != "")


def parse_visitors(fielded: DataFrame) -> DataFrame:
    """Keep lines whose visitors field is a signed 64-bit integer, as ``visitors``."""
    return fielded.withColumn("visitors", F.col("__parsed")).where(F.col("visitors").isNotNull())


def require_non_negative(parsed: DataFrame) -> DataFrame:
    """Keep lines whose visitor count is zero or more."""
    return parsed.where(F.col("visitors") >= 0)


def project_measures(classified: DataFrame) -> DataFrame:
    """The measures the report aggregates: region and visitors of each valid line."""
    return valid_records(classified).select("region", "visitors")
