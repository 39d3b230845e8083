"""Strict parsing of calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year 0 is no calendar year and cannot be read back into Python.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(raw: Column) -> Column:
    """``raw`` as a date if it is a real one written yyyy-MM-dd, else null.

    The pattern keeps out what a cast alone would accept, such as '2023-1-5'
    or a date followed by a time; the cast turns days that do not exist into null.
    """
    return F.when(raw.rlike(ISO_DATE), raw.try_cast("date"))
