"""An archive of the feed's lines by business day.

The feed arrives as many small files, some of them weeks late. The archive
keeps every line under the day its file stands for, as Parquet in
``<archive>/business_date=<day>/``, so that a report over a few days lists and
reads those folders only. Lines are stored as delivered: nothing is trimmed,
parsed or dropped, and repeats stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.stores import with_business_date
from footfall.sources.feed import visible_lines

ARCHIVE_SCHEMA = "line_id bigint, file_id bigint, line_no int, value string, received_at timestamp, business_date date"
ARCHIVE_COLUMNS = ("business_date", "line_id", "file_id", "line_no", "value", "received_at")


def archive_feed_by_day(
    store_feed: DataFrame, feed_files: DataFrame, archive_path: str, days: Collection[dt.date] | None = None
) -> None:
    """Archive the visible feed lines, replacing the days that are written and no others.

    ``days`` limits the run to some business days, such as those for which
    files came late; the lines of a day are always written whole. Archiving the same
    feed again leaves the archive as it was. Lines of unlisted files go
    to a folder of their own, for no day; it is replaced in runs over all days.

    ``rebalance`` brings a day's lines together in few files, and splits days
    with many lines over several tasks.
    """
    files = feed_files
    if days is not None:
        files = files.where(F.col("business_date").isin(*days))
    dated = with_business_date(visible_lines(store_feed, feed_files), files, how="left" if days is None else "inner")
    (
        dated.select(*ARCHIVE_COLUMNS)
        .hint("rebalance", "business_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date")
        .parquet(archive_path)
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Every archived line with its ``business_date``; a filter on it reads those days only."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(*ARCHIVE_COLUMNS)
