"""Views that attach feed lines to what is known about their files.

Both start from a per-file summary of the classified lines (one row per
file and region; see ``summarize_lines``) and join that small table to
``feed_files``. The line table itself is never joined or shuffled, however
many lines a file holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import checked_sum
from footfall.functions.text import is_hidden_name
from footfall.operators.metrics import summarize_lines, summary_metrics


def per_file_summary(classified: DataFrame) -> DataFrame:
    """One row per file and region (null region for non-valid lines), with
    totals, valid, skipped and ignored counts."""
    return summarize_lines(classified, "file_id")


def daily_region_metrics(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Region metrics per business day of the files the lines came from.

    ``business_date`` is null for lines of files that ``feed_files`` does
    not list. Redelivered files count again, as in the report.
    """
    days = feed_files.select("file_id", "business_date")
    dated = per_file.join(days, on="file_id", how="left")
    return summary_metrics(dated, "business_date").select(
        "business_date", "region", "total_visitors", "store_count", "avg_daily_visitors"
    )


def sender_region_metrics(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Region metrics per sender: the folder holding a file's daily folder.

    Files arrive as ``<sender>/<business day>/<file>``; the sender is the
    daily folder without its last segment (``landing/feed-007`` for
    ``landing/feed-007/2024-03-05``). Lines of unlisted files have a null
    sender. Redelivered files count again, as in the report.
    """
    senders = feed_files.select(
        "file_id",
        F.regexp_extract(F.col("folder"), r"\A(.*)/[^/]*\z", 1).alias("sender"),
    )
    tagged = per_file.join(senders, on="file_id", how="left")
    return summary_metrics(tagged, "sender").select(
        "sender", "region", "total_visitors", "store_count", "avg_daily_visitors"
    )


def file_totals(per_file: DataFrame) -> DataFrame:
    """Per file: ``lines``, ``processed`` and ``total_visitors`` of its valid
    lines (null when it has none); fails on a 64-bit overflow."""
    overflowed = F.count_if(F.col("region").isNotNull() & F.col("total_visitors").isNull()) > 0
    visitors = F.try_sum("total_visitors")
    return per_file.groupBy("file_id").agg(
        (F.sum("store_count") + F.sum("skipped") + F.sum("ignored")).cast("long").alias("lines"),
        F.sum("store_count").cast("long").alias("processed"),
        F.when(
            overflowed | (visitors.isNull() & (F.count("total_visitors") > 0)),
            F.raise_error(F.lit("total visitors exceeds the signed 64-bit range")),
        )
        .otherwise(visitors)
        .alias("total_visitors"),
    )


def redelivery_audit(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """What each visible redelivered file adds to the report a second time.

    One row per ``feed_files`` row with ``redelivery_of`` set and a visible
    name: its lines, the valid ones among them and their visitors.
    """
    totals = file_totals(per_file)
    again = feed_files.where(F.col("redelivery_of").isNotNull() & ~is_hidden_name(F.col("file_name")))
    return again.select("file_id", "redelivery_of").join(totals, on="file_id", how="left").select(
        "file_id",
        "redelivery_of",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        F.coalesce("total_visitors", F.lit(0)).cast("long").alias("total_visitors"),
    )


def late_lines_by_day(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per business day, the lines and visitors that arrived late.

    A file is late when the UTC date it was received is more than one day
    after its business date. One row per business date with feed lines:
    lines and processed (valid) lines in all its files, and the lines,
    processed lines and visitors in its late files. A day's report changes
    by the late part after the fact. Lines of unlisted files have no
    business date and are left out.
    """
    received = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    files = feed_files.select(
        "file_id",
        "business_date",
        (received > F.date_add(F.col("business_date"), 1)).alias("late"),
    )
    dated = file_totals(per_file).join(files, on="file_id", how="inner")
    late = F.col("late")
    return dated.groupBy("business_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("processed").cast("long").alias("processed"),
        F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).cast("long").alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("processed"))), F.lit(0)).cast("long").alias("late_processed"),
        F.coalesce(checked_sum(F.when(late, F.col("total_visitors"))), F.lit(0)).cast("long").alias("late_visitors"),
    )
