"""The store feed as delivered: line and file tables.

``store_feed`` has one row per delivered text line (``line_id, file_id,
line_no, value, received_at``); ``feed_files`` has one row per delivered
file. The report job sees a line when its file is visible: names whose last
segment starts with '_' or '.' are temporary or partial copies and are
skipped, exactly as a Hadoop-style directory reader skips them. Lines whose
file is not listed are kept. Repeated lines and redelivered files are kept
as they are: every occurrence counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import is_hidden_name
from footfall.session import bounded_broadcast

FEED_LINE_COLUMNS = ("line_id", "file_id", "line_no", "value")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def hidden_file_ids(feed_files: DataFrame) -> DataFrame:
    """``file_id`` of every delivered file with a hidden name.

    Not deduplicated: repeats do not change an anti join, and skipping the
    ``distinct`` saves a shuffle.
    """
    return feed_files.where(is_hidden_name(F.col("file_name"))).select("file_id")


def visible_lines(store_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Store feed rows whose file is not hidden; every other column is kept.

    An anti join against the hidden files' ids. That side is one id per
    hidden file, so it is broadcast when its checked size allows and the
    line table is never shuffled for this step; beyond the bound Spark falls
    back to a shuffle join.
    """
    hidden = bounded_broadcast(hidden_file_ids(feed_files))
    return store_feed.join(hidden, on="file_id", how="left_anti")


def scan_lines(store_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every visible feed line: ``line_id, file_id, line_no, value``, repeats kept."""
    return visible_lines(store_feed, feed_files).select(*FEED_LINE_COLUMNS)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scan_lines`` over the tables stored in ``tables_dir``."""
    return scan_lines(read_table(spark, tables_dir, "store_feed"), read_table(spark, tables_dir, "feed_files"))
