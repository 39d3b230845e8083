"""The streaming jobs run over the whole feed table until everything is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import scratch_path
from footfall.sources.feed import read_table
from footfall.sources.paths import FileSystemView
from footfall.sources.report_files import read_report_rows
from footfall.streaming import incremental as S


def feed_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible lines of the feed table as a stream, read where they lie.

    Spark streams folders, so a table that is one file is picked out of its
    folder by name. Files are taken in the order of their arrival.
    """
    folder, name = tables_dir.rstrip("/"), "store_feed.parquet"
    is_folder = any(found for _, found in FileSystemView(spark).glob(f"{folder}/{name}"))
    source = f"{folder}/{name}" if is_folder else folder
    stream = S.read_feed_stream(spark, source, file_name=None if is_folder else name)
    return S.visible_line_stream(stream, read_table(spark, tables_dir, "feed_files"))


def region_report_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental report after the whole feed has streamed in, read back."""
    out = scratch_path(spark, "incremental-report")
    state = scratch_path(spark, "incremental-state")
    S.start_incremental_report(feed_table_stream(spark, tables_dir), out, state, available_now=True).awaitTermination()
    return read_report_rows(spark, S.report_path(out))


def rejected_records_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine after the whole feed has streamed in."""
    out = scratch_path(spark, "quarantine-stream")
    state = scratch_path(spark, "quarantine-state")
    S.start_rejected_records_stream(feed_table_stream(spark, tables_dir), out, state, available_now=True).awaitTermination()
    return S.read_quarantine(spark, out)


def record_counters_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counters after the whole feed has streamed in."""
    out = scratch_path(spark, "counters-stream")
    state = scratch_path(spark, "counters-state")
    S.start_record_counters_stream(feed_table_stream(spark, tables_dir), out, state, available_now=True).awaitTermination()
    return S.read_counters(spark, out)
