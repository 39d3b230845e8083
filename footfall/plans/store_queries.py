"""Ready-made queries about stores, senders and deliveries over the feed tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame. Those that keep a table or a report write it under a fresh folder
inside the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import deliveries as D
from footfall.operators import stores as S
from footfall.operators.metrics import summarize_lines
from footfall.operators.quality import unknown_regions
from footfall.operators.region_names import likely_regions as nearest_regions
from footfall.operators.validate import classify_lines
from footfall.plans.archive import archive_feed_by_day, read_archive
from footfall.plans.corrected_report import corrected_region_report as write_corrected_report
from footfall.plans.region_report import run_on_lines
from footfall.session import scratch_path
from footfall.sinks.report_writer import keep_table
from footfall.sources.feed import FEED_LINE_COLUMNS, feed_lines, read_table, visible_lines


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "store_feed"), read_table(spark, tables_dir, "feed_files")


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(feed_lines(spark, tables_dir))


def _arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines with their arrival."""
    return classify_lines(visible_lines(*_tables(spark, tables_dir)).select(*FEED_LINE_COLUMNS, "received_at"))


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines with their arrival and the business day of their file."""
    return S.with_business_date(_arrived(spark, tables_dir), read_table(spark, tables_dir, "feed_files"))


def store_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every store, kept as a table to join other data to."""
    return keep_table(spark, S.store_directory(_dated(spark, tables_dir)), "store-directory")


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regions each store belonged to over time, kept as a table."""
    return keep_table(spark, S.store_history(_dated(spark, tables_dir)), "store-history")


def revenue_by_opening_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per visitor of each region's stores by the year they opened."""
    return S.revenue_by_opening_year(_classified(spark, tables_dir))


def visitor_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose visitor count dwarfs the usual level of their store."""
    return S.visitor_outliers(_classified(spark, tables_dir))


def store_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's stores by visitors, with their running share of the region."""
    return S.store_ranking(_classified(spark, tables_dir))


def archived_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the feed by business day, write the region report from the archive, return the archive."""
    archive = scratch_path(spark, "feed-archive")
    archive_feed_by_day(*_tables(spark, tables_dir), archive)
    lines = read_archive(spark, archive)
    run_on_lines(spark, lines, scratch_path(spark, "archive-report"), input_path=archive)
    return lines


def store_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different stores per region over a day, a week and four weeks, from daily sketches kept as a table."""
    return S.reach_by_day(keep_table(spark, S.daily_reach(_dated(spark, tables_dir)), "daily-reach"))


def missing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's runs of days without any valid record."""
    per_file = summarize_lines(_classified(spark, tables_dir), "file_id")
    return D.missing_deliveries(per_file, read_table(spark, tables_dir, "feed_files"))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose records an earlier file already delivered, declared or not."""
    copies = keep_table(spark, D.record_copies(_arrived(spark, tables_dir)).drop("lines"), "record-copies")
    return D.repeated_deliveries(copies, read_table(spark, tables_dir, "feed_files"))


def likely_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known region that each unknown one most likely means."""
    return nearest_regions(unknown_regions(_classified(spark, tables_dir)))


def corrected_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the region report freed of errors; return it beside the plain figures."""
    classified, feed_files = _arrived(spark, tables_dir), read_table(spark, tables_dir, "feed_files")
    return write_corrected_report(classified, feed_files, scratch_path(spark, "corrected-report"))
