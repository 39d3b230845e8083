"""Ready-made queries over the feed tables.

Each function takes a session and the folder holding the tables
(``store_feed.parquet``, ``feed_files.parquet``, ...) and returns a
DataFrame. Queries that write (the report, the quarantine) write under a
fresh folder inside the session's checkpoint folder and return what they
read back from their own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators import file_views as FV
from footfall.operators import metrics as M
from footfall.operators import quality as Q
from footfall.operators import routing as R
from footfall.operators import validate as V
from footfall.operators.report import format_report as add_report_line
from footfall.plans import invocations as I
from footfall.plans.region_report import run_on_lines
from footfall.plans.validation import read_clean, write_validated
from footfall.session import scratch_path
from footfall.sinks.report_writer import write_table
from footfall.sources.feed import FEED_LINE_COLUMNS, feed_lines, read_table, visible_lines
from footfall.sources.report_files import read_report, read_report_rows


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every visible feed file, repeats kept, value untouched."""
    return feed_lines(spark, tables_dir)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.classify_lines(feed_lines(spark, tables_dir))


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line with its status and parsed fields."""
    return _classified(spark, tables_dir).select(
        "line_id", "line", "field_count", "store_id", "region", "visitors_raw", "visitors", "status"
    )


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not blank, trimmed."""
    return V.drop_blank_lines(feed_lines(spark, tables_dir)).select("line_id", "line")


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank feed lines that do not start with the header prefix."""
    return V.drop_header_lines(V.drop_blank_lines(feed_lines(spark, tables_dir))).select("line_id", "line")


def _fielded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.split_fields(V.drop_header_lines(V.drop_blank_lines(feed_lines(spark, tables_dir))))


_FIELD_COLUMNS = ("line_id", "field_count", "store_id", "region", "visitors_raw")


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count and trimmed fields 1-3 of every data line."""
    return _fielded(spark, tables_dir).select(*_FIELD_COLUMNS)


def require_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with at least five fields."""
    return V.require_field_count(_fielded(spark, tables_dir)).select(*_FIELD_COLUMNS)


def _with_store_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.require_store_id(V.require_field_count(_fielded(spark, tables_dir)))


def require_store_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines so far with a non-empty store id."""
    return _with_store_id(spark, tables_dir).select("line_id", "store_id", "region", "visitors_raw")


def _with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.require_region(_with_store_id(spark, tables_dir))


def require_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines so far with a non-empty region."""
    return _with_region(spark, tables_dir).select("line_id", "store_id", "region", "visitors_raw")


def parse_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines so far whose visitors field is a 64-bit integer, parsed."""
    return V.parse_visitors(_with_region(spark, tables_dir)).select("line_id", "region", "visitors")


def require_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines so far with zero or more visitors: the valid lines."""
    parsed = V.parse_visitors(_with_region(spark, tables_dir))
    return V.require_non_negative(parsed).select("line_id", "region", "visitors")


def project_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region and visitors of every valid line."""
    return V.project_measures(_classified(spark, tables_dir))


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.project_measures(_classified(spark, tables_dir))


def total_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of visitors per region."""
    return M.total_visitors(_measures(spark, tables_dir))


def store_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per region, repeats included."""
    return M.store_count(_measures(spark, tables_dir))


def average_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average visitors per valid record per region."""
    return M.average_visitors(_measures(spark, tables_dir))


def region_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, count and average per region."""
    return M.region_metrics(_measures(spark, tables_dir)).select(*M.METRIC_COLUMNS)


def route_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region with valid lines and its route of four."""
    regions = _measures(spark, tables_dir).select("region").distinct()
    return R.route_regions(regions).select("region", "route")


def partition_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region metrics placed so that partition i holds route i."""
    routed = R.route_regions(M.region_metrics(_measures(spark, tables_dir)))
    placed = R.partition_by_route(routed, DEFAULT_ROUTES)
    return placed.select("region", "route", F.spark_partition_id().alias("partition"))


def sort_within_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each region within its route by byte order."""
    regions = _measures(spark, tables_dir).select("region").distinct()
    return R.route_positions(R.route_regions(regions)).select("route", "region", "position")


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report line of each region."""
    return add_report_line(M.region_metrics(_measures(spark, tables_dir))).select("region", "value")


def route_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions, records and visitors per route."""
    return R.route_load_summary(M.region_metrics(_measures(spark, tables_dir)))


def unknown_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per region outside the known four."""
    return Q.unknown_regions(_classified(spark, tables_dir))


def record_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed and skipped counters over all feed lines."""
    return Q.record_counters(_classified(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every skipped line with its reason, written to a quarantine and read back."""
    out = scratch_path(spark, "quarantine")
    write_table(Q.rejected_records(_classified(spark, tables_dir)), out)
    return spark.read.schema(
        "line_id bigint, line string, reason string, field_count int, visitors_raw string"
    ).parquet(out)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of feed lines per status."""
    return Q.reject_reason_counts(_classified(spark, tables_dir))


def file_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, processed, skipped, ignored."""
    return Q.file_line_accounting(_classified(spark, tables_dir))


def valid_store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean records and the quarantine in one pass; return the clean records."""
    out = scratch_path(spark, "validated")
    write_validated(_classified(spark, tables_dir), out)
    return read_clean(spark, out)


def _store_feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/store_feed.parquet"


def run_feed_report(spark: SparkSession, tables_dir: str, output_path: str, num_routes: int = DEFAULT_ROUTES):
    """Run the report job on the feed tables and write it to ``output_path``."""
    return run_on_lines(
        spark, feed_lines(spark, tables_dir), output_path, num_routes, input_path=_store_feed_path(tables_dir)
    )


def region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over all feed lines, written routed and read back."""
    out = scratch_path(spark, "region-report")
    run_feed_report(spark, tables_dir, out)
    return read_report_rows(spark, out)


def write_routed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report one output per route; return ``route, value`` as read back."""
    out = scratch_path(spark, "routed-report")
    run_feed_report(spark, tables_dir, out)
    return read_report(spark, out)


def read_route(spark: SparkSession, tables_dir: str, route: int | None = None) -> DataFrame:
    """Write the report, then read back all routes or one, with positions."""
    out = scratch_path(spark, "report-for-reading")
    run_feed_report(spark, tables_dir, out)
    rows = read_report_rows(spark, out, route)
    return R.route_positions(rows).select("route", "position", "value")


def region_report_two_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written to two outputs, routes reduced mod two."""
    out = scratch_path(spark, "two-route-report")
    run_feed_report(spark, tables_dir, out, num_routes=2)
    return read_report_rows(spark, out)


def store_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, visitors, regions and arrival span per store id among valid lines."""
    lines = visible_lines(read_table(spark, tables_dir, "store_feed"), read_table(spark, tables_dir, "feed_files"))
    return Q.store_activity(V.classify_lines(lines.select(*FEED_LINE_COLUMNS, "received_at")))


def daily_region_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region metrics per business day of the delivering file."""
    per_file = FV.per_file_summary(_classified(spark, tables_dir))
    return FV.daily_region_metrics(per_file, read_table(spark, tables_dir, "feed_files"))


def sender_region_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region metrics per sending feed folder."""
    per_file = FV.per_file_summary(_classified(spark, tables_dir))
    return FV.sender_region_metrics(per_file, read_table(spark, tables_dir, "feed_files"))


def late_lines_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business day, the lines and visitors that arrived in late files."""
    per_file = FV.per_file_summary(_classified(spark, tables_dir))
    return FV.late_lines_by_day(per_file, read_table(spark, tables_dir, "feed_files"))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and visitors each redelivered file counts a second time."""
    per_file = FV.per_file_summary(_classified(spark, tables_dir))
    return FV.redelivery_audit(per_file, read_table(spark, tables_dir, "feed_files"))


def _invocation_tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "job_invocations"),
        read_table(spark, tables_dir, "feed_files"),
        read_table(spark, tables_dir, "store_feed"),
    )


def check_invocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each recorded job start may run, decided before anything is deleted."""
    invocations, files, _ = _invocation_tables(spark, tables_dir)
    return I.check_invocations(invocations, files)


def invocation_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed and skipped counters of every accepted job start."""
    return I.invocation_counters(*_invocation_tables(spark, tables_dir))


def daily_region_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every accepted job start, writing its report; return all starts' rows."""
    out = scratch_path(spark, "daily-reports")
    return I.write_invocation_outputs(spark, *_invocation_tables(spark, tables_dir), output_root=out)


def refresh_stale_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reports that later files changed once more; return the figures that changed."""
    out = scratch_path(spark, "refreshed-reports")
    return I.refresh_stale_reports(spark, *_invocation_tables(spark, tables_dir), output_root=out)


def report_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many current reports each file's records stand."""
    return I.report_coverage(*_invocation_tables(spark, tables_dir))


__all__ = [
    "refresh_stale_reports",
    "report_coverage",
    "sender_region_metrics",
    "late_lines_by_day",
    "store_activity",
    "daily_region_metrics",
    "redelivery_audit",
    "check_invocations",
    "daily_region_reports",
    "invocation_counters",
    "average_visitors",
    "classify_lines",
    "drop_blank_lines",
    "drop_header_lines",
    "file_line_accounting",
    "format_report",
    "parse_visitors",
    "partition_by_route",
    "project_measures",
    "read_route",
    "record_counters",
    "region_metrics",
    "region_report",
    "region_report_two_routes",
    "reject_reason_counts",
    "rejected_records",
    "require_field_count",
    "require_non_negative",
    "require_region",
    "require_store_id",
    "route_load_summary",
    "route_regions",
    "run_feed_report",
    "scan_lines",
    "sort_within_route",
    "split_fields",
    "store_count",
    "total_visitors",
    "unknown_regions",
    "valid_store_records",
    "write_routed_report",
]
