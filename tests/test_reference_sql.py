"""Every feed query against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from footfall.plans import feed_queries as fq
from footfall.plans import feed_sql as sql
from footfall.plans import invocations_sql as inv_sql

CASES = {
    "scan_lines": (fq.scan_lines, sql.VISIBLE_FEED_LINES_SQL),
    "classify_lines": (fq.classify_lines, sql.LINE_STATUS_SQL),
    "drop_blank_lines": (fq.drop_blank_lines, sql.NON_BLANK_LINES_SQL),
    "drop_header_lines": (fq.drop_header_lines, sql.DATA_LINES_SQL),
    "split_fields": (fq.split_fields, sql.SPLIT_DATA_LINES_SQL),
    "require_field_count": (fq.require_field_count, sql.LINES_WITH_ENOUGH_FIELDS_SQL),
    "require_store_id": (fq.require_store_id, sql.LINES_WITH_STORE_ID_SQL),
    "require_region": (fq.require_region, sql.LINES_WITH_REGION_SQL),
    "parse_visitors": (fq.parse_visitors, sql.LINES_WITH_INTEGER_VISITORS_SQL),
    "require_non_negative": (fq.require_non_negative, sql.VALID_LINES_SQL),
    "project_measures": (fq.project_measures, sql.VALID_MEASURES_SQL),
    "total_visitors": (fq.total_visitors, sql.TOTAL_VISITORS_BY_REGION_SQL),
    "store_count": (fq.store_count, sql.RECORDS_BY_REGION_SQL),
    "average_visitors": (fq.average_visitors, sql.AVERAGE_VISITORS_BY_REGION_SQL),
    "region_metrics": (fq.region_metrics, sql.REGION_METRICS_SQL),
    "route_regions": (fq.route_regions, sql.REGION_ROUTES_SQL),
    "partition_by_route": (fq.partition_by_route, sql.REGION_PARTITIONS_SQL),
    "sort_within_route": (fq.sort_within_route, sql.REGION_POSITIONS_SQL),
    "format_report": (fq.format_report, sql.REPORT_LINES_SQL),
    "route_load_summary": (fq.route_load_summary, sql.ROUTE_LOAD_SQL),
    "unknown_regions": (fq.unknown_regions, sql.UNKNOWN_REGION_RECORDS_SQL),
    "record_counters": (fq.record_counters, sql.LINE_COUNTERS_SQL),
    "rejected_records": (fq.rejected_records, sql.REJECTED_LINES_SQL),
    "reject_reason_counts": (fq.reject_reason_counts, sql.LINES_PER_STATUS_SQL),
    "file_line_accounting": (fq.file_line_accounting, sql.LINES_PER_FILE_SQL),
    "valid_store_records": (fq.valid_store_records, sql.CLEAN_RECORDS_SQL),
    "region_report": (fq.region_report, sql.ROUTED_REPORT_SQL),
    "write_routed_report": (fq.write_routed_report, sql.ROUTED_REPORT_LINES_SQL),
    "read_route": (fq.read_route, sql.ROUTED_REPORT_POSITIONS_SQL),
    "region_report_two_routes": (fq.region_report_two_routes, sql.TWO_ROUTE_REPORT_SQL),
    "check_invocations": (fq.check_invocations, inv_sql.INVOCATION_STATUS_SQL),
    "invocation_counters": (fq.invocation_counters, inv_sql.INVOCATION_COUNTERS_SQL),
    "daily_region_reports": (fq.daily_region_reports, inv_sql.INVOCATION_REPORTS_SQL),
    "refresh_stale_reports": (fq.refresh_stale_reports, inv_sql.STALE_REPORT_FIGURES_SQL),
    "report_coverage": (fq.report_coverage, inv_sql.FILE_COVERAGE_SQL),
    "daily_region_metrics": (fq.daily_region_metrics, sql.DAILY_REGION_METRICS_SQL),
    "redelivery_audit": (fq.redelivery_audit, sql.REDELIVERED_FILE_LINES_SQL),
    "store_activity": (fq.store_activity, sql.STORE_ACTIVITY_SQL),
    "late_lines_by_day": (fq.late_lines_by_day, sql.LATE_LINES_BY_DAY_SQL),
    "sender_region_metrics": (fq.sender_region_metrics, sql.SENDER_REGION_METRICS_SQL),
}
TABLES = ("store_feed", "feed_files", "job_invocations")


def duck_rows(tables_dir, statement):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir / (name + '.parquet')}')")
    rel = con.sql(statement)
    return list(rel.columns), rel.fetchall()


def bag(rows):
    def norm(v):
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return round(v, 9) if isinstance(v, float) and math.isfinite(v) else v

    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    query, statement = CASES[name]
    tables_dir = data_dir / folder
    frame = query(spark, str(tables_dir))
    columns, expected = duck_rows(tables_dir, statement)
    assert frame.columns == columns
    assert bag(frame.collect()) == bag(expected)


def test_read_one_route(spark, data_dir):
    tables_dir = data_dir / "sf0.001"
    _, expected = duck_rows(tables_dir, sql.ROUTED_REPORT_POSITIONS_SQL)
    got = fq.read_route(spark, str(tables_dir), route=2).collect()
    assert bag(got) == bag([row for row in expected if row[0] == 2])
