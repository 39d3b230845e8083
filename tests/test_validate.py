"""Line statuses, their precedence, the counters and the report on dirty lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall.operators import quality as Q
from footfall.operators.metrics import region_metrics
from footfall.operators.report import report_rows
from footfall.operators.validate import classify_lines, project_measures

# Deliberately malformed store lines, made up for the test, with the status
# each must get.
DIRTY = [
    ("store_id,region,visitors,daily_revenue,opening_date", "header"),
    ("A01,North,100,400,2021-01-01", "valid"),
    ("", "blank"),
    (" \t ", "blank"),
    ("  store_id,region", "header"),
    ("store_id_7,North,5,20,2021-01-01", "header"),
    ("STORE_ID,REGION,VISITORS,DAILY_REVENUE,OPENING_DATE", "invalid_visitors"),
    ("A02,North,10,40", "too_few_fields"),
    (",,,,", "missing_store_id"),
    (" ,South,abc,1,2021-01-01", "missing_store_id"),
    ("A03, ,10,40,2021-01-01", "missing_region"),
    ("A04,South,,40,2021-01-01", "invalid_visitors"),
    ("A05,South,12.0,48,2021-01-01", "invalid_visitors"),
    ("A06,South,1e3,48,2021-01-01", "invalid_visitors"),
    ("A07,South,9223372036854775808,1,2021-01-01", "invalid_visitors"),
    ("A08,South,-1,4,2021-01-01", "negative_visitors"),
    ("A09,South,-0,0,2021-01-01", "valid"),
    ("A10,South,+007,28,2021-01-01", "valid"),
    (" A11 ,\tEast\t, 30 ,120,2021-01-01", "valid"),
    ("A12,East,40,,", "valid"),
    ("A13,East,31,oops,never,extra", "valid"),
    ("A01,North,100,400,2021-01-01", "valid"),
    ("A14,north,9,36,2021-01-01", "valid"),
    ("A15,Central,8,32,2021-01-01", "valid"),
    ('A16,"West",6,24,2021-01-01', "valid"),
    ('A17,"West,Coast",6,24,2021-01-01', "invalid_visitors"),
]

# More odd values, made up for the test: Unicode digits and minus, hex,
# inner spaces, a no-break space region, a null line.
ODD = [
    ("A20,South,١٢,1,2021-01-01", "invalid_visitors"),
    ("A21,South,−5,1,2021-01-01", "invalid_visitors"),
    ("A22,South,0x10,1,2021-01-01", "invalid_visitors"),
    ("A23,South,1 000,1,2021-01-01", "invalid_visitors"),
    ("A24,South,NaN,1,2021-01-01", "invalid_visitors"),
    ("A25, ,5,1,2021-01-01", "valid"),
    ("A26,South,9223372036854775807,1,2021-01-01", "valid"),
    ("A27,South,-9223372036854775808,1,2021-01-01", "negative_visitors"),
    ("﻿store_id,region", "too_few_fields"),
    (None, "blank"),
]


def test_each_line_gets_the_first_failing_status(spark, lines_frame):
    lines = [line for line, _ in DIRTY + ODD]
    got = classify_lines(lines_frame(lines)).orderBy("line_id").select("status").collect()
    assert [r.status for r in got] == [status for _, status in DIRTY + ODD]


def test_parsed_fields_and_visitors(spark, lines_frame):
    classified = classify_lines(lines_frame([line for line, _ in DIRTY])).orderBy("line_id").collect()
    by_line = {r.line_id: r for r in classified}
    padded = by_line[19]
    assert (padded.store_id, padded.region, padded.visitors_raw, padded.visitors) == ("A11", "East", "30", 30)
    assert by_line[17].visitors == 0 and by_line[18].visitors == 7
    assert by_line[16].visitors == -1
    assert by_line[8].field_count == 4 and by_line[8].store_id is None
    assert by_line[1].field_count is None and by_line[3].line == ""


def test_counters_and_reasons(spark, lines_frame):
    classified = classify_lines(lines_frame([line for line, _ in DIRTY]))
    counters = Q.record_counters(classified).first()
    assert (counters.records_processed, counters.records_skipped) == (10, 11)
    rejected = Q.rejected_records(classified).collect()
    assert len(rejected) == 11
    detail = {r.line_id: r.visitors_raw for r in rejected}
    assert detail[16] == "-1" and detail[12] == "" and detail[8] is None


def test_report_on_dirty_lines(spark, lines_frame):
    classified = classify_lines(lines_frame([line for line, _ in DIRTY]))
    report = report_rows(region_metrics(project_measures(classified)))
    got = [(r.route, r.value) for r in report.collect()]
    assert got == [
        (0, '"West"\tTotal Visitors: 6\tStores: 1\tAverage Daily Visitors: 6.00'),
        (0, "Central\tTotal Visitors: 8\tStores: 1\tAverage Daily Visitors: 8.00"),
        (0, "North\tTotal Visitors: 200\tStores: 2\tAverage Daily Visitors: 100.00"),
        (0, "north\tTotal Visitors: 9\tStores: 1\tAverage Daily Visitors: 9.00"),
        (1, "South\tTotal Visitors: 7\tStores: 2\tAverage Daily Visitors: 3.50"),
        (2, "East\tTotal Visitors: 101\tStores: 3\tAverage Daily Visitors: 33.67"),
    ]


def test_unknown_regions_are_audited_but_kept(spark, lines_frame):
    classified = classify_lines(lines_frame([line for line, _ in DIRTY]))
    unknown = {r.region: r.record_count for r in Q.unknown_regions(classified).collect()}
    assert unknown == {"north": 1, "Central": 1, '"West"': 1}


def test_line_accounting_reconciles(spark, lines_frame):
    lines = [line for line, _ in DIRTY + ODD]
    classified = classify_lines(lines_frame(lines))
    per_status = {r.status: r.lines for r in Q.reject_reason_counts(classified).collect()}
    assert sum(per_status.values()) == len(lines)
    per_file = Q.file_line_accounting(classified).first()
    assert per_file.lines == per_file.processed + per_file.skipped + per_file.ignored == len(lines)


def test_results_do_not_depend_on_partitioning(spark, lines_frame):
    lines = [line for line, _ in DIRTY] * 3
    frame = lines_frame(lines)
    one = region_metrics(project_measures(classify_lines(frame.coalesce(1)))).orderBy("region").collect()
    many = region_metrics(project_measures(classify_lines(frame.repartition(7)))).orderBy("region").collect()
    assert one == many


def test_filters_do_not_repeat_the_parse(spark, lines_frame):
    classified = classify_lines(lines_frame(["A01,North,1,1,2021-01-01"]))
    plan = classified.where(F.col("status") == "valid")._jdf.queryExecution().optimizedPlan().toString()
    filter_lines = [line for line in plan.splitlines() if "Filter" in line]
    assert filter_lines and all("split(" not in line for line in filter_lines)
