"""Job starts: argument checks on small folder tables, and a replay that
writes each start's output."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from footfall.plans import invocations as I

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(day: int) -> dt.datetime:
    return T0 + dt.timedelta(days=day)


def tables(spark):
    # Delivered files and job starts, made up for the test.
    files = spark.createDataFrame(
        [
            (1, "landing/a/2024-01-02/s1.csv", "landing/a/2024-01-02", at(2)),
            (2, "landing/a/2024-01-03/s2.csv", "landing/a/2024-01-03", at(3)),
            (3, "landing/a/2024-01-03/_tmp.csv", "landing/a/2024-01-03", at(3)),
            (4, "landing/a/2024-01-13/s3.csv", "landing/a/2024-01-13", at(20)),
            (5, "landing/b/2024-01-03/s4.csv", "landing/b/2024-01-03", at(3)),
        ],
        "file_id long, file_name string, folder string, received_at timestamp",
    )
    starts = spark.createDataFrame(
        [
            (10, at(5), ["landing/a/2024-01-02", "out/x"]),
            (11, at(5), ["landing/a/2024-01-0*", "out/y/"]),
            (12, at(5), ["landing/a", "out/z"]),
            (13, at(5), ["landing/a/2024-01-13", "out/w"]),
            (14, at(30), ["landing/a/2024-01-13/", "out/w"]),
            (15, at(5), ["landing/a/2024-01-02"]),
            (16, at(5), []),
            (17, at(5), ["landing/a/2024-01-02", "landing/a/2024-01-02/"]),
            (18, at(5), ["landing/a/2024-01-02", "landing/a"]),
            (19, at(5), ["landing/*/2024-01-03", "out/v", "--verbose"]),
            (20, at(5), ["Landing/a/2024-01-02", "out/u"]),
            (21, at(6), ["landing/a/2024-01-02", "out/x"]),
        ],
        "invocation_id long, submitted_at timestamp, args array<string>",
    )
    lines = spark.createDataFrame(
        [
            (100, 1, 1, "store_id,region,visitors,daily_revenue,opening_date"),
            (101, 1, 2, "S1,North,10,40,2020-01-01"),
            (102, 2, 1, "S2,South,20,80,2020-01-01"),
            (103, 2, 2, "S3,South,oops,80,2020-01-01"),
            (104, 3, 1, "S4,North,1000,1,2020-01-01"),
            (105, 4, 1, "S5,West,5,20,2020-01-01"),
            (106, 5, 1, "S6,East,7,28,2020-01-01"),
        ],
        "line_id long, file_id long, line_no int, value string",
    )
    return starts, files, lines


def test_statuses(spark):
    starts, files, _ = tables(spark)
    got = {r.invocation_id: r.status for r in I.check_invocations(starts, files).collect()}
    assert got == {
        10: "ok",
        11: "ok",
        12: "nested_input",
        13: "missing_input",
        14: "ok",
        15: "usage",
        16: "usage",
        17: "overlap",
        18: "overlap",
        19: "ok",
        20: "missing_input",
        21: "ok",
    }


def test_counters_and_reports(spark):
    starts, files, lines = tables(spark)
    counters = {r.invocation_id: (r.records_processed, r.records_skipped)
                for r in I.invocation_counters(starts, files, lines).collect()}
    assert counters == {10: (1, 0), 11: (2, 1), 14: (1, 0), 19: (2, 1), 21: (1, 0)}
    reports = {(r.invocation_id, r.region): r.value.split("\t")[1]
               for r in I.daily_region_reports(starts, files, lines).collect()}
    assert reports == {
        (10, "North"): "Total Visitors: 10",
        (11, "North"): "Total Visitors: 10",
        (11, "South"): "Total Visitors: 20",
        (14, "West"): "Total Visitors: 5",
        (19, "South"): "Total Visitors: 20",
        (19, "East"): "Total Visitors: 7",
        (21, "North"): "Total Visitors: 10",
    }


def test_replay_writes_each_output_once(spark, workdir):
    starts, files, lines = tables(spark)
    root = str(workdir / "replay")
    I.write_invocation_outputs(spark, starts, files, lines, root)
    y = [(r.route, r.value.split("\t")[0]) for r in I.read_invocation_output(spark, root, "out/y").collect()]
    assert sorted(y) == [(0, "North"), (1, "South")]
    assert I.read_invocation_output(spark, root, "out/y", route=1).count() == 1
    assert I.read_invocation_output(spark, root, "out/z").count() == 0
    counters = spark.read.parquet(I.counters_path(root))
    assert counters.count() == 5
    assert counters.where(F.col("invocation_id") == 11).first().records_skipped == 1


def report(spark, root, path):
    return {r.value.split("\t")[0]: r.value.split("\t")[1:3] for r in I.read_invocation_output(spark, root, path).collect()}


def test_reports_lie_at_their_output_paths_and_are_replaced(spark, workdir):
    starts, files, lines = tables(spark)
    root = workdir / "replay"
    I.write_invocation_outputs(spark, starts, files, lines, str(root))
    assert sorted(p.name for p in (root / "out" / "y").glob("route=*")) == ["route=0", "route=1"]
    assert "South\t" in next((root / "out" / "y" / "route=1").glob("part-*")).read_text()
    I.write_invocation_outputs(spark, starts, files, lines.where("line_id <> 102"), str(root))
    assert [p.name for p in (root / "out" / "y").glob("route=*")] == ["route=0"]


def test_only_stale_reports_are_written_again(spark, workdir):
    starts, files, lines = tables(spark)
    root = workdir / "replay"
    I.write_invocation_outputs(spark, starts, files, lines, str(root))
    before = {path: os.stat(path).st_mtime_ns for name in ("x", "v", "w") for path in (root / "out" / name).rglob("part-*")}
    # Files made up for the test that came after every start: one in a folder already read, one in a folder of its own.
    late = spark.createDataFrame(
        [(6, "landing/a/2024-01-03/s5.csv", "landing/a/2024-01-03", at(40)), (7, "landing/a/2024-01-04/s6.csv", "landing/a/2024-01-04", at(41))],
        files.schema,
    )
    more = spark.createDataFrame([(107, 6, 1, "S7,South,1,4,2020-01-01"), (108, 7, 1, "S8,West,0,4,2020-01-01")], lines.schema)
    out_v = starts.where("invocation_id <> 19")
    changed = I.refresh_stale_reports(spark, out_v, files.union(late), lines.union(more), str(root)).collect()
    assert sorted(tuple(row) for row in changed) == [
        ("out/y", 11, "South", 20, 21, 1, 2),
        ("out/y", 11, "West", 0, 0, 0, 1),
    ]
    assert report(spark, str(root), "out/y") == {
        "North": ["Total Visitors: 10", "Stores: 1"],
        "South": ["Total Visitors: 21", "Stores: 2"],
        "West": ["Total Visitors: 0", "Stores: 1"],
    }
    assert before and before == {path: os.stat(path).st_mtime_ns for path in before}


def test_coverage_counts_current_reports_only(spark):
    starts, files, lines = tables(spark)
    found = {row.file_id: tuple(row)[1:] for row in I.report_coverage(starts, files, lines).collect()}
    # File 1 stands in out/x (whose first start was replaced) and out/y, file 2 in out/y and out/v.
    assert found == {1: (1, 10, 2), 2: (1, 20, 2), 4: (1, 5, 1), 5: (1, 7, 1)}


def test_outputs_cannot_leave_the_root(spark, workdir):
    starts, files, lines = tables(spark)
    escaping = starts.where("invocation_id = 10").withColumn("args", F.array(F.get("args", 0), F.lit("../elsewhere")))
    with pytest.raises(ValueError, match="elsewhere"):
        I.write_invocation_outputs(spark, escaping, files, lines, str(workdir / "replay"))
    assert not (workdir / "elsewhere").exists()
