"""The incremental jobs: results after each batch, restarts, exactly-once."""

from __future__ import annotations

import datetime as dt


from footfall.operators.metrics import region_metrics
from footfall.operators.quality import record_counters, rejected_records
from footfall.operators.report import report_rows
from footfall.operators.validate import classify_lines, project_measures
from footfall.sources.report_files import read_report_rows
from footfall.streaming import incremental as S

# Store lines in arrival batches, made up for the test.
BATCHES = [
    ["store_id,region,visitors,daily_revenue,opening_date", "A,North,10,1,x", "B,South,5,1,x", "C,South,-1,1,x"],
    ["D,West,7,1,x", "E,north,3,1,x", "", "F,North,oops,1,x"],
    ["G,East,4,1,x", "A,North,10,1,x", "H,Central,2"],
]


def feed_rows(spark, batch_no: int, first_id: int):
    stamp = dt.datetime(2024, 1, 1 + batch_no, tzinfo=dt.timezone.utc)
    rows = [(first_id + i, 1, i + 1, v, stamp) for i, v in enumerate(BATCHES[batch_no])]
    return spark.createDataFrame(rows, S.STORE_FEED_SCHEMA)


def land(spark, landing: str, batch_no: int) -> None:
    first = sum(len(b) for b in BATCHES[:batch_no]) + 1
    feed_rows(spark, batch_no, first).coalesce(1).write.mode("append").parquet(landing)


def no_files(spark):
    return spark.createDataFrame([], "file_id long, file_name string")


def expected_report(lines_frame, upto: int):
    lines = [line for b in BATCHES[: upto + 1] for line in b]
    metrics = region_metrics(project_measures(classify_lines(lines_frame(lines))))
    return sorted((r.route, r.region, r.value) for r in report_rows(metrics).collect())


def test_incremental_report_after_each_batch_and_restart(spark, workdir, lines_frame):
    landing, out, state = str(workdir / "landing"), str(workdir / "out"), str(workdir / "state")
    for batch_no in range(len(BATCHES)):
        land(spark, landing, batch_no)
        lines = S.visible_line_stream(S.read_feed_stream(spark, landing), no_files(spark))
        query = S.start_incremental_report(lines, out, state, available_now=True)
        query.awaitTermination()
        got = sorted((r.route, r.region, r.value) for r in read_report_rows(spark, S.report_path(out)).collect())
        assert got == expected_report(lines_frame, batch_no)
    counters = spark.read.parquet(S.counters_path(out)).first()
    assert (counters.records_processed, counters.records_skipped) == (6, 3)


def test_quarantine_and_counters_are_exactly_once(spark, workdir, lines_frame):
    landing = str(workdir / "landing")
    quarantine, qstate = str(workdir / "quarantine"), str(workdir / "qstate")
    counters, cstate = str(workdir / "counters"), str(workdir / "cstate")
    seen = []
    for batch_no in range(len(BATCHES)):
        land(spark, landing, batch_no)
        for _ in range(2):
            lines = S.visible_line_stream(S.read_feed_stream(spark, landing, max_files_per_trigger=1), no_files(spark))
            S.start_rejected_records_stream(lines, quarantine, qstate, available_now=True).awaitTermination()
            lines = S.visible_line_stream(S.read_feed_stream(spark, landing, max_files_per_trigger=1), no_files(spark))
            S.start_record_counters_stream(lines, counters, cstate, available_now=True).awaitTermination()
        seen.append(S.read_counters(spark, counters).first().records_skipped)
    assert seen == sorted(seen)
    all_lines = [line for b in BATCHES for line in b]
    expected = rejected_records(classify_lines(lines_frame(all_lines)))
    assert sorted(r.line for r in S.read_quarantine(spark, quarantine).collect()) == sorted(
        r.line for r in expected.collect()
    )
    total = record_counters(classify_lines(lines_frame(all_lines))).first()
    assert S.read_counters(spark, counters).first() == total
