"""Plan shape of the report: pruned scan, partial aggregation, no Python."""

from __future__ import annotations

from footfall.operators.metrics import summarize_lines
from footfall.operators.report import report_rows
from footfall.operators.metrics import summary_metrics
from footfall.operators.validate import classify_lines
from footfall.sources.feed import feed_lines


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_report_plan(spark, data_dir):
    summary = summarize_lines(classify_lines(feed_lines(spark, str(data_dir / "sf0.001"))))
    plan = plan_text(summary)
    assert "partial_try_sum" in plan and "partial_count" in plan
    assert "ReadSchema: struct<file_id:bigint,value:string>" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_layout_places_routes_by_id(spark, data_dir):
    summary = summarize_lines(classify_lines(feed_lines(spark, str(data_dir / "sf0.001"))))
    laid_out = report_rows(summary_metrics(summary))
    rows = laid_out.rdd.glom().collect()
    assert len(rows) == 4
    for index, partition in enumerate(rows):
        assert all(row.route == index for row in partition)
        regions = [row.region.encode("utf-8") for row in partition]
        assert regions == sorted(regions)
