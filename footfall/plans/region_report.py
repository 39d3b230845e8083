"""The region report job, end to end.

read lines → classify each line → one aggregation by region (also carrying
the processed / skipped counters) → route, format → write one text output
per route, replacing the previous output → return the counters.

Plan shape::

    scan → project/filter (status) → partial agg → exchange(hash region)
         → final agg  [checkpointed: one row per region]
         → exchange(route id, n) → sort within partition → text write

The only wide shuffle carries one row per region per map task, so the job
scales with the scan. The small aggregate is checkpointed to the shared
checkpoint folder once and then feeds both the report write and the
counters, so the input is read exactly once and a lost executor never forces
a re-scan of earlier stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators.metrics import summarize_lines, summary_counters, summary_metrics
from footfall.operators.report import report_rows
from footfall.operators.validate import classify_lines
from footfall.session import checkpoint_root
from footfall.sinks.report_writer import write_routed_report
from footfall.sources.paths import check_job_paths
from footfall.sources.text_files import read_store_lines


@dataclass(frozen=True)
class ReportRun:
    """What a finished run reports back: where it wrote and its counters."""

    output_path: str
    records_processed: int
    records_skipped: int


def region_summary(lines: DataFrame) -> DataFrame:
    """Classify ``lines`` (a ``value`` column) and aggregate them in one pass."""
    return summarize_lines(classify_lines(lines))


def run_on_lines(
    spark: SparkSession,
    lines: DataFrame,
    output_path: str,
    num_routes: int = DEFAULT_ROUTES,
    input_path: str | None = None,
) -> ReportRun:
    """Run the report over a DataFrame of lines and write it to ``output_path``.

    When ``input_path`` is given the paths are checked first, so nothing is
    deleted for a missing or overlapping input. Raises on a 64-bit overflow
    of any region's total; the previous output is then left in place.
    """
    if input_path is not None:
        check_job_paths(spark, input_path, output_path, flat=False)
    checkpoint_root(spark)
    summary = region_summary(lines).checkpoint(eager=True)
    metrics = summary_metrics(summary).checkpoint(eager=True)
    write_routed_report(report_rows(metrics, num_routes), output_path)
    counters = summary_counters(summary).first()
    return ReportRun(output_path, int(counters["records_processed"]), int(counters["records_skipped"]))


def run_region_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_routes: int = DEFAULT_ROUTES,
) -> ReportRun:
    """The job itself: read the text files under ``input_path`` (a file,
    folder or glob), write the routed report to ``output_path``, return the
    counters. Fails before deleting anything when the input is missing or
    the two paths contain one another."""
    check_job_paths(spark, input_path, output_path)
    return run_on_lines(spark, read_store_lines(spark, input_path), output_path, num_routes)
