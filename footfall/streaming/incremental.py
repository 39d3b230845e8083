"""Keeping the report, the quarantine and the counters current as feed
lines arrive, with Structured Streaming.

New store-feed rows land as Parquet files in a folder; each micro-batch
classifies only the new rows. The file source and every query's checkpoint
folder make progress durable: after a stop, a restart with the same
checkpoint resumes after the last committed batch, so no line is lost or
counted twice.

* The **incremental report** keeps running per-region totals in Spark's
  state store (one row per region, plus one for the counters) and, after
  every batch, rewrites the routed report and the counters from the complete
  state. A batch that is replayed after a crash rewrites the same content.
* The **quarantine stream** appends rejected lines to a Parquet folder; the
  file sink's commit log makes each row appear exactly once.
* The **counters stream** keeps the two job-wide counters as a one-row
  state and republishes them after each batch; they never decrease.

No watermark is needed: nothing is windowed by time, late files count
whenever they arrive, and the state holds one row per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators.metrics import summarize_lines, summary_counters, summary_metrics
from footfall.operators.quality import record_counters, rejected_records
from footfall.operators.report import report_rows
from footfall.operators.validate import classify_lines
from footfall.session import checkpoint_root
from footfall.sinks.report_writer import write_routed_report, write_table
from footfall.sources.feed import scan_lines

STORE_FEED_SCHEMA = "line_id bigint, file_id bigint, line_no int, value string, received_at timestamp"
REJECTED_SCHEMA = "line_id bigint, line string, reason string, field_count int, visitors_raw string"
COUNTERS_SCHEMA = "records_processed bigint, records_skipped bigint"


def read_feed_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None, file_name: str | None = None
) -> DataFrame:
    """Store-feed rows as a stream from the Parquet files landing in ``source_path``, or those of one name."""
    reader = spark.readStream.schema(STORE_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(source_path)


def visible_line_stream(feed_stream: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The feed lines of a feed stream: rows of hidden files removed (a stream-static join)."""
    return scan_lines(feed_stream, feed_files)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def report_path(output_path: str) -> str:
    """Where the incremental report keeps the routed report."""
    return f"{output_path.rstrip('/')}/report"


def counters_path(output_path: str) -> str:
    """Where the incremental jobs keep the counters."""
    return f"{output_path.rstrip('/')}/counters"


def start_incremental_report(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    num_routes: int = DEFAULT_ROUTES,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run the region report incrementally over a stream of feed lines.

    After each batch ``<output>/report`` holds the routed report over every
    line read so far and ``<output>/counters`` the processed and skipped
    counters. ``available_now`` processes what has landed and stops.
    """
    checkpoint_root(lines.sparkSession)
    summary = summarize_lines(classify_lines(lines))

    def publish(state: DataFrame, batch_id: int) -> None:
        snapshot = state.checkpoint(eager=True)
        metrics = summary_metrics(snapshot).checkpoint(eager=True)
        write_routed_report(report_rows(metrics, num_routes), report_path(output_path))
        write_table(summary_counters(snapshot), counters_path(output_path))

    writer = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def start_rejected_records_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every rejected line, with its reason, to a Parquet quarantine."""
    rejects = rejected_records(classify_lines(lines))
    writer = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _start(writer, available_now, processing_time)


def start_record_counters_stream(
    lines: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the processed and skipped counters, republished after each batch."""
    counters = record_counters(classify_lines(lines))

    def publish(state: DataFrame, batch_id: int) -> None:
        write_table(state.coalesce(1), output_path)

    writer = (
        counters.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows the quarantine stream has committed."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(output_path)


def read_counters(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest published counters."""
    return spark.read.schema(COUNTERS_SCHEMA).parquet(output_path)
