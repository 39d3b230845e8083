"""Writing the routed report as plain text.

Layout: ``<output>/route=<n>/part-*.txt``, one folder per route, each
holding that route's report lines in ascending byte order of region, LF
endings, no header and no quoting. A route without regions has no folder.
The whole output is replaced on every write, so a rerun leaves nothing
stale from an earlier one.
"""

from __future__ import annotations

import uuid
from itertools import groupby
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import scratch_path
from footfall.sources.paths import FileSystemView

# Small writes that run side by side.
PARALLEL_WRITES = 8


def write_routed_report(report: DataFrame, output_path: str) -> None:
    """Write ``route, value`` rows (already laid out by ``report_rows``).

    Each partition holds one route in order, so the partitioned writer needs
    no further sort and writes one file per route. ``overwrite`` with static
    partition overwrite deletes every earlier route, not only those written
    again.
    """
    (
        report.select("route", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("lineSep", "\n")
        .partitionBy("route")
        .text(output_path)
    )


def write_table(frame: DataFrame, output_path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``output_path`` with ``frame`` as Parquet."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(output_path)


def keep_table(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as a table in the checkpoint folder and read it back."""
    path = scratch_path(spark, label)
    write_table(frame, path)
    return spark.read.schema(frame.schema).parquet(path)


def write_reports_to_paths(reports: DataFrame, outputs: DataFrame, root: str) -> None:
    """Write many reports, each to its own path under ``root``, replacing what was there.

    ``reports`` holds ``output, route, region, value``; ``outputs`` names every
    ``output`` to write, also those whose report is empty. All reports are written in
    one job, next to one another in a folder of this run. A report is then moved to
    its path, or copied over the one that lies there. Reports further up are placed
    before those below them, so that none removes another.

    Raises ``ValueError``, before anything is written, for a path that leads out of ``root``.
    """
    spark, files, root = reports.sparkSession, FileSystemView(reports.sparkSession), root.rstrip("/")
    key = F.sha1(F.col("output").cast("binary")).alias("key")
    targets = [(row.output.strip("/"), row.key) for row in outputs.select("output", key).distinct().collect()]
    for path, _ in targets:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"not a path below the output folder: {path!r}")
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    # An explicit partition count keeps adaptive execution from leaving all files to one task.
    laid_out = (
        reports.select(key, "route", "region", "value")
        .repartition(spark.sparkContext.defaultParallelism, "key")
        .sortWithinPartitions("key", "route", "region")
    )
    laid_out.select("key", "route", "value").write.option("lineSep", "\n").partitionBy("key", "route").text(staged)
    filled = {path.rstrip("/").rsplit("=", 1)[-1] for path, is_dir in files.children(staged) if is_dir}

    def place(target: tuple[str, str]) -> None:
        path, name = f"{root}/{target[0]}", target[1]
        if name in filled and not files.exists(path):
            files.move(f"{staged}/key={name}", path)
            return
        schema = "value string, route int"
        lines = spark.createDataFrame([], schema)
        if name in filled:
            lines = spark.read.schema(schema).option("lineSep", "\n").text(f"{staged}/key={name}")
        write_routed_report(lines, path)

    def depth(target: tuple[str, str]) -> int:
        return target[0].count("/")

    with ThreadPool(PARALLEL_WRITES) as pool:
        for _, level in groupby(sorted(targets, key=depth), depth):
            pool.map(inheritable_thread_target(spark)(place), list(level))
    files.remove_own(staged)
