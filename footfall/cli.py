"""Command line: run the region report or generate store data.

    python -m footfall report INPUT OUTPUT [--routes N]
    python -m footfall generate OUTPUT --rows N [--seed S] [--no-header]
    python -m footfall validate TABLES OUTPUT
    python -m footfall replay TABLES OUTPUT

``validate`` writes the feed tables' clean typed records and the quarantine
of rejected lines (``OUTPUT/kind=clean``, ``OUTPUT/kind=quarantine``).
``replay`` reruns every recorded job start of ``job_invocations`` on the
folders it named, writing each accepted start's report and the per-start
counters under ``OUTPUT``. TABLES is a folder holding ``store_feed``,
``feed_files`` and ``job_invocations`` as Parquet.

With ``spark-submit`` the session comes from the submit configuration; run
directly, a local session is started. ``report`` prints the processed and
skipped counters and exits 0, or prints the problem and exits 1 when the paths do
not allow a run (nothing is deleted then). Wrong arguments exit with 2.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators.validate import classify_lines
from footfall.plans.invocations import write_invocation_outputs
from footfall.plans.region_report import run_region_report
from footfall.plans.validation import write_validated
from footfall.sources.feed import feed_lines, read_table
from footfall.sources.paths import PathCheckError
from footfall.sources.synthetic import generate_stores, write_store_files


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("footfall").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]").config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="footfall", description="Store-traffic region reports on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="validate store lines and write the routed region report")
    report.add_argument("input", help="file, folder or glob of comma-separated store lines")
    report.add_argument("output", help="folder to (re)write the report into")
    report.add_argument("--routes", type=int, default=DEFAULT_ROUTES, help="number of report outputs")
    generate = commands.add_parser("generate", help="write seeded synthetic store records as text")
    generate.add_argument("output")
    generate.add_argument("--rows", type=int, required=True)
    generate.add_argument("--seed", type=int, default=0)
    generate.add_argument("--no-header", action="store_true")
    validate = commands.add_parser("validate", help="write clean records and the quarantine of the feed tables")
    validate.add_argument("tables")
    validate.add_argument("output")
    replay = commands.add_parser("replay", help="rerun every recorded job start on the feed tables")
    replay.add_argument("tables")
    replay.add_argument("output")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "report":
        try:
            run = run_region_report(spark, args.input, args.output, args.routes)
        except PathCheckError as problem:
            print(f"footfall: {problem}", file=sys.stderr)
            return 1
        print(f"records processed: {run.records_processed}")
        print(f"records skipped: {run.records_skipped}")
        return 0
    if args.command == "validate":
        write_validated(classify_lines(feed_lines(spark, args.tables)), args.output)
        return 0
    if args.command == "replay":
        tables = [read_table(spark, args.tables, name) for name in ("job_invocations", "feed_files", "store_feed")]
        write_invocation_outputs(spark, *tables, output_root=args.output)
        return 0
    write_store_files(generate_stores(spark, args.rows, seed=args.seed), args.output, header=not args.no_header)
    return 0


if __name__ == "__main__":
    sys.exit(main())
