"""Replaying the report job's starts: argument checks, per-start reports
and per-start counters.

Each row of ``job_invocations`` is one start of the report job with its
positional arguments (input path, output path, then anything). A start
may run when it has two arguments, its paths do not contain one another,
and its input names at least one daily folder that existed when it was
submitted. It then reads the visible files of the matched folders received
at or before that moment.

Starts repeat: a job that runs every day on ``landing/*/*`` reads all earlier
files again. Folders are therefore matched once per distinct input pattern, not
per start, and what a start sees is a running total over the arrivals in
its pattern's folders. The work grows with the patterns and files, and with the
starts and regions, but never with starts times files.

Matching folders is an equi-join, never a cross join: every folder is
exploded into its ancestor-or-self paths, each keyed by its literal
first and last segments, and an input pattern joins on the literal segments before its
first and after its last '*'. Only candidates sharing those and the depth are tested
against the pattern.

Feed lines are aggregated per file and region first (partial aggregation, one
small row per file and region), and only that small summary meets the starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators.metrics import summarize_lines, summary_counters, summary_metrics
from footfall.operators.report import format_report
from footfall.operators.routing import route_regions
from footfall.operators.validate import classify_lines
from footfall.session import bounded_broadcast, checkpoint_root
from footfall.sinks.report_writer import write_reports_to_paths, write_table
from footfall.sources.feed import scan_lines
from footfall.sources.paths import FileSystemView
from footfall.sources.report_files import read_report

USAGE = "usage"
OVERLAP = "overlap"
MISSING_INPUT = "missing_input"
NESTED_INPUT = "nested_input"
OK = "ok"

# A moment after every arrival.
END_OF_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def _strip_slash(path: Column) -> Column:
    return F.when(path.endswith("/"), F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)


def _depth(path: Column) -> Column:
    return F.size(F.split(path, "/", -1))


def _glob_regex(pattern: Column) -> Column:
    """A full-match regex for a path pattern where '*' is any run of non-'/' characters."""
    pieces = F.split(pattern, r"\*", -1)
    quoted = F.transform(pieces, lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E")))
    return F.concat(F.lit(r"\A"), F.array_join(quoted, "[^/]*"), F.lit(r"\z"))


def invocation_args(job_invocations: DataFrame) -> DataFrame:
    """``invocation_id, submitted_at, input_path, output_path, status0``.

    ``status0`` is the status decided from the arguments alone (usage or
    overlap), null when the folders still have to be checked.
    """
    args = F.col("args")
    input_path = F.get(args, 0)
    output_path = F.get(args, 1)
    i = _strip_slash(input_path)
    o = _strip_slash(output_path)
    status0 = (
        F.when(F.size(args) < 2, F.lit(USAGE))
        .when((i == o) | i.startswith(F.concat(o, F.lit("/"))) | o.startswith(F.concat(i, F.lit("/"))), F.lit(OVERLAP))
    )
    return job_invocations.select(
        "invocation_id",
        "submitted_at",
        input_path.alias("input_path"),
        output_path.alias("output_path"),
        i.alias("pattern"),
        status0.alias("status0"),
    )


def _pattern_keys(patterns: DataFrame) -> DataFrame:
    """Join keys of each input pattern: its depth and its literal first and last segments."""
    segments = F.split(F.col("pattern"), "/", -1)
    globs = F.transform(segments, lambda s: s.contains("*"))
    first_glob = F.array_position(globs, True)
    k = F.when(first_glob == 0, F.size(segments)).otherwise(first_glob - 1).cast("int")
    m = F.when(first_glob == 0, 0).otherwise(F.array_position(F.reverse(globs), True) - 1).cast("int")
    return patterns.select(
        "pattern",
        _depth(F.col("pattern")).alias("depth"),
        k.alias("k"),
        m.alias("m"),
        F.array_join(F.slice(segments, 1, k), "/").alias("prefix"),
        F.array_join(F.slice(segments, F.size(segments) - m + 1, m), "/").alias("suffix"),
        F.col("pattern").contains("*").alias("is_glob"),
        _glob_regex(F.col("pattern")).alias("regex"),
    )


def _folder_keys(folders: DataFrame) -> DataFrame:
    """Every folder as each of its ancestor-or-self paths, keyed by k first and m last segments.

    Columns: folder, first_seen, anc (the ancestor-or-self path), depth (its
    segment count), is_self, k, m, prefix, suffix. A path without '*' is
    keyed whole (m = 0); a pattern leaves at least one segment open.
    """
    segments = F.split(F.col("folder"), "/", -1)
    paths = folders.select(
        "folder",
        "first_seen",
        F.explode(F.sequence(F.lit(1), F.size(segments))).alias("depth"),
        segments.alias("_all"),
    ).select(
        "folder",
        "first_seen",
        "depth",
        (F.col("depth") == F.size("_all")).alias("is_self"),
        F.slice("_all", 1, F.col("depth")).alias("_path"),
        F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("k"),
    )
    open_segments = F.col("depth") - F.col("k") - 1
    keyed = paths.withColumn("m", F.explode(F.sequence(F.lit(0), F.greatest(open_segments, F.lit(0)))))
    return keyed.select(
        "folder",
        "first_seen",
        "depth",
        "is_self",
        F.array_join("_path", "/").alias("anc"),
        "k",
        "m",
        F.array_join(F.slice("_path", 1, F.col("k")), "/").alias("prefix"),
        F.array_join(F.slice("_path", F.col("depth") - F.col("m") + 1, F.col("m")), "/").alias("suffix"),
    )


def pattern_folders(job_invocations: DataFrame, feed_files: DataFrame) -> DataFrame:
    """``pattern, folder, first_seen, is_self``: folders that each distinct input
    names (``is_self``) or that lie below a path it names, whenever they appeared."""
    folders = feed_files.groupBy("folder").agg(F.min("received_at").alias("first_seen"))
    patterns = invocation_args(job_invocations).where(F.col("status0").isNull()).select("pattern").distinct()
    joined = _pattern_keys(patterns).join(_folder_keys(folders), on=["depth", "k", "m", "prefix", "suffix"])
    hit = F.when(F.col("is_glob"), F.regexp_like(F.col("anc"), F.col("regex"))).otherwise(F.col("anc") == F.col("pattern"))
    return joined.where(hit).select("pattern", "folder", "first_seen", "is_self")


def _checked(job_invocations: DataFrame, matches: DataFrame) -> DataFrame:
    """All columns of ``invocation_args`` and the final ``status``."""
    since = matches.groupBy("pattern").agg(
        F.min(F.when(F.col("is_self"), F.col("first_seen"))).alias("named_since"),
        F.min("first_seen").alias("nested_since"),
    )
    status = (
        F.when(F.col("status0").isNotNull(), F.col("status0"))
        .when(F.col("named_since") <= F.col("submitted_at"), F.lit(OK))
        .when(F.col("nested_since") <= F.col("submitted_at"), F.lit(NESTED_INPUT))
        .otherwise(F.lit(MISSING_INPUT))
    )
    return invocation_args(job_invocations).join(since, on="pattern", how="left").select(
        "invocation_id", "submitted_at", "pattern", "input_path", "output_path", status.alias("status")
    )


def _matched(job_invocations: DataFrame, feed_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Folder matches and checked starts, both small, computed once for all that follows."""
    checkpoint_root(job_invocations.sparkSession)
    matches = pattern_folders(job_invocations, feed_files).checkpoint()
    return matches, _checked(job_invocations, matches).checkpoint()


def check_invocations(job_invocations: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each start with its input and output paths and whether it may run.

    status is the first that applies: usage (fewer than two arguments),
    overlap (the paths are equal or one lies inside the other), missing_input
    (nothing existing matches or lies below the input), nested_input (only
    folders below the input exist), ok.
    """
    return _checked(job_invocations, pattern_folders(job_invocations, feed_files)).select(
        "invocation_id", "input_path", "output_path", "status"
    )


def file_arrivals(moments: DataFrame, matches: DataFrame, feed_files: DataFrame) -> DataFrame:
    """``file_id, received_at, pattern, moments``: each pattern's files and the moments it is read at.

    ``moments`` has one row per reading (pattern, moment); they stay in order
    and repeated ones are kept.
    """
    read_at = moments.groupBy("pattern").agg(F.sort_array(F.collect_list("moment")).alias("moments"))
    files = feed_files.select("file_id", "folder", "received_at")
    named = matches.where("is_self").select("pattern", "folder")
    return named.join(files, on="folder").join(bounded_broadcast(read_at), on="pattern").drop("folder")


def running_totals(moments: DataFrame, matches: DataFrame, feed_files: DataFrame, per_file: DataFrame) -> DataFrame:
    """What had arrived in a pattern's folders by each moment, as ``summarize_lines`` counts it.

    One row per distinct (pattern, moment) of ``moments`` and region seen by then, and one
    for the lines without a region. Each file counts towards the first moment
    at or after its arrival; those sums, at most one per moment and region, are then added up
    in the order of the moments. ``total_visitors`` is null if it left the 64-bit range.
    """
    sums = ("visitors", "store_count", "skipped", "ignored", "overflows")
    first = F.array_min(F.filter("moments", lambda moment: moment >= F.col("received_at")))
    arrivals = file_arrivals(moments.distinct(), matches, feed_files).withColumn("moment", first)
    arrived = (
        arrivals.where(F.col("moment").isNotNull())
        .join(per_file, on="file_id")
        .groupBy("pattern", "region", "moment")
        .agg(
            F.coalesce(F.sum(F.col("total_visitors").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("visitors"),
            *(F.sum(name).alias(name) for name in ("store_count", "skipped", "ignored")),
            F.count_if(F.col("region").isNotNull() & F.col("total_visitors").isNull()).alias("overflows"),
        )
    )
    # Moments at which nothing new arrived need a row as well.
    entry = F.struct("moment", *sums, F.lit(False).alias("asked"))
    by_region = arrived.groupBy("pattern", "region").agg(F.collect_list(entry).alias("entries"))
    read_at = moments.groupBy("pattern").agg(F.collect_set("moment").alias("moments"))
    nothing = [F.lit(0).cast("decimal(38,0)" if name == "visitors" else "long").alias(name) for name in sums]
    asked = F.transform("moments", lambda moment: F.struct(moment.alias("moment"), *nothing, F.lit(True).alias("asked")))
    entries = by_region.join(bounded_broadcast(read_at), on="pattern").select(
        "pattern", "region", F.inline(F.concat("entries", asked))
    )
    until = Window.partitionBy("pattern", "region").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    totals = entries.select("pattern", "region", "moment", "asked", *(F.sum(name).over(until).alias(name) for name in sums))
    return totals.where(F.col("asked") & (F.col("region").isNull() | (F.col("store_count") > 0))).select(
        "pattern",
        "moment",
        "region",
        F.when(F.col("region").isNotNull() & (F.col("overflows") == 0), F.col("visitors").try_cast("long")).alias("total_visitors"),
        "store_count",
        "skipped",
        "ignored",
    )


def _per_file(store_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    return summarize_lines(classify_lines(scan_lines(store_feed, feed_files)), "file_id")


def invocation_summary(checked: DataFrame, matches: DataFrame, feed_files: DataFrame, store_feed: DataFrame) -> DataFrame:
    """Region totals and line counters of every accepted start, by ``invocation_id``.

    Turn them into reports with ``summary_metrics`` or counters with ``summary_counters``.
    """
    accepted = checked.where(F.col("status") == OK).select("invocation_id", "pattern", F.col("submitted_at").alias("moment"))
    totals = running_totals(accepted.select("pattern", "moment"), matches, feed_files, _per_file(store_feed, feed_files))
    return accepted.join(totals, on=["pattern", "moment"]).drop("pattern", "moment")


def _counters_of(checked: DataFrame, summary: DataFrame) -> DataFrame:
    accepted = checked.where(F.col("status") == OK).select("invocation_id")
    counts = summary_counters(summary, "invocation_id")
    return accepted.join(counts, on="invocation_id", how="left").select(
        "invocation_id",
        F.coalesce("records_processed", F.lit(0)).cast("long").alias("records_processed"),
        F.coalesce("records_skipped", F.lit(0)).cast("long").alias("records_skipped"),
    )


def _reports_of(summary: DataFrame, num_routes: int, key: str = "invocation_id") -> DataFrame:
    metrics = summary_metrics(summary, key)
    return route_regions(format_report(metrics), num_routes).select(key, "route", "region", "value")


def invocation_counters(job_invocations: DataFrame, feed_files: DataFrame, store_feed: DataFrame) -> DataFrame:
    """Processed and skipped counters for every accepted start, zeros included."""
    matches, checked = _matched(job_invocations, feed_files)
    return _counters_of(checked, invocation_summary(checked, matches, feed_files, store_feed))


def daily_region_reports(
    job_invocations: DataFrame,
    feed_files: DataFrame,
    store_feed: DataFrame,
    num_routes: int = DEFAULT_ROUTES,
) -> DataFrame:
    """``invocation_id, route, region, value``: each accepted start's report rows."""
    matches, checked = _matched(job_invocations, feed_files)
    return _reports_of(invocation_summary(checked, matches, feed_files, store_feed), num_routes)


def latest_per_output(checked: DataFrame) -> DataFrame:
    """``output, invocation_id, pattern, submitted_at``: for each output path (one trailing '/'
    removed) the accepted start submitted last, whose report is what stays."""
    accepted = checked.where(F.col("status") == OK).withColumn("output", _strip_slash(F.col("output_path")))
    start = F.struct("submitted_at", "invocation_id", "pattern")
    latest = accepted.groupBy("output").agg(F.max(start).alias("latest"))
    return latest.select("output", "latest.invocation_id", "latest.pattern", "latest.submitted_at")


def output_location(output_root: str, output_path: str) -> str:
    """Where the report of a start with this output path lies."""
    return f"{output_root.rstrip('/')}/{output_path.strip('/')}"


def counters_path(output_root: str) -> str:
    """Where ``write_invocation_outputs`` keeps the per-start counters."""
    return f"{output_root.rstrip('/')}/counters"


def write_invocation_outputs(
    spark: SparkSession,
    job_invocations: DataFrame,
    feed_files: DataFrame,
    store_feed: DataFrame,
    output_root: str,
    num_routes: int = DEFAULT_ROUTES,
) -> DataFrame:
    """Replay every accepted start and write what it leaves behind.

    Each report goes to its start's output path under ``output_root``, one folder
    per route, and replaces the report that was there. When several starts share
    an output path, the report of the last one submitted is what stays, as if
    they had run in order. Per-start counters go to ``<output_root>/counters``.
    Rejected starts write nothing.

    The folder matches, the start checks and the per-start summary are
    checkpointed once and reused by the reports, the counters and the
    returned rows. Returns the report rows of every accepted start.
    """
    matches, checked = _matched(job_invocations, feed_files)
    summary = invocation_summary(checked, matches, feed_files, store_feed).checkpoint()
    reports = _reports_of(summary, num_routes)
    write_table(_counters_of(checked, summary), counters_path(output_root))
    latest = latest_per_output(checked).select("output", "invocation_id")
    write_reports_to_paths(reports.join(latest, on="invocation_id"), latest, output_root)
    return reports


def read_invocation_output(spark: SparkSession, output_root: str, output_path: str, route: int | None = None) -> DataFrame:
    """``route, value`` of the report at ``output_path``, empty if no start left one there."""
    location = output_location(output_root, output_path)
    if not FileSystemView(spark).exists(location):
        return spark.createDataFrame([], "route int, value string")
    return read_report(spark, location, route)


def stale_figures(checked: DataFrame, matches: DataFrame, feed_files: DataFrame, per_file: DataFrame) -> DataFrame:
    """Regional figures of every current report, as its last start saw them and as they are now.

    ``output, invocation_id, region`` and old and new totals and counts, old ones 0
    for a region the report lacks. Unchanged regions are included. Fails if a
    new total leaves the 64-bit range.
    """
    latest = latest_per_output(checked)
    now = F.lit(END_OF_TIME)
    moments = latest.select("pattern", F.explode(F.array("submitted_at", now)).alias("moment"))
    totals = running_totals(moments, matches, feed_files, per_file).where(F.col("region").isNotNull())
    is_new = F.col("moment") == now
    named = latest.join(totals, on="pattern").where(is_new | (F.col("moment") == F.col("submitted_at")))

    def figure(name: str, new: bool) -> Column:
        return F.coalesce(F.max(F.when(is_new if new else ~is_new, F.col(name))), F.lit(0)).cast("long")

    lost = F.count_if(F.col("total_visitors").isNull()) > 0
    overflow = F.raise_error(F.lit("total visitors exceeds the signed 64-bit range")).cast("long")
    return named.groupBy("output", "invocation_id", "region").agg(
        figure("total_visitors", False).alias("old_total_visitors"),
        F.when(lost, overflow).otherwise(figure("total_visitors", True)).alias("new_total_visitors"),
        figure("store_count", False).alias("old_store_count"),
        figure("store_count", True).alias("new_store_count"),
    )


def refresh_stale_reports(
    spark: SparkSession,
    job_invocations: DataFrame,
    feed_files: DataFrame,
    store_feed: DataFrame,
    output_root: str,
    num_routes: int = DEFAULT_ROUTES,
) -> DataFrame:
    """Bring written reports up to date with files that came after their last run.

    A report whose figures changed in any region is written again, whole, at its output
    path under ``output_root``; the others are not touched. Returns one row
    per output path and region that changed, with the old and new figures.
    """
    matches, checked = _matched(job_invocations, feed_files)
    figures = stale_figures(checked, matches, feed_files, _per_file(store_feed, feed_files)).checkpoint()
    changed = figures.where(
        (F.col("old_store_count") != F.col("new_store_count")) | (F.col("old_total_visitors") != F.col("new_total_visitors"))
    )
    stale = changed.select("output").distinct()
    fresh = figures.join(stale, on="output", how="left_semi").select(
        "output", "region", F.col("new_total_visitors").alias("total_visitors"), F.col("new_store_count").alias("store_count")
    )
    write_reports_to_paths(_reports_of(fresh, num_routes, "output"), stale, output_root)
    return changed.select(
        F.col("output").alias("output_path"), "invocation_id", "region",
        "old_total_visitors", "new_total_visitors", "old_store_count", "new_store_count",
    )


def report_coverage(job_invocations: DataFrame, feed_files: DataFrame, store_feed: DataFrame) -> DataFrame:
    """In how many current reports each file's records stand.

    One row per file with valid lines: their number, their visitors, and the
    current reports (the last accepted start of each output path) that read the file. Files
    that are not listed, or came too late for every report, have 0.
    """
    matches, checked = _matched(job_invocations, feed_files)
    latest = latest_per_output(checked)
    arrivals = file_arrivals(latest.select("pattern", F.col("submitted_at").alias("moment")), matches, feed_files)
    readings = F.size(F.filter("moments", lambda moment: moment >= F.col("received_at")))
    held = arrivals.groupBy("file_id").agg(F.sum(readings).alias("reports"))
    records = summary_metrics(
        _per_file(store_feed, feed_files).where(F.col("region").isNotNull()).withColumn("region", F.lit("")), "file_id"
    )
    return records.join(held, on="file_id", how="left").select(
        "file_id",
        F.col("store_count").alias("records"),
        "total_visitors",
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
    )


__all__ = [
    "check_invocations",
    "daily_region_reports",
    "invocation_counters",
    "pattern_folders",
    "read_invocation_output",
    "refresh_stale_reports",
    "report_coverage",
    "write_invocation_outputs",
]
