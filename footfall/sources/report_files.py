"""Reading a written report back, all routes or one route.

The route is a partition folder (``route=<n>``), so asking for one route
is a partition filter: the scan lists and opens only that route's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from footfall.sources.paths import FileSystemView

REPORT_LINE_SCHEMA = StructType(
    [StructField("value", StringType(), True), StructField("route", IntegerType(), True)]
)

# Everything after the region in a report line; the region is what precedes it.
_REPORT_SUFFIX = r"\tTotal Visitors: -?[0-9]+\tStores: [0-9]+\tAverage Daily Visitors: -?[0-9]+\.[0-9]{2}"


def _has_routes(spark: SparkSession, output_path: str) -> bool:
    fs = FileSystemView(spark)
    if not fs.exists(output_path):
        raise FileNotFoundError(f"no report at {output_path}")
    return any(is_dir and p.rstrip("/").rsplit("/", 1)[-1].startswith("route=") for p, is_dir in fs.children(output_path))


def read_report(spark: SparkSession, output_path: str, route: int | None = None) -> DataFrame:
    """``route, value`` of every written line, or of one route's lines only.

    A report with no routes at all (every line rejected) reads as empty; a
    path that does not exist raises ``FileNotFoundError``.
    """
    if not _has_routes(spark, output_path):
        return spark.createDataFrame([], "route int, value string")
    lines = spark.read.schema(REPORT_LINE_SCHEMA).option("lineSep", "\n").text(output_path)
    if route is not None:
        lines = lines.where(F.col("route") == F.lit(int(route)))
    return lines.select("route", "value")


def region_of_line(value) -> F.Column:
    """The region a report line starts with (it may itself contain tabs)."""
    return F.regexp_extract(value, r"(?s)\A(.*)" + _REPORT_SUFFIX + r"\z", 1)


def read_report_rows(spark: SparkSession, output_path: str, route: int | None = None) -> DataFrame:
    """``route, region, value`` of the written lines."""
    lines = read_report(spark, output_path, route)
    return lines.select("route", region_of_line(F.col("value")).alias("region"), "value")
