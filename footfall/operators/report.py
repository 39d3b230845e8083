"""The text form of the report: one labelled, tab-separated line per region.

``<region>\\tTotal Visitors: <total>\\tStores: <count>\\tAverage Daily Visitors: <avg>``
where the average has two decimals rounded half up from the exact ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import two_decimals_half_up
from footfall.functions.routing import DEFAULT_ROUTES
from footfall.operators.routing import partition_by_route, route_regions, sort_within_route

REPORT_COLUMNS = ("route", "region", "value")


def report_line(region: Column, total: Column, count: Column) -> Column:
    """The report line for one region's metrics."""
    return F.concat(
        region,
        F.lit("\tTotal Visitors: "),
        total.cast("string"),
        F.lit("\tStores: "),
        count.cast("string"),
        F.lit("\tAverage Daily Visitors: "),
        two_decimals_half_up(total, count),
    )


def format_report(metrics: DataFrame) -> DataFrame:
    """Add ``value``, the report line, to each region's metrics."""
    return metrics.withColumn(
        "value", report_line(F.col("region"), F.col("total_visitors"), F.col("store_count"))
    )


def report_rows(metrics: DataFrame, num_routes: int = DEFAULT_ROUTES) -> DataFrame:
    """``route, region, value`` laid out for writing.

    Partition i holds exactly route i's rows, sorted by region bytes, so a
    partitioned write produces one ordered output per route.
    """
    routed = route_regions(format_report(metrics), num_routes).select(*REPORT_COLUMNS)
    return sort_within_route(partition_by_route(routed, num_routes))
