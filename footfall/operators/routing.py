"""Routing and layout of the report: which output holds a region, and in
what order regions appear inside an output.

The report has one row per region, so everything here runs after the
aggregation on a tiny table; the only shuffle is a direct placement of each
row in the partition numbered by its route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import checked_sum
from footfall.functions.routing import DEFAULT_ROUTES, route_of


def route_regions(regions: DataFrame, num_routes: int = DEFAULT_ROUTES) -> DataFrame:
    """Add ``route``: the fixed list's number for the region, mod ``num_routes``."""
    return regions.withColumn("route", route_of(F.col("region"), num_routes))


def partition_by_route(routed: DataFrame, num_routes: int = DEFAULT_ROUTES) -> DataFrame:
    """Place every row of route i in partition i of exactly ``num_routes``.

    ``repartitionById`` uses the route itself as the partition number.
    A hash repartition on the route would not do: different routes can hash
    to the same partition and leave others empty.
    """
    return routed.repartitionById(num_routes, F.col("route"))


def sort_within_route(partitioned: DataFrame) -> DataFrame:
    """Order each route's partition by region in ascending byte order.

    Spark compares strings by their UTF-8 bytes, so 'Central' < 'North' <
    'north' and a quoted '"West"' sorts first. No order across routes.
    """
    return partitioned.sortWithinPartitions("route", "region")


def route_positions(routed: DataFrame) -> DataFrame:
    """Add ``position``: 1-based rank of the region within its route by byte order."""
    w = Window.partitionBy("route").orderBy("region")
    return routed.withColumn("position", F.row_number().over(w))


def route_load_summary(metrics: DataFrame, num_routes: int = DEFAULT_ROUTES) -> DataFrame:
    """Per route with at least one region: regions, records and visitors routed there."""
    return (
        route_regions(metrics, num_routes)
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            checked_sum(F.col("store_count"), "store count").alias("store_count"),
            checked_sum(F.col("total_visitors")).alias("total_visitors"),
        )
    )
