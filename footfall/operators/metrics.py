"""Region metrics: total visitors, record count and average per region.

One ``groupBy("region")`` computes all three. Spark splits it into a
map-side partial aggregate and a final one, so each task ships at most one
row per region to the shuffle, whatever the skew: a region holding a third
of all lines costs no more than any other. Regions are grouped on their
exact trimmed text, so unknown regions ('north', 'Central') stay separate
rows. A region without valid lines has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import checked_sum, exact_ratio, sum_of_checked_sums
from footfall.operators.validate import REJECT_STATUSES, VALID

METRIC_COLUMNS = ("region", "total_visitors", "store_count", "avg_daily_visitors")


def region_metrics(measures: DataFrame) -> DataFrame:
    """Total, count and average per region over (region, visitors) rows.

    ``total_visitors`` is an exact 64-bit sum that fails the query on
    overflow; ``store_count`` counts records, repeats included;
    ``avg_daily_visitors`` is the exact total divided by the count.
    """
    agg = measures.groupBy("region").agg(
        checked_sum(F.col("visitors")).alias("total_visitors"),
        F.count(F.lit(1)).alias("store_count"),
    )
    return agg.withColumn("avg_daily_visitors", exact_ratio(F.col("total_visitors"), F.col("store_count")))


def total_visitors(measures: DataFrame) -> DataFrame:
    """Exact 64-bit sum of visitors per region."""
    return measures.groupBy("region").agg(checked_sum(F.col("visitors")).alias("total_visitors"))


def store_count(measures: DataFrame) -> DataFrame:
    """Number of valid records per region, duplicates included."""
    return measures.groupBy("region").agg(F.count(F.lit(1)).alias("store_count"))


def average_visitors(measures: DataFrame) -> DataFrame:
    """Average visitors per valid record per region, as a double."""
    return region_metrics(measures).select("region", "avg_daily_visitors")


def summarize_lines(classified: DataFrame, *keys: str) -> DataFrame:
    """One pass over classified lines giving region metrics and line counters.

    Groups by ``keys`` plus ``region`` where the region is null for every
    line that is not valid, so the same aggregate carries the per-region
    metrics (rows with a region) and the processed, skipped and ignored
    counts (summed over all rows). The result has at most one row per key
    and region plus one per key, small enough to reuse for several outputs.
    Partial aggregation keeps the shuffle at one row per group per task.

    Columns: ``*keys, region, total_visitors, store_count, skipped, ignored``;
    ``total_visitors`` is null for the non-region row and null as well when
    the sum overflowed (``summary_metrics`` raises then).
    """
    status = F.col("status")
    valid = status == VALID
    return classified.groupBy(*keys, F.when(valid, F.col("region")).alias("region")).agg(
        F.try_sum(F.when(valid, F.col("visitors"))).alias("total_visitors"),
        F.count_if(valid).alias("store_count"),
        F.count_if(status.isin(*REJECT_STATUSES)).alias("skipped"),
        F.count(F.lit(1)).alias("lines"),
    ).withColumn("ignored", F.col("lines") - F.col("store_count") - F.col("skipped")).drop("lines")


def summary_metrics(summary: DataFrame, *keys: str) -> DataFrame:
    """Region metrics from ``summarize_lines`` output, re-aggregated over ``keys``.

    Fails the query when a total left the 64-bit range.
    """
    per_region = summary.where(F.col("region").isNotNull())
    agg = per_region.groupBy(*keys, "region").agg(
        sum_of_checked_sums(F.col("total_visitors")).alias("total_visitors"),
        F.sum("store_count").cast("long").alias("store_count"),
    )
    return agg.withColumn("avg_daily_visitors", exact_ratio(F.col("total_visitors"), F.col("store_count")))


def summary_counters(summary: DataFrame, *keys: str) -> DataFrame:
    """Processed and skipped counters from ``summarize_lines`` output."""
    return summary.groupBy(*keys).agg(
        F.coalesce(F.sum("store_count"), F.lit(0)).cast("long").alias("records_processed"),
        F.coalesce(F.sum("skipped"), F.lit(0)).cast("long").alias("records_skipped"),
    )
