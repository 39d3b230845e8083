"""Data-quality outputs: counters, the reject list and audits.

Every line has one status (see ``validate``), so all counts here derive
from that one column and always reconcile:
lines = processed + skipped + ignored (blank or header).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import checked_sum
from footfall.functions.routing import is_known_region
from footfall.operators.validate import (
    IGNORED_STATUSES,
    INVALID_VISITORS,
    NEGATIVE_VISITORS,
    REJECT_STATUSES,
    VALID,
    valid_records,
)


def record_counters(classified: DataFrame) -> DataFrame:
    """One row: records processed (valid) and skipped (rejected).

    Blank and header lines count in neither; unknown regions are processed.
    An empty input gives a row of zeros.
    """
    status = F.col("status")
    return classified.agg(
        F.count_if(status == VALID).cast("long").alias("records_processed"),
        F.count_if(status.isin(*REJECT_STATUSES)).cast("long").alias("records_skipped"),
    )


def rejected_records(classified: DataFrame) -> DataFrame:
    """Each skipped line with its reason and the offending detail.

    ``visitors_raw`` is kept only where the visitors value was the problem.
    """
    status = F.col("status")
    return classified.where(status.isin(*REJECT_STATUSES)).select(
        "line_id",
        "line",
        status.alias("reason"),
        "field_count",
        F.when(status.isin(INVALID_VISITORS, NEGATIVE_VISITORS), F.col("visitors_raw")).alias("visitors_raw"),
    )


def unknown_regions(classified: DataFrame) -> DataFrame:
    """Valid records per region outside the known list; they stay in the report."""
    valid = valid_records(classified)
    return (
        valid.where(~is_known_region(F.col("region")))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Number of lines per status, for statuses that occur."""
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def file_line_accounting(classified: DataFrame) -> DataFrame:
    """Per file: lines, processed, skipped and ignored, with lines = the other three summed."""
    status = F.col("status")
    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == VALID).cast("long").alias("processed"),
        F.count_if(status.isin(*REJECT_STATUSES)).cast("long").alias("skipped"),
        F.count_if(status.isin(*IGNORED_STATUSES)).cast("long").alias("ignored"),
    )


def store_activity(classified: DataFrame) -> DataFrame:
    """Per store id among valid lines: records, visitors, distinct regions
    and the first and last arrival of its lines.

    Finds stores that report far more often than others or under several
    regions. Needs ``received_at`` on the lines. One store may send a large
    share of all lines; the aggregation combines map-side first, so that
    store costs one row per task in the shuffle. The distinct-region count
    is planned as a second aggregation over (store, region) pairs, which is
    also combined map-side.
    """
    valid = valid_records(classified)
    return valid.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("records"),
        checked_sum(F.col("visitors")).alias("total_visitors"),
        F.countDistinct("region").alias("regions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
