"""The region report freed of double deliveries, outliers and misspelt regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import exact_ratio
from footfall.functions.routing import DEFAULT_ROUTES, is_known_region
from footfall.operators.deliveries import record_copies, repeated_deliveries
from footfall.operators.metrics import METRIC_COLUMNS
from footfall.operators.region_names import likely_regions
from footfall.operators.report import report_rows
from footfall.operators.stores import outlying_counts
from footfall.session import bounded_broadcast, checkpoint_root
from footfall.sinks.report_writer import keep_table, write_routed_report


def corrected_measures(copies: DataFrame, feed_files: DataFrame) -> DataFrame:
    """``region, visitors, records``: what is left of the valid lines after all corrections.

    ``copies`` is a written table of ``record_copies`` with store, region and visitors. Rows of
    the same line id count once. Of a file that repeats an earlier one, the records
    the two share are left out, matched one to one. Counts far beyond their store's median are left
    out. Regions that most likely mean a known one count as that one.

    A file that shares all its records is left out as a whole, so only files that repeat
    another in part are compared with it record by record.
    """
    repeats = repeated_deliveries(copies, feed_files).select("file_id", "earlier_file_id", "records", "shared_records").checkpoint()
    partly = repeats.where("shared_records < records").select("file_id", "earlier_file_id")
    earlier_files = partly.select(F.col("earlier_file_id").alias("file_id")).distinct()
    earlier = copies.join(bounded_broadcast(earlier_files), on="file_id", how="left_semi").select(
        F.col("file_id").alias("earlier_file_id"), "record", F.col("copies").alias("before")
    )
    measures = ("store_id", "region", "visitors")
    added = copies.join(bounded_broadcast(partly), on="file_id").join(earlier, on=["earlier_file_id", "record"], how="left").select(
        *measures, (F.col("copies") - F.coalesce("before", F.lit(0))).alias("records")
    )
    first = copies.join(bounded_broadcast(repeats.select("file_id")), on="file_id", how="left_anti")
    counted = first.select(*measures, F.col("copies").alias("records")).unionByName(added.where("records > 0"))
    lines = copies.groupBy("store_id", "visitors").agg(F.sum("lines").alias("lines"))
    outliers = keep_table(copies.sparkSession, outlying_counts(lines).select("store_id", "visitors"), "outliers")
    usual = counted.join(bounded_broadcast(outliers), on=["store_id", "visitors"], how="left_anti")
    unknown = copies.where(~is_known_region(F.col("region")))
    names = bounded_broadcast(likely_regions(unknown).where(F.col("likely_region").isNotNull()).checkpoint())
    return usual.join(names, on="region", how="left").select(F.coalesce("likely_region", "region").alias("region"), "visitors", "records")


def _metrics(measures: DataFrame) -> DataFrame:
    """The region metrics of ``region, visitors, records``. Fails if a sum leaves the 64-bit range."""
    # Both halves of the numbers are summed apart, which is exact and much faster than wide decimals.
    high, low = F.shiftright("visitors", 32), F.col("visitors").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = measures.groupBy("region").agg(
        F.try_sum(high * F.col("records")).alias("high"),
        F.try_sum(low * F.col("records")).alias("low"),
        F.sum("records").cast("long").alias("store_count"),
    )
    overflow = F.raise_error(F.lit("total visitors exceeds the signed 64-bit range")).cast("long")
    total = (F.col("high").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("low")).try_cast("long")
    totals = sums.select("region", F.when(total.isNull(), overflow).otherwise(total).alias("total_visitors"), "store_count")
    return totals.withColumn("avg_daily_visitors", exact_ratio(F.col("total_visitors"), F.col("store_count")))


def corrected_region_report(classified: DataFrame, feed_files: DataFrame, output_path: str, num_routes: int = DEFAULT_ROUTES) -> DataFrame:
    """Write the corrected report to ``output_path``; return its figures beside those of the plain one.

    ``classified`` needs ``received_at``. One row per region that either report has. Fails if a
    sum leaves the 64-bit range.
    """
    spark = classified.sparkSession
    checkpoint_root(spark)
    # All steps work on the different records of each file, so lines are parsed and shuffled once.
    copies = keep_table(spark, record_copies(classified, "store_id", "region", "visitors"), "record-copies")
    metrics = _metrics(corrected_measures(copies, feed_files)).checkpoint()
    write_routed_report(report_rows(metrics, num_routes), output_path)
    corrected = metrics.select("region", *(F.col(name).alias(f"corrected_{name}") for name in METRIC_COLUMNS[1:]))
    reported = _metrics(copies.select("region", "visitors", F.col("lines").alias("records")))
    both = reported.join(corrected, on="region", how="full")
    whole = ("total_visitors", "store_count", "corrected_total_visitors", "corrected_store_count")
    return both.select(
        "region",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) if name in whole else F.col(name) for name in both.columns[1:]),
    )
