"""The validation job: typed clean records plus a quarantine of rejects.

One pass over the lines writes both outputs as one partitioned Parquet
table, ``<output>/kind=clean`` and ``<output>/kind=quarantine``: the input
is scanned once, and each output can be read alone by partition pruning.
Blank and header lines go to neither. Every line ends up in exactly one of
clean, quarantine or ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.validate import IGNORED_STATUSES, VALID
from footfall.sinks.report_writer import write_table

CLEAN = "clean"
QUARANTINE = "quarantine"

VALIDATED_SCHEMA = (
    "line_id bigint, store_id string, region string, visitors bigint, value string, status string, kind string"
)


def split_outputs(classified: DataFrame) -> DataFrame:
    """Rows for both outputs, tagged with ``kind``; unused columns are null."""
    status = F.col("status")
    valid = status == VALID
    return classified.where(~status.isin(*IGNORED_STATUSES)).select(
        F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("kind"),
        "line_id",
        F.when(valid, F.col("store_id")).alias("store_id"),
        F.when(valid, F.col("region")).alias("region"),
        F.when(valid, F.col("visitors")).alias("visitors"),
        F.when(~valid, F.col("value")).alias("value"),
        F.when(~valid, status).alias("status"),
    )


def write_validated(classified: DataFrame, output_path: str) -> None:
    """Write clean records and the quarantine under ``output_path``, replacing it."""
    write_table(split_outputs(classified), output_path, partition_by=("kind",))


def read_clean(spark: SparkSession, output_path: str) -> DataFrame:
    """Clean typed records: ``line_id, store_id, region, visitors``."""
    table = spark.read.schema(VALIDATED_SCHEMA).parquet(output_path)
    return table.where(F.col("kind") == CLEAN).select("line_id", "store_id", "region", "visitors")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Rejected lines: ``line_id, value, status``."""
    table = spark.read.schema(VALIDATED_SCHEMA).parquet(output_path)
    return table.where(F.col("kind") == QUARANTINE).select("line_id", "value", "status")
