"""A seeded, distributed generator of store records.

Rows come from ``spark.range``, so every task generates its own slice and
nothing passes through the driver. Each value is drawn from a 64-bit hash of
(seed, column name, row id) reduced to its range, so a row's values depend
only on the seed and its id: the same seed gives the same table whatever the
number of partitions or executors.

Defaults produce the standard store table: ``S`` + row number zero-padded
to 8 digits, one of the four regions, 100-5000 visitors, revenue of the
visitors times 4-8, and an opening date in 2018-2023 on day 1-28. Every
bound is a parameter; a fixed opening date or revenue factor is a range of
one value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.routing import KNOWN_REGIONS

CSV_HEADER = "store_id,region,visitors,daily_revenue,opening_date"


@dataclass(frozen=True)
class StoreShape:
    """Ranges of the generated columns, all bounds inclusive."""

    id_digits: int = 8
    regions: tuple[str, ...] = KNOWN_REGIONS
    visitors: tuple[int, int] = (100, 5000)
    revenue_factor: tuple[int, int] = (4, 8)
    years: tuple[int, int] = (2018, 2023)
    months: tuple[int, int] = (1, 12)
    days: tuple[int, int] = (1, 28)


def _draw(seed: int, column: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high] for this row and column."""
    span = high - low + 1
    return (F.pmod(F.xxhash64(F.lit(seed), F.lit(column), row_id), F.lit(span)) + F.lit(low)).cast("long")


def generate_stores(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    shape: StoreShape = StoreShape(),
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` store records: store_id, region, visitors, daily_revenue, opening_date."""
    ids = spark.range(1, rows + 1, numPartitions=partitions) if partitions else spark.range(1, rows + 1)
    row_id = F.col("id")
    region_index = _draw(seed, "region", row_id, 0, len(shape.regions) - 1)
    regions = F.array(*[F.lit(r) for r in shape.regions])
    visitors = _draw(seed, "visitors", row_id, *shape.visitors)
    factor = _draw(seed, "revenue_factor", row_id, *shape.revenue_factor)
    opening = F.make_date(
        _draw(seed, "year", row_id, *shape.years).cast("int"),
        _draw(seed, "month", row_id, *shape.months).cast("int"),
        _draw(seed, "day", row_id, *shape.days).cast("int"),
    )
    return ids.select(
        F.format_string(f"S%0{shape.id_digits}d", row_id).alias("store_id"),
        F.element_at(regions, (region_index + 1).cast("int")).alias("region"),
        visitors.alias("visitors"),
        (visitors * factor).alias("daily_revenue"),
        opening.alias("opening_date"),
    )


def store_lines(stores: DataFrame) -> DataFrame:
    """The records as comma-separated text lines in a ``value`` column."""
    return stores.select(
        F.concat_ws(
            ",",
            "store_id",
            "region",
            F.col("visitors").cast("string"),
            F.col("daily_revenue").cast("string"),
            F.col("opening_date").cast("string"),
        ).alias("value")
    )


def write_store_files(stores: DataFrame, output_path: str, header: bool = True) -> None:
    """Write the records as comma-separated text files, replacing ``output_path``.

    Spark's CSV writer runs in the JVM; with ``header`` every part file
    starts with the header line, which the report job drops wherever it
    appears. No value needs quoting, so the lines are plain.
    """
    (
        stores.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("dateFormat", "yyyy-MM-dd")
        .csv(output_path)
    )
