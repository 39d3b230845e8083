"""What the valid store lines say about single stores.

All of these take classified lines (see ``validate.classify_lines``). Some need to
know the day a line stands for: ``with_business_date`` adds it from the file
table. One store can send a large part of all lines, so nothing here brings a
store's lines together: they are reduced to one row per store (or per store and day, or
store and value) in each task before they are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.dates import parse_iso_date
from footfall.functions.numbers import checked_sum, parse_signed_long
from footfall.functions.text import control_trim
from footfall.operators.validate import valid_records
from footfall.session import bounded_broadcast, checkpoint_root

OUTLIER_FACTOR = 10
# Sketches of 2^14 registers are off by 0.8 percent as a rule, and by 5 percent hardly ever.
SKETCH_SIZE = 14


def with_business_date(lines: DataFrame, feed_files: DataFrame, how: str = "left") -> DataFrame:
    """Add the ``business_date`` of each line's file; null if the file is not listed.

    With ``how="inner"`` lines of unlisted files are left out. The file side holds
    two small columns and is broadcast if its checked size allows.
    """
    days = feed_files.select("file_id", "business_date")
    return lines.join(bounded_broadcast(days), on="file_id", how=how)


def _field(line: Column, position: int) -> Column:
    return control_trim(F.get(F.split(line, ",", 6), position))


def daily_revenue(line: Column) -> Column:
    """Field 4 as a number if it would pass the checks on visitors, else null."""
    revenue = parse_signed_long(_field(line, 3))
    return F.when(revenue >= 0, revenue)


def opening_date(line: Column) -> Column:
    """Field 5 if it is a real date written yyyy-MM-dd, else null."""
    return parse_iso_date(_field(line, 4))


def store_directory(dated: DataFrame) -> DataFrame:
    """One row per store, taken whole from its current line.

    The current line is that of the latest business date, then the latest
    arrival, then the highest line id; lines without a business date come
    after all others. A store's revenue or opening date that is malformed on its
    current line stays null, whatever older lines say.

    ``max_by`` reduces each task's lines to one per store before the shuffle,
    and revenue and opening date are parsed only for the lines that win.
    """
    line = F.struct("region", "visitors", "line", "line_id")
    order = F.struct("business_date", "received_at", "line_id")
    current = valid_records(dated).groupBy("store_id").agg(F.max_by(line, order).alias("current"))
    return current.select(
        "store_id",
        "current.region",
        "current.visitors",
        daily_revenue(F.col("current.line")).alias("daily_revenue"),
        opening_date(F.col("current.line")).alias("opening_date"),
        "current.line_id",
    )


def store_history(dated: DataFrame) -> DataFrame:
    """Which region each store belonged to, and from when to when.

    A store has one region per business date, that of its last line to arrive.
    A row covers an unbroken series of reporting days with the same region, up to the
    day before the next series; the last has no ``valid_to``. Lines
    without a business date are left out.

    The window runs over one row per store and day, so a store that reports
    often is no larger than any other.
    """
    daily = (
        valid_records(dated)
        .where(F.col("business_date").isNotNull())
        .groupBy("store_id", "business_date")
        .agg(F.max_by("region", F.struct("received_at", "line_id")).alias("region"))
    )
    by_day = Window.partitionBy("store_id").orderBy("business_date")
    before = F.lag("region").over(by_day)
    moves = daily.withColumn("moved", before.isNull() | (before != F.col("region"))).where("moved")
    return moves.select(
        "store_id",
        "region",
        F.col("business_date").alias("valid_from"),
        F.date_sub(F.lead("business_date").over(by_day), 1).alias("valid_to"),
    )


def revenue_by_opening_year(classified: DataFrame) -> DataFrame:
    """Stores, records, visitors and revenue per region and opening year.

    Lines without a real opening date form the null year of their region. Only
    lines with a usable revenue count towards ``revenue_per_visitor``, which is
    null if those lines have no visitors. Fails if a sum leaves the 64-bit range.
    """
    line = F.col("line")
    lines = valid_records(classified).select(
        "region",
        F.year(opening_date(line)).alias("opening_year"),
        "store_id",
        "visitors",
        daily_revenue(line).alias("revenue"),
    )
    paying = F.when(F.col("revenue").isNotNull(), F.col("visitors"))
    sums = lines.groupBy("region", "opening_year").agg(
        F.count_distinct("store_id").alias("stores"),
        F.count(F.lit(1)).alias("records"),
        checked_sum(F.col("visitors")).alias("total_visitors"),
        F.coalesce(checked_sum(F.col("revenue"), "total revenue"), F.lit(0)).cast("long").alias("total_revenue"),
        checked_sum(paying).alias("paying_visitors"),
    )
    per_visitor = F.col("total_revenue").cast("double") / F.nullif(F.col("paying_visitors"), F.lit(0))
    return sums.select(
        "region", "opening_year", "stores", "records", "total_visitors", "total_revenue",
        per_visitor.alias("revenue_per_visitor"),
    )


def outlier_values(classified: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """``store_id, visitors, median_visitors`` of every visitor count above ``factor`` times its store's median.

    The median is exact. It comes from how often each store reports each
    count, so a store's lines are never sorted, only its different counts.
    """
    return outlying_counts(valid_records(classified).groupBy("store_id", "visitors").agg(F.count(F.lit(1)).alias("lines")), factor)


def outlying_counts(counts: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """The same from ``store_id, visitors, lines``: how many lines of each store report each count."""
    by_store = Window.partitionBy("store_id")
    upto = F.sum("lines").over(by_store.orderBy("visitors").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select(
        "store_id", "visitors", upto.alias("upto"), F.sum("lines").over(by_store).alias("all")
    )
    # The two middle lines, the same one twice if their number is odd.
    low = F.min(F.when(F.col("upto") >= F.ceil(F.col("all") / 2), F.col("visitors"))).over(by_store)
    high = F.min(F.when(F.col("upto") >= F.floor(F.col("all") / 2) + 1, F.col("visitors"))).over(by_store)
    middle = ranked.select("store_id", "visitors", low.alias("low"), high.alias("high"))
    # Wide decimals are exact but slow, so they only judge counts that whole numbers do not rule out.
    near = middle.where(F.expr(f"visitors div {factor} >= low"))
    twice_median = F.col("low").cast("decimal(38,1)") + F.col("high").cast("decimal(38,1)")
    return near.withColumn("twice_median", twice_median).where(
        2 * F.col("visitors").cast("decimal(38,1)") > factor * F.col("twice_median")
    ).select("store_id", "visitors", (F.col("twice_median").cast("double") / 2).alias("median_visitors"))


def visitor_outliers(classified: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Valid lines with more than ``factor`` times the median visitors of their store.

    Repeats are kept. A median of 0 makes every line above 0 an outlier. The
    outlying counts are few, so that they are broadcast, if their checked size
    allows, and the lines stay where they are.
    """
    checkpoint_root(classified.sparkSession)
    values = bounded_broadcast(outlier_values(classified, factor).checkpoint())
    return valid_records(classified).join(values, on=["store_id", "visitors"]).select(
        "line_id", "store_id", "region", "visitors", "median_visitors"
    )


def store_ranking(classified: DataFrame) -> DataFrame:
    """Each region's stores by visitors, with their running share of the region.

    Equal totals are ordered by store id in byte order. The share is null in a
    region without visitors. Fails if a sum leaves the 64-bit range.

    A region can hold most stores, so it is not ranked in one task. The stores are
    dealt by range, ranked within each part, and moved on by what the earlier parts
    of their region hold. The dealt stores are checkpointed, as dealing
    them again could cut them elsewhere.
    """
    checkpoint_root(classified.sparkSession)
    total = F.col("total_visitors")
    totals = valid_records(classified).groupBy("region", "store_id").agg(checked_sum(F.col("visitors")).alias("total_visitors"))
    dealt = (
        totals.repartitionByRange(F.col("region"), total.desc(), F.col("store_id"))
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    parts = dealt.groupBy("region", "part").agg(F.count(F.lit(1)).alias("stores"), checked_sum(total).alias("visitors"))
    by_region = Window.partitionBy("region")
    earlier = by_region.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wide = F.col("visitors").cast("decimal(38,0)")
    offsets = parts.select(
        "region",
        "part",
        F.coalesce(F.sum("stores").over(earlier), F.lit(0)).alias("stores_before"),
        F.coalesce(F.sum(wide).over(earlier), F.lit(0)).alias("visitors_before"),
        F.sum(wide).over(by_region).alias("region_visitors"),
    )
    within = Window.partitionBy("region", "part").orderBy(total.desc(), "store_id")
    running = F.sum(total.cast("decimal(38,0)")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = dealt.select("*", F.row_number().over(within).alias("place"), running.alias("running"))
    share = (F.col("running") + F.col("visitors_before")).cast("double") / F.nullif(
        F.col("region_visitors").cast("double"), F.lit(0.0)
    )
    return ranked.join(bounded_broadcast(offsets), on=["region", "part"]).select(
        "region",
        "store_id",
        "total_visitors",
        (F.col("place") + F.col("stores_before")).cast("long").alias("position"),
        share.alias("running_share"),
    )


def daily_reach(dated: DataFrame) -> DataFrame:
    """``region, business_date, stores``: a sketch of the stores that reported for each region and day.

    Sketches of single days can be merged, which counts of single days cannot: a
    store that reports every day is still one store. Lines without a business
    date are left out.
    """
    return (
        valid_records(dated)
        .where(F.col("business_date").isNotNull())
        .groupBy("region", "business_date")
        .agg(F.hll_sketch_agg("store_id", SKETCH_SIZE).alias("stores"))
    )


def reach_between(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """About how many different stores reported per region from ``first_day`` to ``last_day``, from daily sketches."""
    days = daily.where(F.col("business_date").between(first_day, last_day))
    return days.groupBy("region").agg(F.hll_sketch_estimate(F.hll_union_agg("stores")).cast("double").alias("stores"))


def reach_by_day(daily: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """About how many different stores each region had in the days up to and with each reporting day.

    One column ``stores_<n>d`` per span of n calendar days. The window runs over one
    row per region and day.
    """
    day = F.unix_date("business_date")
    by_region = Window.partitionBy("region").orderBy(day)
    reach = [
        F.hll_sketch_estimate(F.hll_union_agg("stores").over(by_region.rangeBetween(1 - span, 0)))
        .cast("double")
        .alias(f"stores_{span}d")
        for span in spans
    ]
    return daily.select("region", "business_date", *reach)
