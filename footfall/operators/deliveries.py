"""What senders delivered twice, and what they did not deliver at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.validate import valid_records
from footfall.session import bounded_broadcast, checkpoint_root


def sender_of(folder: Column) -> Column:
    """The folder of a sender: a daily folder without its last segment."""
    return F.regexp_replace(folder, r"/[^/]*\z", "")


def missing_deliveries(per_file: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each sender's runs of days without any valid record.

    ``per_file`` is the summary of the classified lines per file (``summarize_lines``). A
    sender is expected on every day from its own first delivered one to the latest
    day that any sender delivered. One row per unbroken run of missing days: first and
    last day and their number.
    """
    delivering = per_file.where(F.col("region").isNotNull()).select("file_id").distinct()
    days = (
        feed_files.join(delivering, on="file_id", how="left_semi")
        .select(sender_of(F.col("folder")).alias("sender"), "business_date")
        .distinct()
    )
    checkpoint_root(days.sparkSession)
    days = days.checkpoint()
    latest = F.lit(days.agg(F.max("business_date")).first()[0]).cast("date")
    following = F.lead("business_date").over(Window.partitionBy("sender").orderBy("business_date"))
    gaps = days.select(
        "sender",
        F.date_add("business_date", 1).alias("first_day"),
        F.date_sub(F.coalesce(following, F.date_add(latest, 1)), 1).alias("last_day"),
    )
    missing = (F.datediff("last_day", "first_day") + 1).alias("days")
    return gaps.where("first_day <= last_day").select("sender", "first_day", "last_day", missing)


def record_copies(classified: DataFrame, *fields: str) -> DataFrame:
    """``file_id, record, *fields, copies, lines, received_at``: how often each file holds each record.

    ``classified`` needs ``received_at``. Records are valid lines; equal trimmed lines are the
    same record, named by their 128-bit digest, so they also agree in ``fields``, which are
    parsed from the line. ``copies`` counts each line id once, ``lines`` every row.

    The lines are dealt by file and record once, and both steps of the count work on that.
    """
    record = F.unhex(F.md5(F.col("line").cast("binary"))).alias("record")
    lines = valid_records(classified).select("file_id", "line_id", record, *fields, "received_at").repartition("file_id", "record")
    once = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("lines"))
    return once.groupBy("file_id", "record", *fields).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("lines").alias("lines"), F.min("received_at").alias("received_at")
    )


def _contents(copies: DataFrame) -> DataFrame:
    """Every file with its size, place in the order of arrival, and the first file of equal content.

    ``place`` and ``content`` are (received_at, file_id). Contents are compared by sums (of both
    halves) and an exclusive-or of record hashes, which do not depend on the order of lines.
    """
    mixed = F.xxhash64("record", "copies")
    files = copies.groupBy("file_id").agg(
        F.sum("copies").alias("records"),
        F.min("received_at").alias("received_at"),
        F.sum(F.shiftright(mixed, 32)).alias("_high"),
        F.sum(mixed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("_low"),
        F.bit_xor(F.xxhash64("copies", "record")).alias("_xor"),
    )
    place = F.struct("received_at", "file_id")
    first = files.groupBy("records", "_high", "_low", "_xor").agg(F.min(place).alias("content"))
    return files.join(first, on=["records", "_high", "_low", "_xor"]).select("file_id", "records", place.alias("place"), "content")


def shared_contents(copies: DataFrame, contents: DataFrame) -> DataFrame:
    """``one, two, shared``: different contents that share half the records of the smaller one, both ways.

    Two contents that share half of the smaller one also share one of its rarest records, if
    these are half of it and one more. So only those look for partners, and a line that
    stands in very many files seldom has to. Shared records are then counted in
    full for the pairs that were found, matched one to one.
    """
    firsts = bounded_broadcast(contents.where(F.col("place") == F.col("content")).select("file_id", "content", "records"))
    files_with = F.count(F.lit(1)).over(Window.partitionBy("record")).alias("files")
    common = copies.join(firsts, on="file_id", how="left_semi").select("file_id", "record", "copies", files_with).where("files > 1")
    held = common.join(firsts, on="file_id").select("content", "records", "record", "copies", "files")
    of_content = Window.partitionBy("content")
    rare_first = of_content.orderBy("files", "record").rowsBetween(Window.unboundedPreceding, 0)
    # Records that no other content has are the rarest of all, and only their number matters.
    alone = F.col("records") - F.sum("copies").over(of_content)
    probing = alone + F.sum("copies").over(rare_first) - F.col("copies") <= F.floor(F.col("records") / 2)
    held = held.withColumn("probing", probing).checkpoint()
    probes = held.where("probing").select("record", F.col("content").alias("one"), F.col("records").alias("size"))
    others = held.select("record", F.col("content").alias("two"), "records")
    pairs = probes.join(others, on="record").where((F.col("size") <= F.col("records")) & (F.col("one") != F.col("two")))
    pairs = pairs.select("one", "two", "size").distinct()
    in_one = held.select(F.col("content").alias("one"), "record", F.col("copies").alias("copies_one"))
    in_two = held.select(F.col("content").alias("two"), "record", F.col("copies").alias("copies_two"))
    shared = (
        pairs.join(in_one, on="one")
        .join(in_two, on=["two", "record"])
        .groupBy("one", "two", "size")
        .agg(F.sum(F.least("copies_one", "copies_two")).alias("shared"))
        .where(2 * F.col("shared") >= F.col("size"))
    )
    both = F.explode(F.array(F.struct("one", "two"), F.struct(F.col("two").alias("one"), F.col("one").alias("two"))))
    return shared.select(both.alias("pair"), "shared").select("pair.one", "pair.two", "shared").distinct()


def repeated_deliveries(copies: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Files that an earlier file already delivered, at least by half.

    ``copies`` is the result of ``record_copies``; it is read several times, so a large
    one should be a written table. A file repeats an earlier one if they
    share half or more of the records of the smaller of the two. One row per
    repeating file with the earlier file that shares most, the earliest of equals, whether
    the sender declared it (``redelivery_of``) or not.

    Files of equal content are compared once, by their first file: for every later
    one the first of a content is always the earliest partner of that content.
    """
    checkpoint_root(copies.sparkSession)
    contents = _contents(copies).checkpoint()
    itself = contents.select(F.col("content").alias("one"), F.col("content").alias("two"), F.col("records").alias("shared")).distinct()
    partners = shared_contents(copies, contents).unionByName(itself)
    earlier = contents.join(partners, F.col("content") == F.col("one")).where(F.col("two") < F.col("place"))
    best = earlier.groupBy("file_id", "records").agg(F.min(F.struct(-F.col("shared"), F.col("two"))).alias("best"))
    declared = feed_files.select("file_id", "redelivery_of")
    return best.join(declared, on="file_id", how="left").select(
        "file_id",
        F.col("best.two.file_id").alias("earlier_file_id"),
        "records",
        (-F.col("best.col1")).alias("shared_records"),
        "redelivery_of",
    )
