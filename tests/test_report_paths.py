"""Reports over partitioned feeds, exact reading back, and paths that do not fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.plans import feed_queries as fq
from footfall.plans.region_report import run_on_lines, run_region_report
from footfall.session import bounded_broadcast
from footfall.sources.paths import PathCheckError
from footfall.sources.report_files import read_report, read_report_rows


def test_partitioned_feed_gives_the_same_report(spark, data_dir, workdir):
    tables = str(data_dir / "sf0.001")
    feed = spark.read.parquet(f"{tables}/store_feed.parquet")
    feed.withColumn("month", F.date_format("received_at", "yyyy-MM")).write.partitionBy("month").parquet(
        str(workdir / "store_feed.parquet")
    )
    spark.read.parquet(f"{tables}/feed_files.parquet").write.parquet(str(workdir / "feed_files.parquet"))
    for query in (fq.region_report, fq.write_routed_report, fq.read_route, fq.region_report_two_routes):
        assert sorted(query(spark, str(workdir)).collect()) == sorted(query(spark, tables).collect())


def test_text_in_sub_folders_is_refused(spark, workdir):
    (workdir / "in" / "deep").mkdir(parents=True)
    (workdir / "in" / "deep" / "a.csv").write_text("S1,North,1,1,x\n")
    with pytest.raises(PathCheckError):
        run_region_report(spark, str(workdir / "in"), str(workdir / "out"))


def test_region_with_a_carriage_return_reads_back_whole(spark, lines_frame, workdir):
    run_on_lines(spark, lines_frame(["S1,No\rrth,3,1,x"]), str(workdir / "out"))
    assert [row.region for row in read_report_rows(spark, str(workdir / "out")).collect()] == ["No\rrth"]


def test_missing_report_is_an_error(spark, workdir):
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(workdir / "nowhere"))


def test_large_lookup_is_joined_without_broadcast(spark):
    lookup = spark.range(20).withColumn("double", F.col("id") * 2)
    joined = spark.range(10).join(bounded_broadcast(lookup, max_rows=5).hint("merge"), "id")
    assert sorted(row.double for row in joined.collect()) == list(range(0, 20, 2))
