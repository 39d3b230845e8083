"""The seeded store generator: ranges, determinism and a round trip
through text files and the report job."""

from __future__ import annotations

from pyspark.sql import functions as F

from footfall.operators.metrics import region_metrics
from footfall.operators.report import format_report
from footfall.plans.region_report import run_region_report
from footfall.sources.report_files import read_report_rows
from footfall.sources.synthetic import StoreShape, generate_stores, write_store_files


def test_values_stay_in_their_ranges(spark):
    stores = generate_stores(spark, 5000, seed=3)
    row = stores.agg(
        F.count("*").alias("n"),
        F.countDistinct("store_id").alias("ids"),
        F.min("visitors").alias("vmin"),
        F.max("visitors").alias("vmax"),
        F.min(F.col("daily_revenue") / F.col("visitors")).alias("fmin"),
        F.max(F.col("daily_revenue") / F.col("visitors")).alias("fmax"),
        F.min("opening_date").alias("dmin"),
        F.max("opening_date").alias("dmax"),
        F.max(F.dayofmonth("opening_date")).alias("daymax"),
    ).first()
    assert row.n == row.ids == 5000
    assert 100 <= row.vmin and row.vmax <= 5000
    assert row.fmin == 4 and row.fmax == 8
    assert row.dmin.year >= 2018 and row.dmax.year <= 2023 and row.daymax <= 28
    regions = {r.region for r in stores.select("region").distinct().collect()}
    assert regions == {"North", "South", "East", "West"}
    assert stores.where(F.col("store_id") == "S00000042").count() == 1


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = generate_stores(spark, 3000, seed=11, partitions=1).collect()
    b = generate_stores(spark, 3000, seed=11, partitions=7).collect()
    c = generate_stores(spark, 3000, seed=12, partitions=7).collect()
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_fixed_variant(spark):
    shape = StoreShape(id_digits=7, visitors=(100, 2000), revenue_factor=(5, 5), years=(2020, 2020),
                       months=(1, 1), days=(1, 1))
    rows = generate_stores(spark, 200, seed=1, shape=shape).collect()
    assert all(len(r.store_id) == 8 and r.daily_revenue == 5 * r.visitors for r in rows)
    assert {str(r.opening_date) for r in rows} == {"2020-01-01"}


def test_round_trip_through_files_and_the_report(spark, workdir):
    stores = generate_stores(spark, 20000, seed=5, partitions=4)
    write_store_files(stores, str(workdir / "stores"))
    run = run_region_report(spark, str(workdir / "stores"), str(workdir / "report"))
    assert (run.records_processed, run.records_skipped) == (20000, 0)
    expected = format_report(region_metrics(stores.select("region", "visitors"))).select("region", "value")
    got = read_report_rows(spark, str(workdir / "report")).select("region", "value")
    assert sorted(got.collect()) == sorted(expected.collect())
