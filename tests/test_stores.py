"""Store operators and the day archive on a few lines made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from footfall.operators import stores as S
from footfall.operators.validate import classify_lines
from footfall.plans.archive import archive_feed_by_day, read_archive

DAY = dt.date(2024, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def feed(spark, lines):
    """Lines given as (file_id, hour of arrival, text)."""
    rows = [
        (i, file_id, i, dt.datetime(2024, 4, 1, hour, tzinfo=dt.timezone.utc), value)
        for i, (file_id, hour, value) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no int, received_at timestamp, value string")


@pytest.fixture()
def files(spark):
    """Files 1 to 3 stand for three days; 9 is hidden, and 8 is not listed."""
    rows = [(1, "f/1.csv", day(0)), (2, "f/2.csv", day(1)), (3, "f/3.csv", day(2)), (9, "f/_9.csv", day(1))]
    return spark.createDataFrame(rows, "file_id long, file_name string, business_date date")


def dated(spark, files, lines):
    return S.with_business_date(classify_lines(feed(spark, lines)), files)


def test_directory_takes_the_latest_day_whole(spark, files):
    lines = [
        (2, 1, "A,South,5,70,2020-02-29"),
        (2, 1, "A,South,6, +80 ,2023-02-30"),  # same day and arrival, higher line id
        (1, 9, "A,North,7,90,2020-01-01"),  # an older day that arrived late
        (8, 9, "A,West,8,1,2020-01-01"),  # no day at all
        (8, 2, "B,East,1,-3,2020-1-1"),
        (8, 3, "B,East,2,9.5,2020-01-01 00:00"),
        (3, 1, "C,East,oops,1,2020-01-01"),
    ]
    found = {row.store_id: tuple(row)[1:] for row in S.store_directory(dated(spark, files, lines)).collect()}
    assert found == {"A": ("South", 6, 80, None, 1), "B": ("East", 2, None, None, 5)}


def test_history_has_a_row_for_each_move(spark, files):
    lines = [
        (1, 1, "A,North,1,1,x"), (2, 1, "A,South,1,1,x"), (2, 2, "A,North,1,1,x"), (3, 1, "A,East,1,1,x"),
        (8, 1, "A,West,1,1,x"), (1, 1, "B,North,1,1,x"), (2, 1, "B,South,1,1,x"), (3, 1, "B,North,1,1,x"),
    ]
    found = sorted(tuple(row) for row in S.store_history(dated(spark, files, lines)).collect())
    assert found == [
        ("A", "East", day(2), None), ("A", "North", day(0), day(1)),
        ("B", "North", day(0), day(0)), ("B", "North", day(2), None), ("B", "South", day(1), day(1)),
    ]


def test_revenue_counts_usable_fields_only(spark, files):
    lines = [
        (1, 1, "A,North,10,40,2020-05-01"), (1, 1, "A,North,20,n/a,2020-06-01"), (1, 1, "B,North,0,5,2020-06-01"),
        (1, 1, "C,North,7,9,2023-02-30"), (1, 1, "D,South,0,9,0000-01-01"),
    ]
    found = {(row.region, row.opening_year): tuple(row)[2:] for row in S.revenue_by_opening_year(dated(spark, files, lines)).collect()}
    assert found == {
        ("North", 2020): (2, 3, 30, 45, 4.5),
        ("North", None): (1, 1, 7, 9, 9 / 7),
        ("South", None): (1, 1, 0, 9, None),
    }
    huge = [(1, 1, f"A,North,1,{2**63 - 1},2020-01-01")] * 2
    with pytest.raises(PySparkException, match="total revenue"):
        S.revenue_by_opening_year(dated(spark, files, huge)).collect()


def test_outliers_are_beyond_ten_medians(spark, files):
    counts = {
        "usual": [1, 2, 3, 4, 25, 35, 40],  # exactly ten times its median of 4
        "zero": [0, 0, 0, 1, 5],
        "one": [1000],
        "huge": [2**62, 2**62, 2**62],
        "exact": [1, 1, 1, 10, 11],
    }
    lines = [(1, 1, f"{store},North,{count},1,x") for store, values in counts.items() for count in values]
    found = sorted(tuple(row)[1:] for row in S.visitor_outliers(dated(spark, files, lines)).collect())
    assert found == [("exact", "North", 11, 1.0), ("zero", "North", 1, 0.0), ("zero", "North", 5, 0.0)]


def test_median_of_an_even_number_is_the_mean_of_two(spark, files):
    lines = [(1, 1, f"A,North,{count},1,x") for count in (1, 2, 3, 26, 1, 3, 25, 2)]
    found = sorted(tuple(row)[3:] for row in S.visitor_outliers(dated(spark, files, lines)).collect())
    assert found == [(26, 2.5)]


def test_ranking_is_the_same_over_many_parts(spark, files):
    lines = [(1, 1, f"S{i % 97:02},{'North' if i % 97 < 90 else 'Void'},{i % 7 if i % 97 < 90 else 0},1,x") for i in range(2000)]
    found = S.store_ranking(dated(spark, files, lines)).collect()
    for region, size in (("North", 90), ("Void", 7)):
        rows = sorted((row for row in found if row.region == region), key=lambda row: row.position)
        assert [row.position for row in rows] == list(range(1, size + 1))
        assert rows == sorted(rows, key=lambda row: (-row.total_visitors, row.store_id))
        total, running = sum(row.total_visitors for row in rows), 0
        for row in rows:
            running += row.total_visitors
            assert row.running_share == (running / total if total else None)


def test_archive_replaces_only_the_days_it_writes(spark, files, workdir):
    lines = feed(spark, [(1, 1, " A "), (1, 1, None), (2, 1, ""), (2, 1, ""), (8, 1, "x"), (9, 1, "hidden")])
    path = str(workdir / "archive")
    archive_feed_by_day(lines, files, path)
    first = sorted(read_archive(spark, path).collect(), key=lambda row: row.line_id)
    assert [(row.business_date, row.value) for row in first] == [
        (day(0), " A "), (day(0), None), (day(1), ""), (day(1), ""), (None, "x"),
    ]
    untouched = {name: os.stat(name).st_mtime_ns for name in (workdir / "archive").glob("business_date=2024-03-01/*")}
    archive_feed_by_day(lines.union(feed(spark, [(2, 5, "late"), (1, 5, "not yet")])), files, path, days=[day(1)])
    second = [row.value for row in read_archive(spark, path).where(F.col("business_date") == day(1)).collect()]
    assert sorted(second) == ["", "", "late"]
    assert untouched == {name: os.stat(name).st_mtime_ns for name in untouched}
    assert read_archive(spark, path).count() == 6
    archive_feed_by_day(lines, files, path)
    assert sorted(read_archive(spark, path).collect(), key=lambda row: row.line_id) == first


def test_one_archived_day_is_read_alone(spark, files, workdir):
    path = str(workdir / "archive")
    archive_feed_by_day(feed(spark, [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")]), files, path)
    one = read_archive(spark, path).where(F.col("business_date") == day(1))
    assert len(read_archive(spark, path).inputFiles()) == 3
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(business_date" in plan
