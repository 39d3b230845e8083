"""Repeated and missing deliveries, region spellings, store reach and the corrected report, on lines made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from footfall.operators import deliveries as D
from footfall.operators import stores as S
from footfall.operators.metrics import summarize_lines
from footfall.operators.region_names import likely_regions
from footfall.operators.validate import classify_lines
from footfall.plans import store_queries as sq
from footfall.plans.corrected_report import corrected_region_report
from footfall.sources.report_files import read_report_rows

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def classified(spark, files):
    """Files given as {file_id: lines}, arriving in the order of their ids."""
    rows, line_id = [], 0
    for file_id, lines in files.items():
        for value in lines:
            rows.append((line_id, file_id, START + dt.timedelta(hours=file_id), value))
            line_id += 1
    return classify_lines(spark.createDataFrame(rows, "line_id long, file_id long, received_at timestamp, value string"))


def listed(spark, files):
    """File table from (file_id, folder, business date, redelivery_of)."""
    return spark.createDataFrame(files, "file_id long, folder string, business_date date, redelivery_of long")


def brute_force_repeats(files):
    held = {f: Counter(line.strip() for line in lines) for f, lines in files.items()}
    found = {}
    for late in files:
        shared = {
            early: sum((held[early] & held[late]).values())
            for early in files
            if early < late and held[early] and held[late]
        }
        good = {e: n for e, n in shared.items() if n and 2 * n >= min(held[e].total(), held[late].total())}
        if good:
            best = min(good, key=lambda e: (-good[e], e))
            found[late] = (best, held[late].total(), good[best])
    return found


def test_repeats_are_those_of_comparing_all_files(spark):
    draw = random.Random(3)
    pool = [f"S{i},North,{i % 9},1,x" for i in range(60)]
    files = {i: draw.choices(pool if i % 3 else pool[:4], k=draw.randint(1, 12)) for i in range(60)}
    files |= {60 + i: draw.sample(files[i], len(files[i])) for i in range(0, 60, 4)}  # whole copies in another order
    files |= {80 + i: files[i][: len(files[i]) // 2 + 1] + draw.choices(pool, k=3) for i in range(12)}
    files |= {100 + i: ["S1,North,1,1,x"] for i in range(30)}
    found = D.repeated_deliveries(D.record_copies(classified(spark, files)), listed(spark, [(60, "f/d", None, 0)])).collect()
    assert {row.file_id: tuple(row)[1:4] for row in found} == brute_force_repeats(files)
    assert {row.file_id: row.redelivery_of for row in found}[60] == 0


def test_lines_are_shuffled_once_to_count_copies(spark):
    copies = D.record_copies(classified(spark, {1: ["A,North,1,1,x"] * 3}), "store_id")
    assert copies._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_gaps_end_with_the_latest_day_of_any_sender(spark):
    valid, bad = ["S1,North,1,1,x"], ["S1,North,oops,1,x"]
    days = {1: ("in/a", 0), 2: ("in/a", 1), 3: ("in/a", 4), 4: ("in/b", 2), 5: ("in/a", 6), 6: ("in/c", 1), 7: ("in/b", 9)}
    lines = classified(spark, {f: bad if f in (6, 7) else valid for f in days} | {99: valid})
    files = listed(spark, [(f, f"{s}/x", (START + dt.timedelta(days=d)).date(), None) for f, (s, d) in days.items()])
    found = D.missing_deliveries(summarize_lines(lines, "file_id"), files).collect()
    assert sorted((row.sender, row.first_day.day, row.last_day.day, row.days) for row in found) == [
        ("in/a", 3, 4, 2), ("in/a", 6, 6, 1), ("in/b", 4, 7, 4),
    ]
    assert D.missing_deliveries(summarize_lines(lines.limit(0), "file_id"), files).count() == 0


@pytest.mark.parametrize(
    ("region", "expected"),
    [
        ("north", ("North", 0)), ('"North"', ("North", 0)), ("Nord", ("North", 2)), ("Nórth", ("North", 0)),
        ("Еast", ("East", 0)), ("We st", ("West", 0)), ("Est", (None, None)), ("Northeast", (None, None)),
        ("Central", (None, None)), ("Ｓouth", ("South", 0)), ("", (None, None)), ("Sooth", ("South", 1)),
    ],
)
def test_likely_regions(spark, region, expected):
    row = likely_regions(spark.createDataFrame([(region,)], "region string")).first()
    assert (row.likely_region, row.distance) == expected


def test_reach_counts_stores_once_over_any_span(spark, data_dir):
    lines = sq._dated(spark, str(data_dir / "sf0.01")).where("status = 'valid' AND business_date IS NOT NULL")
    stores = {(row.region, row.business_date, row.store_id) for row in lines.collect()}
    daily = S.daily_reach(lines)
    rows = S.reach_by_day(daily).collect()
    assert {(row.region, row.business_date) for row in rows} == {key[:2] for key in stores}
    for row in rows:
        for span in (1, 7, 28):
            first = row.business_date - dt.timedelta(days=span - 1)
            exact = len({s for r, d, s in stores if r == row.region and first <= d <= row.business_date})
            assert abs(row[f"stores_{span}d"] - exact) <= 0.05 * exact
    first, last = min(d for _, d, _ in stores), max(d for _, d, _ in stores)
    for row in S.reach_between(daily, first, last).collect():
        exact = len({s for r, _, s in stores if r == row.region})
        assert abs(row.stores - exact) <= 0.05 * exact


def test_corrected_report_leaves_out_what_counts_twice(spark, workdir):
    files = {
        1: ["A,North,10,1,x", "A,North,10,1,x", "B,north,5,1,x", "C,Central,7,1,x"],
        2: ["A,North,10,1,x", "A,North,10,1,x", "A,North,10,1,x", "B,north,5,1,x", "D,Soutn,1,1,x"],  # repeats file 1
        3: ["A,North,101,1,x", "A,North,100,1,x", "E,West,0,1,x"],  # 101 is beyond ten medians
    }
    out = str(workdir / "corrected")
    found = {
        row.region: tuple(row)[1:]
        for row in corrected_region_report(classified(spark, files), listed(spark, [(1, "f", None, None)]), out).collect()
    }
    assert found == {
        "North": (251, 7, 251 / 7, 135, 5, 27.0),
        "north": (10, 2, 5.0, 0, 0, None),
        "Central": (7, 1, 7.0, 7, 1, 7.0),
        "Soutn": (1, 1, 1.0, 0, 0, None),
        "South": (0, 0, None, 1, 1, 1.0),
        "West": (0, 1, 0.0, 0, 1, 0.0),
    }
    written = {row.region: row.route for row in read_report_rows(spark, out).collect()}
    assert written == {"North": 0, "Central": 0, "South": 1, "West": 3}


def test_a_whole_file_delivered_again_corrects_to_the_same(spark, workdir):
    files = {1: ["A,North,10,1,x", "A,North,10,1,x", "B,Nord,5,1,x"], 2: ["C,West,3,1,x"]}
    again = files | {3: files[1][::-1], 4: files[2] + ["C,West,4,1,x"]}
    rows = corrected_region_report(classified(spark, again), listed(spark, [(1, "f", None, None)]), str(workdir / "again")).collect()
    assert {row.region: (row.store_count, row.corrected_store_count, row.corrected_total_visitors) for row in rows} == {
        "North": (4, 3, 25), "Nord": (2, 0, 0), "West": (3, 2, 7),
    }
