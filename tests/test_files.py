"""The report job on text files: the golden case, line endings, marks,
compression, hidden files, empty input, reruns, two routes and path checks."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from footfall.plans.region_report import run_region_report
from footfall.sources.paths import PathCheckError
from footfall.sources.report_files import read_report, read_report_rows

HEADER = "store_id,region,visitors,daily_revenue,opening_date"
# The eight published sample records of the job, and the exact report lines they give.
SMALL = [
    "S001,North,500,2500,2020-01-15",
    "S002,North,600,3000,2020-02-20",
    "S003,South,400,2000,2020-03-10",
    "S004,East,700,3500,2020-04-05",
    "S005,West,550,2750,2020-05-12",
    "S006,North,580,2900,2020-06-18",
    "S007,South,450,2250,2020-07-22",
    "S008,East,720,3600,2020-08-30",
]
GOLDEN = {
    0: "North\tTotal Visitors: 1680\tStores: 3\tAverage Daily Visitors: 560.00\n",
    1: "South\tTotal Visitors: 850\tStores: 2\tAverage Daily Visitors: 425.00\n",
    2: "East\tTotal Visitors: 1420\tStores: 2\tAverage Daily Visitors: 710.00\n",
    3: "West\tTotal Visitors: 550\tStores: 1\tAverage Daily Visitors: 550.00\n",
}


def write(path: Path, lines: list[str], ending: str = "\n", bom: bool = False, gz: bool = False) -> None:
    data = ("﻿" if bom else "") + "".join(line + ending for line in lines)
    path.parent.mkdir(parents=True, exist_ok=True)
    if gz:
        with gzip.open(path, "wb") as handle:
            handle.write(data.encode("utf-8"))
    else:
        path.write_bytes(data.encode("utf-8"))


def route_files(out: Path) -> dict[int, str]:
    result = {}
    for folder in sorted(out.glob("route=*")):
        parts = sorted(folder.glob("part-*"))
        result[int(folder.name.split("=")[1])] = "".join(p.read_text(encoding="utf-8") for p in parts)
    return result


def test_golden_small_input(spark, workdir):
    write(workdir / "in" / "stores_small.csv", [HEADER, *SMALL])
    run = run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    assert (run.records_processed, run.records_skipped) == (8, 0)
    assert route_files(workdir / "out") == GOLDEN


@pytest.mark.parametrize(
    "ending, bom, gz",
    [("\r\n", False, False), ("\r", False, False), ("\n", True, False), ("\n", False, True), ("\r\n", True, True)],
)
def test_endings_marks_and_gzip_do_not_change_the_report(spark, workdir, ending, bom, gz):
    name = "stores.csv.gz" if gz else "stores.csv"
    write(workdir / "in" / name, [HEADER, *SMALL], ending=ending, bom=bom, gz=gz)
    run = run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    assert (run.records_processed, run.records_skipped) == (8, 0)
    assert route_files(workdir / "out") == GOLDEN


def test_many_files_with_headers_and_hidden_copies(spark, workdir):
    for i in range(0, 8, 3):
        write(workdir / "in" / f"part{i}.csv", [HEADER, *SMALL[i : i + 3]])
    # Partial copies and markers, made up for the test; the reader skips them.
    write(workdir / "in" / "_partial.csv", ["S999,North,100000,1,2020-01-01"])
    write(workdir / "in" / ".hidden.csv", ["S998,North,100000,1,2020-01-01"])
    write(workdir / "in" / "_SUCCESS", [])
    run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    assert route_files(workdir / "out") == GOLDEN


def test_glob_over_daily_folders(spark, workdir):
    write(workdir / "landing" / "feed-a" / "2024-01-01" / "a.csv", [HEADER, *SMALL[:4]])
    write(workdir / "landing" / "feed-b" / "2024-01-02" / "b.csv", [HEADER, *SMALL[4:]])
    run_region_report(spark, str(workdir / "landing" / "*" / "*"), str(workdir / "out"))
    assert route_files(workdir / "out") == GOLDEN


def test_header_only_gives_an_empty_report(spark, workdir):
    write(workdir / "in" / "stores.csv", [HEADER, "", "  "])
    run = run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    assert (run.records_processed, run.records_skipped) == (0, 0)
    assert route_files(workdir / "out") == {}
    assert read_report(spark, str(workdir / "out")).count() == 0
    assert read_report(spark, str(workdir / "out"), route=2).count() == 0


def test_every_line_rejected(spark, workdir):
    write(workdir / "in" / "stores.csv", ["A,North,-1,1,x", "B,North,abc,1,x", "C,North"])
    run = run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    assert (run.records_processed, run.records_skipped) == (0, 3)
    assert route_files(workdir / "out") == {}


def test_rerun_replaces_every_route(spark, workdir):
    write(workdir / "in" / "stores.csv", [HEADER, *SMALL])
    run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    write(workdir / "in2" / "stores.csv", [HEADER, *[s for s in SMALL if ",West," not in s]])
    run_region_report(spark, str(workdir / "in2"), str(workdir / "out"))
    files = route_files(workdir / "out")
    assert 3 not in files and files == {k: v for k, v in GOLDEN.items() if k != 3}


def test_two_routes(spark, workdir):
    write(workdir / "in" / "stores.csv", [HEADER, *SMALL, "S009,Central,10,40,2020-01-01"])
    run_region_report(spark, str(workdir / "in"), str(workdir / "out"), num_routes=2)
    files = route_files(workdir / "out")
    assert files[0] == "Central\tTotal Visitors: 10\tStores: 1\tAverage Daily Visitors: 10.00\n" + GOLDEN[2] + GOLDEN[0]
    assert [line.split("\t")[0] for line in files[0].splitlines()] == ["Central", "East", "North"]
    assert [line.split("\t")[0] for line in files[1].splitlines()] == ["South", "West"]


def test_missing_input_fails_before_deleting(spark, workdir):
    write(workdir / "in" / "stores.csv", [HEADER, *SMALL])
    run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    with pytest.raises(PathCheckError):
        run_region_report(spark, str(workdir / "nowhere"), str(workdir / "out"))
    assert route_files(workdir / "out") == GOLDEN


@pytest.mark.parametrize("output", ["in", "in/sub", "."])
def test_overlapping_paths_fail_before_deleting(spark, workdir, output):
    write(workdir / "in" / "stores.csv", [HEADER, *SMALL])
    with pytest.raises(PathCheckError):
        run_region_report(spark, str(workdir / "in"), str(workdir / output))
    assert (workdir / "in" / "stores.csv").exists()


def test_nested_input_is_refused(spark, workdir):
    write(workdir / "in" / "day" / "stores.csv", [HEADER, *SMALL])
    with pytest.raises(PathCheckError):
        run_region_report(spark, str(workdir / "in"), str(workdir / "out"))


def test_read_one_route_prunes_the_others(spark, workdir):
    write(workdir / "in" / "stores.csv", [HEADER, *SMALL])
    run_region_report(spark, str(workdir / "in"), str(workdir / "out"))
    one = read_report_rows(spark, str(workdir / "out"), route=1)
    assert [(r.route, r.region) for r in one.collect()] == [(1, "South")]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(route" in plan and "(route#" in plan
