"""Which feed lines the job sees: hidden files, unlisted files, repeats."""

from __future__ import annotations

from footfall.sources.feed import scan_lines


def test_hidden_unlisted_and_repeated_lines(spark):
    # Files and lines made up for the test.
    files = spark.createDataFrame(
        [
            (1, "landing/f/2024-01-01/a.csv"),
            (2, "landing/f/2024-01-01/_a.csv._COPYING_"),
            (3, "landing/f/2024-01-01/.a.csv.swp"),
            (4, "landing/_tmp/2024-01-01/b.csv"),
            (5, "landing/f/2024-01-01/_SUCCESS"),
        ],
        "file_id long, file_name string",
    )
    lines = spark.createDataFrame(
        [
            (10, 1, 1, "x"),
            (10, 1, 1, "x"),
            (11, 2, 1, "y"),
            (12, 3, 1, "z"),
            (13, 4, 1, "w"),
            (14, 9, 1, "unlisted"),
            (15, 1, 2, None),
        ],
        "line_id long, file_id long, line_no int, value string",
    )
    got = sorted((r.line_id, r.value) for r in scan_lines(lines, files).collect())
    assert got == [(10, "x"), (10, "x"), (13, "w"), (14, "unlisted"), (15, None)]
