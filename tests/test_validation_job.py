"""The validation job: every line is clean, quarantined or ignored, exactly once."""

from __future__ import annotations

from footfall.operators.validate import classify_lines
from footfall.plans.validation import read_clean, read_quarantine, write_validated

# Store lines, some deliberately broken, made up for the test.
LINES = [
    "store_id,region,visitors,daily_revenue,opening_date",
    "A1,North,10,40,2021-01-01",
    "A1,North,10,40,2021-01-01",
    "",
    None,
    "A2,South,-3,1,x",
    "A3, ,5,1,x",
    "A4,East,5",
    "A5,East,five,1,x",
    'A6,"West",7,1,x',
]


def test_each_line_lands_once(spark, workdir, lines_frame):
    out = str(workdir / "validated")
    write_validated(classify_lines(lines_frame(LINES)), out)
    clean = read_clean(spark, out).collect()
    quarantine = read_quarantine(spark, out).collect()
    assert sorted(r.line_id for r in clean) == [2, 3, 10]
    assert sorted((r.line_id, r.status) for r in quarantine) == [
        (6, "negative_visitors"),
        (7, "missing_region"),
        (8, "too_few_fields"),
        (9, "invalid_visitors"),
    ]
    assert {r.line_id for r in clean}.isdisjoint(r.line_id for r in quarantine)
    assert next(r for r in clean if r.line_id == 10).region == '"West"'
    assert next(r for r in quarantine if r.line_id == 8).value == "A4,East,5"


def test_nothing_valid_or_rejected_reads_as_empty(spark, workdir, lines_frame):
    out = str(workdir / "validated")
    write_validated(classify_lines(lines_frame(["", "store_id,x"])), out)
    assert read_clean(spark, out).count() == 0
    assert read_quarantine(spark, out).count() == 0
