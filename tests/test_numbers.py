"""The two-decimal average, large totals and overflow."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from footfall.functions.numbers import two_decimals_half_up
from footfall.operators.metrics import region_metrics
from footfall.operators.report import format_report

# (total, count, expected text): half-up ties, a zero count and the totals
# of a 16,000,000-row run.
CASES = [
    (10207035327, 4001463, "2550.83"),
    (10204246197, 4001265, "2550.26"),
    (10199796501, 3999090, "2550.53"),
    (10192357382, 3998182, "2549.25"),
    (1, 8, "0.13"),
    (201, 200, "1.01"),
    (107, 40, "2.68"),
    (1680, 3, "560.00"),
    (0, 0, "0.00"),
    (9223372036854775807, 1, "9223372036854775807.00"),
    (9223372036854775807, 9223372036854775806, "1.00"),
    (999999999999999999, 1000000000000000000, "1.00"),
    (5, 1000, "0.01"),
    (4, 1000, "0.00"),
]


def test_two_decimals_rounds_half_up_from_the_exact_ratio(spark):
    frame = spark.createDataFrame([(t, n) for t, n, _ in CASES], "t long, n long")
    got = frame.select(two_decimals_half_up(F.col("t"), F.col("n")).alias("x")).collect()
    assert [r.x for r in got] == [text for _, _, text in CASES]


def test_brute_force_agreement_on_small_pairs(spark):
    pairs = [(t, n) for n in range(1, 60) for t in range(0, 400, 7)]
    frame = spark.createDataFrame(pairs, "t long, n long")
    got = [r.x for r in frame.select(two_decimals_half_up(F.col("t"), F.col("n")).alias("x")).collect()]
    expected = []
    for t, n in pairs:
        cents = (200 * t + n) // (2 * n)
        expected.append(f"{cents // 100}.{cents % 100:02d}")
    assert got == expected


def test_report_line_format(spark):
    metrics = spark.createDataFrame([("North", 1680, 3)], "region string, total_visitors long, store_count long")
    value = format_report(metrics).first().value
    assert value == "North\tTotal Visitors: 1680\tStores: 3\tAverage Daily Visitors: 560.00"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_beyond_64_bits_fail(spark, ansi):
    measures = spark.createDataFrame(
        [("North", 9223372036854775807), ("North", 1), ("South", 5)], "region string, visitors long"
    )
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises((CapturedException, PySparkException)):
            region_metrics(measures.repartition(2)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_large_totals_stay_exact(spark):
    measures = spark.createDataFrame(
        [("North", 4611686018427387903), ("North", 4611686018427387904)], "region string, visitors long"
    )
    row = region_metrics(measures).first()
    assert row.total_visitors == 9223372036854775807 and row.store_count == 2


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pairs=st.lists(
        st.tuples(st.integers(0, 2**63 - 1), st.integers(1, 2**63 - 1)), min_size=1, max_size=200
    )
)
def test_two_decimals_on_the_whole_64_bit_range(spark, pairs):
    frame = spark.createDataFrame(pairs, "t long, n long")
    got = [r.x for r in frame.select(two_decimals_half_up(F.col("t"), F.col("n")).alias("x")).collect()]
    expected = []
    for t, n in pairs:
        cents = (200 * t + n) // (2 * n)
        expected.append(f"{cents // 100}.{cents % 100:02d}")
    assert got == expected
