"""Laws that tie the feed queries together, checked on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.plans import feed_queries as fq


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_accounting_laws(spark, data_dir, folder):
    tables = str(data_dir / folder)
    lines = fq.scan_lines(spark, tables).count()
    counters = fq.record_counters(spark, tables).first()
    processed, skipped = counters.records_processed, counters.records_skipped

    per_status = {r.status: r.lines for r in fq.reject_reason_counts(spark, tables).collect()}
    assert sum(per_status.values()) == lines
    assert per_status.get("valid", 0) == processed
    assert sum(n for s, n in per_status.items() if s not in ("valid", "blank", "header")) == skipped

    per_file = fq.file_line_accounting(spark, tables)
    assert per_file.where(F.col("lines") != F.col("processed") + F.col("skipped") + F.col("ignored")).count() == 0
    sums = per_file.agg(F.sum("lines"), F.sum("processed"), F.sum("skipped")).first()
    assert tuple(sums) == (lines, processed, skipped)

    assert fq.project_measures(spark, tables).count() == processed
    assert fq.rejected_records(spark, tables).count() == skipped
    assert fq.valid_store_records(spark, tables).count() == processed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metric_laws(spark, data_dir, folder):
    tables = str(data_dir / folder)
    processed = fq.record_counters(spark, tables).first().records_processed
    metrics = fq.region_metrics(spark, tables)
    totals = metrics.agg(F.sum("store_count"), F.sum("total_visitors")).first()
    assert totals[0] == processed

    load = fq.route_load_summary(spark, tables).agg(F.sum("regions"), F.sum("store_count"), F.sum("total_visitors"))
    assert tuple(load.first()) == (metrics.count(), totals[0], totals[1])

    unknown = fq.unknown_regions(spark, tables).agg(F.sum("record_count")).first()[0] or 0
    known = metrics.where(F.col("region").isin("North", "South", "East", "West")).agg(F.sum("store_count")).first()[0]
    assert unknown + (known or 0) == processed

    daily = fq.daily_region_metrics(spark, tables).agg(F.sum("store_count"), F.sum("total_visitors")).first()
    assert tuple(daily) == tuple(totals)
    senders = fq.sender_region_metrics(spark, tables).agg(F.sum("store_count"), F.sum("total_visitors")).first()
    assert tuple(senders) == tuple(totals)
