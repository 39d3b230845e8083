"""Every query about stores against its reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from footfall.plans import store_queries as sq
from footfall.plans import store_sql as sql
from test_reference_sql import bag, duck_rows

CASES = {
    "store_directory": (sq.store_directory, sql.CURRENT_STORE_RECORDS_SQL),
    "store_history": (sq.store_history, sql.STORE_REGION_SPANS_SQL),
    "revenue_by_opening_year": (sq.revenue_by_opening_year, sql.REVENUE_BY_OPENING_YEAR_SQL),
    "visitor_outliers": (sq.visitor_outliers, sql.OUTLYING_RECORDS_SQL),
    "store_ranking": (sq.store_ranking, sql.STORE_RANKING_SQL),
    "missing_deliveries": (sq.missing_deliveries, sql.MISSING_DELIVERY_DAYS_SQL),
    "repeated_deliveries": (sq.repeated_deliveries, sql.REPEATED_FILES_SQL),
    "archived_feed": (sq.archived_feed, sql.ARCHIVED_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    query, statement = CASES[name]
    frame = query(spark, str(data_dir / folder))
    columns, expected = duck_rows(data_dir / folder, statement)
    assert frame.columns == columns
    assert expected and bag(frame.collect()) == bag(expected)
