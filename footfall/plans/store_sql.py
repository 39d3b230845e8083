r"""Reference SQL for the queries about stores, senders and deliveries.

Written for DuckDB over ``store_feed`` and ``feed_files`` registered as views, on
top of the classified lines of ``feed_sql``.
"""

from __future__ import annotations

from footfall.plans.feed_sql import CLASSIFIED_LINES_CTE, _trim

_DETAILS_CTE = CLASSIFIED_LINES_CTE + f""",
fields AS (
  SELECT *, {_trim("string_split(line, ',')[4]")} AS f4, {_trim("string_split(line, ',')[5]")} AS f5
  FROM classified WHERE status = 'valid'
),
details AS (
  SELECT * EXCLUDE (f4, f5),
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) >= 0
              THEN TRY_CAST(f4 AS BIGINT) END AS daily_revenue,
         CASE WHEN regexp_full_match(f5, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f5 >= '0001'
              THEN TRY_CAST(f5 AS DATE) END AS opening_date
  FROM fields
),
dated AS (SELECT d.*, f.business_date FROM details d LEFT JOIN feed_files f USING (file_id))
"""

CURRENT_STORE_RECORDS_SQL = _DETAILS_CTE + """
SELECT DISTINCT store_id, region, v AS visitors, daily_revenue, opening_date, line_id
FROM dated
QUALIFY rank() OVER (
  PARTITION BY store_id ORDER BY business_date DESC NULLS LAST, received_at DESC, line_id DESC
) = 1"""

STORE_REGION_SPANS_SQL = _DETAILS_CTE + """,
days AS (
  SELECT DISTINCT store_id, business_date, region FROM dated WHERE business_date IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY store_id, business_date ORDER BY received_at DESC, line_id DESC) = 1
),
starts AS (
  SELECT * FROM days
  QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY store_id ORDER BY business_date)
)
SELECT store_id, region, business_date AS valid_from,
       CAST(lead(business_date) OVER (PARTITION BY store_id ORDER BY business_date) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM starts"""

REVENUE_BY_OPENING_YEAR_SQL = _DETAILS_CTE + """
SELECT region, CAST(year(opening_date) AS INTEGER) AS opening_year,
       COUNT(DISTINCT store_id) AS stores, COUNT(*) AS records,
       CAST(SUM(v) AS BIGINT) AS total_visitors,
       CAST(coalesce(SUM(daily_revenue), 0) AS BIGINT) AS total_revenue,
       CAST(SUM(daily_revenue) AS DOUBLE)
         / nullif(CAST(SUM(v) FILTER (WHERE daily_revenue IS NOT NULL) AS DOUBLE), 0) AS revenue_per_visitor
FROM details GROUP BY 1, 2"""

OUTLYING_RECORDS_SQL = _DETAILS_CTE + """,
medians AS (SELECT store_id, CAST(median(v) AS DOUBLE) AS median_visitors FROM details GROUP BY store_id)
SELECT d.line_id, d.store_id, d.region, d.v AS visitors, m.median_visitors
FROM details d JOIN medians m USING (store_id) WHERE d.v > 10 * m.median_visitors"""

STORE_RANKING_SQL = _DETAILS_CTE + """,
totals AS (SELECT region, store_id, CAST(SUM(v) AS BIGINT) AS total_visitors FROM details GROUP BY 1, 2)
SELECT region, store_id, total_visitors,
       row_number() OVER ranked AS position,
       CAST(SUM(total_visitors) OVER ranked AS DOUBLE)
         / nullif(CAST(SUM(total_visitors) OVER (PARTITION BY region) AS DOUBLE), 0) AS running_share
FROM totals
WINDOW ranked AS (PARTITION BY region ORDER BY total_visitors DESC, store_id ROWS UNBOUNDED PRECEDING)"""

ARCHIVED_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT f.business_date, l.line_id, l.file_id, l.line_no, l.value, timezone('UTC', l.received_at) AS received_at
FROM feed_lines l LEFT JOIN feed_files f USING (file_id)"""

MISSING_DELIVERY_DAYS_SQL = _DETAILS_CTE + """,
delivered AS (
  SELECT DISTINCT regexp_replace(f.folder, '/[^/]*$', '') AS sender, f.business_date AS day
  FROM details d JOIN feed_files f USING (file_id)
),
expected AS (
  SELECT sender, CAST(unnest(generate_series(MIN(day), (SELECT MAX(day) FROM delivered), INTERVAL 1 DAY)) AS DATE) AS day
  FROM delivered GROUP BY sender
),
missing AS (
  SELECT sender, day, day - CAST(row_number() OVER (PARTITION BY sender ORDER BY day) AS INTEGER) AS run
  FROM expected ANTI JOIN delivered USING (sender, day)
)
SELECT sender, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
FROM missing GROUP BY sender, run"""

_REPEATS_CTE = _DETAILS_CTE + """,
copies AS (
  SELECT file_id, line, COUNT(DISTINCT line_id) AS n, MIN(received_at) AS arrived FROM details GROUP BY 1, 2
),
sizes AS (SELECT file_id, CAST(SUM(n) AS BIGINT) AS records, MIN(arrived) AS arrived FROM copies GROUP BY 1),
shares AS (
  SELECT a.file_id, b.file_id AS earlier_file_id, CAST(SUM(least(a.n, b.n)) AS BIGINT) AS shared_records
  FROM copies a JOIN copies b ON a.line = b.line AND a.file_id <> b.file_id GROUP BY 1, 2
),
repeats AS (
  SELECT o.file_id, o.earlier_file_id, s.records, o.shared_records
  FROM shares o JOIN sizes s ON s.file_id = o.file_id JOIN sizes e ON e.file_id = o.earlier_file_id
  WHERE (e.arrived, e.file_id) < (s.arrived, s.file_id) AND 2 * o.shared_records >= least(s.records, e.records)
  QUALIFY row_number() OVER (PARTITION BY o.file_id ORDER BY o.shared_records DESC, e.arrived, e.file_id) = 1
)
"""

REPEATED_FILES_SQL = _REPEATS_CTE + """
SELECT r.*, f.redelivery_of FROM repeats r LEFT JOIN feed_files f USING (file_id)"""
