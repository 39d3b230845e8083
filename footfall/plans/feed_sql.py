r"""Reference SQL for the feed queries, as independent statements of what
each one returns.

Written for DuckDB over the tables registered as views under their own
names (``store_feed``, ``feed_files``). The tests run every query in
``feed_queries`` and compare its rows with these statements. The SQL
restates the rules directly (regex trimming, list indexing, integer
arithmetic for the rounded average) rather than mirroring the Spark code.
"""

from __future__ import annotations

# Trim of characters U+0000..U+0020 at both ends, as a regex replacement.
_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


CLASSIFIED_LINES_CTE = f"""
WITH hidden_files AS (
  SELECT DISTINCT file_id FROM feed_files
  WHERE regexp_matches(regexp_extract(file_name, '[^/]*$'), '^[_.]')
),
feed_lines AS (
  SELECT line_id, file_id, line_no, value, received_at FROM store_feed
  WHERE file_id NOT IN (SELECT file_id FROM hidden_files)
),
trimmed AS (
  SELECT *, {_trim("coalesce(value, '')")} AS line FROM feed_lines
),
parts AS (
  SELECT line_id, file_id, line_no, value, received_at, line,
         CAST(len(string_split(line, ',')) AS INTEGER) AS n,
         {_trim("string_split(line, ',')[1]")} AS f1,
         {_trim("string_split(line, ',')[2]")} AS f2,
         {_trim("string_split(line, ',')[3]")} AS f3
  FROM trimmed
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS v,
         (line = '' OR starts_with(line, 'store_id')) AS ignored
  FROM parts
),
classified AS (
  SELECT line_id, file_id, line_no, value, received_at, line,
         CASE WHEN NOT ignored THEN n END AS field_count,
         CASE WHEN NOT ignored AND n >= 5 THEN f1 END AS store_id,
         CASE WHEN NOT ignored AND n >= 5 THEN f2 END AS region,
         CASE WHEN NOT ignored AND n >= 5 THEN f3 END AS visitors_raw,
         CASE WHEN line = '' THEN 'blank'
              WHEN starts_with(line, 'store_id') THEN 'header'
              WHEN n < 5 THEN 'too_few_fields'
              WHEN f1 = '' THEN 'missing_store_id'
              WHEN f2 = '' THEN 'missing_region'
              WHEN v IS NULL THEN 'invalid_visitors'
              WHEN v < 0 THEN 'negative_visitors'
              ELSE 'valid' END AS status,
         v, n, f1, f2, f3
  FROM parsed
),
metrics AS (
  SELECT region,
         CAST(SUM(v) AS BIGINT) AS total_visitors,
         COUNT(*) AS store_count,
         CAST(SUM(v) AS DOUBLE) / COUNT(*) AS avg_daily_visitors,
         CASE region WHEN 'North' THEN 0 WHEN 'South' THEN 1 WHEN 'East' THEN 2 WHEN 'West' THEN 3
                     ELSE 0 END AS base_route,
         (200 * CAST(SUM(v) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS cents
  FROM classified WHERE status = 'valid' GROUP BY region
),
report AS (
  SELECT CAST(base_route AS INTEGER) AS route, region,
         region || chr(9) || 'Total Visitors: ' || total_visitors || chr(9) || 'Stores: ' || store_count
           || chr(9) || 'Average Daily Visitors: ' || (cents // 100) || '.'
           || lpad(CAST(cents % 100 AS VARCHAR), 2, '0') AS value,
         total_visitors, store_count
  FROM metrics
)
"""

VISIBLE_FEED_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT line_id, file_id, line_no, value FROM feed_lines"

LINE_STATUS_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, line, field_count, store_id, region, visitors_raw,
       CASE WHEN status IN ('valid', 'negative_visitors') THEN v END AS visitors, status
FROM classified"""

NON_BLANK_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT line_id, line FROM parsed WHERE line <> ''"

DATA_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT line_id, line FROM parsed WHERE NOT ignored"

# Fields 1-3 of every data line, each null when the line is shorter.
SPLIT_DATA_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, n AS field_count, f1 AS store_id, f2 AS region, f3 AS visitors_raw
FROM parsed WHERE NOT ignored"""

LINES_WITH_ENOUGH_FIELDS_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, n AS field_count, f1 AS store_id, f2 AS region, f3 AS visitors_raw
FROM parsed WHERE NOT ignored AND n >= 5"""

LINES_WITH_STORE_ID_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, f1 AS store_id, f2 AS region, f3 AS visitors_raw
FROM parsed WHERE NOT ignored AND n >= 5 AND f1 <> ''"""

LINES_WITH_REGION_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, f1 AS store_id, f2 AS region, f3 AS visitors_raw
FROM parsed WHERE NOT ignored AND n >= 5 AND f1 <> '' AND f2 <> ''"""

LINES_WITH_INTEGER_VISITORS_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, f2 AS region, v AS visitors
FROM parsed WHERE NOT ignored AND n >= 5 AND f1 <> '' AND f2 <> '' AND v IS NOT NULL"""

VALID_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, region, v AS visitors FROM classified WHERE status = 'valid'"""

VALID_MEASURES_SQL = CLASSIFIED_LINES_CTE + """
SELECT region, v AS visitors FROM classified WHERE status = 'valid'"""

TOTAL_VISITORS_BY_REGION_SQL = CLASSIFIED_LINES_CTE + "SELECT region, total_visitors FROM metrics"

RECORDS_BY_REGION_SQL = CLASSIFIED_LINES_CTE + "SELECT region, store_count FROM metrics"

AVERAGE_VISITORS_BY_REGION_SQL = CLASSIFIED_LINES_CTE + "SELECT region, avg_daily_visitors FROM metrics"

REGION_METRICS_SQL = CLASSIFIED_LINES_CTE + """
SELECT region, total_visitors, store_count, avg_daily_visitors FROM metrics"""

REGION_ROUTES_SQL = CLASSIFIED_LINES_CTE + "SELECT region, route FROM report"

REGION_PARTITIONS_SQL = CLASSIFIED_LINES_CTE + "SELECT region, route, route AS partition FROM report"

REGION_POSITIONS_SQL = CLASSIFIED_LINES_CTE + """
SELECT route, region, CAST(row_number() OVER (PARTITION BY route ORDER BY region) AS INTEGER) AS position
FROM report"""

REPORT_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT region, value FROM report"

ROUTE_LOAD_SQL = CLASSIFIED_LINES_CTE + """
SELECT route, COUNT(*) AS regions, CAST(SUM(store_count) AS BIGINT) AS store_count,
       CAST(SUM(total_visitors) AS BIGINT) AS total_visitors
FROM report GROUP BY route"""

UNKNOWN_REGION_RECORDS_SQL = CLASSIFIED_LINES_CTE + """
SELECT region, COUNT(*) AS record_count FROM classified
WHERE status = 'valid' AND region NOT IN ('North', 'South', 'East', 'West')
GROUP BY region"""

LINE_COUNTERS_SQL = CLASSIFIED_LINES_CTE + """
SELECT COUNT(*) FILTER (WHERE status = 'valid') AS records_processed,
       COUNT(*) FILTER (WHERE status NOT IN ('valid', 'blank', 'header')) AS records_skipped
FROM classified"""

REJECTED_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, line, status AS reason, field_count,
       CASE WHEN status IN ('invalid_visitors', 'negative_visitors') THEN visitors_raw END AS visitors_raw
FROM classified WHERE status NOT IN ('valid', 'blank', 'header')"""

LINES_PER_STATUS_SQL = CLASSIFIED_LINES_CTE + "SELECT status, COUNT(*) AS lines FROM classified GROUP BY status"

LINES_PER_FILE_SQL = CLASSIFIED_LINES_CTE + """
SELECT file_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE status = 'valid') AS processed,
       COUNT(*) FILTER (WHERE status NOT IN ('valid', 'blank', 'header')) AS skipped,
       COUNT(*) FILTER (WHERE status IN ('blank', 'header')) AS ignored
FROM classified GROUP BY file_id"""

CLEAN_RECORDS_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, store_id, region, v AS visitors FROM classified WHERE status = 'valid'"""

ROUTED_REPORT_SQL = CLASSIFIED_LINES_CTE + "SELECT route, region, value FROM report"

ROUTED_REPORT_LINES_SQL = CLASSIFIED_LINES_CTE + "SELECT route, value FROM report"

ROUTED_REPORT_POSITIONS_SQL = CLASSIFIED_LINES_CTE + """
SELECT route, CAST(row_number() OVER (PARTITION BY route ORDER BY region) AS INTEGER) AS position, value
FROM report"""

TWO_ROUTE_REPORT_SQL = CLASSIFIED_LINES_CTE + "SELECT CAST(route % 2 AS INTEGER) AS route, region, value FROM report"

DAILY_REGION_METRICS_SQL = CLASSIFIED_LINES_CTE + """
SELECT f.business_date, c.region, CAST(SUM(c.v) AS BIGINT) AS total_visitors, COUNT(*) AS store_count,
       CAST(SUM(c.v) AS DOUBLE) / COUNT(*) AS avg_daily_visitors
FROM classified c LEFT JOIN feed_files f USING (file_id)
WHERE c.status = 'valid'
GROUP BY f.business_date, c.region"""

REDELIVERED_FILE_LINES_SQL = CLASSIFIED_LINES_CTE + """
SELECT f.file_id, f.redelivery_of,
       COUNT(c.status) AS lines,
       COUNT(c.status) FILTER (WHERE c.status = 'valid') AS processed,
       CAST(coalesce(SUM(c.v) FILTER (WHERE c.status = 'valid'), 0) AS BIGINT) AS total_visitors
FROM feed_files f LEFT JOIN classified c USING (file_id)
WHERE f.redelivery_of IS NOT NULL AND NOT regexp_matches(regexp_extract(f.file_name, '[^/]*$'), '^[_.]')
GROUP BY f.file_id, f.redelivery_of"""

STORE_ACTIVITY_SQL = CLASSIFIED_LINES_CTE + """
SELECT store_id, COUNT(*) AS records, CAST(SUM(v) AS BIGINT) AS total_visitors,
       COUNT(DISTINCT region) AS regions,
       timezone('UTC', MIN(received_at)) AS first_received_at,
       timezone('UTC', MAX(received_at)) AS last_received_at
FROM classified WHERE status = 'valid' GROUP BY store_id"""

LATE_LINES_BY_DAY_SQL = CLASSIFIED_LINES_CTE + """
SELECT f.business_date,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE c.status = 'valid') AS processed,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', f.received_at) AS DATE) > f.business_date + 1) AS late_lines,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', f.received_at) AS DATE) > f.business_date + 1
                        AND c.status = 'valid') AS late_processed,
       CAST(coalesce(SUM(c.v) FILTER (WHERE CAST(timezone('UTC', f.received_at) AS DATE) > f.business_date + 1
                                      AND c.status = 'valid'), 0) AS BIGINT) AS late_visitors
FROM classified c JOIN feed_files f USING (file_id)
GROUP BY f.business_date"""

SENDER_REGION_METRICS_SQL = CLASSIFIED_LINES_CTE + """
SELECT regexp_extract(f.folder, '^(.*)/[^/]*$', 1) AS sender, c.region,
       CAST(SUM(c.v) AS BIGINT) AS total_visitors, COUNT(*) AS store_count,
       CAST(SUM(c.v) AS DOUBLE) / COUNT(*) AS avg_daily_visitors
FROM classified c LEFT JOIN feed_files f USING (file_id)
WHERE c.status = 'valid'
GROUP BY 1, 2"""
