r"""Reference SQL for the job-start queries, for DuckDB over ``job_invocations``,
``feed_files`` and ``store_feed`` registered as views.

Folder matching is stated directly with regular expressions: an input is
escaped, each '*' becomes ``[^/]*``, and a folder matches when the whole
folder path matches; it lies below when it matches the input followed by
'/' and more.
"""

from __future__ import annotations

from footfall.plans.feed_sql import CLASSIFIED_LINES_CTE

_INVOCATION_CTES = """,
inv AS (
  SELECT invocation_id, submitted_at, args,
         CASE WHEN len(args) >= 1 THEN args[1] END AS input_path,
         CASE WHEN len(args) >= 2 THEN args[2] END AS output_path
  FROM job_invocations
),
norm AS (
  SELECT *, regexp_replace(input_path, '/$', '') AS ni, regexp_replace(output_path, '/$', '') AS no,
         replace(regexp_escape(regexp_replace(input_path, '/$', '')), '\\*', '[^/]*') AS rx
  FROM inv
),
folders AS (SELECT folder, MIN(received_at) AS first_seen FROM feed_files GROUP BY folder),
found AS (
  SELECT n.invocation_id,
         bool_or(regexp_full_match(f.folder, n.rx)) AS has_self,
         bool_or(regexp_full_match(f.folder, n.rx || '/.+')) AS has_below
  FROM norm n JOIN folders f ON f.first_seen <= n.submitted_at
  WHERE n.rx IS NOT NULL
  GROUP BY n.invocation_id
),
checked AS (
  SELECT n.invocation_id, n.input_path, n.output_path, n.submitted_at, n.rx,
         CASE WHEN len(n.args) < 2 THEN 'usage'
              WHEN n.ni = n.no OR starts_with(n.ni, n.no || '/') OR starts_with(n.no, n.ni || '/') THEN 'overlap'
              WHEN coalesce(f.has_self, false) THEN 'ok'
              WHEN coalesce(f.has_below, false) THEN 'nested_input'
              ELSE 'missing_input' END AS status
  FROM norm n LEFT JOIN found f USING (invocation_id)
),
inv_files AS (
  SELECT c.invocation_id, ff.file_id
  FROM checked c JOIN feed_files ff
    ON regexp_full_match(ff.folder, c.rx) AND ff.received_at <= c.submitted_at
  WHERE c.status = 'ok'
),
inv_lines AS (
  SELECT i.invocation_id, l.status, l.region, l.v
  FROM inv_files i JOIN classified l USING (file_id)
),
inv_metrics AS (
  SELECT invocation_id, region, CAST(SUM(v) AS BIGINT) AS total_visitors, COUNT(*) AS store_count,
         (200 * CAST(SUM(v) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS cents
  FROM inv_lines WHERE status = 'valid' GROUP BY invocation_id, region
)
"""

INVOCATION_STATUS_SQL = CLASSIFIED_LINES_CTE + _INVOCATION_CTES + """
SELECT invocation_id, input_path, output_path, status FROM checked"""

INVOCATION_COUNTERS_SQL = CLASSIFIED_LINES_CTE + _INVOCATION_CTES + """
SELECT c.invocation_id,
       COUNT(l.status) FILTER (WHERE l.status = 'valid') AS records_processed,
       COUNT(l.status) FILTER (WHERE l.status NOT IN ('valid', 'blank', 'header')) AS records_skipped
FROM checked c LEFT JOIN inv_lines l USING (invocation_id)
WHERE c.status = 'ok'
GROUP BY c.invocation_id"""

INVOCATION_REPORTS_SQL = CLASSIFIED_LINES_CTE + _INVOCATION_CTES + """
SELECT invocation_id,
       CAST(CASE region WHEN 'North' THEN 0 WHEN 'South' THEN 1 WHEN 'East' THEN 2 WHEN 'West' THEN 3
            ELSE 0 END AS INTEGER) AS route,
       region,
       region || chr(9) || 'Total Visitors: ' || total_visitors || chr(9) || 'Stores: ' || store_count
         || chr(9) || 'Average Daily Visitors: ' || (cents // 100) || '.'
         || lpad(CAST(cents % 100 AS VARCHAR), 2, '0') AS value
FROM inv_metrics"""


_CURRENT_REPORTS_CTES = """,
current_reports AS (
  SELECT regexp_replace(output_path, '/$', '') AS output_path, invocation_id, submitted_at, rx
  FROM checked WHERE status = 'ok'
  QUALIFY row_number() OVER (
    PARTITION BY regexp_replace(output_path, '/$', '') ORDER BY submitted_at DESC, invocation_id DESC
  ) = 1
)
"""

STALE_REPORT_FIGURES_SQL = CLASSIFIED_LINES_CTE + _INVOCATION_CTES + _CURRENT_REPORTS_CTES + """,
figures AS (
  SELECT r.output_path, r.invocation_id, l.region,
         CAST(coalesce(SUM(l.v) FILTER (WHERE f.received_at <= r.submitted_at), 0) AS BIGINT) AS old_total_visitors,
         CAST(SUM(l.v) AS BIGINT) AS new_total_visitors,
         COUNT(*) FILTER (WHERE f.received_at <= r.submitted_at) AS old_store_count,
         COUNT(*) AS new_store_count
  FROM current_reports r
  JOIN feed_files f ON regexp_full_match(f.folder, r.rx)
  JOIN classified l USING (file_id)
  WHERE l.status = 'valid'
  GROUP BY 1, 2, 3
)
SELECT * FROM figures WHERE old_store_count <> new_store_count OR old_total_visitors <> new_total_visitors"""

FILE_COVERAGE_SQL = CLASSIFIED_LINES_CTE + _INVOCATION_CTES + _CURRENT_REPORTS_CTES + """,
held AS (
  SELECT f.file_id, COUNT(*) AS reports
  FROM current_reports r JOIN feed_files f
    ON regexp_full_match(f.folder, r.rx) AND f.received_at <= r.submitted_at
  GROUP BY f.file_id
)
SELECT l.file_id, COUNT(*) AS records, CAST(SUM(l.v) AS BIGINT) AS total_visitors,
       any_value(coalesce(h.reports, 0)) AS reports
FROM classified l LEFT JOIN held h USING (file_id)
WHERE l.status = 'valid' GROUP BY l.file_id"""
