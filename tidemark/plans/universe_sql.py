"""Reference SQL (DuckDB) for the watch-list queries, over ``universe_lines`` and ``bars``."""

from tidemark.plans.prices_sql import PANEL, WS_EDGES

KEPT_LINES = f"""
kept AS (
  SELECT list_id, line_no, upper(t) AS ticker FROM (
    SELECT list_id, line_no,
           regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), {WS_EDGES}, '', 'g') AS t
    FROM universe_lines)
  WHERE t <> '' AND NOT starts_with(t, '#')
),
resolved AS (
  SELECT list_id, CAST(row_number() OVER (PARTITION BY list_id ORDER BY first_line) AS BIGINT) AS position, ticker
  FROM (SELECT list_id, ticker, min(line_no) AS first_line FROM kept GROUP BY list_id, ticker)
)"""

RESOLVE_UNIVERSE_SQL = f"WITH {KEPT_LINES} SELECT list_id, position, ticker FROM resolved"

MISSING_TICKERS_SQL = f"""
WITH {PANEL}, {KEPT_LINES}
SELECT list_id, position, ticker FROM resolved
WHERE ticker NOT IN (SELECT DISTINCT ticker FROM panel)
"""

FILTER_UNIVERSE_SQL = f"""
WITH {PANEL}, {KEPT_LINES}
SELECT date, ticker, open, high, low, close, adj_close, volume FROM panel
WHERE ticker IN (SELECT ticker FROM resolved WHERE list_id = (SELECT min(list_id) FROM universe_lines))
"""

UNIVERSE_COVERAGE_BY_LIST_SQL = f"""
WITH {PANEL}, {KEPT_LINES},
stats AS (SELECT ticker, count(*) AS rows, min(date) AS first, max(date) AS last FROM panel GROUP BY ticker),
matched AS (
  SELECT r.list_id, count(*) AS tickers, count(s.rows) AS found, sum(s.rows) AS panel_rows,
         min(s.first) AS first_date, max(s.last) AS last_date
  FROM resolved r LEFT JOIN stats s USING (ticker) GROUP BY r.list_id
),
lines AS (SELECT list_id, count(*) AS lines FROM universe_lines GROUP BY list_id),
kept_n AS (SELECT list_id, count(*) AS kept_lines FROM kept GROUP BY list_id)
SELECT l.list_id, l.lines, coalesce(k.kept_lines, 0) AS kept_lines, coalesce(m.tickers, 0) AS tickers,
       coalesce(m.found, 0) AS found, coalesce(m.tickers, 0) - coalesce(m.found, 0) AS missing,
       CAST(coalesce(m.panel_rows, 0) AS BIGINT) AS panel_rows, m.first_date, m.last_date
FROM lines l LEFT JOIN kept_n k USING (list_id) LEFT JOIN matched m USING (list_id)
"""
