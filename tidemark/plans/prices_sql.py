"""Reference SQL (DuckDB) for the price queries, over a view named ``bars``.

``ACCEPTED_LINES`` and ``PANEL`` are shared common table expressions: the
ingest rules and the one-bar-per-day rule stated in plain SQL.
"""

# Unicode white space at either end, in RE2 syntax.
WS_EDGES = r"'^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$'"

NORMALIZED_LINES = f"""
norm AS (
  SELECT CAST(bar_time AS DATE) AS date,
         nullif(upper(regexp_replace(ticker, {WS_EDGES}, '', 'g')), '') AS ticker,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         bar_time, vendor, file_name, received_at
  FROM bars
)"""

ACCEPTED_LINES = NORMALIZED_LINES + """,
accepted AS (
  SELECT * FROM norm WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
)"""

PANEL = ACCEPTED_LINES + """,
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date
    ORDER BY bar_time DESC, received_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST, vendor DESC NULLS LAST) AS rn
  FROM accepted
),
panel AS (
  SELECT date, ticker, open, high, low, close, adj_close, volume, vendor FROM ranked WHERE rn = 1
)"""

CLEAN_PRICE_PANEL_SQL = f"""
WITH {PANEL}
SELECT date, ticker, open, high, low, close, adj_close, volume FROM panel
"""

INGEST_PRICES_SQL = f"""
WITH {ACCEPTED_LINES}
SELECT date, ticker, open, high, low, close, adj_close, volume FROM accepted
"""

SELECT_DATE_RANGE_SQL = f"""
WITH {PANEL}
SELECT date, ticker, open, high, low, close, adj_close, volume FROM panel
WHERE date >= DATE '2018-01-01'
"""

QUARANTINE_REJECTED_BARS_SQL = f"""
SELECT *, CASE
    WHEN nullif(regexp_replace(ticker, {WS_EDGES}, '', 'g'), '') IS NULL THEN 'missing_ticker'
    WHEN bar_time IS NULL THEN 'missing_date'
    WHEN close IS NULL OR isnan(close) THEN 'missing_close' END AS reason
FROM bars
WHERE nullif(regexp_replace(ticker, {WS_EDGES}, '', 'g'), '') IS NULL
   OR bar_time IS NULL OR close IS NULL OR isnan(close)
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH {PANEL},
lines AS (
  SELECT vendor,
         CASE WHEN nullif(regexp_replace(ticker, {WS_EDGES}, '', 'g'), '') IS NULL THEN 'missing_ticker'
              WHEN bar_time IS NULL THEN 'missing_date'
              WHEN close IS NULL OR isnan(close) THEN 'missing_close' END AS reason,
         coalesce(isnan(open) OR isnan(high) OR isnan(low) OR isnan(adj_close) OR isnan(volume), false) AS has_nan,
         coalesce(close = 0, false) AS zero_close,
         coalesce(epoch_us(received_at) > (CAST(CAST(bar_time AS DATE) - DATE '1970-01-01' AS BIGINT) + 3) * 86400000000, false) AS late
  FROM bars
),
per_vendor AS (
  SELECT vendor, count(*) AS rows,
         count(*) FILTER (WHERE reason = 'missing_ticker') AS missing_ticker,
         count(*) FILTER (WHERE reason = 'missing_date') AS missing_date,
         count(*) FILTER (WHERE reason = 'missing_close') AS missing_close,
         count(*) FILTER (WHERE reason IS NULL AND has_nan) AS nan_values,
         count(*) FILTER (WHERE reason IS NULL AND zero_close) AS zero_close,
         count(*) FILTER (WHERE reason IS NULL) AS accepted,
         count(*) FILTER (WHERE late) AS late
  FROM lines GROUP BY vendor
),
kept AS (SELECT vendor, count(*) AS kept FROM panel GROUP BY vendor)
SELECT p.vendor, p.rows, p.missing_ticker, p.missing_date, p.missing_close, p.nan_values, p.zero_close,
       CAST(p.accepted - coalesce(k.kept, 0) AS BIGINT) AS superseded,
       CAST(coalesce(k.kept, 0) AS BIGINT) AS kept, p.late
FROM per_vendor p LEFT JOIN kept k ON p.vendor IS NOT DISTINCT FROM k.vendor
"""

RESTATED_BARS_SQL = f"""
WITH {NORMALIZED_LINES},
base AS (SELECT * FROM norm WHERE ticker IS NOT NULL AND bar_time IS NOT NULL),
versions AS (
  SELECT ticker, bar_time, count(*) AS versions
  FROM (SELECT DISTINCT ticker, bar_time, open, high, low, close, adj_close, volume FROM base)
  GROUP BY ticker, bar_time
),
winner AS (
  SELECT ticker, bar_time, close AS final_close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_time ORDER BY received_at DESC,
      close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM base) WHERE rn = 1
),
arrivals AS (
  SELECT ticker, bar_time, min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM base GROUP BY ticker, bar_time
)
SELECT v.ticker, v.bar_time, v.versions, a.first_received_at, a.last_received_at, w.final_close
FROM versions v JOIN arrivals a USING (ticker, bar_time) JOIN winner w USING (ticker, bar_time)
WHERE v.versions >= 2
"""

MISSING_BAR_RANGES_SQL = f"""
WITH {PANEL},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM panel)),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM panel GROUP BY ticker),
absent AS (
  SELECT ticker, date, day, day - row_number() OVER (PARTITION BY ticker ORDER BY day) AS run
  FROM span JOIN days ON date BETWEEN lo AND hi ANTI JOIN panel USING (ticker, date)
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days
FROM absent GROUP BY ticker, run
"""

ADJUSTED_PRICE_PANEL_SQL = f"""
WITH {PANEL},
messages AS (
  SELECT nullif(upper(regexp_replace(ticker, {WS_EDGES}, '', 'g')), '') AS ticker, ex_date, kind, value, received_at, action_id
  FROM corporate_actions
),
latest AS (
  SELECT * FROM messages
  QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY received_at DESC NULLS LAST, action_id DESC) = 1
),
met AS (
  SELECT l.ticker, l.ex_date, l.kind, l.value,
         arg_max(p.close, p.date) FILTER (WHERE p.date < l.ex_date) AS before, max(p.date) >= l.ex_date AS later
  FROM latest l JOIN panel p ON p.ticker = l.ticker
  WHERE l.kind IN ('split', 'dividend') AND l.value > 0 AND isfinite(l.value)
  GROUP BY l.ticker, l.ex_date, l.kind, l.value
),
factors AS (
  SELECT ticker, ex_date, CASE kind WHEN 'split' THEN 1 / value ELSE 1 - value / before END AS factor
  FROM met WHERE before IS NOT NULL AND later AND (kind = 'split' OR value < before)
),
total AS (
  SELECT p.ticker, p.date, product(f.factor) AS factor
  FROM panel p JOIN factors f ON f.ticker = p.ticker AND f.ex_date > p.date GROUP BY ALL
),
adjusted AS (SELECT p.*, coalesce(t.factor, 1.0) AS factor FROM panel p LEFT JOIN total t USING (ticker, date))
SELECT date, ticker, factor, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       adj_close AS vendor_adj_close, adj_close / nullif(close * factor, 0) AS vendor_ratio
FROM adjusted
"""
