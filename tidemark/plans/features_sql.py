"""Reference SQL (DuckDB) for the feature and split queries, over ``bars``."""

from tidemark.plans.prices_sql import PANEL

FEATURE_ROWS = PANEL + """,
f1 AS (
  SELECT *,
    close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
    CASE WHEN lag(volume) OVER w > 0 AND volume IS NOT NULL THEN volume / lag(volume) OVER w - 1 END AS volume_change,
    lead(close) OVER w / nullif(close, 0) - 1 AS future_return,
    avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
    avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10,
    avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma20,
    count(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n5,
    count(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS n10,
    count(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20
  FROM panel WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
f2 AS (
  SELECT *,
    stddev_samp(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rolling_volatility_20,
    count(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS nvol,
    lag(daily_return, 1) OVER w AS return_lag_1,
    lag(daily_return, 2) OVER w AS return_lag_2,
    lag(daily_return, 3) OVER w AS return_lag_3,
    lag(daily_return, 5) OVER w AS return_lag_5,
    CASE WHEN future_return > 0 THEN 1e0 ELSE 0e0 END AS label,
    CASE WHEN ma5 > ma20 THEN 1e0 ELSE 0e0 END AS baseline_prediction
  FROM f1 WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
features AS (
  SELECT date, ticker, open, high, low, close, adj_close, volume, future_return, label, baseline_prediction,
         daily_return, ma5, ma10, ma20, rolling_volatility_20, volume_change,
         return_lag_1, return_lag_2, return_lag_3, return_lag_5
  FROM f2
  WHERE daily_return IS NOT NULL AND ma5 IS NOT NULL AND ma10 IS NOT NULL AND ma20 IS NOT NULL
    AND rolling_volatility_20 IS NOT NULL AND volume_change IS NOT NULL AND return_lag_1 IS NOT NULL
    AND return_lag_2 IS NOT NULL AND return_lag_3 IS NOT NULL AND return_lag_5 IS NOT NULL
)"""

FEATURE_COLUMNS = """date, ticker, open, high, low, close, adj_close, volume, future_return, label,
  baseline_prediction, daily_return, ma5, ma10, ma20, rolling_volatility_20, volume_change,
  return_lag_1, return_lag_2, return_lag_3, return_lag_5"""

DAILY_RETURNS_SQL = f"WITH {FEATURE_ROWS} SELECT ticker, date, daily_return FROM f2"
VOLUME_CHANGE_SQL = f"WITH {FEATURE_ROWS} SELECT ticker, date, volume_change FROM f2"
MOVING_AVERAGES_SQL = f"WITH {FEATURE_ROWS} SELECT ticker, date, ma5, ma10, ma20 FROM f2"
ROLLING_VOLATILITY_SQL = f"WITH {FEATURE_ROWS} SELECT ticker, date, rolling_volatility_20 FROM f2"
LAGGED_RETURNS_SQL = f"""WITH {FEATURE_ROWS}
SELECT ticker, date, return_lag_1, return_lag_2, return_lag_3, return_lag_5 FROM f2"""
FORWARD_RETURN_LABELS_SQL = f"WITH {FEATURE_ROWS} SELECT ticker, date, future_return, label FROM f2"
BUILD_FEATURE_TABLE_SQL = f"WITH {FEATURE_ROWS} SELECT * FROM features"

FULL_WINDOW_FEATURES_SQL = f"""
WITH {FEATURE_ROWS}
SELECT date, ticker, open, high, low, close, adj_close, volume, future_return, label,
  CASE WHEN ma5 > ma20 THEN 1e0 ELSE 0e0 END AS baseline_prediction,
  daily_return, ma5, ma10, ma20, rolling_volatility_20, volume_change,
  return_lag_1, return_lag_2, return_lag_3, return_lag_5
FROM f2
WHERE daily_return IS NOT NULL AND n5 = 5 AND n10 = 10 AND n20 = 20 AND nvol = 20
  AND volume_change IS NOT NULL AND return_lag_1 IS NOT NULL AND return_lag_2 IS NOT NULL
  AND return_lag_3 IS NOT NULL AND return_lag_5 IS NOT NULL
"""

FIRST_N_TICKERS_SQL = f"""
WITH {PANEL}
SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) AS BIGINT) AS rank
FROM (SELECT DISTINCT ticker FROM panel) ORDER BY ticker LIMIT 10
"""

FIRST_N_TICKER_FEATURES_SQL = f"""
WITH {FEATURE_ROWS}
SELECT * FROM features
WHERE ticker IN (SELECT DISTINCT ticker FROM panel ORDER BY ticker LIMIT 10)
"""

# The split date 2024-01-01 leaves both sides non-empty on the shipped tables.
SPLIT_ROWS = FEATURE_ROWS + """,
split AS (
  SELECT *, CASE WHEN date <= DATE '2024-01-01' THEN 'train' ELSE 'test' END AS split,
         DATE '2024-01-01' AS split_date
  FROM features
)"""

TIME_SPLIT_SQL = f"WITH {SPLIT_ROWS} SELECT ticker, date, split, split_date FROM split"

LABEL_BALANCE_BY_SPLIT_SQL = f"""
WITH {SPLIT_ROWS}
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_share,
       count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM split GROUP BY split
"""

BASELINE_CROSSOVER_PREDICTIONS_SQL = f"""
WITH {SPLIT_ROWS}
SELECT date, ticker, close, future_return, label, baseline_prediction AS prediction, baseline_prediction
FROM split WHERE split = 'test'
"""
