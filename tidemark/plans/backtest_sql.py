"""Reference SQL (DuckDB) for the backtest queries.

The backtest chain (clean -> ledger -> daily -> summary) is written once by
:func:`backtest_chain` over a CTE of signals and reused by every query.
"""

from tidemark.plans.features_sql import FEATURE_ROWS, SPLIT_ROWS

SIGNAL_KEYS = "model"


def backtest_chain(source: str, keys: str = SIGNAL_KEYS, rate: str = "0.001") -> str:
    """CTEs ``clean, ledger, daily, series, summary`` over a CTE named ``source``.

    ``rate`` is a SQL expression for the cost rate (a literal or a column).
    """
    return f"""
clean AS (
  SELECT * EXCLUDE (fr, p), fr AS future_return, least(greatest(p, 0e0), 1e0) AS prediction FROM (
    SELECT * EXCLUDE (future_return, prediction),
           CASE WHEN isnan(future_return) THEN NULL ELSE future_return END AS fr,
           CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS p
    FROM {source})
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND fr IS NOT NULL AND p IS NOT NULL
),
ledger0 AS (
  SELECT {keys}, date, ticker, future_return, label, prediction,
         coalesce(lag(prediction) OVER (PARTITION BY {keys}, ticker ORDER BY date, prediction, future_return, label),
                  0e0) AS previous_position
  FROM clean
),
ledger AS (
  SELECT *, abs(prediction - previous_position) AS trade_size,
         abs(prediction - previous_position) * {rate} AS transaction_cost,
         prediction * future_return - abs(prediction - previous_position) * {rate} AS strategy_return,
         future_return AS buy_hold_return
  FROM ledger0
),
daily AS (
  SELECT {keys}, date, avg(strategy_return) AS strategy_return, avg(buy_hold_return) AS buy_hold_return,
         avg(prediction) AS mean_position, sum(trade_size) AS trades
  FROM ledger GROUP BY {keys}, date
),
series AS (
  SELECT {keys}, 'model_long_cash' AS strategy, date, coalesce(strategy_return, 0e0) AS r FROM daily
  UNION ALL
  SELECT {keys}, 'equal_weight_buy_hold' AS strategy, date, coalesce(buy_hold_return, 0e0) AS r FROM daily
),
{summary_ctes("series", keys + ", strategy")}"""


def summary_ctes(series: str, keys: str, prefix: str = "") -> str:
    """CTEs ``eq, dd, summary`` (names prefixed with ``prefix``): risk and return
    summary of ``series(keys, date, r)``."""
    return f"""
{prefix}eq AS (
  SELECT *, product(1 + r) OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING) AS equity
  FROM {series}
),
{prefix}dd AS (
  SELECT *, equity / nullif(max(equity) OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING), 0) - 1
            AS drawdown
  FROM {prefix}eq
),
{prefix}summary0 AS (
  SELECT {keys}, count(*) AS periods, product(1 + r) - 1 AS cumulative_return, avg(r) AS m,
         stddev_samp(r) AS sd, min(drawdown) AS mdd, avg(CASE WHEN r > 0 THEN 1e0 ELSE 0e0 END) AS win_rate
  FROM {prefix}dd GROUP BY {keys}
),
{prefix}summary AS (
  SELECT {keys}, periods, cumulative_return,
         CASE WHEN 1 + cumulative_return >= 0 THEN pow(1 + cumulative_return, 252e0 / periods) - 1 END
           AS annualized_return,
         coalesce(sqrt(252e0) * m / nullif(sd, 0), 0e0) AS sharpe_ratio,
         coalesce(mdd, 0e0) AS max_drawdown, win_rate, m AS mean_daily_return,
         coalesce(sd, 0e0) AS daily_volatility
  FROM {prefix}summary0
)"""


QUALITY = """
quality AS (
  SELECT model, count(*) AS rows,
    count(*) FILTER (WHERE l = 1 AND p = 1) AS tp, count(*) FILTER (WHERE l <> 1 AND p = 1) AS fp,
    count(*) FILTER (WHERE l <> 1 AND p <> 1) AS tn, count(*) FILTER (WHERE l = 1 AND p <> 1) AS fn
  FROM (SELECT model, trunc(label) AS l, trunc(prediction) AS p FROM clean WHERE label IS NOT NULL)
  GROUP BY model
),
quality2 AS (
  SELECT *, coalesce((tp + tn) / nullif(rows, 0), 0e0) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0e0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0e0) AS recall
  FROM quality
),
quality3 AS (
  SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0e0) AS f1 FROM quality2
),
coverage AS (SELECT model, count(DISTINCT ticker) AS tickers, count(*) AS prediction_rows FROM clean GROUP BY model)"""


def report_select(models_source: str) -> str:
    """The report's final SELECT over the models of ``models_source``."""
    return f"""
SELECT m.model, s.strategy,
  CAST(coalesce(x.periods, 0) AS BIGINT) AS periods,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.cumulative_return END AS cumulative_return,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.annualized_return END AS annualized_return,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.sharpe_ratio END AS sharpe_ratio,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.max_drawdown END AS max_drawdown,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.win_rate END AS win_rate,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.mean_daily_return END AS mean_daily_return,
  CASE WHEN x.periods IS NULL THEN 0e0 ELSE x.daily_volatility END AS daily_volatility,
  coalesce(q.accuracy, 0e0) AS accuracy, coalesce(q.f1, 0e0) AS f1, 0.001e0 AS transaction_cost,
  CAST(coalesce(c.tickers, 0) AS BIGINT) AS tickers, CAST(coalesce(c.prediction_rows, 0) AS BIGINT) AS prediction_rows
FROM (SELECT DISTINCT model FROM {models_source}) m
CROSS JOIN (VALUES ('model_long_cash'), ('equal_weight_buy_hold')) s(strategy)
LEFT JOIN summary x ON x.model = m.model AND x.strategy = s.strategy
LEFT JOIN quality3 q ON q.model = m.model
LEFT JOIN coverage c ON c.model = m.model"""


SIGNALS = "sig AS (SELECT * FROM signals),"
CHAIN = SIGNALS + backtest_chain("sig")

CLEAN_SIGNALS_SQL = f"""WITH {CHAIN}
SELECT model, date, ticker, future_return, label, prediction, baseline_prediction FROM clean"""

POSITION_LEDGER_SQL = f"""WITH {CHAIN}
SELECT model, date, ticker, future_return, label, prediction, previous_position, trade_size,
       transaction_cost, strategy_return, buy_hold_return FROM ledger"""

PORTFOLIO_DAILY_SQL = f"WITH {CHAIN} SELECT * FROM daily"

EQUITY_CURVE_SQL = f"""WITH {CHAIN}
SELECT *, product(1 + strategy_return) OVER (PARTITION BY model ORDER BY date ROWS UNBOUNDED PRECEDING) AS strategy_equity,
       product(1 + buy_hold_return) OVER (PARTITION BY model ORDER BY date ROWS UNBOUNDED PRECEDING) AS buy_hold_equity
FROM daily"""

DRAWDOWN_SERIES_SQL = f"""WITH {CHAIN},
curve AS (
  SELECT model, date,
    product(1 + strategy_return) OVER (PARTITION BY model ORDER BY date ROWS UNBOUNDED PRECEDING) AS se,
    product(1 + buy_hold_return) OVER (PARTITION BY model ORDER BY date ROWS UNBOUNDED PRECEDING) AS be
  FROM daily
),
long AS (
  SELECT model, 'model_long_cash' AS strategy, date, se AS equity FROM curve
  UNION ALL SELECT model, 'equal_weight_buy_hold', date, be FROM curve
)
SELECT model, strategy, date, equity,
  equity / nullif(max(equity) OVER (PARTITION BY model, strategy ORDER BY date ROWS UNBOUNDED PRECEDING), 0) - 1
    AS drawdown
FROM long"""

STRATEGY_SUMMARY_SQL = f"WITH {CHAIN} SELECT * FROM summary"

CLASSIFICATION_SUMMARY_SQL = f"""WITH {CHAIN}, {QUALITY}
SELECT model, rows, tp, fp, tn, fn, accuracy, precision, recall, f1 FROM quality3"""

PREDICTION_COVERAGE_SQL = f"WITH {CHAIN}, {QUALITY} SELECT * FROM coverage"

BACKTEST_REPORT_SQL = f"WITH {CHAIN}, {QUALITY} {report_select('signals')}"

MODEL_LEADERBOARD_SQL = f"""WITH {CHAIN}, {QUALITY}, report AS ({report_select('signals')})
SELECT a.model, CAST(rank() OVER (ORDER BY a.sharpe_ratio DESC) AS BIGINT) AS rank, a.sharpe_ratio,
       a.cumulative_return, a.cumulative_return - b.cumulative_return AS excess_return
FROM report a JOIN report b ON a.model = b.model AND b.strategy = 'equal_weight_buy_hold'
WHERE a.strategy = 'model_long_cash'"""

CROSSOVER_BACKTEST_SQL = f"""WITH {SPLIT_ROWS},
base AS (
  SELECT 'baseline' AS model, date, ticker, close, future_return, label,
         baseline_prediction AS prediction, baseline_prediction
  FROM split WHERE split = 'test'
),
{backtest_chain("base")}, {QUALITY}, report AS ({report_select('base')})
SELECT * EXCLUDE (model) FROM report"""

TICKER_LEVEL_BACKTEST_SQL = f"""WITH {CHAIN},
tseries AS (SELECT model, ticker, date, avg(strategy_return) AS r FROM ledger GROUP BY model, ticker, date),
{summary_ctes("tseries", "model, ticker", prefix="t")},
activity AS (SELECT model, ticker, avg(prediction) AS mean_position, sum(trade_size) AS trades
             FROM ledger GROUP BY model, ticker)
SELECT s.model, s.ticker, s.periods, s.cumulative_return, s.sharpe_ratio, s.max_drawdown, s.win_rate,
       a.mean_position, a.trades
FROM tsummary s JOIN activity a USING (model, ticker)"""

COST_SENSITIVITY_SWEEP_SQL = f"""WITH
sig AS (
  SELECT s.*, r.cost_rate FROM signals s
  CROSS JOIN (VALUES (0e0), (0.0005e0), (0.001e0), (0.0025e0), (0.005e0)) r(cost_rate)
),
{backtest_chain("sig", "model, cost_rate", "cost_rate")},
costs AS (SELECT model, cost_rate, sum(transaction_cost) AS total_cost FROM ledger GROUP BY model, cost_rate)
SELECT s.model, s.cost_rate, s.periods, s.cumulative_return, s.annualized_return, s.sharpe_ratio,
       s.max_drawdown, c.total_cost
FROM summary s JOIN costs c USING (model, cost_rate) WHERE s.strategy = 'model_long_cash'"""

CROSSOVER_PARAMETER_SWEEP_SQL = f"""WITH {FEATURE_ROWS},
mas AS (
  SELECT ticker, date, future_return, ma5, ma10, ma20,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS ma100
  FROM f2
),
kept AS (SELECT * FROM mas WHERE date > DATE '2024-01-01' AND future_return IS NOT NULL),
pairs AS (SELECT * FROM (VALUES (5, 20), (5, 50), (5, 100), (10, 20), (10, 50), (10, 100), (20, 50), (20, 100))
          p(fast, slow)),
sig AS (
  SELECT CAST(p.fast AS BIGINT) AS fast, CAST(p.slow AS BIGINT) AS slow, k.ticker, k.date, k.future_return,
    CAST(NULL AS DOUBLE) AS label,
    CASE WHEN (CASE p.fast WHEN 5 THEN k.ma5 WHEN 10 THEN k.ma10 ELSE k.ma20 END)
            > (CASE p.slow WHEN 20 THEN k.ma20 WHEN 50 THEN k.ma50 ELSE k.ma100 END) THEN 1e0 ELSE 0e0 END
      AS prediction
  FROM kept k CROSS JOIN pairs p
),
{backtest_chain("sig", "fast, slow")},
positions AS (SELECT fast, slow, avg(prediction) AS mean_position FROM sig GROUP BY fast, slow)
SELECT s.fast, s.slow, s.periods, s.cumulative_return, s.sharpe_ratio, s.max_drawdown, s.win_rate,
       p.mean_position
FROM summary s JOIN positions p USING (fast, slow) WHERE s.strategy = 'model_long_cash'"""

TICKER_PERFORMANCE_SUMMARY_SQL = f"""WITH {FEATURE_ROWS},
eq AS (
  SELECT ticker, date, daily_return AS r,
    product(1 + coalesce(daily_return, 0e0)) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)
      AS equity
  FROM f2
),
dd AS (
  SELECT *, equity / nullif(max(equity) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING), 0) - 1
    AS drawdown
  FROM eq
),
s0 AS (
  SELECT ticker, count(*) AS periods, product(1 + coalesce(r, 0e0)) - 1 AS cumulative_return, avg(r) AS m,
         stddev_samp(r) AS sd, coalesce(avg(CASE WHEN r > 0 THEN 1e0 WHEN r IS NOT NULL THEN 0e0 END), 0e0)
         AS win_rate, min(drawdown) AS max_drawdown
  FROM dd GROUP BY ticker
)
SELECT ticker, periods, cumulative_return,
  CASE WHEN 1 + cumulative_return >= 0 THEN pow(1 + cumulative_return, 252e0 / periods) - 1 END
    AS annualized_return,
  coalesce(sqrt(252e0) * m / nullif(sd, 0), 0e0) AS sharpe_ratio, max_drawdown, win_rate
FROM s0"""

EVALUATE_SIGNALS_SQL = """WITH
counted AS (SELECT * FROM signals WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),
by_label AS (
  SELECT model, label AS c, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp
  FROM counted GROUP BY model, label
),
by_pred AS (SELECT model, prediction AS c, count(*) AS predicted FROM counted GROUP BY model, prediction),
per_class AS (
  SELECT l.model, l.support, l.tp,
         coalesce(2e0 * l.tp / nullif(l.support + coalesce(p.predicted, 0), 0), 0e0) AS f1_c
  FROM by_label l LEFT JOIN by_pred p ON l.model = p.model AND l.c = p.c
),
quality AS (
  SELECT model, sum(support) AS test_rows, sum(tp) / sum(support) AS accuracy,
         sum(support * f1_c) / sum(support) AS f1
  FROM per_class GROUP BY model
),
scores AS (
  SELECT model, raw_prediction[2] AS score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM counted WHERE raw_prediction IS NOT NULL AND raw_prediction[2] IS NOT NULL AND label IN (0, 1)
  GROUP BY model, raw_prediction[2]
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM scores
),
auc AS (
  SELECT model, sum(pos * (neg_before + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS area_under_roc
  FROM ranked GROUP BY model
)
SELECT q.model, q.test_rows, q.accuracy, q.f1, a.area_under_roc
FROM quality q LEFT JOIN auc a USING (model)"""
