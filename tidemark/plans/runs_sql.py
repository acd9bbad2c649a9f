"""Reference SQL (DuckDB) for the cross-run queries, over ``run_files`` and ``rate_card``.

The shared CTEs state run discovery, file precedence, metadata parsing and
header-bound CSV reading in plain SQL; the per-kind tables are generated
from the same column lists the Spark operators use.
"""

from tidemark.operators.runs import RESULT_SCHEMAS
from tidemark.plans.prices_sql import WS_EDGES

LINE_BREAK = r"'\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]'"
TIMESTAMPED = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}([0-9]{2})?_limit_[0-9]+_[A-Za-z0-9._-]+$'"
INTEGER = "'^[+-]?[0-9]+$'"


def ws_trim(expr: str) -> str:
    """SQL that trims Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, {WS_EDGES}, '', 'g')"


RUNS = f"""
parts AS (
  SELECT path, content, string_split(path, '/') AS segs, len(string_split(path, '/')) AS depth,
         string_split(path, '/')[1] AS run_id, string_split(path, '/')[-1] AS name
  FROM run_files
),
f AS (SELECT * FROM parts WHERE depth >= 2 AND run_id <> 'summary_plots'),
runs0 AS (
  SELECT run_id, count(*) AS files,
         bool_or(name IN ('model_metrics.csv', 'backtest_metrics.csv', 'benchmark_results.csv', 'stage_times.csv')
                 OR (depth = 2 AND name = 'metadata.txt')) AS is_run
  FROM f GROUP BY run_id
),
runs AS (
  SELECT run_id, regexp_matches(run_id, {TIMESTAMPED}) AS timestamped, files FROM runs0 WHERE is_run
),
cand AS (
  SELECT f.run_id, f.path, f.segs,
    CASE f.name WHEN 'model_metrics.csv' THEN 'model' WHEN 'backtest_metrics.csv' THEN 'backtest'
                WHEN 'benchmark_results.csv' THEN 'benchmark' WHEN 'stage_times.csv' THEN 'stage'
                WHEN 'metadata.txt' THEN 'metadata' END AS kind,
    CASE WHEN f.depth = 2 THEN 0
         WHEN f.depth = 3 AND f.segs[2] = 'results' THEN 1
         WHEN f.depth = 4 AND f.segs[2] = 'data' AND f.segs[3] = 'results' THEN 2
         ELSE 3 END AS priority
  FROM f JOIN runs USING (run_id)
),
located AS (
  SELECT run_id, kind, path FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind ORDER BY priority, segs, path) AS rn
    FROM cand WHERE kind IS NOT NULL AND (kind <> 'metadata' OR priority = 0))
  WHERE rn = 1
),
meta_lines AS (
  SELECT run_id, unnest(ls) AS raw, generate_subscripts(ls, 1) AS pos FROM (
    SELECT l.run_id, regexp_split_to_array(r.content, {LINE_BREAK}) AS ls
    FROM located l JOIN run_files r ON r.path = l.path
    WHERE l.kind = 'metadata' AND r.content IS NOT NULL)
),
meta_kept AS (
  SELECT run_id, pos, line FROM (SELECT run_id, pos, {ws_trim('raw')} AS line FROM meta_lines)
  WHERE line <> '' AND NOT starts_with(line, '- ') AND NOT ends_with(line, ':') AND contains(line, '=')
),
metadata AS (
  SELECT run_id, key, arg_max(value, pos) AS value FROM (
    SELECT run_id, pos, {ws_trim("split_part(line, '=', 1)")} AS key,
           {ws_trim("substr(line, strpos(line, '=') + 1)")} AS value
    FROM meta_kept)
  GROUP BY run_id, key
),
meta_wide AS (
  SELECT run_id,
    max(CASE WHEN key = 'ticker_limit' AND value <> '' THEN value END) AS m_ticker_limit,
    max(CASE WHEN key = 'limit' AND value <> '' THEN value END) AS m_limit,
    max(CASE WHEN key = 'model' AND value <> '' THEN value END) AS m_model,
    max(CASE WHEN key = 'timestamp' AND value <> '' THEN value END) AS m_timestamp,
    max(CASE WHEN key = 'hostname' AND value <> '' THEN value END) AS m_hostname,
    max(CASE WHEN key = 'git_commit' AND value <> '' THEN value END) AS m_git_commit,
    max(CASE WHEN key = 'exit_code' AND value <> '' THEN value END) AS m_exit_code,
    max(CASE WHEN key = 'completed_at' AND value <> '' THEN value END) AS m_completed_at
  FROM metadata GROUP BY run_id
),
attrs AS (
  SELECT r.run_id,
    coalesce(
      CASE WHEN regexp_matches(w.m_ticker_limit, {INTEGER}) THEN TRY_CAST(w.m_ticker_limit AS BIGINT) END,
      CASE WHEN regexp_matches(w.m_limit, {INTEGER}) THEN TRY_CAST(w.m_limit AS BIGINT) END,
      TRY_CAST(nullif(regexp_extract(r.run_id, '(^|_)limit_([0-9]+)(_|$)', 2), '') AS BIGINT),
      TRY_CAST(nullif(regexp_extract(r.run_id, '(^|_)ticker_limit_([0-9]+)(_|$)', 2), '') AS BIGINT)
    ) AS ticker_limit,
    coalesce(w.m_model,
      CASE WHEN contains(r.run_id, 'logistic_regression') THEN 'logistic_regression'
           WHEN contains(r.run_id, 'random_forest') THEN 'random_forest'
           WHEN contains(r.run_id, 'baseline') THEN 'baseline' END) AS model,
    w.m_timestamp AS experiment_timestamp, w.m_hostname AS hostname, w.m_git_commit AS git_commit
  FROM runs r LEFT JOIN meta_wide w USING (run_id)
)"""


def _typed(expr: str, kind: str) -> str:
    if kind == "whole":
        return f"CASE WHEN regexp_matches({expr}, {INTEGER}) THEN TRY_CAST({expr} AS BIGINT) END"
    if kind == "number":
        return f"nullif(TRY_CAST({expr} AS DOUBLE), 'NaN'::DOUBLE)"
    return expr


def csv_rows(kind: str) -> str:
    """CTE ``rows_<kind>``: typed data lines of each run's chosen file of ``kind``."""
    fields = ",\n    ".join(
        _typed(f"nullif({ws_trim(f'fields[list_position(header, {chr(39)}{name}{chr(39)})]')}, '')", k) + f" AS {name}"
        for name, k in RESULT_SCHEMAS[kind]
    )
    return f"""
lines_{kind} AS (
  SELECT run_id, source_file, header, unnest(ls) AS line, generate_subscripts(ls, 1) AS pos FROM (
    SELECT run_id, source_file, ls, list_transform(string_split(ls[1], ','), lambda h: {ws_trim('h')}) AS header
    FROM (SELECT l.run_id, l.path AS source_file, regexp_split_to_array(r.content, {LINE_BREAK}) AS ls
          FROM located l JOIN run_files r ON r.path = l.path
          WHERE l.kind = '{kind}' AND r.content IS NOT NULL))
),
rows_{kind} AS (
  SELECT run_id, source_file,
    {fields}
  FROM (SELECT *, string_split(line, ',') AS fields FROM lines_{kind}
        WHERE pos > 1 AND line <> '' AND header[1] <> '')
  WHERE len(fields) <= len(header)
)"""


def result_table(kind: str) -> str:
    """CTE ``table_<kind>``: parsed rows of one kind with run provenance."""
    cols = ", ".join(f"x.{name}" for name, _ in RESULT_SCHEMAS[kind])
    return f"""
table_{kind} AS (
  SELECT x.run_id, a.ticker_limit, a.model AS experiment_model, a.experiment_timestamp, a.hostname,
         a.git_commit, x.source_file, '{kind}' AS result_kind, {cols}
  FROM rows_{kind} x LEFT JOIN attrs a USING (run_id)
)"""


STAGE_TABLE = """
table_stage AS (
  SELECT x.source_file, coalesce(x.run_id, a.run_id) AS run_id, coalesce(x.ticker_limit, a.ticker_limit) AS ticker_limit,
         coalesce(x.model, a.model) AS model, x.stage, x.runtime_seconds,
         coalesce(x.timestamp, a.experiment_timestamp) AS timestamp, coalesce(x.git_commit, a.git_commit) AS git_commit,
         coalesce(x.hostname, a.hostname) AS hostname
  FROM (SELECT r.*, r.run_id AS folder FROM rows_stage r) x LEFT JOIN attrs a ON a.run_id = x.folder
)"""


def with_tables(*kinds: str) -> str:
    """The WITH clause defining the cross-run tables of the given kinds."""
    parts = [RUNS]
    for k in kinds:
        parts.append(csv_rows(k))
        parts.append(STAGE_TABLE if k == "stage" else result_table(k))
    return "WITH " + ",".join(parts)


DISCOVER_RUNS_SQL = f"WITH {RUNS} SELECT run_id, timestamped, files FROM runs"
LOCATE_RUN_FILES_SQL = f"WITH {RUNS} SELECT run_id, kind, path FROM located"
PARSE_RUN_METADATA_SQL = f"WITH {RUNS} SELECT run_id, key, value FROM metadata"
INFER_RUN_ATTRIBUTES_SQL = f"WITH {RUNS} SELECT * FROM attrs"

EXPERIMENT_RUNS_SQL = f"""WITH {RUNS},
kinds AS (
  SELECT run_id, bool_or(kind = 'model') AS has_model, bool_or(kind = 'backtest') AS has_backtest,
         bool_or(kind = 'benchmark') AS has_benchmark, bool_or(kind = 'stage') AS has_stage
  FROM located GROUP BY run_id
)
SELECT r.run_id, r.timestamped, a.ticker_limit, a.model, a.experiment_timestamp, a.hostname, a.git_commit,
  CASE WHEN regexp_matches(w.m_exit_code, {INTEGER}) THEN TRY_CAST(w.m_exit_code AS BIGINT) END AS exit_code,
  w.m_completed_at AS completed_at,
  coalesce(k.has_model, false) AS has_model, coalesce(k.has_backtest, false) AS has_backtest,
  coalesce(k.has_benchmark, false) AS has_benchmark, coalesce(k.has_stage, false) AS has_stage
FROM runs r LEFT JOIN attrs a USING (run_id) LEFT JOIN meta_wide w USING (run_id) LEFT JOIN kinds k USING (run_id)"""

EXPERIMENT_MODEL_METRICS_SQL = f"{with_tables('model')} SELECT * FROM table_model"
EXPERIMENT_BACKTEST_METRICS_SQL = f"{with_tables('backtest')} SELECT * FROM table_backtest"
EXPERIMENT_BENCHMARK_RESULTS_SQL = f"{with_tables('benchmark')} SELECT * FROM table_benchmark"
EXPERIMENT_STAGE_TIMES_SQL = f"{with_tables('stage')} SELECT * FROM table_stage"

SUMMARIZE_EXPERIMENTS_SQL = f"""{with_tables('model', 'backtest', 'benchmark', 'stage')}
SELECT 'model' AS result_kind, count(*) AS rows, count(DISTINCT run_id) AS runs FROM table_model
UNION ALL SELECT 'backtest', count(*), count(DISTINCT run_id) FROM table_backtest
UNION ALL SELECT 'benchmark', count(*), count(DISTINCT run_id) FROM table_benchmark
UNION ALL SELECT 'stage', count(*), count(DISTINCT run_id) FROM table_stage"""

REPRESENTATIVE = """
bench AS (SELECT * FROM table_benchmark WHERE ticker_limit IS NOT NULL),
matched AS (SELECT * FROM bench WHERE ticker_count = ticker_limit),
representative AS (
  SELECT * FROM matched
  UNION ALL
  SELECT b.* FROM bench b
  WHERE NOT EXISTS (SELECT 1 FROM matched)
    AND b.ticker_count = (SELECT max(ticker_count) FROM bench b2 WHERE b2.run_id = b.run_id)
)"""

REPRESENTATIVE_BENCHMARKS_SQL = f"{with_tables('benchmark')}, {REPRESENTATIVE} SELECT * FROM representative"

BENCHMARK_RUNTIME_BY_LIMIT_SQL = f"""{with_tables('benchmark')}, {REPRESENTATIVE}
SELECT engine, ticker_limit, avg(runtime_seconds) AS mean_runtime_seconds, count(*) AS cells
FROM representative GROUP BY engine, ticker_limit"""

BENCHMARK_RUNTIME_BY_TICKER_COUNT_SQL = f"""{with_tables('benchmark')}
SELECT engine, partitions, ticker_count, avg(runtime_seconds) AS mean_runtime_seconds, avg(rows) AS mean_rows,
       count(*) AS cells
FROM table_benchmark GROUP BY engine, partitions, ticker_count"""

STAGE_RUNTIME_TOTALS_SQL = f"""{with_tables('stage')}
SELECT run_id, ticker_limit, model, stage, runtime_seconds, coalesce(stage = 'total_pipeline', false) AS is_total
FROM table_stage WHERE ticker_limit IS NOT NULL"""

STAGE_RUNTIME_BY_LIMIT_SQL = f"""{with_tables('stage')}
SELECT model, stage, ticker_limit, avg(runtime_seconds) AS mean_runtime_seconds, count(*) AS rows,
       count(DISTINCT run_id) AS runs
FROM table_stage WHERE ticker_limit IS NOT NULL GROUP BY model, stage, ticker_limit"""

MODEL_QUALITY_BY_LIMIT_SQL = f"""{with_tables('model')}
SELECT model, ticker_limit, avg(accuracy) AS mean_accuracy, avg(f1) AS mean_f1,
       avg(area_under_roc) AS mean_area_under_roc, count(*) AS rows
FROM table_model WHERE ticker_limit IS NOT NULL GROUP BY model, ticker_limit"""

STRATEGY_METRICS_BY_LIMIT_SQL = f"""{with_tables('backtest')}
SELECT strategy, ticker_limit, avg(cumulative_return) AS mean_cumulative_return,
       avg(sharpe_ratio) AS mean_sharpe_ratio, avg(max_drawdown) AS mean_max_drawdown, count(*) AS rows
FROM table_backtest WHERE ticker_limit IS NOT NULL GROUP BY strategy, ticker_limit"""

BENCHMARK_THROUGHPUT_SQL = f"""{with_tables('benchmark')}
SELECT engine, partitions, ticker_count, avg(rps) AS mean_rows_per_second, max(rps) AS best_rows_per_second,
       count(rps) AS cells
FROM (SELECT *, CASE WHEN runtime_seconds > 0 AND rows IS NOT NULL THEN rows / runtime_seconds END AS rps
      FROM table_benchmark)
GROUP BY engine, partitions, ticker_count"""

RATE = "(SELECT hourly_usd FROM rate_card WHERE instance_type = 'gp.large' AND region = 'north-1')"

ESTIMATE_RUN_COST_SQL = f"""{with_tables('stage')}
SELECT run_id, stage, runtime_seconds, {RATE} AS hourly_usd, CAST(1 AS BIGINT) AS instances,
       runtime_seconds / 3600e0 * {RATE} * 1 AS cost_usd
FROM table_stage"""

RUN_COST_SUMMARY_SQL = f"""{with_tables('stage')}
SELECT run_id, max(ticker_limit) AS ticker_limit, max(model) AS model,
       count(*) FILTER (WHERE stage IS DISTINCT FROM 'total_pipeline') AS stages,
       sum(runtime_seconds) FILTER (WHERE stage IS DISTINCT FROM 'total_pipeline') AS stage_seconds,
       coalesce(max(runtime_seconds) FILTER (WHERE stage = 'total_pipeline'),
                sum(runtime_seconds) FILTER (WHERE stage IS DISTINCT FROM 'total_pipeline')) AS runtime_seconds,
       coalesce(max(runtime_seconds) FILTER (WHERE stage = 'total_pipeline'),
                sum(runtime_seconds) FILTER (WHERE stage IS DISTINCT FROM 'total_pipeline'))
         / 3600e0 * {RATE} * 1 AS cost_usd
FROM table_stage GROUP BY run_id"""

BENCHMARK_CELL_COST_SQL = f"""{with_tables('benchmark')}
SELECT run_id, engine, ticker_count, partitions, runtime_seconds, runtime_seconds / 3600e0 * {RATE} * 1 AS cost_usd
FROM table_benchmark"""

LATEST_MODEL_METRICS_SQL = f"""{with_tables('model')}
SELECT model, timestamp_utc, run_id, split_date, test_rows, accuracy, f1, area_under_roc FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY ts DESC, run_id DESC, source_file DESC,
    timestamp_utc DESC, split_date DESC NULLS LAST, test_rows DESC NULLS LAST, accuracy DESC NULLS LAST,
    f1 DESC NULLS LAST, area_under_roc DESC NULLS LAST) AS rn
  FROM (SELECT *, TRY_STRPTIME(timestamp_utc, '%Y-%m-%dT%H:%M:%S') AS ts FROM table_model
        WHERE model IS NOT NULL AND timestamp_utc IS NOT NULL)
  WHERE ts IS NOT NULL)
WHERE rn = 1"""
