"""Cross-run analytics over the files that experiment runs leave behind.

Input is a table of files (``path``, ``content``, ...), one row per file, as
:func:`tidemark.sources.run_folders.read_run_folder` produces from a folder.
Run discovery, file precedence, ``key=value`` metadata and header-bound CSV
parsing are all expressed with Spark string and array functions, so any
number of runs is processed by a handful of scans, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, strip_white_space

SUMMARY_PLOTS = "summary_plots"
METADATA_FILE = "metadata.txt"
RESULT_FILES = {
    "model": "model_metrics.csv",
    "backtest": "backtest_metrics.csv",
    "benchmark": "benchmark_results.csv",
    "stage": "stage_times.csv",
}
KIND_FILES = {**RESULT_FILES, "metadata": METADATA_FILE}
TIMESTAMPED_RUN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}([0-9]{2})?_limit_[0-9]+_[A-Za-z0-9._-]+$"
# Every line break Python's str.splitlines honours.
LINE_BREAK = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"
# Model names looked for in a run folder name, in this order.
MODEL_NAMES_IN_RUN_ID = ("logistic_regression", "random_forest", "baseline")
SIGNED_INTEGER = r"^[+-]?[0-9]+$"

PROVENANCE_COLUMNS = [
    "run_id", "ticker_limit", "experiment_model", "experiment_timestamp", "hostname", "git_commit",
    "source_file", "result_kind",
]

# Columns of each result file and their types: text, whole (bigint) or number (double).
RESULT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "model": [
        ("timestamp_utc", "text"), ("model", "text"), ("split_date", "text"), ("test_rows", "whole"),
        ("accuracy", "number"), ("f1", "number"), ("area_under_roc", "number"),
    ],
    "backtest": [
        ("strategy", "text"), ("periods", "whole"), ("cumulative_return", "number"),
        ("annualized_return", "number"), ("sharpe_ratio", "number"), ("max_drawdown", "number"),
        ("win_rate", "number"), ("mean_daily_return", "number"), ("daily_volatility", "number"),
        ("accuracy", "number"), ("f1", "number"), ("transaction_cost", "number"), ("tickers", "whole"),
        ("prediction_rows", "whole"),
    ],
    "benchmark": [
        ("engine", "text"), ("ticker_count", "whole"), ("partitions", "whole"), ("rows", "whole"),
        ("runtime_seconds", "number"), ("memory_delta_mb", "number"), ("estimated_t3_large_cost_usd", "number"),
    ],
    "stage": [
        ("run_id", "text"), ("ticker_limit", "whole"), ("model", "text"), ("stage", "text"),
        ("runtime_seconds", "whole"), ("timestamp", "text"), ("git_commit", "text"), ("hostname", "text"),
    ],
}


# A cast alone would also take Java's 0.5d and 0x1p3.
DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def whole_number(c: Column) -> Column:
    """A signed decimal integer as bigint; anything else (or overflow) is null."""
    return F.when(c.rlike(SIGNED_INTEGER), c.try_cast("long"))


def number(c: Column) -> Column:
    """A decimal number as double; non-numeric text and NaN become null."""
    return F.when(c.rlike(DECIMAL_NUMBER), nan_to_null(c.try_cast("double")))


def typed(c: Column, kind: str) -> Column:
    """Convert a text field to its column type: text, whole number or number."""
    if kind == "whole":
        return whole_number(c)
    if kind == "number":
        return number(c)
    return c


def _file_parts(run_files: DataFrame) -> DataFrame:
    segs = F.split(F.col("path"), "/")
    return run_files.select(
        "path",
        segs.alias("segs"),
        F.size(segs).alias("depth"),
        segs[0].alias("run_id"),
        F.element_at(segs, -1).alias("name"),
    ).where((F.col("depth") >= 2) & (F.col("run_id") != SUMMARY_PLOTS))


def discover_runs(run_files: DataFrame, only_timestamped: bool = False) -> DataFrame:
    """Run folders: top-level folders holding a result or stage-time file at any
    depth, or a ``metadata.txt`` directly.  ``run_id, timestamped, files``."""
    parts = _file_parts(run_files)
    marks = F.col("name").isin(*RESULT_FILES.values()) | (
        (F.col("depth") == 2) & (F.col("name") == METADATA_FILE)
    )
    runs = parts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max(marks).alias("is_run"),
    ).where(F.col("is_run"))
    out = runs.select("run_id", F.col("run_id").rlike(TIMESTAMPED_RUN).alias("timestamped"), "files")
    return out.where(F.col("timestamped")) if only_timestamped else out


def locate_run_files(run_files: DataFrame, runs: DataFrame) -> DataFrame:
    """For every run and kind, the file the summaries read: ``run_id, kind, path``.

    Precedence: RUN/NAME, RUN/results/NAME, RUN/data/results/NAME, then the
    smallest deeper path compared segment by segment in code-point order.
    Metadata is only taken from the run root.
    """
    parts = _file_parts(run_files).join(runs.select("run_id"), "run_id", "left_semi")
    kind = F.coalesce(*[F.when(F.col("name") == name, F.lit(k)) for k, name in KIND_FILES.items()])
    segs, depth = F.col("segs"), F.col("depth")
    priority = (
        F.when(depth == 2, 0)
        .when((depth == 3) & (segs[1] == "results"), 1)
        .when((depth == 4) & (segs[1] == "data") & (segs[2] == "results"), 2)
        .otherwise(3)
    )
    candidates = parts.select("run_id", "path", "segs", kind.alias("kind"), priority.alias("priority")).where(
        F.col("kind").isNotNull() & ((F.col("kind") != "metadata") | (F.col("priority") == 0))
    )
    chosen = candidates.groupBy("run_id", "kind").agg(F.min(F.struct("priority", "segs", "path")).alias("c"))
    return chosen.select("run_id", "kind", F.col("c.path").alias("path"))


def _with_content(located: DataFrame, run_files: DataFrame, kind: str) -> DataFrame:
    return located.where(F.col("kind") == kind).join(
        run_files.select("path", "content"), "path", "inner"
    )


def parse_run_metadata(run_files: DataFrame, located: DataFrame) -> DataFrame:
    """``key=value`` lines of each run's metadata file as ``run_id, key, value``.

    Lines are trimmed; blanks, ``- `` bullets, lines ending in ``:`` and lines
    without ``=`` are skipped; the first ``=`` splits; the last repeat wins.
    """
    files = _with_content(located, run_files, "metadata").where(F.col("content").isNotNull())
    lines = files.select("run_id", F.posexplode(F.split("content", LINE_BREAK)).alias("pos", "raw"))
    line = strip_white_space("raw")
    kept = lines.select("run_id", "pos", line.alias("line")).where(
        (F.col("line") != "") & ~F.col("line").startswith("- ") & ~F.col("line").endswith(":")
        & F.col("line").contains("=")
    )
    kv = F.split("line", "=", 2)
    pairs = kept.select("run_id", "pos", strip_white_space(kv[0]).alias("key"), strip_white_space(kv[1]).alias("value"))
    return pairs.groupBy("run_id", "key").agg(F.max_by("value", "pos").alias("value"))


def metadata_wide(metadata: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per run with a column per wanted key; empty values become null."""
    return metadata.groupBy("run_id").agg(*[
        F.max(F.when((F.col("key") == k) & (F.col("value") != ""), F.col("value"))).alias(k) for k in keys
    ])


def infer_run_attributes(runs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Ticker limit, model and provenance of every run, from metadata first and
    the folder name second."""
    meta = metadata_wide(metadata, ["ticker_limit", "limit", "model", "timestamp", "hostname", "git_commit"])
    rid = F.col("run_id")

    def from_name(pattern: str) -> Column:
        found = F.regexp_extract(rid, pattern, 2)
        return F.when(found != "", found.try_cast("long"))

    limit = F.coalesce(
        whole_number(F.col("ticker_limit")),
        whole_number(F.col("limit")),
        from_name(r"(^|_)limit_([0-9]+)(_|$)"),
        from_name(r"(^|_)ticker_limit_([0-9]+)(_|$)"),
    )
    model = F.coalesce(F.col("model"), *[F.when(rid.contains(m), F.lit(m)) for m in MODEL_NAMES_IN_RUN_ID])
    return runs.select("run_id").join(meta, "run_id", "left").select(
        "run_id",
        limit.alias("ticker_limit"),
        model.alias("model"),
        F.col("timestamp").alias("experiment_timestamp"),
        "hostname",
        "git_commit",
    )


def experiment_runs(runs: DataFrame, attributes: DataFrame, metadata: DataFrame, located: DataFrame) -> DataFrame:
    """One overview row per run: attributes, exit status and result files present."""
    status = metadata_wide(metadata, ["exit_code", "completed_at"])
    kinds = located.groupBy("run_id").agg(*[
        F.max(F.col("kind") == k).alias(f"has_{k}") for k in RESULT_FILES
    ])
    out = runs.select("run_id", "timestamped").join(attributes, "run_id", "left").join(
        status, "run_id", "left"
    ).join(kinds, "run_id", "left")
    return out.select(
        "run_id", "timestamped", "ticker_limit", "model", "experiment_timestamp", "hostname", "git_commit",
        whole_number(F.col("exit_code")).alias("exit_code"),
        "completed_at",
        *[F.coalesce(F.col(f"has_{k}"), F.lit(False)).alias(f"has_{k}") for k in RESULT_FILES],
    )


def csv_rows(files: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Parse CSV text held in ``content``: one output row per non-empty data line.

    Each file binds fields by its own header line, whatever the column order.
    A file without a header line, or a line with more fields than the header,
    contributes nothing; missing trailing fields and absent columns are null,
    as are empty fields and non-numeric values in numeric columns.  Columns
    of ``files`` other than ``content`` are carried along.
    """
    carry = [c for c in files.columns if c != "content"]
    split_files = files.where(F.col("content").isNotNull()).select(
        *carry, F.split("content", LINE_BREAK).alias("_lines")
    )
    header = F.transform(F.split(F.col("_lines")[0], ",", -1), lambda h: strip_white_space(h))
    lines = split_files.select(
        *carry, header.alias("header"), F.col("_lines")[0].alias("_header_line"), F.posexplode("_lines").alias("pos", "line")
    )
    rows = lines.where(
        (F.col("pos") > 0) & (F.col("line") != "") & (F.col("_header_line") != "")
    ).withColumn("fields", F.split("line", ",", -1)).where(F.size("fields") <= F.size("header"))

    def field(name: str) -> Column:
        raw = F.get(F.col("fields"), F.array_position(F.col("header"), name).cast("int") - 1)
        value = strip_white_space(raw)
        return F.when(value != "", value)

    return rows.select(*carry, *[typed(field(name), kind).alias(name) for name, kind in columns])


def result_table(run_files: DataFrame, located: DataFrame, attributes: DataFrame, kind: str) -> DataFrame:
    """Cross-run table of one result kind with eight provenance columns."""
    files = _with_content(located, run_files, kind).select(
        "run_id", F.col("path").alias("source_file"), "content"
    )
    rows = csv_rows(files, RESULT_SCHEMAS[kind])
    prov = attributes.select(
        "run_id", "ticker_limit", F.col("model").alias("experiment_model"), "experiment_timestamp",
        "hostname", "git_commit",
    )
    return rows.join(prov, "run_id", "left").select(
        *PROVENANCE_COLUMNS[:6], "source_file", F.lit(kind).alias("result_kind"),
        *[name for name, _ in RESULT_SCHEMAS[kind]],
    )


def stage_times_table(run_files: DataFrame, located: DataFrame, attributes: DataFrame) -> DataFrame:
    """Cross-run stage timings; absent or empty provenance fields come from the run."""
    files = _with_content(located, run_files, "stage").select(
        F.col("run_id").alias("_run"), F.col("path").alias("source_file"), "content"
    )
    rows = csv_rows(files, RESULT_SCHEMAS["stage"])
    attrs = attributes.select(
        F.col("run_id").alias("_run"), F.col("ticker_limit").alias("_limit"), F.col("model").alias("_model"),
        F.col("experiment_timestamp").alias("_ts"), F.col("hostname").alias("_host"),
        F.col("git_commit").alias("_commit"),
    )
    return rows.join(attrs, "_run", "left").select(
        "source_file",
        F.coalesce("run_id", "_run").alias("run_id"),
        F.coalesce("ticker_limit", "_limit").alias("ticker_limit"),
        F.coalesce("model", "_model").alias("model"),
        "stage",
        "runtime_seconds",
        F.coalesce("timestamp", "_ts").alias("timestamp"),
        F.coalesce("git_commit", "_commit").alias("git_commit"),
        F.coalesce("hostname", "_host").alias("hostname"),
    )


def representative_benchmarks(benchmarks: DataFrame) -> DataFrame:
    """Benchmark cells whose ticker count equals the run's ticker limit; if no run
    has one, each run's largest ticker count instead (ties kept).

    Whether any cell matches is a single boolean decided by a probe that stops
    at the first match.
    """
    limited = benchmarks.where(F.col("ticker_limit").isNotNull())
    matched = limited.where(F.col("ticker_count") == F.col("ticker_limit"))
    if matched.limit(1).count() > 0:
        return matched
    largest = F.max("ticker_count").over(Window.partitionBy("run_id"))
    return limited.withColumn("_largest", largest).where(F.col("ticker_count") == F.col("_largest")).drop("_largest")


def stage_runtime_totals(stages: DataFrame) -> DataFrame:
    """Stage rows with a known ticker limit, flagging whole-run totals."""
    return stages.where(F.col("ticker_limit").isNotNull()).select(
        "run_id", "ticker_limit", "model", "stage", "runtime_seconds",
        F.coalesce(F.col("stage") == "total_pipeline", F.lit(False)).alias("is_total"),
    )


def stage_runtime_by_limit(totals: DataFrame) -> DataFrame:
    """Mean runtime, rows and distinct runs per model, stage and ticker limit."""
    return totals.groupBy("model", "stage", "ticker_limit").agg(
        F.avg("runtime_seconds").alias("mean_runtime_seconds"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("run_id").alias("runs"),
    )


def model_quality_by_limit(model_metrics: DataFrame) -> DataFrame:
    """Mean accuracy, F1 and ROC area per model and ticker limit."""
    return model_metrics.where(F.col("ticker_limit").isNotNull()).groupBy("model", "ticker_limit").agg(
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("f1").alias("mean_f1"),
        F.avg("area_under_roc").alias("mean_area_under_roc"),
        F.count(F.lit(1)).alias("rows"),
    )


def strategy_metrics_by_limit(backtest_metrics: DataFrame) -> DataFrame:
    """Mean cumulative return, Sharpe ratio and drawdown per strategy and ticker limit."""
    return backtest_metrics.where(F.col("ticker_limit").isNotNull()).groupBy("strategy", "ticker_limit").agg(
        F.avg("cumulative_return").alias("mean_cumulative_return"),
        F.avg("sharpe_ratio").alias("mean_sharpe_ratio"),
        F.avg("max_drawdown").alias("mean_max_drawdown"),
        F.count(F.lit(1)).alias("rows"),
    )


def benchmark_runtime_by_limit(representative: DataFrame) -> DataFrame:
    """Mean feature-job runtime per engine and run size over representative cells."""
    return representative.groupBy("engine", "ticker_limit").agg(
        F.avg("runtime_seconds").alias("mean_runtime_seconds"),
        F.count(F.lit(1)).alias("cells"),
    )


def benchmark_runtime_by_ticker_count(benchmarks: DataFrame) -> DataFrame:
    """Mean runtime and rows per engine, partition count and ticker count."""
    return benchmarks.groupBy("engine", "partitions", "ticker_count").agg(
        F.avg("runtime_seconds").alias("mean_runtime_seconds"),
        F.avg("rows").alias("mean_rows"),
        F.count(F.lit(1)).alias("cells"),
    )


def benchmark_throughput(benchmarks: DataFrame) -> DataFrame:
    """Feature-job throughput (rows per second) per engine, partition count and
    ticker count: the mean over cells with a positive runtime and known rows,
    and the fastest cell."""
    rate = F.when((F.col("runtime_seconds") > 0) & F.col("rows").isNotNull(),
                  F.col("rows") / F.col("runtime_seconds"))
    return benchmarks.select("engine", "partitions", "ticker_count", rate.alias("rps")).groupBy(
        "engine", "partitions", "ticker_count"
    ).agg(
        F.avg("rps").alias("mean_rows_per_second"),
        F.max("rps").alias("best_rows_per_second"),
        F.count("rps").alias("cells"),
    )


def hourly_rate(rate_card: DataFrame, instance_type: str, region: str) -> float:
    """The hourly price of one (instance type, region); exactly one row must match."""
    rows = rate_card.where(
        (F.col("instance_type") == instance_type) & (F.col("region") == region)
    ).select("hourly_usd").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(
            f"expected exactly one rate for {instance_type!r} in {region!r}, found {len(rows)}"
        )
    return float(rows[0]["hourly_usd"])


def run_cost(runtime_seconds: Column, hourly_usd: float, instances: int = 1) -> Column:
    """runtime / 3600 * hourly rate * instances."""
    return runtime_seconds / F.lit(3600.0) * F.lit(hourly_usd) * F.lit(instances)


def estimate_run_cost(
    stages: DataFrame, rate_card: DataFrame, instance_type: str = "gp.large", region: str = "north-1",
    instances: int = 1,
) -> DataFrame:
    """Cost of every logged stage at one instance type's hourly rate."""
    rate = hourly_rate(rate_card, instance_type, region)
    return stages.select(
        "run_id", "stage", "runtime_seconds",
        F.lit(rate).alias("hourly_usd"),
        F.lit(instances).cast("long").alias("instances"),
        run_cost(F.col("runtime_seconds"), rate, instances).alias("cost_usd"),
    )


def benchmark_cell_cost(
    benchmarks: DataFrame, rate_card: DataFrame, instance_type: str = "gp.large", region: str = "north-1",
    instances: int = 1,
) -> DataFrame:
    """Cost of every benchmark cell at one instance type's hourly rate."""
    rate = hourly_rate(rate_card, instance_type, region)
    return benchmarks.select(
        "run_id", "engine", "ticker_count", "partitions", "runtime_seconds",
        run_cost(F.col("runtime_seconds"), rate, instances).alias("cost_usd"),
    )


def run_cost_summary(
    stages: DataFrame, rate_card: DataFrame, instance_type: str = "gp.large", region: str = "north-1",
    instances: int = 1,
) -> DataFrame:
    """Runtime and cost of every run: per run, the number of stage rows and their
    summed runtime, the whole-run runtime (the ``total_pipeline`` row when logged,
    else the stage sum) and its cost at one instance type's hourly rate."""
    rate = hourly_rate(rate_card, instance_type, region)
    is_total = F.coalesce(F.col("stage") == "total_pipeline", F.lit(False))
    per_run = stages.groupBy("run_id").agg(
        F.max("ticker_limit").alias("ticker_limit"),
        F.max("model").alias("model"),
        F.count_if(~is_total).alias("stages"),
        F.sum(F.when(~is_total, F.col("runtime_seconds"))).alias("stage_seconds"),
        F.max(F.when(is_total, F.col("runtime_seconds"))).alias("_total"),
    )
    runtime = F.coalesce(F.col("_total"), F.col("stage_seconds"))
    return per_run.select(
        "run_id", "ticker_limit", "model", "stages", "stage_seconds",
        runtime.alias("runtime_seconds"),
        run_cost(runtime, rate, instances).alias("cost_usd"),
    )


def latest_model_metrics(model_metrics: DataFrame) -> DataFrame:
    """The latest evaluation of each model: greatest parsed time, then run_id, then file."""
    # A time without zone: read in the session's zone, times around a clock change would move.
    ts = F.when(F.col("timestamp_utc").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$"), F.col("timestamp_utc").try_cast("timestamp_ntz"))
    valid = model_metrics.where(F.col("model").isNotNull() & F.col("timestamp_utc").isNotNull()).withColumn(
        "_ts", ts
    ).where(F.col("_ts").isNotNull())
    best = valid.groupBy("model").agg(F.max(F.struct(
        "_ts", "run_id", "source_file", "timestamp_utc", "split_date", "test_rows", "accuracy", "f1",
        "area_under_roc",
    )).alias("b"))
    return best.select(
        "model", "b.timestamp_utc", "b.run_id", "b.split_date", "b.test_rows", "b.accuracy", "b.f1",
        "b.area_under_roc",
    )


def compare_runs(
    runs: DataFrame, attributes: DataFrame, model_metrics: DataFrame, backtest_metrics: DataFrame, stages: DataFrame
) -> DataFrame:
    """Runs side by side: one row for each run and model with its quality, the strategy's result and the whole run's time.

    Several rows of one kind are averaged without their nulls.  A run without
    model metrics has one row without a model.  Stage rows belong to the run
    whose folder holds their file, whatever run they name.
    """
    mean = lambda *names: [F.avg(n).alias(n) for n in names]
    quality = model_metrics.groupBy("run_id", "model").agg(*mean("accuracy", "f1", "area_under_roc"))
    strategy = backtest_metrics.where(F.col("strategy") == "model_long_cash").groupBy("run_id").agg(
        *mean("cumulative_return", "sharpe_ratio", "max_drawdown"))
    whole = stages.where(F.col("stage") == "total_pipeline").groupBy(F.split("source_file", "/")[0].alias("run_id")).agg(
        *mean("runtime_seconds"))
    out = runs.select("run_id").join(attributes.select("run_id", "ticker_limit"), "run_id", "left")
    for part in (quality, strategy, whole):
        out = out.join(part, "run_id", "left")
    return out.select("run_id", "model", "ticker_limit", "accuracy", "f1", "area_under_roc", "cumulative_return", "sharpe_ratio",
                      "max_drawdown", "runtime_seconds")
