"""Cross-run summary jobs and queries over the ``run_files`` table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import runs as rn
from tidemark.sources.prices import write_report_csv
from tidemark.sources.run_folders import read_run_folder
from tidemark.sources.tables import RATE_CARD, RUN_FILES, read_table, shared_work_dir, stored_copy


@dataclass
class RunLogs:
    """The building blocks shared by every cross-run table.

    The files are chosen by their paths alone.  Only then is content read, and
    only that of the chosen files; so the files are scanned twice, whatever is
    made of them.
    """

    files: DataFrame
    runs: DataFrame
    located: DataFrame
    metadata: DataFrame
    attributes: DataFrame

    @classmethod
    def of(cls, run_files: DataFrame, only_timestamped: bool = False, contents: DataFrame | None = None) -> "RunLogs":
        """``contents`` may hand over a cheaper reader of ``path`` and ``content`` for the files that count."""
        paths = stored_copy(run_files.select("path"), "run-paths")
        found = rn.discover_runs(paths, only_timestamped)
        located = stored_copy(rn.locate_run_files(paths, found), "run-located")
        source = run_files if contents is None else contents
        chosen = stored_copy(source.select("path", "content").join(located.select("path"), "path", "left_semi"), "run-contents")
        metadata = rn.parse_run_metadata(chosen, located)
        attributes = rn.infer_run_attributes(found, metadata)
        return cls(chosen, found, located, metadata, attributes)

    def table(self, kind: str) -> DataFrame:
        if kind == "stage":
            return rn.stage_times_table(self.files, self.located, self.attributes)
        return rn.result_table(self.files, self.located, self.attributes, kind)


def logs(spark: SparkSession, data_dir: str, only_timestamped: bool = False) -> RunLogs:
    """The run logs of the ``run_files`` table in ``data_dir``."""
    return RunLogs.of(read_table(spark, data_dir, RUN_FILES), only_timestamped)


def compare_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment runs below a folder on disk, side by side: model quality, strategy result and total runtime."""
    lg = RunLogs.of(read_run_folder(spark, folder), contents=read_run_folder(spark, folder, rn.KIND_FILES.values()))
    return rn.compare_runs(lg.runs, lg.attributes, lg.table("model"), lg.table("backtest"), lg.table("stage"))


def discover_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment run folders with their file counts."""
    return rn.discover_runs(read_table(spark, data_dir, RUN_FILES))


def locate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file the summaries read for every run and result kind."""
    files = read_table(spark, data_dir, RUN_FILES)
    return rn.locate_run_files(files, rn.discover_runs(files))


def parse_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's metadata as key and value rows."""
    return logs(spark, data_dir).metadata


def infer_run_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker limit, model and provenance of every run."""
    return logs(spark, data_dir).attributes


def experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per run: attributes, exit status and result files present."""
    lg = logs(spark, data_dir)
    return rn.experiment_runs(lg.runs, lg.attributes, lg.metadata, lg.located)


def experiment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model metrics rows of all runs with provenance."""
    return logs(spark, data_dir).table("model")


def experiment_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest metrics rows of all runs with provenance."""
    return logs(spark, data_dir).table("backtest")


def experiment_benchmark_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark cells of all runs with provenance."""
    return logs(spark, data_dir).table("benchmark")


def experiment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage timings of all runs, provenance filled from run metadata."""
    return logs(spark, data_dir).table("stage")


SUMMARY_TABLES = {
    "model": "summary_model_metrics",
    "backtest": "summary_backtest_metrics",
    "benchmark": "summary_benchmark",
    "stage": "summary_stage_times",
}


def run_summary(run_files: DataFrame, output_dir: str, only_timestamped: bool = False) -> DataFrame:
    """Summary job: write the four cross-run tables as CSV and count their rows.

    Missing, empty or unreadable files simply contribute no rows.  The four
    tables are independent, so their jobs are submitted together and Spark
    schedules them side by side.  Returns one row per result kind with its
    row count and distinct runs (zeros for a kind with no readable file).
    """
    lg = RunLogs.of(run_files, only_timestamped)
    spark = run_files.sparkSession

    def write_and_count(kind: str) -> DataFrame:
        path = f"{output_dir}/{SUMMARY_TABLES[kind]}"
        stored = stored_copy(lg.table(kind), "run-summary")
        write_report_csv(stored, path)
        counted = stored.agg(
            F.lit(kind).alias("result_kind"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("run_id").alias("runs"),
        )
        return spark.createDataFrame(counted.collect(), counted.schema)

    with ThreadPoolExecutor(max_workers=len(SUMMARY_TABLES)) as pool:
        parts = list(pool.map(write_and_count, SUMMARY_TABLES))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def summarize_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary job: the four cross-run tables stored as CSV, with row counts."""
    out = shared_work_dir(spark, "summary")
    return run_summary(read_table(spark, data_dir, RUN_FILES), out)


def representative_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark cells that represent each run's size."""
    return rn.representative_benchmarks(logs(spark, data_dir).table("benchmark"))


def stage_runtime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage rows with whole-run totals flagged."""
    return rn.stage_runtime_totals(logs(spark, data_dir).table("stage"))


def stage_runtime_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stage runtimes by model and ticker limit."""
    return rn.stage_runtime_by_limit(rn.stage_runtime_totals(logs(spark, data_dir).table("stage")))


def model_quality_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean model quality by ticker limit."""
    return rn.model_quality_by_limit(logs(spark, data_dir).table("model"))


def strategy_metrics_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean backtest metrics per strategy by ticker limit."""
    return rn.strategy_metrics_by_limit(logs(spark, data_dir).table("backtest"))


def benchmark_runtime_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature-job runtime per engine by run size."""
    return rn.benchmark_runtime_by_limit(rn.representative_benchmarks(logs(spark, data_dir).table("benchmark")))


def benchmark_runtime_by_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature-job runtime per engine and partitions by ticker count."""
    return rn.benchmark_runtime_by_ticker_count(logs(spark, data_dir).table("benchmark"))


def benchmark_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-job rows per second per engine, partitions and ticker count."""
    return rn.benchmark_throughput(logs(spark, data_dir).table("benchmark"))


def estimate_run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every logged stage on one gp.large instance in north-1."""
    return rn.estimate_run_cost(logs(spark, data_dir).table("stage"), read_table(spark, data_dir, RATE_CARD))


def benchmark_cell_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every benchmark cell on one gp.large instance in north-1."""
    return rn.benchmark_cell_cost(logs(spark, data_dir).table("benchmark"), read_table(spark, data_dir, RATE_CARD))


def run_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime and cost of every run on one gp.large instance in north-1."""
    return rn.run_cost_summary(logs(spark, data_dir).table("stage"), read_table(spark, data_dir, RATE_CARD))


def latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest logged evaluation of each model."""
    return rn.latest_model_metrics(logs(spark, data_dir).table("model"))
