"""Run discovery, file precedence, metadata parsing and header-bound CSV reading."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import runs as rn
from tidemark.plans.runs import RunLogs, compare_run_folder

T = dt.datetime(2026, 1, 1)
RUN = "2026-01-01_0900_limit_5_random_forest"


def files(spark, entries):
    return spark.createDataFrame(
        [(p, c, None if c is None else len(c), T) for p, c in entries],
        "path string, content string, size_bytes long, modified_at timestamp",
    )


# Made-up run folders for the tests: a timestamped run, a free-form run and plots.
SAMPLE = [
    (f"{RUN}/metadata.txt", "a=1\n- b=2\nheader:\nc=x=y\nmodel=random_forest\na=3\n"),
    (f"{RUN}/results/model_metrics.csv", "model,accuracy,test_rows\nrf,0.5,10\n"),
    (f"{RUN}/deep/x/model_metrics.csv", "model,accuracy\nignored,0.1\n"),
    (f"{RUN}/stage_times.csv", "stage,runtime_seconds\ntrain,12\ntotal_pipeline,\n"),
    ("free run/z/backtest_metrics.csv", "sharpe_ratio,strategy,periods\n1.5,model_long_cash,3\n2,a,b,c\n\n"),
    ("free run/a/backtest_metrics.csv", "strategy\nother\n"),
    ("summary_plots/x.png", None),
    ("loose.txt", "x"),
]


def test_discover_and_locate(spark):
    f = files(spark, SAMPLE)
    runs = {r["run_id"]: r for r in rn.discover_runs(f).collect()}
    assert set(runs) == {RUN, "free run"}
    assert runs[RUN]["timestamped"] and not runs["free run"]["timestamped"]
    assert [r["run_id"] for r in rn.discover_runs(f, only_timestamped=True).collect()] == [RUN]
    located = {(r["run_id"], r["kind"]): r["path"] for r in rn.locate_run_files(f, rn.discover_runs(f)).collect()}
    assert located[(RUN, "model")] == f"{RUN}/results/model_metrics.csv"
    assert located[("free run", "backtest")] == "free run/a/backtest_metrics.csv"


def test_metadata_last_key_wins_and_first_equals_splits(spark):
    lg = RunLogs.of(files(spark, SAMPLE))
    meta = {r["key"]: r["value"] for r in lg.metadata.where(F.col("run_id") == RUN).collect()}
    assert meta == {"a": "3", "c": "x=y", "model": "random_forest"}
    attrs = lg.attributes.where(F.col("run_id") == RUN).first()
    assert attrs["ticker_limit"] == 5 and attrs["model"] == "random_forest"


def test_csv_binds_by_header_and_skips_bad_lines(spark):
    lg = RunLogs.of(files(spark, SAMPLE))
    model = lg.table("model").first()
    assert (model["model"], model["accuracy"], model["test_rows"], model["f1"]) == ("rf", 0.5, 10, None)
    stages = {r["stage"]: r for r in lg.table("stage").collect()}
    assert stages["train"]["runtime_seconds"] == 12 and stages["total_pipeline"]["runtime_seconds"] is None
    assert stages["train"]["run_id"] == RUN and stages["train"]["ticker_limit"] == 5


def test_summary_counts_every_kind(spark, tmp_path):
    from tidemark.plans.runs import run_summary
    counts = {r["result_kind"]: (r["rows"], r["runs"]) for r in run_summary(files(spark, SAMPLE), str(tmp_path)).collect()}
    assert counts == {"model": (1, 1), "backtest": (1, 1), "benchmark": (0, 0), "stage": (2, 1)}


def test_runs_of_a_folder_side_by_side(spark, tmp_path):
    root = tmp_path / "bob's runs"
    # Made-up run files.
    extra = [("second/model_metrics.csv", "model,accuracy\na,0.2\na,0.4\n,0.9\n"), ("second/backtest_metrics.csv", "strategy,sharpe_ratio\nmodel_long_cash,2\nequal_weight_buy_hold,9\n"),
             ("second/stage_times.csv", "run_id,stage,runtime_seconds\nother,total_pipeline,30\nother,total_pipeline,\nother,train,5\n")]
    for path, content in SAMPLE + extra:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content or "")
    rows = compare_run_folder(spark, str(root)).collect()
    got = {(r["run_id"], r["model"]): r for r in rows}
    assert len(got) == len(rows) and set(got) == {(RUN, "rf"), ("free run", None), ("second", "a"), ("second", None)}
    assert got["second", "a"][:] == ("second", "a", None, pytest.approx(0.3), None, None, None, 2.0, None, 30.0)
    assert got["second", None]["accuracy"] == 0.9 and got[RUN, "rf"]["ticker_limit"] == 5 and got[RUN, "rf"]["runtime_seconds"] is None
    assert got["free run", None]["sharpe_ratio"] is None


def test_run_files_are_not_scanned_again_by_the_tables(spark, tmp_path):
    files(spark, SAMPLE).write.parquet(str(tmp_path / "run_files_source"))
    logs = RunLogs.of(spark.read.parquet(str(tmp_path / "run_files_source")))
    for kind in ("model", "stage"):
        assert not any("run_files_source" in f for f in logs.table(kind).inputFiles())


def test_latest_metrics_across_a_clock_change(spark):
    rows = [("m", f"2024-03-10T{t}", "r", "f", None, None, None, None, None) for t in ("02:50:00", "03:10:00", "01:00:00", "3:55:00")]
    table = spark.createDataFrame(rows, "model string, timestamp_utc string, run_id string, source_file string, split_date string, test_rows long, accuracy double, f1 double, area_under_roc double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rn.latest_model_metrics(table).first()["timestamp_utc"] == "2024-03-10T03:10:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
