"""Physical plans: pruned scans, no Python evaluation, and exchange counts."""

from __future__ import annotations

from tidemark.plans import backtest, features, prices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan_is_jvm_only_with_two_exchanges(spark, sf001):
    plan = plan_text(features.feature_table(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One exchange for the (ticker, date) dedupe, one for the ticker window.
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(prices.approx_distinct_tickers_by_day(spark, sf001))
    assert "ReadSchema: struct<ticker:string,bar_time:timestamp_ntz,close:double>" in plan


def test_backtest_plan_has_no_python(spark, sf001):
    plan = plan_text(backtest.strategy_summary(spark, sf001))
    assert "EvalPython" not in plan


def test_date_range_reaches_the_scan(spark, sf001):
    plan = plan_text(prices.select_date_range(spark, sf001, "2020-01-01", "2021-01-01"))
    assert "PushedFilters: [IsNotNull(bar_time), GreaterThanOrEqual(bar_time," in plan


def test_date_range_at_the_scan_equals_filtering_the_panel(spark, sf001):
    from pyspark.sql import functions as F
    got = prices.select_date_range(spark, sf001, "2020-01-01", "2021-01-01")
    want = prices.panel(spark, sf001).where((F.col("date") >= "2020-01-01") & (F.col("date") < "2021-01-01"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_dedupe_combines_map_side_before_the_shuffle(spark, sf001):
    plan = plan_text(prices.clean_price_panel(spark, sf001))
    partial = plan.index("partial_max(struct(bar_time")
    exchange = plan.index("Exchange hashpartitioning(ticker")
    # The printed plan lists parents first: the exchange sits above the partial aggregate.
    assert exchange < partial
