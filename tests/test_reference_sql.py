"""Every query with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tidemark.plans import backtest, features, models, prices, runs, universe
from tidemark.plans.oracle import oracle_queries

PLAN_MODULES = (prices, features, models, backtest, universe, runs)
SQL = oracle_queries()


def query_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = query_function(name)(spark, data_dir)
    want = duckdb_rows(SQL[name], data_dir)
    assert_same_rows(got, want)
