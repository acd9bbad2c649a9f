"""Collects the reference SQL of every query that plain SQL can state.

Each ``<QUERY>_SQL`` constant in the ``*_sql`` modules beside the plans is
DuckDB SQL over views named after the input tables; tests run it and compare
its rows with the Spark query of the same name.
"""

from __future__ import annotations

from tidemark.plans import backtest_sql, features_sql, prices_sql, runs_sql, universe_sql

SQL_MODULES = (prices_sql, features_sql, universe_sql, backtest_sql, runs_sql)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query with reference SQL."""
    out: dict[str, str] = {}
    for module in SQL_MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str) and name.isupper():
                out[name[: -len("_SQL")].lower()] = value
    return out
