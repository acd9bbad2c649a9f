"""Column expressions shared by the operators (all built-in Spark functions)."""

from tidemark.functions.columns import (
    nan_to_null,
    normalize_ticker,
    strip_white_space,
    trunc_to_long,
)

__all__ = ["nan_to_null", "normalize_ticker", "strip_white_space", "trunc_to_long"]
