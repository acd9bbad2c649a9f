"""Structured Streaming jobs that keep the price table, the feature table and
the position ledger current while inputs arrive."""
