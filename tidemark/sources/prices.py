"""Stored price tables: read with fallback and validation, write as Parquet and CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null

PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]
VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
REQUIRED_PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names every one of them."""

    def __init__(self, what: str, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"{what} is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> DataFrame:
    """Fail, naming all of them, when required columns are absent (no job runs)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(what, missing)
    return df


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else getattr(err, "getErrorClass", lambda: None)()
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def _read_one(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").lower().endswith(".parquet"):
        return spark.read.parquet(path)
    # Every CSV field arrives as text and is cast below: no inference pass.  A record is one line, so a large file is
    # read by several tasks; the writer below escapes line breaks.
    raw = spark.read.options(header=True, inferSchema=False, escape='"').csv(path)
    return raw.select(*[_line_breaks_restored(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def _line_breaks_escaped(text: Column) -> Column:
    r"""Line breaks as ``\n`` and ``\r``, backslashes doubled."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _line_breaks_restored(text: Column) -> Column:
    restored = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(F.split(text, r"\\\\"), restored), "\\")).otherwise(text)


def read_first_existing(spark: SparkSession, candidates: Sequence[str]) -> tuple[str, DataFrame]:
    """Read the first candidate path that exists.

    Only a missing path moves on to the next candidate; any other read error
    (a corrupt file, a bad schema) is raised.
    """
    last_error: AnalysisException | None = None
    for path in candidates:
        try:
            return path, _read_one(spark, path)
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            last_error = err
    raise FileNotFoundError(f"none of the candidate price paths exists: {list(candidates)}") from last_error


def coerce_prices(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Lower-case names, validate, cast and drop rows lacking date, ticker or close.

    ``date`` becomes a calendar date, ``ticker`` upper case and the six values
    doubles (NaN as null).  An absent ``adj_close`` column becomes a copy of
    ``close``; null ``adj_close`` values are kept.  With ``strict`` a value
    that does not parse fails the job instead of becoming null.
    """
    df = raw.toDF(*[c.strip().lower() for c in raw.columns])
    require_columns(df, REQUIRED_PRICE_COLUMNS, "price table")
    if "adj_close" not in df.columns:
        df = df.withColumn("adj_close", F.col("close"))

    def to_double(name: str):
        c = F.col(name).cast("double") if strict else F.col(name).try_cast("double")
        return nan_to_null(c)

    date = F.to_date("date") if strict else F.col("date").try_cast("date")
    out = df.select(
        date.alias("date"),
        F.upper(F.col("ticker").cast("string")).alias("ticker"),
        *[to_double(c).alias(c) for c in VALUE_COLUMNS],
    )
    return out.dropna(subset=["date", "ticker", "close"])


def read_prices(spark: SparkSession, candidates: Sequence[str] | str, strict: bool = False) -> DataFrame:
    """Load a stored price table from the first existing candidate path.

    A path ending in ``.parquet`` is read as Parquet, any other as CSV with a
    header line.  The result has the price schema
    ``date, ticker, open, high, low, close, adj_close, volume``.
    """
    if isinstance(candidates, str):
        candidates = [candidates]
    _, raw = read_first_existing(spark, candidates)
    return coerce_prices(raw, strict=strict)


def _write_csv(df: DataFrame, path: str) -> None:
    """Text keeps its surrounding spaces and quotes; its line breaks are escaped, so every record is one line."""
    text = {c: _line_breaks_escaped(F.col(f"`{c}`")) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(text).write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def write_prices(prices: DataFrame, parquet_path: str | None = None, csv_path: str | None = None) -> None:
    """Overwrite the price table as Parquet and/or as CSV with a header line."""
    if parquet_path:
        prices.write.mode("overwrite").parquet(parquet_path)
    if csv_path:
        _write_csv(prices, csv_path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrite a small report as CSV with a header line."""
    _write_csv(df, path)
