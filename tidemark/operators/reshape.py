"""Wide vendor frames to long price rows.

A wide frame has one row per date and, per ticker, a group of price fields.
Groups are struct columns: either one struct per ticker holding the fields
(ticker outer) or one struct per field holding the tickers (field outer).
The level that holds tickers is detected from the names.  Only the requested
tickers' columns are read, a fixed number of groups at a time.

A schema cannot name tens of thousands of tickers, so they may also be the keys
of map columns: one map from tickers to structs of fields (ticker outer), or a
map from tickers to values for each field (field outer).  The plan is then the
same for any number of tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tidemark.functions.columns import strip_white_space
from tidemark.sources.prices import PRICE_COLUMNS, VALUE_COLUMNS


def resolve_date_column(frame: DataFrame) -> str:
    """The bar-date column of a vendor frame: ``date``, else ``datetime``, else the first column."""
    names = {normalize_field_name(c): c for c in frame.columns}
    for wanted in ("date", "datetime"):
        if wanted in names:
            return names[wanted]
    return frame.columns[0]


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; columns absent from a frame are null."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def normalize_field_name(name: str) -> str:
    """'Adj Close' -> 'adj_close': trimmed, lower-cased, spaces to underscores."""
    return name.strip().lower().replace(" ", "_")


GROUPS = 200  # tickers unpivoted by one expression


def _name(ticker: str) -> str:
    return ticker.strip().upper()


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _values(getters: dict[str, str]) -> list[str]:
    """The six values as SQL, from the SQL names of the fields that there are."""
    sources = {"adj_close": getters.get("close", "NULL"), **getters}
    return [f"CAST({sources.get(field, 'NULL')} AS DOUBLE) AS {field}" for field in VALUE_COLUMNS]


def _group(ticker: str, getters: dict[str, str]) -> str:
    """One ticker's row as SQL, from the SQL names of its fields; a frame may have too many tickers for single columns."""
    name = _name(ticker).replace("\\", "\\\\").replace("'", "\\'")
    return f"struct('{name}' AS ticker, {', '.join(_values(getters))})"


def _map_columns(wide: DataFrame, date_col: str) -> dict[str, MapType]:
    return {f.name: f.dataType for f in wide.schema.fields if isinstance(f.dataType, MapType) and f.name != date_col}


def _unpivot_maps(wide: DataFrame, date_col: str) -> DataFrame:
    """Long rows of a frame whose map columns have tickers as keys."""
    maps = _map_columns(wide, date_col)
    first = next(iter(maps))
    if len(maps) == 1 and isinstance(maps[first].valueType, StructType):
        groups = F.col(_quoted(first))
        getters = {normalize_field_name(g.name): f"_group.{_quoted(g.name)}" for g in maps[first].valueType.fields}
    else:
        # Every ticker's values side by side; a field without the ticker counts as null.
        fields = {normalize_field_name(name): name for name in maps if normalize_field_name(name) in VALUE_COLUMNS}
        groups = F.expr("CAST(map() AS MAP<STRING, ARRAY<DOUBLE>>)")
        for i, name in enumerate(fields.values()):
            values = F.coalesce(F.col(_quoted(name)).cast("map<string, double>"), F.expr("CAST(map() AS MAP<STRING, DOUBLE>)"))
            absent = F.array_repeat(F.lit(None).cast("double"), i)
            groups = F.map_zip_with(groups, values, lambda _, done, value: F.concat(F.coalesce(done, absent), F.array(value)))
        getters = {field: f"_group[{i}]" for i, field in enumerate(fields)}
    if not getters.keys() & set(VALUE_COLUMNS):
        raise ValueError("the maps of the wide frame name no price fields, so their keys are not tickers")
    rows = wide.select(F.to_date(F.col(_quoted(date_col))).alias("date"), F.explode(groups).alias("_ticker", "_group"))
    return rows.select("date", F.upper(strip_white_space("_ticker")).alias("ticker"), *map(F.expr, _values(getters)))


def _ticker_columns(wide: DataFrame, date_col: str, tickers: Sequence[str] | None) -> dict[str, dict[str, str]]:
    """For every ticker group of a frame with two header levels, the SQL names of its price fields by their plain names."""
    structs = [f for f in wide.schema.fields if isinstance(f.dataType, StructType) and f.name != date_col]
    outer = [f.name for f in structs]
    inner = sorted({g.name for f in structs for g in f.dataType.fields})
    wanted = {_name(t) for t in tickers or ()}
    found = [len(wanted & {_name(n) for n in level}) for level in (outer, inner)]
    # A ticker may be called LOW or CLOSE, so names decide only if they stand in one level.
    # Otherwise the level with more price fields holds the fields.
    if (found[0] > 0) == (found[1] > 0):
        found = [len({normalize_field_name(n) for n in level} & set(VALUE_COLUMNS)) for level in (inner, outer)]
    if found[0] == found[1]:
        raise ValueError("cannot tell which header level of the wide frame holds tickers; name them in `tickers`")
    cells = [(f.name, g.name, f"{_quoted(f.name)}.{_quoted(g.name)}") for f in structs for g in f.dataType.fields]
    groups: dict[str, dict[str, str]] = {}
    for first, second, value in cells:
        ticker, field = (first, second) if found[0] > found[1] else (second, first)
        if normalize_field_name(field) in VALUE_COLUMNS:
            groups.setdefault(ticker, {})[normalize_field_name(field)] = value
    return groups


def frame_tickers(wide: DataFrame, date_col: str | None = None) -> list[str] | None:
    """The tickers that a frame with two header levels has columns for; None if they are keys of maps."""
    date_col = date_col or resolve_date_column(wide)
    return None if _map_columns(wide, date_col) else sorted({_name(t) for t in _ticker_columns(wide, date_col, None)})


def unpivot_wide_prices(wide: DataFrame, date_col: str | None = None, tickers: Sequence[str] | None = None) -> DataFrame:
    """Long price rows (date, ticker, open, high, low, close, adj_close, volume).

    The date column is ``date_col`` or, by default, the one
    :func:`resolve_date_column` finds; its values are truncated to dates.
    Groups with a null close (ticker absent that day) are dropped.  ``tickers``
    restricts the result; those that the frame lacks are skipped.  A flat
    frame (neither struct nor map columns) holds the fields of a single ticker, named in
    ``tickers``.
    """
    date_col = date_col or resolve_date_column(wide)
    if _map_columns(wide, date_col):
        rows = _unpivot_maps(wide, date_col)
        wanted = F.lit(True) if tickers is None else F.col("ticker").isin([_name(t) for t in tickers])
        return rows.where(F.col("close").isNotNull() & wanted).select(*PRICE_COLUMNS)
    if not any(isinstance(f.dataType, StructType) and f.name != date_col for f in wide.schema.fields):
        if tickers is None or len(tickers) != 1:
            raise ValueError("a flat wide frame must hold exactly one ticker, named in `tickers`")
        getters = {normalize_field_name(c): _quoted(c) for c in wide.columns if c != date_col}
        if not getters.keys() & set(VALUE_COLUMNS):
            raise ValueError("the flat frame has no price fields")
        groups = [_group(tickers[0], getters)]
    else:
        wanted = None if tickers is None else {_name(t) for t in tickers}
        groups = [_group(t, getters) for t, getters in _ticker_columns(wide, date_col, tickers).items()
                  if wanted is None or _name(t) in wanted]
    if not groups:
        return wide.sparkSession.createDataFrame([], "date date, ticker string, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS))
    parts = [wide.select(F.to_date(F.col(f"`{date_col}`")).alias("date"), F.expr(f"inline(array({', '.join(groups[at : at + GROUPS])}))"))
             for at in range(0, len(groups), GROUPS)]
    return union_by_name(parts).where(F.col("close").isNotNull()).select(*PRICE_COLUMNS)
