"""Null-, text- and number-cleaning expressions.

All of these are plain Catalyst expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab to carriage return, space, next
# line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  Spark's ``trim`` only removes the ASCII space.
WHITE_SPACE_CODE_POINTS = (
    [*range(0x0009, 0x000E), 0x0020, 0x0085, 0x00A0, 0x1680, *range(0x2000, 0x200B),
     0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE = "".join(chr(c) for c in WHITE_SPACE_CODE_POINTS)


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, ...).

    A character-set trim, not a regular expression: it scans only the ends.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def normalize_ticker(c: str | Column) -> Column:
    """Trimmed, upper-cased ticker; an empty result becomes null."""
    cleaned = F.upper(strip_white_space(c))
    return F.when(cleaned != "", cleaned)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def trunc_to_long(c: str | Column) -> Column:
    """Truncate a double toward zero; null, NaN and out-of-range give null."""
    return col_of(c).try_cast("long")


def is_missing_number(c: str | Column) -> Column:
    """True when a double is null or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)
