"""Parsing of vendor text fields into typed values.

Everything is a built-in expression: a regular expression decides whether
the trimmed text has an accepted layout, and a ``try_`` conversion rejects
impossible values (a 30th of February, a volume beyond 64 bits) as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Accepted date layouts: (pattern of the trimmed text, parse format of its
#: first ten or eight characters).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00:00$", "yyyy-MM-dd"),
]
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip(c: str | Column) -> Column:
    """Text without leading and trailing white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def norm_symbol(c: str | Column) -> Column:
    """Symbol codes compare trimmed and lower-cased."""
    return F.lower(strip(c))


def parse_date(c: str | Column) -> Column:
    """A date in one of :data:`DATE_LAYOUTS`, else null."""
    t = strip(c)
    expr = None
    for pattern, fmt in DATE_LAYOUTS:
        value = F.try_to_date(F.substring(t, 1, len(fmt)) if "00:00:00" in pattern else t, fmt)
        expr = F.when(t.rlike(pattern), value) if expr is None else expr.when(t.rlike(pattern), value)
    return expr


def parse_double(c: str | Column) -> Column:
    """A plain decimal (sign, digits, optional fraction) as a double, else null."""
    t = strip(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_long(c: str | Column) -> Column:
    """A whole number within 64 bits, else null."""
    t = strip(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
