"""Column expressions shared by the cleaning jobs and the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A run of characters that are neither Unicode letters nor decimal digits, at the
# start of a value and followed by a letter or digit.
LEADING_SYMBOLS = r"^[^\p{L}\p{Nd}]+([\p{L}\p{Nd}])"
HAS_LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove U+0020 at both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def capitalize_first(c: ColumnOrName) -> Column:
    """Trim spaces, upper-case the first character and lower-case the rest.

    Unlike ``initcap`` only the first character of the whole value is capitalised.
    """
    t = trim_spaces(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def strip_leading_symbols(c: ColumnOrName) -> Column:
    """Drop the leading non-letter, non-digit run, then trim spaces.

    A value without any letter or digit is only trimmed.
    """
    return trim_spaces(F.regexp_replace(_col(c), LEADING_SYMBOLS, "$1"))


def starts_with_symbol(c: ColumnOrName) -> Column:
    """True for a value that holds a letter or digit but does not start with one."""
    v = _col(c)
    return v.rlike(HAS_LETTER_OR_DIGIT) & ~v.rlike(r"^[\p{L}\p{Nd}]")


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a wall-clock time, independent of any time zone.

    ``lit(datetime)`` would pass through the process and session time zones and
    shift the value when they differ.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, negative when earlier."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def months_between_calendar(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month starts crossed from ``start`` to ``end``, ignoring the day of month."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def year_month(c: ColumnOrName) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def exact_ratio(num: ColumnOrName, den: ColumnOrName, scale: int = 2, precision: int = 10,
                factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero, in decimal arithmetic.

    Money and counts are widened to ``decimal(22,2)``, so the quotient keeps at
    least 14 fractional digits before the one rounding step (a double would
    round twice).  A zero denominator gives NULL.
    """
    n = _col(num).cast("decimal(22,2)")
    if factor != 1:
        n = (n * F.lit(factor)).cast("decimal(24,2)")
    d = _col(den).cast("decimal(22,2)")
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def trunc_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Integer mean truncated toward zero, like an integer AVG in SQL: -1 and -2 give -1."""
    t, n = _col(total).cast("long"), _col(count).cast("long")
    whole = (t - t % n).cast("decimal(20,0)")  # a multiple of the count, so the quotient is exact
    return F.when(n > 0, (whole / n.cast("decimal(18,0)")).cast("int"))


def band(c: ColumnOrName, bands: list[tuple[Column, str]], otherwise: str) -> Column:
    """First matching condition wins, as a searched CASE."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)
