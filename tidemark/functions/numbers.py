"""Null-safe numeric expressions.

The session may run with ANSI mode on, where a bad cast or a division by zero
raises.  Indicators must instead give NULL for a missing operand, a zero
divisor or an unparseable number, so every cast and division here uses the
``try_*`` forms.  NaN is treated as "no observation" and turned into NULL
before any fill or aggregate sees it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: Column | str) -> Column:
    """DOUBLE with NaN turned into NULL."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


#: Decimal numbers, with or without an exponent.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def text_to_double(c: Column | str) -> Column:
    """Text (a JSON number or quoted number) -> DOUBLE; NULL unless it is a decimal number.

    A plain cast would also take ``12d``, ``0x1p3`` or ``Infinity`` for numbers.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den``; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num), _col(den))


def pct_change(value: Column | str, previous: Column | str) -> Column:
    """Relative change ``(value - previous) / previous`` as a fraction."""
    value, previous = _col(value), _col(previous)
    return F.try_divide(value - previous, previous)
