"""Column expressions shared by the operators."""

from tidemark.functions.dates import iso_date, month_start, utc_day, utc_hour, week_start
from tidemark.functions.numbers import clean_double, pct_change, safe_div, text_to_double

__all__ = [
    "clean_double",
    "iso_date",
    "month_start",
    "pct_change",
    "safe_div",
    "text_to_double",
    "utc_day",
    "utc_hour",
    "week_start",
]
