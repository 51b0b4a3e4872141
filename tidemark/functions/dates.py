"""Date expressions.

Observation dates arrive as text.  Only text written exactly ``yyyy-MM-dd``
that names a real calendar day is a date; everything else (``n/d``,
``31/12/2024``, ``2024-02-30``, empty text) becomes NULL and is dropped by the
conform step instead of seeding the forward fill.

Timestamps of the landing and fetch logs are instants.  Calendar days and hours
are taken in UTC from the epoch seconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Text -> DATE when it is exactly ``yyyy-MM-dd`` and a real day, else NULL.

    A cast reads such text several times faster than a date format does.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a DATE."""
    return F.trunc(_col(c), "month")


def week_start(c: Column | str) -> Column:
    """Monday of the Monday-to-Sunday week holding a DATE."""
    return F.date_trunc("week", _col(c)).cast("date")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (DATE columns)."""
    return F.datediff(_col(later), _col(earlier))
