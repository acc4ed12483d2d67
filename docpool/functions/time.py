"""Calendar days and months of UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def in_utc_month(ts: Column, month: dt.date) -> Column:
    """True in the UTC month that starts on ``month``. A plain range, so a Parquet scan skips row groups outside it."""
    following = (month + dt.timedelta(days=31)).replace(day=1)
    start, end = (F.lit(dt.datetime(d.year, d.month, 1, tzinfo=dt.timezone.utc)) for d in (month, following))
    return (ts >= start) & (ts < end)
