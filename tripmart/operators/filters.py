"""Row filters on trips. All are plain predicates, so Catalyst pushes them into the scan."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_date(day: str | _dt.date) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(str(day))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not NULL (an empty string is kept)."""
    return df.where(F.col(column).isNotNull())


def midnight(day: str | _dt.date):
    """Midnight of ``day`` as a wall-clock literal (no time zone is involved)."""
    return F.lit(f"{_as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")


def at_instant(df: DataFrame, day: str | _dt.date, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows whose timestamp equals midnight of ``day`` exactly.

    This is what comparing a timestamp with a date literal does: the literal is midnight, so any
    later time of the day does not match.
    """
    return df.where(F.col(ts) == midnight(day))


def on_day(df: DataFrame, day: str | _dt.date, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows whose timestamp falls on calendar ``day``: a half-open range, so it stays sargable."""
    d = _as_date(day)
    return df.where((F.col(ts) >= midnight(d)) & (F.col(ts) < midnight(d + _dt.timedelta(days=1))))
