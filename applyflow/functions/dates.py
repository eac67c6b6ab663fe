"""Date expressions: ages, staleness bands and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from applyflow.schema import KNOWN_STATUSES

# Staleness thresholds in days for applications still at Applied.
WARNING_DAYS = 14
CRITICAL_DAYS = 21


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def days_since(as_of: dt.date, date_col: Column | str = "date_applied") -> Column:
    """Whole days from the date to ``as_of``; negative for later dates, 0 for NULL."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.coalesce(F.datediff(F.lit(as_of), c), F.lit(0))


def stale_level(status: Column, age: Column) -> Column:
    """'critical' from 21 days, 'warning' from 14, for status exactly Applied."""
    applied = status == F.lit("Applied")
    return (
        F.when(applied & (age >= CRITICAL_DAYS), F.lit("critical"))
        .when(applied & (age >= WARNING_DAYS), F.lit("warning"))
        .otherwise(F.lit("none"))
    )


def display_status(status: Column) -> Column:
    """The status shown to users: a known status as is, anything else Withdrawn."""
    return F.when(status.isin(*KNOWN_STATUSES), status).otherwise(F.lit("Withdrawn"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """A DATE from text that is exactly ``yyyy-MM-dd`` naming a real day (years 0001-9999), else NULL."""
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def week_label(col: Column) -> Column:
    """English abbreviated month and two-digit day, e.g. 'Dec 22'."""
    return F.date_format(col, "MMM dd")


def month_label(col: Column) -> Column:
    """English abbreviated month and four-digit year, e.g. 'Mar 2023'."""
    return F.date_format(col, "MMM yyyy")
