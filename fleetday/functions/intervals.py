"""Rental intervals: a reservation rents every day from pickup (included)
to return (excluded).  A missing date, or a return on or before pickup,
rents no day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetday.schemas import DAY_TEXT_FORMAT


def rental_days(pickup: Column, ret: Column) -> Column:
    """Signed days from pickup to return; null when either date is null."""
    return F.datediff(ret, pickup)


def rents_days(pickup: Column, ret: Column) -> Column:
    """True when the interval rents at least one day."""
    return pickup.isNotNull() & ret.isNotNull() & (ret > pickup)


def rented_days(pickup: Column, ret: Column) -> Column:
    """The rented days in ascending order; an empty array when none.

    ``sequence`` is guarded: unguarded it would count backwards for reversed
    intervals.
    """
    return F.when(
        rents_days(pickup, ret),
        F.sequence(pickup, F.date_sub(ret, 1)),
    ).otherwise(F.array().cast("array<date>"))


def day_text(day: Column) -> Column:
    """A day as midnight text, 'yyyy-MM-dd 00:00:00'."""
    return F.date_format(day, DAY_TEXT_FORMAT)


def rented_day_texts(pickup: Column, ret: Column) -> Column:
    """The rented days as midnight text, ready for expansion."""
    return F.transform(rented_days(pickup, ret), day_text)


def day_from_text(text: Column) -> Column:
    """Parse midnight text back to a date."""
    return F.try_to_date(text, DAY_TEXT_FORMAT)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant (the session zone is UTC)."""
    return F.to_date(ts)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def iso_week_start(day: Column) -> Column:
    """The Monday starting the ISO week of ``day``."""
    return F.to_date(F.date_trunc("week", day))
