"""Shared job plumbing."""

from __future__ import annotations

import functools

from fleetday.session import use_utc


def job(fn):
    """Mark a job entry point: pins the session zone to UTC before planning."""

    @functools.wraps(fn)
    def wrapper(spark, data_dir, *args, **kwargs):
        use_utc(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return wrapper
