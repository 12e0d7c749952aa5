"""Calendar buckets of instants, computed in UTC whatever the session time zone.

Spark renders and truncates ``timestamp`` values in the session time zone.  The
reports here bucket by UTC hour, day and month, so the buckets are derived from
epoch microseconds instead, which keeps them stable across deployments.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR).cast("long") * _MICROS_PER_HOUR)


def utc_hour_end(ts: Column | str) -> Column:
    """End (exclusive) of the UTC hour containing ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros((F.floor(micros / _MICROS_PER_HOUR).cast("long") + 1) * _MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of ``ts``."""
    return month_start(utc_date(ts))
