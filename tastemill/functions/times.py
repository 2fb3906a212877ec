"""Time conversions that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, floor, lit, make_dt_interval, pmod

_SECONDS_PER_DAY = 86_400


def to_local_timestamp(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to local time in ``time_zone``, as a ``timestamp_ntz``."""
    days = floor(epoch_seconds / _SECONDS_PER_DAY).cast("int")
    elapsed = make_dt_interval(days=days, secs=pmod(epoch_seconds, _SECONDS_PER_DAY))
    utc_timestamp = lit("1970-01-01").cast("timestamp_ntz") + elapsed
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
