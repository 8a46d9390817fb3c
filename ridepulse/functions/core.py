"""Column expressions shared by the ride jobs: rounding, NaN handling and request-time parsing.

Everything here is a native Spark expression, so it stays inside whole-stage codegen and runs
the same way on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.schemas import MEASURE_DECIMALS

# A request time parses only in this exact layout: date, 'T', time, optional 1-6 digit fraction.
REQUEST_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, n: int) -> Column:
    """Round half up at ``n`` decimals in doubles: floor(x * 10^n + 0.5) / 10^n.

    Spark's ``round`` and ``bround`` use decimal arithmetic and can differ from this on values
    stored as 32-bit floats, so every rule of the tariff rounds with this function.
    """
    scale = float(10**n)
    return F.floor(_col(c).cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def no_nan(c: Column | str) -> Column:
    """The value as a double, with NaN turned into null so that aggregates skip it."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def measure(name: str) -> Column:
    """A stored 32-bit ride measure read back at its stated decimals, NaN as null."""
    return rnd(no_nan(name), MEASURE_DECIMALS[name])


def parse_request_time(c: Column | str) -> Column:
    """Zone-less request time, or null unless the text is exactly ISO date 'T' time.

    The text must name a real calendar date and time; the fraction is kept to the microsecond.
    """
    text = _col(c)
    return F.when(text.rlike(REQUEST_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def wall_clock(instant: Column | str, zone: str) -> Column:
    """The zone-less local time of an instant in the named zone, whatever the session's zone is."""
    seconds = (F.unix_micros(_col(instant)).cast("decimal(38,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zone-less time to another, as wall clocks count them.

    The times are subtracted as they are. ``timestamp_diff`` would read them in the session's time
    zone and be an hour off across a clock change.
    """
    gap = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    units = (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    parts = [F.extract(F.lit(unit), gap).cast("double") * seconds for unit, seconds in units]
    return parts[0] + parts[1] + parts[2] + parts[3]


def demand_period(hour: Column | str) -> Column:
    """Demand period of an hour of day: rush, night, midday or quiet (null for a null hour)."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.between(6, 9) | h.between(17, 20), "rush")
        .when(h.isin(22, 23, 0, 1), "night")
        .when(h.between(12, 14), "midday")
        .otherwise("quiet")
    )


def bucket_start(ts: Column | str, minutes: int) -> Column:
    """Start of the ``minutes``-long bucket holding a zone-less time, null for a null time.

    Buckets are aligned to the hour (or to midnight for whole-hour sizes) and built from the
    time's own fields, so no time zone is involved. Unlike ``window()``, which filters out
    rows with a null time, this keeps every row.
    """
    t = _col(ts)
    if 60 % minutes == 0:
        minute = (F.floor(F.minute(t) / minutes) * minutes).cast("int")
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))
    if minutes % 60 == 0 and 1440 % minutes == 0:
        hours = minutes // 60
        hour = (F.floor(F.hour(t) / hours) * hours).cast("int")
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), hour, F.lit(0), F.lit(0))
    raise ValueError("bucket size must divide an hour or a day")
