"""The pricing rules of the ride service as column expressions.

The rules take their rates from the ``hour_rules`` and ``rate_card`` tables, joined onto the
rides beforehand, so a new tariff is new table rows rather than new code. Each rule returns
null when an input is null: ``greatest`` and ``least`` skip nulls, and without that guard a
missing input would silently become the minimum fare or the surge cap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridepulse.functions.core import rnd

AVERAGE_SPEED_KMH = 30.0  # average city speed behind ride times and ETAs
DISTANCE_RATE = 1.2  # euros per surged km
TIME_RATE = 0.30  # euros per ride minute
MINIMUM_FARE = 4.0
SURGE_CAP = 3.5
NO_SUPPLY_RATIO = 5.0  # demand/supply ratio assumed when no driver is available


def _col(c) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, (int, float)):
        return F.lit(float(c))
    return c


def traffic_multiplier(low, high, position=0.5) -> Column:
    """Traffic delay multiplier at ``position`` (0 to 1) within the hour's traffic range."""
    lo, hi = _col(low), _col(high)
    return rnd(lo + (hi - lo) * _col(position), 2)


def surge_multiplier(demand, supply, surge_base, jitter=1.0, floor: float | None = None) -> Column:
    """Surge from demand against supply: rnd(min(base + (ratio - 1) * jitter, 3.5), 2).

    ratio is demand / supply, or 5.0 when supply is not positive. There is no floor unless one
    is given, so a quiet market can price below 1.
    """
    d, s, base = _col(demand).cast("double"), _col(supply).cast("double"), _col(surge_base)
    ratio = F.when(s > 0, d / s).when(s.isNotNull(), F.lit(NO_SUPPLY_RATIO))
    raw = base + (ratio - 1.0) * _col(jitter)
    capped = F.when(raw.isNotNull(), F.least(raw, F.lit(SURGE_CAP)))
    if floor is not None:
        capped = F.when(capped.isNotNull(), F.greatest(capped, F.lit(float(floor))))
    return rnd(capped, 2)


def ride_minutes(km, traffic=1.0) -> Column:
    """Minutes to drive ``km`` at the average city speed times the traffic multiplier, 1 decimal."""
    return rnd(_col(km) / AVERAGE_SPEED_KMH * _col(traffic) * 60.0, 1)


def fare(base_fare, base_supplement, trip_km, surge, distance_multiplier, pickup_km, ride_min,
         time_factor) -> Column:
    """Fare in euros: base + supplement + surged distance charge + pickup fee + time charge.

    Surge scales only the distance charge; the total is at least the minimum fare.
    """
    total = (
        _col(base_fare)
        + _col(base_supplement)
        + _col(trip_km) * DISTANCE_RATE * _col(surge) * _col(distance_multiplier)
        + _col(pickup_km)
        + _col(ride_min) * TIME_RATE * _col(time_factor)
    )
    return rnd(F.when(total.isNotNull(), F.greatest(total, F.lit(MINIMUM_FARE))), 2)


def clamp_rating(rating, lo: float = 3.0, hi: float = 5.0) -> Column:
    """Rating at 2 decimals clamped to [lo, hi]; NaN and null give null."""
    r = rnd(F.nanvl(_col(rating).cast("double"), F.lit(None).cast("double")), 2)
    return F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(lo)), F.lit(hi)))
