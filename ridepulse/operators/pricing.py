"""The tariff as table jobs: rate-card lookup, traffic, ride times, fares, ratings, and the
full pricing of raw ride requests from observed positions and market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import bucket_start, measure, rnd
from ridepulse.functions.geo import ellipsoid_km
from ridepulse.functions.tariff import clamp_rating, fare, ride_minutes, traffic_multiplier
from ridepulse.operators.asof import ASOF_BUCKET, ride_driver_position
from ridepulse.operators.drivers import flatten_roster, roster_names
from ridepulse.operators.market import MARKET_WINDOW_MINUTES, hour_rule_table, market_conditions, observed_surge
from ridepulse.operators.rides import PARSED_RIDES_SQL, with_event_time
from ridepulse.schemas import RIDE_COLUMNS, RIDE_SCHEMA


def attach_rate_card(rides: DataFrame, card: DataFrame) -> DataFrame:
    """Rides with their vehicle type's multiplier, base supplement and time factor (or nulls).

    The card has one row per vehicle type; Spark broadcasts it from its measured size.
    """
    rates = card.select("vehicle_type", "distance_multiplier", "base_supplement", "time_factor")
    return rides.join(rates, "vehicle_type", "left")


def rides_with_rate_card(rides: DataFrame, card: DataFrame) -> DataFrame:
    return attach_rate_card(rides.select("request_id", "vehicle_type"), card).select(
        "request_id", "vehicle_type", "distance_multiplier", "base_supplement", "time_factor")


RIDES_WITH_RATE_CARD_SQL = """SELECT r.request_id, r.vehicle_type, c.distance_multiplier, c.base_supplement,
  c.time_factor FROM rides r LEFT JOIN rate_card c ON c.vehicle_type = r.vehicle_type"""


def attach_hour_rules(rides: DataFrame, hour_rules: DataFrame) -> DataFrame:
    """Rides (with ``hour``) joined to their hour's rules; the rule table is at most 24 rows."""
    return rides.join(hour_rule_table(hour_rules), "hour", "left")


def traffic_levels(rides: DataFrame, hour_rules: DataFrame, position: float = 0.5) -> DataFrame:
    """request_id, hour and the traffic multiplier at ``position`` in the hour's range."""
    timed = with_event_time(rides.select("request_id", "timestamp"))
    return attach_hour_rules(timed, hour_rules).select(
        "request_id", "hour",
        traffic_multiplier("traffic_low", "traffic_high", position).alias("traffic"))


TRAFFIC_LEVELS_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT r.request_id, r.hour,
  floor((h.traffic_low + (h.traffic_high - h.traffic_low) * 0.5) * 100 + 0.5) / 100 AS traffic
FROM timed_rides r LEFT JOIN hour_rules h ON h.hour = r.hour"""


def ride_times(rides: DataFrame) -> DataFrame:
    """Ride minutes with traffic and pickup ETA without, from stored distances at 30 km/h."""
    return rides.select(
        "request_id",
        ride_minutes(measure("distance_km"), measure("traffic_delay_multiplier")).alias("ride_time_min"),
        ride_minutes(measure("pickup_distance_km")).alias("eta_min"),
    )


def _r(c: str, n: int) -> str:
    """DuckDB text of rnd(c, n) in doubles (plain decimal literals would be DECIMAL there)."""
    return f"(floor(CAST({c} AS DOUBLE) * 1e{n} + 5e-1) / 1e{n})"


RIDE_TIMES_SQL = f"""SELECT request_id,
  {_r(f"{_r('distance_km', 2)} / 3e1 * {_r('traffic_delay_multiplier', 2)} * 6e1", 1)} AS ride_time_min,
  {_r(f"{_r('pickup_distance_km', 2)} / 3e1 * 6e1", 1)} AS eta_min
FROM rides"""


def with_tariff_fare(rides: DataFrame, card: DataFrame, hour_rules: DataFrame) -> DataFrame:
    """Rides with ``fare``: the tariff applied to their own stored distance, surge, pickup and
    ride time; null for an unknown vehicle type or an unparseable time."""
    timed = with_event_time(rides)
    priced = attach_rate_card(attach_hour_rules(timed, hour_rules), card)
    return priced.withColumn(
        "fare",
        fare("base_fare", "base_supplement", measure("distance_km"), measure("surge_multiplier"),
             "distance_multiplier", measure("pickup_distance_km"), measure("estimated_ride_time_min"),
             "time_factor"),
    )


def fares(rides: DataFrame, card: DataFrame, hour_rules: DataFrame) -> DataFrame:
    """request_id and its tariff fare."""
    return with_tariff_fare(rides, card, hour_rules).select("request_id", "fare")


_FARE_TOTAL_SQL = (f"h.base_fare + c.base_supplement + {_r('distance_km', 2)} * 12e-1 * {_r('surge_multiplier', 2)}"
                   f" * c.distance_multiplier + {_r('pickup_distance_km', 2)} + {_r('estimated_ride_time_min', 1)}"
                   f" * 3e-1 * c.time_factor")
FARES_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT r.request_id,
  CASE WHEN ({_FARE_TOTAL_SQL}) IS NULL THEN NULL ELSE {_r(f"greatest({_FARE_TOTAL_SQL}, 4e0)", 2)} END AS fare
FROM timed_rides r LEFT JOIN hour_rules h ON h.hour = r.hour
LEFT JOIN rate_card c ON c.vehicle_type = r.vehicle_type"""


def clamp_ratings(rides: DataFrame, lo: float = 3.0, hi: float = 5.0) -> DataFrame:
    """request_id and the rating at 2 decimals clamped to [lo, hi]; NaN gives null."""
    return rides.select("request_id", clamp_rating("driver_rating_given", lo, hi).alias("rating"))


CLAMP_RATINGS_SQL = f"""SELECT request_id,
  CASE WHEN (CAST(driver_rating_given AS VARCHAR) IN ('nan', '-nan')) THEN NULL
       ELSE least(greatest({_r('driver_rating_given', 2)}, 3e0), 5e0) END AS rating FROM rides"""


REQUEST_COLUMNS = ["request_id", "passenger_id", "passenger_name", "driver_name", "pickup_latitude",
                   "pickup_longitude", "destination_latitude", "destination_longitude", "timestamp",
                   "vehicle_type", "payment_method", "driver_rating_given"]


def price_rides(requests: DataFrame, updates: DataFrame, roster: DataFrame, card: DataFrame,
                hour_rules: DataFrame, traffic_position: float = 0.5, surge_jitter: float = 1.0,
                bucket: str = ASOF_BUCKET) -> DataFrame:
    """Raw ride requests priced into the 19-field ride record, as one plan.

    Steps: the driver's last position before the request (as-of join), falling back to the
    roster position when the name is unique there; the observed market and surge of the
    request's 15-minute window; the hour's traffic; trip and pickup distances; ride time and
    pickup ETA; the fare; the rating clamped to 3-5. The fare uses unrounded distances with
    rounded traffic, surge and ride time; stored distances are rounded afterwards. Rides with no
    known driver position or an unparseable time get null pickup distance, ETA and fare.
    """
    timed = with_event_time(requests.select(*REQUEST_COLUMNS))
    positioned = ride_driver_position(timed, updates, bucket,
                                      keep=[c for c in REQUEST_COLUMNS if c not in ("request_id", "driver_name")]
                                      + ["hour"])
    homes = (
        roster_names(roster).where(F.col("holders") == 1)
        .join(flatten_roster(roster).select("driver_id", "latitude", "longitude"),
              F.col("only_id") == F.col("driver_id"))
        .select("driver_name", F.col("latitude").alias("home_lat"), F.col("longitude").alias("home_lon"))
    )
    with_home = positioned.join(homes, "driver_name", "left")
    drv_lat = F.coalesce("driver_latitude", "home_lat")
    drv_lon = F.coalesce("driver_longitude", "home_lon")

    # one surge row per 15-minute window: small, joined on the window start
    surge = observed_surge(market_conditions(timed, updates), hour_rules, surge_jitter).select(
        "window_start", F.col("surge_multiplier").alias("surge"))
    rules = hour_rule_table(hour_rules)

    priced = (
        with_home.withColumn("window_start", bucket_start("event_time", MARKET_WINDOW_MINUTES))
        .join(surge, "window_start", "left")
        .join(rules, "hour", "left")
        .transform(lambda df: attach_rate_card(df, card))
        .withColumn("traffic", traffic_multiplier("traffic_low", "traffic_high", traffic_position))
        .withColumn("trip_km", ellipsoid_km("pickup_latitude", "pickup_longitude",
                                            "destination_latitude", "destination_longitude"))
        .withColumn("pickup_km", ellipsoid_km(drv_lat, drv_lon, "pickup_latitude", "pickup_longitude"))
        .withColumn("ride_min", ride_minutes("trip_km", "traffic"))
        .withColumn("eta_min", ride_minutes("pickup_km"))
        .withColumn("fare", fare("base_fare", "base_supplement", "trip_km", "surge", "distance_multiplier",
                                 "pickup_km", "ride_min", "time_factor"))
    )
    out = priced.select(
        "request_id", "passenger_id", "passenger_name", "driver_name", "pickup_latitude", "pickup_longitude",
        "destination_latitude", "destination_longitude", "timestamp", "vehicle_type",
        F.col("surge").alias("surge_multiplier"),
        F.col("traffic").alias("traffic_delay_multiplier"),
        rnd("pickup_km", 2).alias("pickup_distance_km"),
        F.col("eta_min").alias("pickup_eta_min"),
        rnd("trip_km", 2).alias("distance_km"),
        F.col("ride_min").alias("estimated_ride_time_min"),
        F.col("fare").alias("fare_euros"),
        "payment_method",
        clamp_rating("driver_rating_given").alias("driver_rating_given"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RIDE_SCHEMA.fields])


# What the ride record must have; a ride without a driver has null there, one without a rating NaN.
REQUIRED_FIELDS = [c for c in RIDE_COLUMNS if c not in ("driver_name", "driver_rating_given")]


def publishable(priced: DataFrame) -> DataFrame:
    """Priced rides that the ride record can carry. A ride without a rating has NaN there."""
    rating = F.coalesce(F.col("driver_rating_given"), F.lit(float("nan")).cast("float"))
    return priced.dropna(subset=REQUIRED_FIELDS).withColumn("driver_rating_given", rating)


def held_back(priced: DataFrame) -> DataFrame:
    """The other priced rides: request_id and ``missing``, the fields that pricing could not fill."""
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS])
    return priced.select("request_id", missing.alias("missing")).where("missing != ''")
