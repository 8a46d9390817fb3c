"""Batch reports over a data folder holding the landed tables (``<data_dir>/<table>.parquet``).

Each job reads what it needs with the declared schema and returns one lazy DataFrame; Spark
prunes the columns each report uses down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridepulse.operators import (
    asof,
    audits,
    collusion,
    dispatch,
    drivers,
    forecast,
    geo,
    market,
    metrics,
    occupancy,
    pricing,
    rides,
    waiting,
)
from ridepulse.sources.tables import read_table


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "driver_updates")


# ------------------------------------------------------------------ ride preparation


def ride_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed request time and hour of day of every ride."""
    return rides.ride_event_time(_rides(spark, data_dir))


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides standardised for analytics: parsed time, measures at their decimals, NaN as null."""
    return rides.clean_rides(_rides(spark, data_dir))


def filter_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard filter with its defaults: every ride whose time parses."""
    return rides.filter_rides(_rides(spark, data_dir))


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride store without replayed landings: one row per request."""
    return rides.dedupe_rides(_rides(spark, data_dir))


def demand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's demand period (rush, night, midday, quiet)."""
    return rides.demand_periods(_rides(spark, data_dir))


def vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle types present in the store, for the dashboard's filter."""
    return rides.vehicle_types(_rides(spark, data_dir))


def preview_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rides by request id, a repeatable quick look."""
    return rides.preview(_rides(spark, data_dir), 20, "request_id")


# ------------------------------------------------------------------ dashboard metrics


def ride_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rides, mean fare and mean pickup ETA."""
    return metrics.ride_kpis(_rides(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of day."""
    return metrics.peak_hour(_rides(spark, data_dir))


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, mean ETA, fare and traffic per hour of day: the flagship report."""
    return metrics.hourly_metrics(_rides(spark, data_dir))


def demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests per hour of day."""
    return metrics.demand_by_hour(_rides(spark, data_dir))


def rating_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating given per hour of day."""
    return metrics.rating_by_hour(_rides(spark, data_dir))


def ride_durations_by_hour_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride minutes and distances per hour of day and vehicle type."""
    return metrics.ride_durations_by_hour_vehicle(_rides(spark, data_dir))


def supply_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows per shift start hour, as the dashboard counts supply."""
    return metrics.supply_by_shift(_updates(spark, data_dir))


def demand_vs_shift_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour against update rows of shifts starting then."""
    return metrics.demand_vs_shift_starts(_rides(spark, data_dir), _updates(spark, data_dir))


def demand_vs_drivers_on_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour against distinct roster drivers on shift, and the gap."""
    return metrics.demand_vs_drivers_on_shift(_rides(spark, data_dir), read_table(spark, data_dir, "drivers"))


# ------------------------------------------------------------------ drivers


def driver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides served and mean distance, duration and rating per driver name."""
    return drivers.driver_workload(_rides(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest drivers."""
    return drivers.top_drivers(_rides(spark, data_dir), 10)


def driver_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top drivers' mean distance and duration in long form."""
    return drivers.driver_metrics_long(drivers.top_drivers(_rides(spark, data_dir), 10))


def driver_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top drivers' mean rating and gauge band."""
    return drivers.driver_rating_bands(drivers.top_drivers(_rides(spark, data_dir), 10))


def rides_with_driver_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's roster driver_id where its driver name is unique in the roster."""
    return drivers.rides_with_driver_id(_rides(spark, data_dir), read_table(spark, data_dir, "drivers"))


def ride_driver_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's driver position last reported before the request."""
    return asof.ride_driver_position(_rides(spark, data_dir), _updates(spark, data_dir))


def pickup_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the driver's last reported position to each pickup."""
    return asof.pickup_distances(_rides(spark, data_dir), _updates(spark, data_dir))


# ------------------------------------------------------------------ geography


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's pickup-to-destination distance on the ellipsoid."""
    return geo.trip_distances(_rides(spark, data_dir))


def fleet_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position of all driver reports, to centre the map."""
    return geo.fleet_centroid(_updates(spark, data_dir))


def coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver position reports per grid cell."""
    return geo.coverage_grid(_updates(spark, data_dir))


def surge_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean surge per pickup grid cell."""
    return geo.surge_grid(_rides(spark, data_dir))


def cell_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups against driver reports per grid cell."""
    return geo.cell_demand_supply(_rides(spark, data_dir), _updates(spark, data_dir))


# ------------------------------------------------------------------ market and tariff


def market_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed demand and available supply per 15-minute window."""
    return market.market_conditions(_rides(spark, data_dir), _updates(spark, data_dir))


def observed_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surge per 15-minute window from the observed market and the hour rules."""
    return market.observed_surge(market_conditions(spark, data_dir), read_table(spark, data_dir, "hour_rules"))


def rides_with_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride with its window's demand, supply and surge."""
    return market.rides_with_market(_rides(spark, data_dir), observed_surge(spark, data_dir))


def rides_with_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's rate-card multiplier, supplement and time factor."""
    return pricing.rides_with_rate_card(_rides(spark, data_dir), read_table(spark, data_dir, "rate_card"))


def traffic_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's traffic multiplier from its hour's range."""
    return pricing.traffic_levels(_rides(spark, data_dir), read_table(spark, data_dir, "hour_rules"))


def ride_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride time with traffic and pickup ETA from the stored distances."""
    return pricing.ride_times(_rides(spark, data_dir))


def fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tariff fare of each ride from its own stored inputs."""
    return pricing.fares(_rides(spark, data_dir), read_table(spark, data_dir, "rate_card"),
                         read_table(spark, data_dir, "hour_rules"))


def clamp_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings at two decimals clamped to 3-5."""
    return pricing.clamp_ratings(_rides(spark, data_dir))


def price_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-price the stored rides' requests from observed positions, market and the tariff."""
    return pricing.price_rides(
        _rides(spark, data_dir), _updates(spark, data_dir), read_table(spark, data_dir, "drivers"),
        read_table(spark, data_dir, "rate_card"), read_table(spark, data_dir, "hour_rules"))


# ------------------------------------------------------------------ audits


def distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose stored distance does not fit their stored points."""
    return audits.distance_audit(_rides(spark, data_dir))


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose stored fare departs from the tariff."""
    return audits.fare_audit(_rides(spark, data_dir), read_table(spark, data_dir, "rate_card"),
                             read_table(spark, data_dir, "hour_rules"))


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short, expensive trips in light traffic."""
    return audits.fare_anomalies(_rides(spark, data_dir))


def fare_percentiles_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare percentiles per vehicle type."""
    return audits.fare_percentiles_by_vehicle(_rides(spark, data_dir))


def approx_drivers_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update rows and estimated distinct drivers per hour window."""
    return metrics.approx_drivers_by_window(_updates(spark, data_dir))


def fare_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the learned fare model on the stored rides and score each ride's fare."""
    from ridepulse.operators.model import fare_anomaly_model as fit_and_score

    return fit_and_score(_rides(spark, data_dir))


def driver_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    from ridepulse.operators.activity import driver_status_durations as durations

    return durations(_updates(spark, data_dir))


def surge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from ridepulse.operators.activity import surge_drift as drift

    return drift(_rides(spark, data_dir), observed_surge(spark, data_dir))


def passenger_repeat_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    from ridepulse.operators.activity import passenger_repeat_rides as repeats

    return repeats(_rides(spark, data_dir))


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds available, busy and offline per driver and day, and the busy share of online time."""
    from ridepulse.operators.activity import driver_utilisation as utilisation

    return utilisation(_updates(spark, data_dir))


def pickup_eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickup ETAs against ETAs recomputed from drivers' last positions, by hour and type."""
    return asof.pickup_eta_accuracy(_rides(spark, data_dir), _updates(spark, data_dir))


def driver_shift_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each roster driver's position reports that fall inside the roster's shift."""
    from ridepulse.operators.activity import driver_shift_adherence as adherence

    return adherence(_updates(spark, data_dir), read_table(spark, data_dir, "drivers"))



# ------------------------------------------------------------------ planning and dispatching


def nearest_available_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest free driver of each ride request beside the distance of the driver sent."""
    return dispatch.nearest_available_driver(_rides(spark, data_dir), _updates(spark, data_dir))


def simultaneous_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rides under way at once and the minutes occupied, per driver name."""
    return occupancy.simultaneous_rides(_rides(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected ride requests per zone and hour for a week, beside what was requested."""
    return forecast.demand_forecast(_rides(spark, data_dir))


def waiting_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty places close to where riders are picked up."""
    return waiting.waiting_points(_rides(spark, data_dir))


def fleet_login_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rides and position reports that shared fleet logins carry, per day."""
    return drivers.fleet_login_share(_rides(spark, data_dir), _updates(spark, data_dir), read_table(spark, data_dir, "drivers"))


def collusion_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders and drivers who meet far more often than by chance, with the ring they belong to."""
    return collusion.collusion_rings(_rides(spark, data_dir), read_table(spark, data_dir, "drivers"))
