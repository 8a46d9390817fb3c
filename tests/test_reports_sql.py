"""Each batch operator against its DuckDB cross-check SQL, on hand-built dirty rows and on the
smallest data folder."""

import pandas as pd
import pytest

from ridepulse.operators import asof, audits, drivers, feed, geo, market, metrics, pricing, rides
from ridepulse.plans import reports
from ridepulse.schemas import ROSTER_SCHEMA
from ridepulse.sources.tables import read_table
from tests.builders import hour_rules_df, odd_ride_rows, rate_card_df, ride_frame, rides_df, ts, updates_df
from tests.conftest import duck_over_frames
from tests.compare import assert_same_rows

RIDE_ONLY = {
    "ride_event_time": (rides.ride_event_time, rides.RIDE_EVENT_TIME_SQL),
    "clean_rides": (rides.clean_rides, rides.CLEAN_RIDES_SQL),
    "filter_rides": (rides.filter_rides, rides.FILTER_RIDES_SQL),
    "dedupe_rides": (rides.dedupe_rides, rides.DEDUPE_RIDES_SQL),
    "demand_periods": (rides.demand_periods, rides.DEMAND_PERIODS_SQL),
    "vehicle_types": (rides.vehicle_types, rides.VEHICLE_TYPES_SQL),
    "ride_quality_issues": (rides.ride_quality_issues, rides.RIDE_QUALITY_ISSUES_SQL),
    "ride_kpis": (metrics.ride_kpis, metrics.RIDE_KPIS_SQL),
    "peak_hour": (metrics.peak_hour, metrics.PEAK_HOUR_SQL),
    "hourly_metrics": (metrics.hourly_metrics, metrics.HOURLY_METRICS_SQL),
    "demand_by_hour": (metrics.demand_by_hour, metrics.DEMAND_BY_HOUR_SQL),
    "rating_by_hour": (metrics.rating_by_hour, metrics.RATING_BY_HOUR_SQL),
    "ride_durations_by_hour_vehicle": (metrics.ride_durations_by_hour_vehicle,
                                       metrics.RIDE_DURATIONS_BY_HOUR_VEHICLE_SQL),
    "driver_workload": (drivers.driver_workload, drivers.DRIVER_WORKLOAD_SQL),
    "top_drivers": (lambda r: drivers.top_drivers(r, 10), drivers.TOP_DRIVERS_SQL),
    "driver_metrics_long": (lambda r: drivers.driver_metrics_long(drivers.top_drivers(r, 10)),
                            drivers.DRIVER_METRICS_LONG_SQL),
    "driver_rating_bands": (lambda r: drivers.driver_rating_bands(drivers.top_drivers(r, 10)),
                            drivers.DRIVER_RATING_BANDS_SQL),
    "trip_distances": (geo.trip_distances, geo.TRIP_DISTANCES_SQL),
    "surge_grid": (geo.surge_grid, geo.SURGE_GRID_SQL),
    "ride_times": (pricing.ride_times, pricing.RIDE_TIMES_SQL),
    "clamp_ratings": (pricing.clamp_ratings, pricing.CLAMP_RATINGS_SQL),
    "distance_audit": (audits.distance_audit, audits.DISTANCE_AUDIT_SQL),
    "fare_anomalies": (audits.fare_anomalies, audits.FARE_ANOMALIES_SQL),
}


# Rows built here are made up for the tests, with the kinds of dirt the stores carry.
@pytest.fixture(scope="module")
def odd_tables(spark):
    frame = ride_frame(odd_ride_rows())
    updates = updates_df(spark, [
        ("d-1", "Ana Test", 40.41, -3.70, "available", ts("2025-04-14T07:50:00")),
        ("d-1", "Ana Test", 40.42, -3.71, "busy", ts("2025-04-14T08:00:00")),
        ("d-2", "Bea Test", 40.43, -3.69, "available", ts("2025-04-14T08:29:00")),
        ("d-2", "Bea Test", 0.0, 0.0, "available", ts("2025-04-14T08:29:00")),
        ("d-3", "Ñoño Ibáñez", 40.40, -3.68, "offline", ts("2025-04-15T12:59:59")),
    ])
    return {
        "rides": rides_df(spark, frame),
        "rides_pd": frame,
        "driver_updates": updates,
        "rate_card": rate_card_df(spark),
        "hour_rules": hour_rules_df(spark),
    }


def _duck(tables):
    return duck_over_frames(
        rides=tables["rides_pd"],
        driver_updates=tables["driver_updates"].toPandas(),
        rate_card=tables["rate_card"].toPandas(),
        hour_rules=tables["hour_rules"].toPandas(),
    )


@pytest.mark.parametrize("name", sorted(RIDE_ONLY))
def test_ride_operators_on_dirty_rows(odd_tables, name):
    op, sql = RIDE_ONLY[name]
    assert_same_rows(op(odd_tables["rides"]).collect(), _duck(odd_tables).execute(sql).fetchall())


def test_rule_joins_on_dirty_rows(odd_tables):
    con = _duck(odd_tables)
    r, card, rules, ups = (odd_tables[k] for k in ("rides", "rate_card", "hour_rules", "driver_updates"))
    assert_same_rows(pricing.fares(r, card, rules).collect(), con.execute(pricing.FARES_SQL).fetchall())
    assert_same_rows(pricing.traffic_levels(r, rules).collect(), con.execute(pricing.TRAFFIC_LEVELS_SQL).fetchall())
    assert_same_rows(pricing.rides_with_rate_card(r, card).collect(),
                     con.execute(pricing.RIDES_WITH_RATE_CARD_SQL).fetchall())
    assert_same_rows(audits.fare_audit(r, card, rules).collect(), con.execute(audits.FARE_AUDIT_SQL).fetchall())
    assert_same_rows(asof.ride_driver_position(r, ups).collect(),
                     con.execute(asof.RIDE_DRIVER_POSITION_SQL).fetchall())
    surge = market.observed_surge(market.market_conditions(r, ups), rules)
    assert_same_rows(surge.collect(), con.execute(market.OBSERVED_SURGE_SQL).fetchall())
    assert_same_rows(market.rides_with_market(r, surge).collect(),
                     con.execute(market.RIDES_WITH_MARKET_SQL).fetchall())
    assert_same_rows(geo.cell_demand_supply(r, ups).collect(), con.execute(geo.CELL_DEMAND_SUPPLY_SQL).fetchall())


def test_empty_input_gives_defaults(spark):
    empty = rides_df(spark, ride_frame([])).limit(0)
    assert metrics.ride_kpis(empty).first().asDict() == {"total_rides": 0, "avg_fare": 0.0, "avg_eta": 0.0}
    assert metrics.peak_hour(empty).first().peak_hour is None
    assert metrics.hourly_metrics(empty).count() == 0
    no_updates = updates_df(spark, []).limit(0)
    row = geo.fleet_centroid(no_updates).first()
    assert (row.center_latitude, row.center_longitude) == (40.42, -3.70)


def test_filter_parameters(spark):
    frame = ride_frame([{"timestamp": "2025-04-14T05:00:00"}, {"timestamp": "2025-04-14T23:30:00", "vehicle_type": "XL"},
                        {"timestamp": "bad"}])
    r = rides_df(spark, frame)
    assert rides.filter_rides(r, 5, 23, ["XL"]).count() == 1
    assert rides.filter_rides(r, 22, 5).count() == 0
    assert rides.filter_rides(r, 0, 23, []).count() == 0
    assert rides.filter_rides(r).count() == 2


def test_top_drivers_breaks_ties_by_name(spark):
    frame = ride_frame([{"driver_name": n} for n in ["b", "a", "c", "c"]])
    got = [r.driver_name for r in drivers.top_drivers(rides_df(spark, frame), 2).collect()]
    assert got == ["c", "a"]


QUERIES_WITH_SQL = {
    "demand_vs_shift_starts": metrics.DEMAND_VS_SHIFT_STARTS_SQL,
    "demand_vs_drivers_on_shift": metrics.DEMAND_VS_DRIVERS_ON_SHIFT_SQL,
    "rides_with_driver_id": drivers.RIDES_WITH_DRIVER_ID_SQL,
    "supply_by_shift": metrics.SUPPLY_BY_SHIFT_SQL,
    "coverage_grid": geo.COVERAGE_GRID_SQL,
    "fleet_centroid": geo.FLEET_CENTROID_SQL,
    "market_conditions": market.MARKET_CONDITIONS_SQL,
    "pickup_distances": asof.PICKUP_DISTANCES_SQL,
    "preview_rides": rides.PREVIEW_RIDES_SQL,
}


def test_roster_shifts_wrap_past_midnight(spark):
    roster = spark.createDataFrame(
        [("d1", "A", "XL", None, "busy", 22, 4), ("d2", "B", "XL", None, "busy", 0, 24), ("d3", "C", "XL", None, "busy", 5, 0)],
        ROSTER_SCHEMA)
    hours = {r.hour: r.drivers_on_shift for r in
             metrics.demand_vs_drivers_on_shift(rides_df(spark, ride_frame([])).limit(0), roster).collect()}
    assert hours[22] == 2 and hours[1] == 2 and hours[2] == 1 and hours[12] == 1
    assert len(hours) == 24


def test_dashboard_tables_agree_with_direct_reports(spark, sf0001):
    from ridepulse.plans.dashboard import dashboard_tables, ride_preaggregate

    r = read_table(spark, sf0001, "rides")
    tables = dashboard_tables(ride_preaggregate(rides.filter_rides(r)), read_table(spark, sf0001, "driver_updates"))
    assert_same_rows(tables["hourly_metrics"].collect(), metrics.hourly_metrics(r).collect())
    top = drivers.top_drivers(r)
    assert_same_rows(tables["top_drivers"].collect(), top.collect())
    assert_same_rows(tables["driver_metrics_long"].collect(), drivers.driver_metrics_long(top).collect())
    assert_same_rows(tables["driver_rating_bands"].collect(), drivers.driver_rating_bands(top).collect())
    assert tables["peak_hour"].first().peak_hour == metrics.peak_hour(r).first().peak_hour
    direct = metrics.ride_kpis(r).first()
    assert_same_rows(tables["kpis"].collect(), [tuple(direct)])
    pd.testing.assert_frame_equal(
        tables["rating_by_hour"].toPandas(), metrics.rating_by_hour(r).toPandas(), check_exact=False)


def test_approximate_drivers_stay_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from ridepulse.functions.core import bucket_start

    ups = read_table(spark, sf001, "driver_updates")
    exact = ups.groupBy(bucket_start("sent_at", 60).alias("window_start")).agg(
        F.count_distinct("driver_id").alias("exact"))
    got = metrics.approx_drivers_by_window(ups).join(exact, "window_start").collect()
    assert len(got) > 100
    assert all(abs(r.approx_drivers - r.exact) <= 0.05 * r.exact and r.approx_drivers <= r.updates for r in got)


def test_quality_split_keeps_every_ride_once(odd_tables):
    r = odd_tables["rides"]
    split = rides.split_by_quality(r, rides.ride_quality_issues(r))
    assert split.count() == r.count()
    flagged = {x.request_id for x in rides.ride_quality_issues(r).collect()}
    for row in split.collect():
        assert (row.quality == "quarantined") == (row.request_id in flagged)
        assert (row.issues is None) == (row.quality == "clean")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_hourly_counts_add_up(spark, data_root, scale):
    r = read_table(spark, f"{data_root}/{scale}", "rides")
    total = rides.filter_rides(r).count()
    assert sum(x.Total_Rides for x in metrics.hourly_metrics(r).collect()) == total
    assert sum(x.Requested_Rides for x in metrics.demand_by_hour(r).collect()) == total
    assert metrics.ride_kpis(r).first().total_rides == total


def test_fare_percentiles_are_stored_fares_within_the_rank_error(spark, sf001):
    import math

    r = read_table(spark, sf001, "rides")
    fares_by_type = {}
    for row in r.select("vehicle_type", "fare_euros").collect():
        fares_by_type.setdefault(row.vehicle_type, []).append(float(row.fare_euros))
    got = audits.fare_percentiles_by_vehicle(r).collect()
    assert {x.vehicle_type for x in got} == set(fares_by_type)
    for x in got:
        values = [v for v in fares_by_type[x.vehicle_type] if not math.isnan(v)]
        n = len(fares_by_type[x.vehicle_type])
        assert x.rides == n
        for q, v in ((0.5, x.p50), (0.9, x.p90), (0.99, x.p99)):
            assert v in values
            below = sum(f < v for f in values)
            at_or_below = sum(f <= v for f in values)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_union_batches_aligns_by_name_and_keeps_repeats(spark):
    from ridepulse.sources.tables import union_batches

    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, tag string")
    b = spark.createDataFrame([("y", 2.5)], "tag string, extra double")
    got = sorted(map(tuple, union_batches([a, b]).select("id", "tag", "extra").collect()), key=str)
    assert got == sorted([(1, "x", None), (1, "x", None), (None, "y", 2.5)], key=str)
    with pytest.raises(ValueError):
        union_batches([])


def test_preview_and_top_n_parameters(spark, sf0001):
    r = read_table(spark, sf0001, "rides")
    first = rides.preview(r, 5).collect()
    assert [x.request_id for x in first] == sorted(x.request_id for x in r.collect())[:5]
    assert drivers.top_drivers(r, 3).count() == 3
    with pytest.raises(ValueError):
        drivers.top_drivers(r, 0)
