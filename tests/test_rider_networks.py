"""Published trip flows and collusion rings. All riders and rides are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import collusion, flows
from ridepulse.plans import reports, storage
from ridepulse.schemas import ROSTER_SCHEMA
from tests.builders import odd_ride_rows, ride_frame, rides_df
from tests.compare import assert_same_rows
from tests.conftest import duck_over_folder, duck_over_frames


def test_flows_merge_small_groups_and_withhold_the_rest(spark):
    rng = random.Random(5)
    rows = odd_ride_rows() + [{"pickup_latitude": float("nan")}, {"estimated_ride_time_min": float("nan")}]
    for _ in range(900):
        place = min(rng.randrange(12), rng.randrange(12))  # few riders start from the last places
        rows.append({"passenger_id": f"p{rng.randrange(60)}", "pickup_latitude": 40.1 + place / 50,
                     "destination_longitude": -3.005 - rng.randrange(1 + place) / 100,
                     "timestamp": f"2025-04-{rng.randrange(14, 20)}T{rng.choice([8, 8, 8, 9, 17]):02}:00:00",
                     "estimated_ride_time_min": rng.choice([5.5, 20.25])})
    trips = flows.rider_trips(rides_df(spark, ride_frame(rows)))
    groups, withheld = flows.trip_flows(trips)
    got = groups.collect()
    assert_same_rows([row[:-1] for row in got], duck_over_frames(rides=ride_frame(rows)).execute(flows.TRIP_FLOWS_SQL).fetchall())
    assert {(row.to_y is None, row.hour is None) for row in got} == {(False, False), (False, True), (True, True)}
    left = withheld.agg(F.sum("rides")).first()[0]
    assert left > 0 and sum(row.rides for row in got) + left == trips.agg(F.sum("rides")).first()[0]


def test_rings_link_pairs_over_any_number_of_steps(spark):
    pairs = [("a", "Zoe"), ("a", "Yan"), ("b", "Yan"), ("b", "Xia"), ("c", "Xia"), ("d", "Ana"), ("e", "Ñoño"), ("e", "Login")]
    rows = [{"passenger_id": rider, "driver_name": driver} for rider, driver in pairs for _ in range(4)]
    rows += [{"passenger_id": f"once-{i}", "driver_name": f"Driver {i % 40}"} for i in range(300)]
    rows += [{"passenger_id": "d", "driver_name": None}, {"passenger_id": "f", "driver_name": "Ana"}]
    frame = ride_frame(rows + odd_ride_rows())
    roster = spark.createDataFrame([("d1", "Login", "XL", None, "busy", 0, 24), ("d2", "Ana", "XL", None, "busy", 6, 8)], ROSTER_SCHEMA)
    got = collusion.collusion_rings(rides_df(spark, frame), roster).collect()
    con = duck_over_frames(rides=frame, drivers=roster.drop("location").toPandas())
    assert_same_rows(got, con.execute(collusion.COLLUSION_RINGS_SQL).fetchall())
    rings = {row.driver_name: row.ring for row in got}
    assert rings == {"Zoe": "Xia", "Yan": "Xia", "Xia": "Xia", "Ana": "Ana", "Ñoño": "Ñoño",
                     "Ana Test": "Ana Test"}  # the last one is from the odd rows
    assert collusion.collusion_rings(rides_df(spark, frame).limit(0), roster).count() == 0


@pytest.mark.parametrize("job, sql", [(storage.trip_flows, flows.TRIP_FLOWS_SQL), (reports.collusion_rings, collusion.COLLUSION_RINGS_SQL)])
def test_jobs_match_their_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duck_over_folder(sf001).execute(sql).fetchall())
