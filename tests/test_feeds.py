"""Feed queries without SQL against a plain Python computation, and pricing properties."""

import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import feed, pricing
from ridepulse.plans import reports
from ridepulse.schemas import RIDE_FIELDS
from ridepulse.sources.tables import read_table
from tests.test_avro import plain_decode

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def _plain_delays(folder):
    table = pq.read_table(f"{folder}/ride_messages.parquet").to_pylist()
    out = []
    for m in table:
        rec = plain_decode(m["value"], RIDE_FIELDS)
        if rec is None or not TIME.match(rec["timestamp"]):
            continue
        try:
            when = dt.datetime.fromisoformat(rec["timestamp"])
        except ValueError:
            continue
        out.append((m["partition"], m["offset"], when, (m["timestamp"] - when).total_seconds()))
    return out


def test_rejects_and_landed_rows_account_for_every_message(spark, sf001):
    messages = read_table(spark, sf001, "ride_messages")
    decoded = feed.decode_ride_messages(messages)
    assert feed.landed_rides(decoded).count() + feed.rejected_messages(decoded).count() == messages.count()


def test_priced_rides_keep_the_tariff_bounds(spark, sf0001):
    priced = reports.price_rides(spark, sf0001)
    rides = read_table(spark, sf0001, "rides")
    assert priced.count() == rides.count()
    bad = priced.where((F.col("fare_euros") < 4) | (F.col("surge_multiplier") > 3.5)
                       | (F.col("driver_rating_given") < 3) | (F.col("driver_rating_given") > 5)).count()
    assert bad == 0
    # trip distance is recomputed from the stored points: equal to the stored one except for
    # rides whose destination changed after pricing
    joined = priced.alias("p").join(rides.dropDuplicates(["request_id"]).alias("r"), "request_id")
    same = joined.where(F.abs(F.col("p.distance_km") - F.col("r.distance_km")) <= 0.011).count()
    assert same / joined.count() > 0.98


@pytest.mark.parametrize("position, expected", [(0.0, 1.4), (1.0, 2.0)])
def test_traffic_position_parameter(spark, sf0001, position, expected):
    from tests.builders import hour_rules_df, ride_frame, rides_df

    rides = rides_df(spark, ride_frame([{"timestamp": "2025-04-14T08:00:00"}]))
    assert pricing.traffic_levels(rides, hour_rules_df(spark), position).first().traffic == expected
