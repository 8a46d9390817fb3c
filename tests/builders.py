"""Small hand-built tables for tests. All names, ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.schemas import DRIVER_UPDATE_SCHEMA, HOUR_RULES_SCHEMA, RATE_CARD_SCHEMA, RIDE_SCHEMA

RIDE_DEFAULTS = dict(
    passenger_id="p-1", passenger_name="Test Rider", driver_name="Ana Test", pickup_latitude=40.41,
    pickup_longitude=-3.70, destination_latitude=40.43, destination_longitude=-3.68,
    timestamp="2025-04-14T08:00:00", vehicle_type="Standard", surge_multiplier=1.3,
    traffic_delay_multiplier=1.7, pickup_distance_km=1.5, pickup_eta_min=3.0, distance_km=3.0,
    estimated_ride_time_min=10.0, fare_euros=14.7, payment_method="Cash", driver_rating_given=4.5,
)
FLOAT_COLUMNS = [f.name for f in RIDE_SCHEMA.fields if f.dataType.typeName() == "float"]


def ride_frame(rows: list[dict]) -> pd.DataFrame:
    """Ride rows as pandas with the stored types (32-bit measures); unset fields take defaults."""
    full = [{**RIDE_DEFAULTS, "request_id": f"r-{i:03d}", **row} for i, row in enumerate(rows)]
    frame = pd.DataFrame(full, columns=[f.name for f in RIDE_SCHEMA.fields])
    for c in FLOAT_COLUMNS:
        frame[c] = frame[c].astype(np.float32)
    return frame


def arrow_table(frame: pd.DataFrame) -> pa.Table:
    """A pandas frame as Arrow with NaN kept as a value (pandas treats NaN as missing)."""
    columns = {}
    for c in frame.columns:
        if frame[c].dtype.kind == "f":
            columns[c] = pa.array(frame[c].to_numpy())  # numpy input keeps NaN as a value
        else:
            columns[c] = pa.array(frame[c].tolist())
    return pa.table(columns)


def rides_df(spark: SparkSession, frame: pd.DataFrame) -> DataFrame:
    """Through Arrow, so that NaN stays NaN instead of becoming null."""
    table = arrow_table(frame)
    return spark.createDataFrame(table).select(*[F.col(f.name).cast(f.dataType) for f in RIDE_SCHEMA.fields])


def odd_ride_rows() -> list[dict]:
    """Rows with the dirt the landed store can carry."""
    return [
        {},
        {"timestamp": "2025-04-14T08:30:00.5", "vehicle_type": "XL", "driver_name": "Bea Test"},
        {"timestamp": "2025-04-14T23:59:59.123456", "vehicle_type": "Electric", "driver_rating_given": float("nan")},
        {"timestamp": "", "driver_name": None},
        {"timestamp": "14/04/2025 08:15"},
        {"timestamp": "2025-04-31T10:00:00"},
        {"timestamp": "1970-01-01T00:00:00"},
        {"timestamp": "2025-04-14 08:00:00"},
        {"timestamp": "2025-04-15T00:10:00", "vehicle_type": "xl", "driver_name": "Ana Test "},
        {"timestamp": "2025-04-15T07:45:00", "vehicle_type": "Moto", "pickup_latitude": 0.0,
         "pickup_longitude": 0.0},
        {"timestamp": "2025-04-15T12:00:00", "vehicle_type": "Luxury", "fare_euros": 95.0, "distance_km": 1.2,
         "traffic_delay_multiplier": 1.2},
        {"request_id": "r-dup", "timestamp": "2025-04-15T13:00:00", "driver_name": "Ñoño Ibáñez"},
        {"request_id": "r-dup", "timestamp": "2025-04-15T13:00:00", "driver_name": "Ñoño Ibáñez"},
        {"timestamp": "2025-04-15T17:20:00", "driver_name": None, "vehicle_type": "Luxury"},
    ]


def rate_card_df(spark: SparkSession) -> DataFrame:
    # the tariff's four vehicle types: distance multiplier, base supplement, time factor
    rows = [("Standard", 1.0, 0.0, 1.0), ("XL", 1.2, 0.0, 1.0), ("Electric", 1.5, 0.0, 0.95),
            ("Luxury", 2.0, 2.0, 1.0)]
    return spark.createDataFrame(rows, RATE_CARD_SCHEMA)


def hour_rules_df(spark: SparkSession) -> DataFrame:
    # the hourly rules, hour 0 to 23: hour, traffic low, traffic high, surge base, base fare
    rows = [
        (0, 1.0, 1.1, 1.8, 2.5), (1, 1.0, 1.1, 1.8, 2.5), (2, 1.0, 1.1, 1.8, 2.5), (3, 1.0, 1.1, 1.0, 2.5),
        (4, 1.0, 1.1, 1.0, 2.5), (5, 1.0, 1.1, 1.0, 2.5), (6, 1.0, 1.1, 1.0, 2.5), (7, 1.4, 2.0, 1.3, 3.0),
        (8, 1.4, 2.0, 1.3, 3.0), (9, 1.4, 2.0, 1.3, 3.0), (10, 1.0, 1.1, 1.3, 3.0), (11, 1.0, 1.1, 1.0, 3.0),
        (12, 1.2, 1.4, 1.0, 3.0), (13, 1.2, 1.4, 1.0, 3.0), (14, 1.2, 1.4, 1.0, 3.0), (15, 1.0, 1.1, 1.0, 3.0),
        (16, 1.0, 1.1, 1.0, 3.0), (17, 1.4, 2.0, 1.3, 3.0), (18, 1.4, 2.0, 1.3, 3.0), (19, 1.4, 2.0, 1.3, 3.0),
        (20, 1.4, 2.0, 1.3, 3.0), (21, 1.0, 1.1, 1.3, 3.0), (22, 1.0, 1.1, 1.8, 2.5), (23, 1.0, 1.1, 1.8, 2.5),
    ]
    return spark.createDataFrame(rows, HOUR_RULES_SCHEMA)


def updates_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Driver updates from (driver_id, driver_name, lat, lon, status, sent_at) tuples."""
    full = [(d, n, "Standard", lat, lon, st, 6, 8, t) for d, n, lat, lon, st, t in rows]
    return spark.createDataFrame(full, DRIVER_UPDATE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
