"""Record schemas of the ride and driver feeds, declared once and passed to every reader.

The wire records are bare Avro datums with a fixed field order. ``RIDE_FIELDS`` and
``DRIVER_FIELDS`` list that order together with each field's Avro type; the Spark schemas
below are derived from them so that the codec, the readers and the writers agree.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Ride record, in wire order: (field name, Avro type). "string?" is the union null-or-string.
RIDE_FIELDS: list[tuple[str, str]] = [
    ("request_id", "string"),
    ("passenger_id", "string"),
    ("passenger_name", "string"),
    ("driver_name", "string?"),
    ("pickup_latitude", "double"),
    ("pickup_longitude", "double"),
    ("destination_latitude", "double"),
    ("destination_longitude", "double"),
    ("timestamp", "string"),
    ("vehicle_type", "string"),
    ("surge_multiplier", "float"),
    ("traffic_delay_multiplier", "float"),
    ("pickup_distance_km", "float"),
    ("pickup_eta_min", "float"),
    ("distance_km", "float"),
    ("estimated_ride_time_min", "float"),
    ("fare_euros", "float"),
    ("payment_method", "string"),
    ("driver_rating_given", "float"),
]

# Driver position record, in wire order. It carries no time of its own.
DRIVER_FIELDS: list[tuple[str, str]] = [
    ("driver_id", "string"),
    ("driver_name", "string"),
    ("vehicle_type", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("status", "string"),
    ("shift_start", "int"),
    ("shift_duration", "int"),
]

_SPARK_TYPES = {
    "string": T.StringType(),
    "string?": T.StringType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "int": T.IntegerType(),
}


def _struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in fields])


RIDE_SCHEMA = _struct(RIDE_FIELDS)
DRIVER_RECORD_SCHEMA = _struct(DRIVER_FIELDS)
RIDE_COLUMNS = [name for name, _ in RIDE_FIELDS]
DRIVER_COLUMNS = [name for name, _ in DRIVER_FIELDS]

# Landed driver positions: the record plus the send time on the ride clock.
DRIVER_UPDATE_SCHEMA = T.StructType(
    DRIVER_RECORD_SCHEMA.fields + [T.StructField("sent_at", T.TimestampNTZType(), True)]
)

# One message of a topic, as a feed reader delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "timestamp"]

# A message that did not decode: its envelope, raw value and why.
QUARANTINE_SCHEMA = T.StructType(
    [f for f in MESSAGE_SCHEMA.fields if f.name != "key"] + [T.StructField("reason", T.StringType(), True)]
)

# The roster keeps the position as a nested object.
ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType(), True),
        T.StructField("driver_name", T.StringType(), True),
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("latitude", T.DoubleType(), True),
                    T.StructField("longitude", T.DoubleType(), True),
                ]
            ),
            True,
        ),
        T.StructField("status", T.StringType(), True),
        T.StructField("shift_start", T.IntegerType(), True),
        T.StructField("shift_duration", T.IntegerType(), True),
    ]
)

RATE_CARD_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_type", T.StringType(), True),
        T.StructField("distance_multiplier", T.DoubleType(), True),
        T.StructField("base_supplement", T.DoubleType(), True),
        T.StructField("time_factor", T.DoubleType(), True),
    ]
)

HOUR_RULES_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("traffic_low", T.DoubleType(), True),
        T.StructField("traffic_high", T.DoubleType(), True),
        T.StructField("surge_base", T.DoubleType(), True),
        T.StructField("base_fare", T.DoubleType(), True),
    ]
)

# Stored decimals of each 32-bit ride measure; analytics read them back at these decimals.
MEASURE_DECIMALS: dict[str, int] = {
    "surge_multiplier": 2,
    "traffic_delay_multiplier": 2,
    "pickup_distance_km": 2,
    "pickup_eta_min": 1,
    "distance_km": 2,
    "estimated_ride_time_min": 1,
    "fare_euros": 2,
    "driver_rating_given": 2,
}


def _avro_json(name: str, fields: list[tuple[str, str]]) -> str:
    avro_types = {"string?": ["null", "string"]}
    return json.dumps(
        {
            "type": "record",
            "name": name,
            "fields": [{"name": n, "type": avro_types.get(k, k)} for n, k in fields],
        }
    )


# Writer schemas as Avro JSON, for consumers that decode the topics with an Avro library.
RIDE_AVRO_SCHEMA = _avro_json("RideRequest", RIDE_FIELDS)
DRIVER_AVRO_SCHEMA = _avro_json("DriverProfile", DRIVER_FIELDS)
