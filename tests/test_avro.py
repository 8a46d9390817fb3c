"""The Arrow-batched codec against a plain record-at-a-time decoder and the wire examples."""

import math
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from ridepulse.functions.avro import decode_batch, encode_batch
from ridepulse.operators import feed
from ridepulse.schemas import DRIVER_FIELDS, RIDE_FIELDS
from tests.builders import ride_frame, rides_df


def _read_long(buf, pos):
    shift = value = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("bad varint")
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (value >> 1) ^ -(value & 1), pos


def plain_decode(buf, fields):
    """Straightforward record-at-a-time decoding, used only to check the batch decoder."""
    if buf is None:
        return None
    out, pos = {}, 0
    try:
        for name, kind in fields:
            if kind == "string?":
                branch, pos = _read_long(buf, pos)
                if branch == 0:
                    out[name] = None
                    continue
                if branch != 1:
                    return None
            if kind in ("string", "string?"):
                n, pos = _read_long(buf, pos)
                if n < 0 or pos + n > len(buf):
                    return None
                out[name] = bytes(buf[pos:pos + n]).decode("utf-8")
                pos += n
            elif kind == "double":
                if pos + 8 > len(buf):
                    return None
                out[name] = struct.unpack("<d", buf[pos:pos + 8])[0]
                pos += 8
            elif kind == "float":
                if pos + 4 > len(buf):
                    return None
                out[name] = struct.unpack("<f", buf[pos:pos + 4])[0]
                pos += 4
            else:
                v, pos = _read_long(buf, pos)
                if not -(2**31) <= v < 2**31:
                    return None
                out[name] = v
    except (ValueError, UnicodeDecodeError):
        return None
    return out if pos == len(buf) else None


def _batch_rows(values, fields):
    arr = decode_batch(pa.array(values, pa.binary()), fields)
    rows = []
    for rec in arr.to_pylist():
        if not rec["ok"]:
            rows.append(None)
            continue
        try:
            rows.append({n: (rec[n].decode("utf-8") if isinstance(rec[n], bytes) else rec[n]) for n, _ in fields})
        except UnicodeDecodeError:  # the Spark side turns these away with is_valid_utf8
            rows.append(None)
    return rows


def _same(a, b):
    if a is None or b is None:
        return a is b
    return all((isinstance(a[k], float) and math.isnan(a[k]) and math.isnan(b[k])) or a[k] == b[k] for k in a)


def test_driver_record_wire_example():
    rec = pa.StructArray.from_arrays(
        [pa.array(["d1"]), pa.array(["Ana"]), pa.array(["XL"]), pa.array([40.5]), pa.array([-3.75]),
         pa.array(["busy"]), pa.array([6], pa.int32()), pa.array([8], pa.int32())],
        names=[n for n, _ in DRIVER_FIELDS])
    value = encode_batch(rec, DRIVER_FIELDS).to_pylist()[0]
    expected = ["046431", "06416e61", "04584c", "0000000000404440", "0000000000000ec0", "0862757379", "0c", "10"]
    assert value.hex() == "".join(expected)


def test_ride_record_union_and_nan_bytes():
    names = [n for n, _ in RIDE_FIELDS]
    base = {n: "x" for n, k in RIDE_FIELDS if k.startswith("string")}
    base.update({n: 0.0 for n, k in RIDE_FIELDS if k in ("double", "float")})
    rows = [dict(base, driver_name=None), dict(base, driver_name="Ana", driver_rating_given=float("nan"))]
    cols = []
    for n, k in RIDE_FIELDS:
        typ = pa.float32() if k == "float" else (pa.float64() if k == "double" else pa.string())
        cols.append(pa.array([r[n] for r in rows], typ))
    values = encode_batch(pa.StructArray.from_arrays(cols, names=names), RIDE_FIELDS).to_pylist()
    # three one-byte strings (02 78) precede driver_name
    assert values[0][6:7] == b"\x00"
    assert values[1][6:11] == bytes.fromhex("0206416e61")
    assert values[1][-4:] == bytes.fromhex("0000c07f")
    assert len(values[1]) == len(values[0]) + 4


def test_batch_decoder_matches_plain_decoding_on_malformed_payloads():
    good = encode_batch(
        pa.StructArray.from_arrays(
            [pa.array(["d1"]), pa.array(["Ñoño"]), pa.array(["XL"]), pa.array([40.5]), pa.array([-3.75]),
             pa.array(["busy"]), pa.array([-6], pa.int32()), pa.array([300], pa.int32())],
            names=[n for n, _ in DRIVER_FIELDS]), DRIVER_FIELDS).to_pylist()[0]
    # made-up corruptions of one valid payload
    cases = [good, None, b"", good[:-1], good + b"\x00", good[:5], b"\x03" + good[1:],
             b"\xff" * 12, good[:3] + b"\xff\xfe\xfd" + good[6:], b"\x04\xc3\x28" + good[3:]]
    got = _batch_rows(cases, DRIVER_FIELDS)
    for value, decoded in zip(cases, got):
        assert _same(decoded, plain_decode(value, DRIVER_FIELDS)), value


def test_batch_decoder_matches_plain_decoding_on_the_feed(sf001):
    values = pq.read_table(f"{sf001}/ride_messages.parquet").column("value").to_pylist()
    got = _batch_rows(values, RIDE_FIELDS)
    want = [plain_decode(v, RIDE_FIELDS) for v in values]
    assert sum(w is None for w in want) > 0
    assert all(_same(a, b) for a, b in zip(got, want))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=300), st.one_of(st.none(), st.text(max_size=20)),
                          st.floats(width=32, allow_nan=True), st.floats(allow_nan=False),
                          st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=30))
def test_encode_then_decode_returns_the_rows(rows):
    fields = [("s", "string"), ("o", "string?"), ("f", "float"), ("d", "double"), ("i", "int")]
    rec = pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
         pa.array([r[2] for r in rows], pa.float32()), pa.array([r[3] for r in rows], pa.float64()),
         pa.array([r[4] for r in rows], pa.int32())], names=[n for n, _ in fields])
    values = encode_batch(rec, fields).to_pylist()
    for value, row in zip(values, rows):
        back = plain_decode(value, fields)
        assert back["s"] == row[0] and back["o"] == row[1] and back["i"] == row[4] and back["d"] == row[3]
        assert (math.isnan(back["f"]) and math.isnan(row[2])) or back["f"] == row[2]


def test_spark_round_trip_and_rejects(spark):
    frame = ride_frame([{}, {"driver_name": None}, {"passenger_name": "Ñ" * 400},
                        {"driver_rating_given": float("nan")}])
    rides = rides_df(spark, frame)
    encoded = feed.encode_ride_messages(rides)
    messages = encoded.selectExpr("'ride-requests' AS topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset",
                                  "CAST(NULL AS TIMESTAMP_NTZ) AS timestamp", "value")
    # made-up bad payloads: null, truncated, and a complete record whose request_id "ab" is
    # overwritten with an invalid UTF-8 pair
    table = pa.Table.from_pandas(ride_frame([{"request_id": "ab"}]), preserve_index=False)
    columns = [c.combine_chunks() for c in table.columns]
    whole = encode_batch(pa.StructArray.from_arrays(columns, names=table.column_names), RIDE_FIELDS)
    whole = whole.to_pylist()[0]
    broken_text = whole[:1] + b"\xc3\x28" + whole[3:]
    bad = spark.createDataFrame(
        [("ride-requests", 1, 1, None, None), ("ride-requests", 1, 2, None, b"\x04ab"),
         ("ride-requests", 1, 3, None, broken_text)],
        "topic string, partition int, offset bigint, timestamp timestamp_ntz, value binary")
    decoded = feed.decode_ride_messages(messages.unionByName(bad))
    landed = feed.landed_rides(decoded)
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, rides.collect()), key=str) or \
        landed.exceptAll(rides).count() == 0 and rides.exceptAll(landed).count() == 0
    rejects = feed.rejected_messages(decoded).orderBy("offset").collect()
    assert [r.offset for r in rejects] == [1, 2, 3]
    assert rejects[2].reason.startswith("invalid UTF-8")


def _zigzag(n):
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(
    st.binary(max_size=80),
    st.builds(lambda n, rest: _zigzag(n) + rest, st.integers(2**62, 2**63 - 1), st.binary(max_size=30)),
    st.builds(lambda a, n: _zigzag(len(a)) + a + _zigzag(n), st.binary(max_size=9), st.integers(2**63 - 99, 2**63 - 1)),
), min_size=1, max_size=6))
def test_no_bytes_break_a_batch(values):
    good = plain_decode(b"", RIDE_FIELDS)
    for fields in (RIDE_FIELDS, DRIVER_FIELDS):
        decoded = decode_batch(pa.array(values, pa.binary()), fields).to_pylist()
        assert len(decoded) == len(values) and good is None
        for value, record in zip(values, decoded):
            assert not record["ok"] or plain_decode(value, fields) is not None
