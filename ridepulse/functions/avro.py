"""Bare Avro datums of the ride and driver records, encoded and decoded on Arrow batches.

The topics carry one bare Avro datum per message: no container header, schema id or framing.
Spark's ``from_avro``/``to_avro`` need the separate spark-avro package, so the feed jobs
decode with a ``mapInArrow`` step and encode with an Arrow UDF instead. Both cover exactly the
field types of the two records (string, null-or-string union, double, float, int) and work
column-wise with numpy on whole Arrow batches: one pass per field over all rows of a batch, no
Python loop over rows. Spark partitions the messages and runs the batches in parallel.

Strings leave the decoder as raw bytes; the Spark side checks them with ``is_valid_utf8``
and casts them, so the UTF-8 check runs in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.schemas import DRIVER_FIELDS, RIDE_FIELDS

_WIRE_SPARK = {
    "string": T.BinaryType(),
    "string?": T.BinaryType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "int": T.IntegerType(),
}


def raw_struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """Decoder output: each field as decoded (strings as bytes), plus ``ok`` and ``reason``."""
    return T.StructType(
        [T.StructField(n, _WIRE_SPARK[k], True) for n, k in fields]
        + [T.StructField("ok", T.BooleanType(), False), T.StructField("reason", T.StringType(), True)]
    )


# ---------------------------------------------------------------- decoding


class _Reader:
    """Column-wise cursor over the datums of one Arrow batch."""

    def __init__(self, values: pa.Array):
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if pa.types.is_large_binary(values.type):
            values = values.cast(pa.binary())
        self.n = len(values)
        offsets = _offsets(values)
        data_buf = values.buffers()[2]
        data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
        # one spare byte so that masked gathers always have a valid index
        self.buf = np.concatenate([data, np.zeros(1, np.uint8)])
        self.pos = offsets[:-1].copy()
        self.end = offsets[1:].copy()
        self.ok = values.is_valid().to_numpy(zero_copy_only=False).astype(bool)
        self.reason = np.full(self.n, -1, dtype=np.int64)
        self.reasons: list[str] = ["null value"]
        self.reason[~self.ok] = 0

    def fail(self, mask: np.ndarray, why: str) -> None:
        newly = mask & self.ok
        if newly.any():
            self.reasons.append(why)
            self.reason[newly] = len(self.reasons) - 1
            self.ok &= ~mask

    def varint(self, max_bytes: int, what: str) -> np.ndarray:
        """Zigzag varint at the cursor, as int64; rows that overrun or run too long fail."""
        value = np.zeros(self.n, dtype=np.uint64)
        done = ~self.ok
        used = np.zeros(self.n, dtype=np.int64)
        for i in range(max_bytes):
            active = ~done
            if not active.any():
                break
            idx = self.pos + i
            overrun = active & (idx >= self.end)
            self.fail(overrun, f"truncated in {what}")
            done |= overrun
            active &= ~overrun
            b = self.buf[np.where(active, idx, len(self.buf) - 1)].astype(np.uint64)
            value |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * i), np.uint64(0))
            last = active & (b < 0x80)
            used[last] = i + 1
            done |= last
        self.fail(~done, f"varint too long in {what}")
        self.pos = self.pos + np.where(self.ok, used, 0)
        signed = (value >> np.uint64(1)).astype(np.int64) ^ -((value & np.uint64(1)).astype(np.int64))
        return np.where(self.ok, signed, 0)

    def fixed(self, width: int, dtype: str, what: str) -> np.ndarray:
        self.fail(self.ok & (self.pos + width > self.end), f"truncated in {what}")
        start = np.where(self.ok, self.pos, 0)
        idx = start[:, None] + np.arange(width, dtype=np.int64)[None, :]
        idx = np.minimum(idx, len(self.buf) - 1)
        raw = np.ascontiguousarray(self.buf[idx])
        self.pos = self.pos + np.where(self.ok, width, 0)
        return raw.view(dtype).reshape(self.n)

    def string(self, what: str) -> tuple[np.ndarray, np.ndarray]:
        length = self.varint(10, what)
        self.fail(self.ok & (length < 0), f"negative length in {what}")
        self.fail(self.ok & (length > self.end - self.pos), f"truncated in {what}")
        length = np.where(self.ok, length, 0)
        start = self.pos.copy()
        self.pos = self.pos + length
        return start, length

    def gather_binary(self, start: np.ndarray, length: np.ndarray, valid: np.ndarray) -> pa.Array:
        length = np.where(valid, length, 0)
        out_offsets = np.zeros(self.n + 1, dtype=np.int64)
        np.cumsum(length, out=out_offsets[1:])
        total = int(out_offsets[-1])
        if total:
            idx = np.repeat(start - out_offsets[:-1], length) + np.arange(total, dtype=np.int64)
            data = self.buf[idx]
        else:
            data = np.zeros(0, np.uint8)
        return pa.Array.from_buffers(
            pa.binary(),
            self.n,
            [_validity(valid), pa.py_buffer(out_offsets.astype(np.int32)), pa.py_buffer(data.tobytes())],
        )


def _offsets(arr: pa.Array) -> np.ndarray:
    """The n + 1 value offsets of a binary array, honouring a slice offset."""
    raw = arr.buffers()[1]
    if raw is None:
        return np.zeros(len(arr) + 1, dtype=np.int64)
    all_offsets = np.frombuffer(raw, dtype=np.int32)
    return all_offsets[arr.offset : arr.offset + len(arr) + 1].astype(np.int64)


def _validity(mask: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(mask.astype(np.uint8), bitorder="little").tobytes())


def _masked(values: np.ndarray, valid: np.ndarray, typ: pa.DataType) -> pa.Array:
    return pa.array(values, type=typ, mask=~valid)


def decode_batch(values: pa.Array, fields: list[tuple[str, str]]) -> pa.StructArray:
    """Decode one Arrow batch of bare Avro datums into a struct of fields plus ok/reason."""
    r = _Reader(values)
    pending: list[tuple[str, str, object]] = []
    for name, kind in fields:
        if kind in ("string", "string?"):
            present = np.ones(r.n, dtype=bool)
            if kind == "string?":
                branch = r.varint(10, name)
                r.fail(r.ok & (branch != 0) & (branch != 1), f"bad union branch in {name}")
                present = r.ok & (branch == 1)
                # read the string only on rows that took the string branch
                saved = r.ok
                r.ok = present.copy()
                start, length = r.string(name)
                r.ok = saved & ~(present & ~r.ok)
            else:
                start, length = r.string(name)
            pending.append((name, kind, (start, length, present)))
        elif kind == "double":
            pending.append((name, kind, r.fixed(8, "<f8", name)))
        elif kind == "float":
            pending.append((name, kind, r.fixed(4, "<f4", name)))
        elif kind == "int":
            v = r.varint(5, name)
            r.fail(r.ok & ((v < -(2**31)) | (v >= 2**31)), f"int out of range in {name}")
            pending.append((name, kind, v))
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    r.fail(r.ok & (r.pos != r.end), "bytes left over")
    ok = r.ok
    arrays = []
    for name, kind, payload in pending:
        if kind in ("string", "string?"):
            start, length, present = payload
            arrays.append(r.gather_binary(start, length, ok & present))
        elif kind == "double":
            arrays.append(_masked(payload, ok, pa.float64()))
        elif kind == "float":
            arrays.append(_masked(payload, ok, pa.float32()))
        else:
            arrays.append(_masked(payload.astype(np.int32), ok, pa.int32()))
    reason_text = np.array([None] + r.reasons, dtype=object)[r.reason + 1]
    reason_text[ok] = None
    arrays.append(pa.array(ok, type=pa.bool_()))
    arrays.append(pa.array(reason_text, type=pa.string()))
    names = [n for n, _ in fields] + ["ok", "reason"]
    return pa.StructArray.from_arrays(arrays, names=names)


# ---------------------------------------------------------------- encoding


def _zigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).astype(np.uint64)


def _varint_parts(u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (n x 10, little groups first) and byte count of unsigned varints."""
    nbytes = np.ones(len(u), dtype=np.int64)
    for i in range(1, 10):
        nbytes += (u >> np.uint64(7 * i)) > 0
    parts = np.zeros((len(u), 10), dtype=np.uint8)
    for i in range(10):
        group = ((u >> np.uint64(7 * i)) & np.uint64(0x7F)).astype(np.uint8)
        more = (i + 1) < nbytes
        parts[:, i] = group | np.where(more, 0x80, 0).astype(np.uint8)
    return parts, nbytes


def _string_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes, offsets and lengths of a string column, and its validity."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    b = arr.cast(pa.binary())
    offsets = _offsets(b)
    buf = b.buffers()[2]
    data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.zeros(0, np.uint8)
    valid = b.is_valid().to_numpy(zero_copy_only=False).astype(bool)
    return data, offsets[:-1], np.where(valid, offsets[1:] - offsets[:-1], 0), valid


def encode_batch(records: pa.StructArray, fields: list[tuple[str, str]]) -> pa.Array:
    """Encode a struct batch as bare Avro datums; a row with a null non-nullable field gives null."""
    if isinstance(records, pa.ChunkedArray):
        records = records.combine_chunks()
    n = len(records)
    ok = records.is_valid().to_numpy(zero_copy_only=False).astype(bool)
    segments = []  # (kind, payload) in wire order; each has per-row byte counts
    for name, kind in fields:
        col = records.field(name)
        if kind in ("string", "string?"):
            data, starts, lengths, valid = _string_parts(col)
            if kind == "string?":
                branch = np.where(valid, 2, 0).astype(np.uint64)  # zigzag of union index 1 / 0
                segments.append(("varint", _varint_parts(branch)))
            else:
                ok &= valid
            # a null in the union is the branch byte alone: no length, no bytes
            lengths_varint = _varint_parts(_zigzag(lengths))
            segments.append(("varint", (lengths_varint[0], np.where(valid, lengths_varint[1], 0))))
            segments.append(("bytes", (data, starts, lengths)))
        elif kind in ("double", "float"):
            width, dt = (8, "<f8") if kind == "double" else (4, "<f4")
            ok &= col.is_valid().to_numpy(zero_copy_only=False).astype(bool)
            vals = col.fill_null(0).to_numpy(zero_copy_only=False).astype(dt)
            segments.append(("fixed", vals.view(np.uint8).reshape(n, width)))
        elif kind == "int":
            ok &= col.is_valid().to_numpy(zero_copy_only=False).astype(bool)
            vals = col.fill_null(0).to_numpy(zero_copy_only=False)
            segments.append(("varint", _varint_parts(_zigzag(vals))))
        else:
            raise ValueError(f"unsupported Avro type {kind}")

    sizes = []
    for kind, payload in segments:
        if kind == "varint":
            sizes.append(payload[1])
        elif kind == "bytes":
            sizes.append(payload[2])
        else:
            sizes.append(np.full(n, payload.shape[1], dtype=np.int64))
    sizes = [np.where(ok, s, 0) for s in sizes]
    row_len = np.sum(sizes, axis=0) if sizes else np.zeros(n, np.int64)
    row_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(row_len, out=row_off[1:])
    out = np.zeros(int(row_off[-1]), dtype=np.uint8)
    cursor = row_off[:-1].copy()
    for (kind, payload), size in zip(segments, sizes):
        if kind == "varint":
            parts, _ = payload
            for i in range(parts.shape[1]):
                rows = size > i
                if not rows.any():
                    break
                out[cursor[rows] + i] = parts[rows, i]
        elif kind == "fixed":
            width = payload.shape[1]
            rows = np.nonzero(ok)[0]
            if len(rows):
                out[(cursor[rows][:, None] + np.arange(width)[None, :]).ravel()] = payload[rows].ravel()
        else:
            data, starts, lengths = payload
            total = int(size.sum())
            if total:
                dest = np.repeat(cursor, size) + _ramp(size)
                src = np.repeat(starts, size) + _ramp(size)
                out[dest] = data[src]
        cursor = cursor + size
    return pa.Array.from_buffers(
        pa.binary(), n, [_validity(ok), pa.py_buffer(row_off.astype(np.int32)), pa.py_buffer(out.tobytes())]
    )


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0..k-1 for each row's k, concatenated."""
    total = int(sizes.sum())
    starts = np.zeros(len(sizes), dtype=np.int64)
    np.cumsum(sizes[:-1], out=starts[1:])
    return np.arange(total, dtype=np.int64) - np.repeat(starts, sizes)


# ---------------------------------------------------------------- Spark wrappers


def _encoder(fields):
    def run(records: pa.Array) -> pa.Array:
        return encode_batch(records, fields)

    return F.arrow_udf(run, T.BinaryType())


_encode_ride = _encoder(RIDE_FIELDS)
_encode_driver = _encoder(DRIVER_FIELDS)


def _finish(raw: Column, fields: list[tuple[str, str]]) -> Column:
    """Turn the raw decoder struct into typed fields plus ok/reason, checking UTF-8 in the JVM."""
    ok = raw["ok"]
    reasons = [raw["reason"]]
    out = []
    for name, kind in fields:
        if kind in ("string", "string?"):
            text = raw[name].cast("string")
            bad = text.isNotNull() & ~F.is_valid_utf8(text)
            reasons.append(F.when(raw["ok"] & bad, F.lit(f"invalid UTF-8 in {name}")))
            ok = ok & ~bad
            out.append(text.alias(name))
        else:
            out.append(raw[name].alias(name))
    return F.struct(*out, ok.alias("ok"), F.coalesce(*reasons).alias("reason"))


def decode_values(df: DataFrame, fields: list[tuple[str, str]], keep: list[str], value: str = "value",
                  out: str = "record") -> DataFrame:
    """``keep`` columns plus ``out``: the decoded fields of ``value`` with ``ok`` and ``reason``.

    Decoding runs as one ``mapInArrow`` step over whole Arrow batches. That step is opaque to
    the optimizer, so no filter on the result is pushed below it and every message is decoded
    exactly once; it is deterministic, so a lost task is simply recomputed. The typed record is
    then built from the decoder's output in the JVM.
    """
    columns = list(dict.fromkeys([*keep, value]))
    passed = df.select(*columns)
    out_schema = T.StructType(
        [passed.schema[c] for c in keep] + [T.StructField("_raw", raw_struct_type(fields), False)]
    )

    def run(batches):
        for batch in batches:
            raw = decode_batch(batch.column(columns.index(value)), fields)
            kept = [batch.column(columns.index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(kept + [raw], names=[*keep, "_raw"])

    decoded = passed.mapInArrow(run, out_schema)
    return decoded.select(*keep, _finish(F.col("_raw"), fields).alias(out))


def encode_ride_value(*cols: str) -> Column:
    """Bare Avro datum of the ride record built from the 19 ride columns."""
    names = cols or tuple(n for n, _ in RIDE_FIELDS)
    return _encode_ride(F.struct(*names))


def encode_driver_value(*cols: str) -> Column:
    """Bare Avro datum of the driver record built from the 8 driver columns."""
    names = cols or tuple(n for n, _ in DRIVER_FIELDS)
    return _encode_driver(F.struct(*names))
