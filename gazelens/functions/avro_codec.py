"""Framed Avro encoding and decoding of translated fixations.

A routed message is a *frame*: byte ``0``, the registry schema id as a 4-byte
big-endian integer, then the Avro binary body of one record::

    Timestamp         long    zigzag varint
    Xpos, Ypos,
    PupilSize,
    FixationDuration  double  8 bytes little-endian IEEE 754 each
    AOI               string  zigzag varint byte count, then UTF-8 bytes

Spark's own Avro functions live in an optional connector, so the codec runs
as ``mapInArrow`` over Arrow record batches with vectorised NumPy: each batch
is encoded or decoded with a fixed number of array operations, never a
Python loop per row.  Spark still partitions, schedules and retries the work.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gazelens.schemas import DEFAULT_SCHEMA_ID

# The batch functions below run in Python workers.  Shipping them by value
# means workers need numpy and pyarrow, but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Decode outcomes, checked in this order.
OK = None
EMPTY = "empty"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_MAX_VARINT = 10
_DOUBLES = ("x", "y", "pupil_size", "duration_ms")


# ------------------------------------------------------------------ helpers
def _binary_parts(arr: pa.Array):
    """(starts, ends, data, valid) of a binary/string Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_string(arr.type):
        arr = arr.cast(pa.binary())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=n + 1 + arr.offset)[arr.offset :]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~np.asarray(arr.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64), data, valid


def _zigzag_varints(values: np.ndarray):
    """Varint bytes (n, 10) and byte counts of zigzag-encoded int64 values."""
    v = values.astype(np.int64)
    z = ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)
    shifts = (np.arange(_MAX_VARINT, dtype=np.uint64) * np.uint64(7))[None, :]
    groups = ((z[:, None] >> shifts) & np.uint64(0x7F)).astype(np.uint8)
    counts = np.ones(len(v), dtype=np.int64)
    for k in range(1, _MAX_VARINT):
        counts += (z >= (np.uint64(1) << np.uint64(7 * k))).astype(np.int64)
    idx = np.arange(_MAX_VARINT)[None, :]
    cont = idx < (counts[:, None] - 1)
    groups = groups | np.where(cont, np.uint8(0x80), np.uint8(0))
    return groups, counts


def _scatter_rows(buf, pos, rows, counts):
    """Write the first counts[i] bytes of rows[i] at buf[pos[i]:]."""
    width = rows.shape[1]
    idx = np.arange(width)[None, :]
    mask = idx < counts[:, None]
    buf[(pos[:, None] + idx)[mask]] = rows[mask]


def _gather(data, starts, lengths):
    """Concatenate data[starts[i]: starts[i] + lengths[i]] for all i."""
    total = int(lengths.sum())
    if total == 0:
        return np.zeros(0, np.uint8), np.zeros(len(lengths) + 1, np.int64)
    out_off = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out_off[1:])
    inner = np.arange(total, dtype=np.int64) - np.repeat(out_off[:-1], lengths)
    return data[np.repeat(starts, lengths) + inner], out_off


# ------------------------------------------------------------------ encoding
def encode_frames(ts, x, y, pupil, duration, aoi: pa.Array, schema_id: int = DEFAULT_SCHEMA_ID) -> pa.Array:
    """Framed Avro messages for columns of translated fixations."""
    n = len(ts)
    ts = np.asarray(ts, dtype=np.int64)
    doubles = np.stack(
        [np.asarray(c, dtype="<f8") for c in (x, y, pupil, duration)], axis=1
    ).reshape(n, 4)
    dbl_bytes = np.ascontiguousarray(doubles).view(np.uint8).reshape(n, 32)
    s_start, s_end, s_data, _ = _binary_parts(aoi.fill_null(""))
    s_len = s_end - s_start
    ts_bytes, ts_n = _zigzag_varints(ts)
    len_bytes, len_n = _zigzag_varints(s_len)

    row_len = 5 + ts_n + 32 + len_n + s_len
    out_off = np.zeros(n + 1, np.int64)
    np.cumsum(row_len, out=out_off[1:])
    buf = np.zeros(int(out_off[-1]), np.uint8)
    start = out_off[:-1]

    header = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big", signed=True), np.uint8)
    buf[(start[:, None] + np.arange(5)[None, :]).ravel()] = np.tile(header, n)
    _scatter_rows(buf, start + 5, ts_bytes, ts_n)
    p_dbl = start + 5 + ts_n
    buf[(p_dbl[:, None] + np.arange(32)[None, :]).ravel()] = dbl_bytes.ravel()
    p_len = p_dbl + 32
    _scatter_rows(buf, p_len, len_bytes, len_n)
    p_str = p_len + len_n
    src, _ = _gather(s_data, s_start, s_len)
    if len(src):
        inner = np.arange(len(src), dtype=np.int64) - np.repeat(np.cumsum(s_len) - s_len, s_len)
        buf[np.repeat(p_str, s_len) + inner] = src
    return pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(out_off.astype(np.int32)), pa.py_buffer(buf)]
    )


def _encode_batches(batches, schema_id, out_col):
    for b in batches:
        value = encode_frames(
            b.column("ts_ms").to_numpy(zero_copy_only=False),
            b.column("x").to_numpy(zero_copy_only=False),
            b.column("y").to_numpy(zero_copy_only=False),
            b.column("pupil_size").to_numpy(zero_copy_only=False),
            b.column("duration_ms").to_numpy(zero_copy_only=False),
            b.column("aoi"),
            schema_id,
        )
        yield pa.RecordBatch.from_arrays(
            list(b.columns) + [value], names=list(b.schema.names) + [out_col]
        )


def with_avro_frames(df: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID, out_col: str = "value") -> DataFrame:
    """Append the framed Avro message of each translated fixation.

    Needs non-null ``ts_ms, x, y, pupil_size, duration_ms, aoi``.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.BinaryType())])
    sid = int(schema_id)
    return df.mapInArrow(lambda it: _encode_batches(it, sid, out_col), schema)


# ------------------------------------------------------------------ decoding
def _read_varints(data, pos, end):
    """Zigzag varints at pos (bounded by end): values, byte counts, ok mask."""
    n = len(pos)
    idx = pos[:, None] + np.arange(_MAX_VARINT)[None, :]
    inb = idx < end[:, None]
    safe = np.clip(idx, 0, max(len(data) - 1, 0))
    b = np.where(inb, data[safe] if len(data) else 0, 0).astype(np.uint64)
    term = inb & ((b & np.uint64(0x80)) == 0)
    ok = term.any(axis=1)
    k = np.where(ok, term.argmax(axis=1), 0)
    take = np.arange(_MAX_VARINT)[None, :] <= k[:, None]
    shifts = (np.arange(_MAX_VARINT, dtype=np.uint64) * np.uint64(7))[None, :]
    z = np.bitwise_or.reduce(np.where(take, (b & np.uint64(0x7F)) << shifts, np.uint64(0)), axis=1)
    z = z.astype(np.uint64) if n else np.zeros(0, np.uint64)
    val = (z >> np.uint64(1)).view(np.int64) ^ -(z & np.uint64(1)).view(np.int64)
    return val, k + 1, ok


def decode_frames(payload: pa.Array, schema_id: int = DEFAULT_SCHEMA_ID) -> dict:
    """Decode framed messages; returns columns plus a ``reason`` per row."""
    start, end, data, valid = _binary_parts(payload)
    n = len(start)
    length = np.where(valid, end - start, 0)
    reason = np.full(n, None, dtype=object)
    bad = np.zeros(n, dtype=bool)

    empty = ~valid | (length < 5)
    reason[empty] = EMPTY
    bad |= empty
    data_safe = data if len(data) else np.zeros(1, np.uint8)
    head = np.where(~bad, start, 0)
    magic = np.where(~bad, data_safe[np.clip(head, 0, len(data_safe) - 1)], 0)
    m = ~bad & (magic != 0)
    reason[m] = BAD_MAGIC
    bad |= m
    sid_bytes = data_safe[np.clip(head[:, None] + np.arange(1, 5)[None, :], 0, len(data_safe) - 1)].astype(np.int64)
    sid = (sid_bytes[:, 0] << 24) | (sid_bytes[:, 1] << 16) | (sid_bytes[:, 2] << 8) | sid_bytes[:, 3]
    sid = np.where(sid >= 2**31, sid - 2**32, sid)
    u = ~bad & (sid != schema_id)
    reason[u] = UNKNOWN_SCHEMA
    bad |= u

    p = np.where(bad, end, start + 5)
    ts, ts_n, ts_ok = _read_varints(data, p, end)
    p_dbl = p + ts_n
    dbl_ok = ts_ok & (p_dbl + 32 <= end)
    safe_dbl = np.where(dbl_ok & ~bad, p_dbl, 0)
    if len(data) >= 32:
        raw = data[np.clip(safe_dbl[:, None] + np.arange(32)[None, :], 0, len(data) - 1)]
    else:
        raw = np.zeros((n, 32), np.uint8)
    doubles = np.ascontiguousarray(raw).view("<f8").reshape(n, 4)
    p_len = p_dbl + 32
    s_len, s_n, s_ok = _read_varints(data, np.where(dbl_ok, p_len, end), end)
    p_str = p_len + s_n
    body_ok = dbl_ok & s_ok & (s_len >= 0) & (p_str + s_len == end)
    b = ~bad & ~body_ok
    reason[b] = BAD_BODY
    bad |= b

    good_len = np.where(bad, 0, s_len).astype(np.int64)
    chars, char_off = _gather(data, np.where(bad, 0, p_str).astype(np.int64), good_len)
    aoi_bin = pa.Array.from_buffers(
        pa.binary(), n, [None, pa.py_buffer(char_off.astype(np.int32)), pa.py_buffer(chars)]
    )
    try:
        aoi = aoi_bin.cast(pa.string())
    except pa.ArrowInvalid:
        texts = []
        for i, v in enumerate(aoi_bin.to_pylist()):
            try:
                texts.append(v.decode("utf-8"))
            except UnicodeDecodeError:
                texts.append("")
                if not bad[i]:
                    reason[i] = BAD_BODY
                    bad[i] = True
        aoi = pa.array(texts, pa.string())
    mask = pa.array(bad)
    cols = {
        "reason": pa.array(reason, pa.string()),
        "ts_ms": pa.array(ts, pa.int64(), mask=bad),
    }
    for i, name in enumerate(_DOUBLES):
        cols[name] = pa.array(doubles[:, i], pa.float64(), mask=bad)
    cols["aoi"] = pc.if_else(mask, pa.scalar(None, pa.string()), aoi)
    return cols


DECODED_FIELDS = [
    T.StructField("reason", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("pupil_size", T.DoubleType()),
    T.StructField("duration_ms", T.DoubleType()),
    T.StructField("aoi", T.StringType()),
]


def _decode_batches(batches, schema_id, payload_col):
    for b in batches:
        cols = decode_frames(b.column(payload_col), schema_id)
        names = list(b.schema.names) + list(cols)
        yield pa.RecordBatch.from_arrays(list(b.columns) + list(cols.values()), names=names)


def with_decoded_frames(df: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID, payload_col: str = "payload") -> DataFrame:
    """Append decoded translated-fixation columns and a ``reason`` column.

    ``reason`` is null for a good frame, else the first of ``empty``,
    ``bad_magic``, ``unknown_schema`` and ``bad_body`` that applies.
    """
    schema = T.StructType(df.schema.fields + DECODED_FIELDS)
    sid = int(schema_id)
    return df.mapInArrow(lambda it: _decode_batches(it, sid, payload_col), schema)
