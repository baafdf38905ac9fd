import numpy as np
import pyarrow as pa

from gazelens.functions.avro_codec import decode_frames, encode_frames, with_avro_frames, with_decoded_frames

# Avro body of (1700000000100, 100.0, 200.0, 3.0, 60.0, "BEST_SELLERS").
GOLDEN_BODY = (
    "c8a1abfef962"
    "0000000000005940"
    "0000000000006940"
    "0000000000000840"
    "0000000000004e40"
    "18424553545f53454c4c455253"
)


def _encode(rows, schema_id=1):
    cols = list(zip(*rows))
    return encode_frames(
        np.array(cols[0], dtype=np.int64), np.array(cols[1]), np.array(cols[2]),
        np.array(cols[3]), np.array(cols[4]), pa.array(cols[5], pa.string()), schema_id,
    )


def test_golden_frame():
    frame = _encode([(1700000000100, 100.0, 200.0, 3.0, 60.0, "BEST_SELLERS")])[0].as_py()
    assert frame.hex() == "0000000001" + GOLDEN_BODY


def test_round_trip_extremes():
    rows = [
        (-(2**63), -0.0, float("inf"), float("nan"), 1e-310, ""),
        (2**63 - 1, 1.5, -2.25, 0.0, 250.0, "ÜNICODE ✓ area"),
        (0, 0.0, 0.0, 0.0, 0.0, "x" * 300),
        (-1, 1.0, 1.0, 1.0, 1.0, "UNASSIGNED"),
    ]
    out = decode_frames(_encode(rows))
    assert out["reason"].to_pylist() == [None] * 4
    assert out["ts_ms"].to_pylist() == [r[0] for r in rows]
    assert out["aoi"].to_pylist() == [r[5] for r in rows]
    got = np.array(out["pupil_size"].to_pylist(), dtype=float)
    assert np.isnan(got[0]) and list(got[1:]) == [0.0, 0.0, 1.0]
    assert out["y"].to_pylist()[0] == float("inf")


def test_poison_reasons():
    good = _encode([(5, 1.0, 2.0, 3.0, 4.0, "NEW_ARRIVALS")])[0].as_py()
    other_schema = _encode([(5, 1.0, 2.0, 3.0, 4.0, "NEW_ARRIVALS")], schema_id=7)[0].as_py()
    payloads = [
        None,                # empty
        b"\x00\x00\x00",     # shorter than a header
        b"\x01" + good[1:],  # wrong magic byte
        b'{"Xpos":1}',       # stray JSON
        other_schema,        # unknown schema id
        good[:-3],           # truncated body
        good + b"\x00",      # trailing bytes
        good[:5] + b"\xff" * 12,  # endless varint
        good,
    ]
    out = decode_frames(pa.array(payloads, pa.binary()))
    assert out["reason"].to_pylist() == [
        "empty", "empty", "bad_magic", "bad_magic", "unknown_schema",
        "bad_body", "bad_body", "bad_body", None,
    ]
    assert out["aoi"].to_pylist()[-1] == "NEW_ARRIVALS"
    assert out["ts_ms"].to_pylist()[:-1] == [None] * 8


def test_invalid_utf8_area_is_bad_body():
    good = _encode([(5, 1.0, 2.0, 3.0, 4.0, "AB")])[0].as_py()
    broken = good[:-2] + b"\xc3\x28"
    out = decode_frames(pa.array([broken, good], pa.binary()))
    assert out["reason"].to_pylist() == ["bad_body", None]


def test_spark_round_trip(spark):
    rows = [(1, 1700000000100, 100.0, 200.0, 3.0, 60.0, "BEST_SELLERS"), (2, -7, 1.0, 2.0, 3.0, 4.0, "é")]
    df = spark.createDataFrame(rows, "id long, ts_ms long, x double, y double, pupil_size double, duration_ms double, aoi string")
    framed = with_avro_frames(df).select("id", "value")
    back = with_decoded_frames(framed, payload_col="value").orderBy("id").collect()
    assert [r.reason for r in back] == [None, None]
    assert [(r.ts_ms, r.x, r.y, r.pupil_size, r.duration_ms, r.aoi) for r in back] == [tuple(r[1:]) for r in rows]
