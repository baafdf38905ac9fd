"""Property tests of the codecs and plan checks of the jobs."""

import json
import math

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gazelens.functions.avro_codec import decode_frames, encode_frames
from gazelens.functions.json_codec import decode_payloads
from gazelens.operators.records import fixation_json
from gazelens.schemas import FIXATION_FIELDS
from tests.helpers import envelope_df

finite = st.floats(allow_nan=False, allow_infinity=False)
any_double = st.floats(allow_nan=True, allow_infinity=True)
longs = st.integers(min_value=-(2**63), max_value=2**63 - 1)
texts = st.text(max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(longs, any_double, any_double, any_double, any_double, texts), min_size=1, max_size=20))
def test_avro_round_trip(rows):
    cols = list(zip(*rows))
    frames = encode_frames(
        np.array(cols[0], dtype=np.int64), np.array(cols[1]), np.array(cols[2]),
        np.array(cols[3]), np.array(cols[4]), pa.array(cols[5], pa.string()),
    )
    out = decode_frames(frames)
    assert out["reason"].to_pylist() == [None] * len(rows)
    assert out["ts_ms"].to_pylist() == list(cols[0])
    assert out["aoi"].to_pylist() == list(cols[5])
    for name, i in (("x", 1), ("y", 2), ("pupil_size", 3), ("duration_ms", 4)):
        for a, b in zip(out[name].to_pylist(), cols[i]):
            assert a == b or (math.isnan(a) and math.isnan(b))


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=64))
def test_avro_decoder_never_fails(blob):
    out = decode_frames(pa.array([blob, None], pa.binary()))
    assert out["reason"].to_pylist()[1] == "empty"
    assert out["reason"].to_pylist()[0] in (None, "empty", "bad_magic", "unknown_schema", "bad_body")


record = st.fixed_dictionaries(
    {
        "Timestamp": longs,
        "Xpos": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "Ypos": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "PupilSize": finite,
        "FixationDuration": finite,
        "FixationDispersion": finite,
        "EventSource": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "Participant": st.one_of(st.none(), texts),
        "Task": st.one_of(st.none(), texts),
    }
)


@settings(max_examples=5, deadline=None)
@given(st.lists(record, min_size=1, max_size=25))
def test_json_encode_decode_round_trip(spark, records):
    df = envelope_df(spark, [json.dumps(r) for r in records])
    decoded = decode_payloads(df, FIXATION_FIELDS).orderBy("log_offset").collect()
    again = decode_payloads(envelope_df(spark, [r.json for r in fixation_json(decode_payloads(df, FIXATION_FIELDS)).orderBy("log_offset").collect()]), FIXATION_FIELDS)
    again = again.orderBy("log_offset").collect()
    for src, a, b in zip(records, decoded, again):
        assert a.reason is None and b.reason is None
        for f in FIXATION_FIELDS:
            assert a[f.column] == src[f.wire] or (f.kind == "double" and math.isclose(a[f.column], src[f.wire], rel_tol=0, abs_tol=0))
            assert a[f.column] == b[f.column]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=30))
def test_json_decoder_classifies_any_text(spark, payloads):
    rows = decode_payloads(envelope_df(spark, payloads), FIXATION_FIELDS).collect()
    assert len(rows) == len(payloads)
    for r in rows:
        assert r.reason in (None, "empty", "malformed", "not_object", "bad_value", "non_finite")
        assert (r.reason is None) == (r.x is not None)


def test_no_python_in_json_jobs(spark, small_tables):
    from gazelens.plans import batch

    for job in (batch.fixation_click_join, batch.fixation_stats, batch.click_count, batch.stats_changelog):
        plan = job(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, small_tables):
    from gazelens.plans import batch

    plan = batch.consumer_lag(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "payload" not in plan and "record_key" not in plan
