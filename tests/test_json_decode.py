import math

import pytest

from gazelens.functions.json_codec import decode_payloads
from gazelens.operators.records import click_json, fixation_json
from gazelens.schemas import CLICK_FIELDS, FIXATION_FIELDS
from tests.helpers import envelope_df

# (payload, expected reason, expected subset of decoded values)
FIXATION_CASES = [
    ("{}", None, {"x": 0, "ts_ms": 0, "duration_ms": 0.0, "participant": None}),
    ('{"Xpos":null,"FixationDuration":100}', None, {"x": 0, "duration_ms": 100.0}),
    ('{"xpos":1,"fixationduration":100}', None, {"x": 0, "duration_ms": 0.0}),
    ('{"Xpos":"12","FixationDuration":"100.5"}', None, {"x": 12, "duration_ms": 100.5}),
    ('{"Xpos":12.0,"FixationDuration":100}', None, {"x": 12}),
    ('{"Xpos":12.5,"FixationDuration":100}', "bad_value", {}),
    ('{"Xpos":1,"Xpos":2,"Z":3}', None, {"x": 2}),
    ("{Xpos:1}", None, {"x": 1}),
    ("{'Xpos':1}", None, {"x": 1}),
    ('{"Participant":10}', None, {"participant": "10"}),
    ('{"FixationDuration":Infinity}', "non_finite", {}),
    ('{"Xpos":-Infinity}', "non_finite", {}),
    ('{"Xpos":', "malformed", {}),
    ('{"Xpos":1} trailing', "malformed", {}),
    ('[{"Xpos":1}]', "not_object", {}),
    ("null", "not_object", {}),
    ("42", "not_object", {}),
    ("", "empty", {}),
    (None, "empty", {}),
    ('{"Xpos":"abc"}', "bad_value", {}),
    ('{"Participant":{"a":1}}', "bad_value", {}),
    ('{"Task":["a"]}', "bad_value", {}),
    ('{"Participant":"{not json"}', None, {"participant": "{not json"}),
    ('{"Xpos":3000000000}', "bad_value", {}),
    ('{"Timestamp":"1775433838320.0","EventSource":"2"}', None, {"ts_ms": 1775433838320, "event_source": 2}),
    ('{"Xpos":Infinity,"Ypos":"zz"}', "bad_value", {}),
    ('{"Task":"  spaced  ","Participant":"Ｐ７"}', None, {"task": "  spaced  ", "participant": "Ｐ７"}),
]


@pytest.fixture(scope="module")
def decoded(spark):
    df = envelope_df(spark, [c[0] for c in FIXATION_CASES])
    rows = decode_payloads(df, FIXATION_FIELDS).orderBy("log_offset").collect()
    return rows


@pytest.mark.parametrize("i", range(len(FIXATION_CASES)))
def test_fixation_rules(decoded, i):
    payload, reason, values = FIXATION_CASES[i]
    row = decoded[i]
    assert row.reason == reason, payload
    for k, v in values.items():
        assert row[k] == v, (payload, k)
    if reason is not None:
        assert row.x is None and row.duration_ms is None


def test_nan_duration_is_accepted(spark):
    df = envelope_df(spark, ['{"FixationDuration":NaN,"PupilSize":"NaN"}'])
    row = decode_payloads(df, FIXATION_FIELDS).first()
    assert row.reason is None
    assert math.isnan(row.duration_ms) and math.isnan(row.pupil_size)


def test_click_rules(spark):
    payloads = [
        '{"Timestamp":1,"X":"10","Y":12.5,"aoi":"BEST_SELLERS"}',
        '{"Timestamp":1,"X":1,"Y":2,"AOI":"BEST_SELLERS"}',
        '{"Timestamp":1.5,"X":1,"Y":2,"aoi":"x"}',
        '{"X":null,"aoi":" best_sellers​ "}',
        '{"X":Infinity,"aoi":"x"}',
    ]
    rows = decode_payloads(envelope_df(spark, payloads), CLICK_FIELDS).orderBy("log_offset").collect()
    assert (rows[0].reason, rows[0].x, rows[0].y, rows[0].aoi) == (None, 10.0, 12.5, "BEST_SELLERS")
    assert (rows[1].reason, rows[1].aoi) == (None, None)
    assert rows[2].reason == "bad_value"
    assert (rows[3].reason, rows[3].x, rows[3].aoi) == (None, 0.0, " best_sellers​ ")
    assert rows[4].reason == "non_finite"


def test_encode_then_decode_round_trip(spark):
    payloads = [
        '{"Timestamp":1775433838320,"Xpos":5,"Ypos":-3,"PupilSize":NaN,"FixationDuration":61.5,'
        '"FixationDispersion":0.25,"EventSource":1,"Participant":"P7","Task":"Task \\"quoted\\""}',
        "{}",
    ]
    good = decode_payloads(envelope_df(spark, payloads), FIXATION_FIELDS)
    encoded = fixation_json(good).orderBy("log_offset").collect()
    again = decode_payloads(envelope_df(spark, [r.json for r in encoded]), FIXATION_FIELDS)
    a = good.orderBy("log_offset").collect()
    b = again.orderBy("log_offset").collect()
    for x, y in zip(a, b):
        assert y.reason is None
        for f in FIXATION_FIELDS:
            vx, vy = x[f.column], y[f.column]
            assert vx == vy or (isinstance(vx, float) and math.isnan(vx) and math.isnan(vy))
    assert '"PupilSize":NaN' in encoded[0].json
    assert '"Participant":null' in encoded[1].json


def test_click_encode(spark):
    good = decode_payloads(envelope_df(spark, ['{"Timestamp":7,"X":"1","Y":2,"aoi":null}']), CLICK_FIELDS)
    assert click_json(good).first().json == '{"Timestamp":7,"X":1.0,"Y":2.0,"aoi":null}'


def test_integer_range_edges(spark):
    payloads = [
        '{"Xpos":2147483647.0,"Ypos":-2147483648.0}',
        '{"Xpos":2147483648.0}',
        '{"Timestamp":9223372036854775807}',
        '{"Timestamp":9223372036854775808}',
        '{"Timestamp":"-9223372036854775808"}',
    ]
    rows = decode_payloads(envelope_df(spark, payloads), FIXATION_FIELDS).orderBy("log_offset").collect()
    assert (rows[0].reason, rows[0].x, rows[0].y) == (None, 2147483647, -2147483648)
    assert rows[1].reason == "bad_value"
    assert (rows[2].reason, rows[2].ts_ms) == (None, 9223372036854775807)
    assert rows[3].reason == "bad_value"
    assert (rows[4].reason, rows[4].ts_ms) == (None, -9223372036854775808)
