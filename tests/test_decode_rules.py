"""The Spark decoder against a plain-Python reading of the decoding rules.

Covers every payload of the sample tables that Python's JSON reader accepts
(standard syntax plus NaN and Infinity); the lenient-syntax payloads are
covered by the hand-written cases in test_json_decode.
"""

import json
import math

import pytest

from gazelens.functions.json_codec import decode_payloads
from gazelens.schemas import CLICK_FIELDS, FIXATION_FIELDS
from gazelens.sources.topics import read_topic

LIMITS = {"long": 2**63, "int": 2**31}


def _number(v):
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v) if isinstance(v, float) else v
    try:
        return int(v.strip())
    except ValueError:
        try:
            return float(v)
        except ValueError:
            return None


def _member(kind, v):
    """(value, status) of one member under the decoding rules."""
    if v is None:
        return (0 if kind in LIMITS else 0.0 if kind == "double" else None), None
    if kind == "string":
        if isinstance(v, (dict, list)):
            return None, "bad_value"
        if isinstance(v, bool):
            return ("true" if v else "false"), None
        return (v if isinstance(v, str) else json.dumps(v)), None
    n = _number(v)
    if n is None:
        return None, "bad_value"
    if isinstance(n, float) and math.isinf(n):
        return None, "non_finite"
    if kind == "double":
        return float(n), None
    if isinstance(n, float):
        if math.isnan(n) or n != int(n):
            return None, "bad_value"
        n = int(n)
    lim = LIMITS[kind]
    if not -lim <= n < lim:
        return None, "bad_value"
    return n, None


def expected_decoding(payload, fields):
    if payload is None or len(payload) == 0:
        return "empty", None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "skip", None
    if not isinstance(obj, dict):
        return "not_object", None
    values, statuses = {}, []
    for f in fields:
        v, st = _member(f.kind, obj.get(f.wire))
        values[f.column] = v
        statuses.append(st)
    for r in ("bad_value", "non_finite"):
        if r in statuses:
            return r, None
    return None, values


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,fields", [("fixation_events", FIXATION_FIELDS), ("click_events", CLICK_FIELDS)])
def test_decoder_matches_plain_python_rules(spark, tables_root, scale, table, fields):
    env = read_topic(spark, f"{tables_root}/{scale}/{table}.parquet")
    rows = decode_payloads(env, fields).collect()
    checked = 0
    for r in rows:
        want_reason, want = expected_decoding(r.payload, fields)
        if want_reason == "skip":
            continue
        checked += 1
        assert r.reason == want_reason, r.payload
        if want is not None:
            for col, v in want.items():
                got = r[col]
                if isinstance(v, float) and math.isnan(v):
                    assert math.isnan(got)
                elif isinstance(v, float) and isinstance(got, float):
                    assert got == v, (col, r.payload)
                else:
                    assert got == v or (isinstance(v, str) and json.loads(v) == json.loads(got)), (col, r.payload)
    assert checked > 0.9 * len(rows)
