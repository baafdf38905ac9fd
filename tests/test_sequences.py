"""Gaze sequences against a brute-force replay, with a hot participant."""

import random

from gazelens.operators.sequences import transitions, visits, with_previous


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        p = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        rows.append((p, rnd.randint(0, 400), rnd.randint(0, 1), i, rnd.choice("XYZ"), float(rnd.randint(60, 300))))
    return rows


SCHEMA = "participant string, ts_ms long, log_partition int, log_offset long, aoi string, duration_ms double"


def _replay(rows):
    prev, last = {}, {}
    for p, ts, part, off, aoi, _ in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        prev[off] = last.get(p)
        last[p] = aoi
    return prev


def test_previous_matches_replay_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    out = with_previous(df, "participant", ["ts_ms", "log_partition", "log_offset"], "aoi", width_ms=7).collect()
    assert len(out) == len(rows)
    assert {r.log_offset: r.prev_aoi for r in out} == _replay(rows)


def test_transitions_and_visits(spark):
    rows = _rows(300, seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    prev = _replay(rows)
    expected_pairs = {}
    expected_visits = {}
    for p, ts, part, off, aoi, d in rows:
        if p is None:
            continue  # no participant, no sequence
        if prev[off] is not None:
            k = (p, prev[off], aoi)
            expected_pairs[k] = expected_pairs.get(k, 0) + 1
        if prev[off] != aoi:
            expected_visits[aoi] = expected_visits.get(aoi, 0) + 1
    got = {(r.participant, r.from_aoi, r.to_aoi): r.fixation_pairs for r in transitions(df, width_ms=13).collect()}
    assert got == expected_pairs
    v = {r.aoi: r.visits for r in visits(df, width_ms=13).collect()}
    assert v == expected_visits


def test_previous_with_a_burst(spark):
    rows = _rows(500, seed=5)
    # most rows of the hot participant share a narrow instant range
    rows = [(p, (ts % 3) if p == "HOT" else ts, part, off, aoi, d) for p, ts, part, off, aoi, d in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    out = with_previous(df, "participant", ["ts_ms", "log_partition", "log_offset"], "aoi", width_ms=400, rows_per_bucket=30).collect()
    assert {r.log_offset: r.prev_aoi for r in out} == _replay(rows)
