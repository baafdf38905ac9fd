"""Shared paths, reach over days and shifts between layouts, against plain Python on made-up fixations."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gazelens.operators import paths, shifts

GAP = 30 * 60 * 1000
LOOK = "participant string, ts_ms long, log_partition int, log_offset long, aoi string, duration_ms double"


def looks(rng, people, per_person, hours=30, areas="ABC"):
    rows = []
    for person in people:
        for _ in range(rng.randrange(1, per_person)):
            at = rng.randrange(-3_600_000, hours * 3_600_000) // 60_000 * 60_000
            rows.append((person, at, rng.randrange(2), len(rows), rng.choice(areas), float(rng.randrange(60, 900))))
    return rows


def stop_lists(rows):
    """Stops of every session, by participant."""
    by_person = defaultdict(list)
    for person, at, part, offset, aoi, _ in rows:
        if person is not None:
            by_person[person].append((at, part, offset, aoi))
    for person, found in by_person.items():
        last, stops = None, []
        for at, _, _, aoi in sorted(found):
            if last is not None and at - last > GAP:
                yield person, stops
                stops = []
            last = at
            if not stops or stops[-1] != aoi:
                stops.append(aoi)
        yield person, stops


@pytest.mark.parametrize("sessions_per_path, per_bucket", [(1000, 250_000), (70, 7)])
def test_shared_paths_equal_plain_counts(spark, sessions_per_path, per_bucket):
    rng = random.Random(sessions_per_path)
    rows = looks(rng, [*(f"p{i}" for i in range(25)), None], 60)
    sessions = list(stop_lists(rows))
    least = max(2, -(-len(sessions) // sessions_per_path))
    held = defaultdict(list)
    for person, stops in sessions:
        for path in {tuple(stops[i:j]) for i in range(len(stops)) for j in range(i + 2, len(stops) + 1)}:
            held[path].append(person)
    expected = {(" > ".join(p), len(p), len(found), len(set(found))) for p, found in held.items() if len(found) >= least}
    found = paths.shared_paths(spark.createDataFrame(rows, LOOK), sessions_per_path, rows_per_bucket=per_bucket)
    assert {tuple(row) for row in found.collect()} == expected and max(stops for _, stops, _, _ in expected) > 2


def test_shared_paths_read_every_fixation_once(spark):
    rows = looks(random.Random(3), [f"p{i}" for i in range(10)], 20)
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def noted(offset):
        read.add(1)
        return offset

    frame = spark.createDataFrame(rows, LOOK).withColumn("log_offset", noted.asNondeterministic()("log_offset"))
    assert paths.shared_paths(frame).count() and read.value == len(rows)


def test_no_session_shares_no_path(spark):
    nobody = spark.createDataFrame([(None, 0, 0, 0, "A", 60.0)], LOOK)
    assert paths.shared_paths(nobody).count() == 0


def test_attention_shifts_equal_paired_differences(spark):
    rng = random.Random(8)
    layouts = [("old", 3), ("old", 1), ("mid", 2), ("new", 2), ("unseen", 9)]
    rows = [(f"p{rng.randrange(12)}", rng.choice(["old", "mid", "mid", "new", None]), rng.choice("ABC"), float(rng.randrange(60, 500))) for _ in range(70)]
    rows += [(None, "old", "A", 60.0), ("once", "old", "D", 60.0)]
    dwell = defaultdict(Counter)
    for person, layout, aoi, duration in rows:
        dwell[person, layout][aoi] += duration
    expected = {}
    for before, after in (("old", "mid"), ("mid", "new"), ("new", "unseen")):
        people = [p for p in {r[0] for r in rows} - {None} if dwell[p, before] and dwell[p, after]]
        for aoi in {a for p in people for a in dwell[p, before] | dwell[p, after]}:
            share = lambda p, layout: dwell[p, layout][aoi] / dwell[p, layout].total()
            changes = [share(p, after) - share(p, before) for p in people]
            error = statistics.stdev(changes) / len(people) ** 0.5 if len(people) > 1 else None
            mean = statistics.mean(changes)
            bounds = (None, None) if error is None else (mean - 1.96 * error, mean + 1.96 * error)
            sides = (statistics.mean(share(p, before) for p in people), statistics.mean(share(p, after) for p in people))
            expected[before, after, aoi] = (len(people), *sides, mean, error, *bounds)
    regions = spark.createDataFrame([(name, dt.datetime(2026, 1, day)) for name, day in layouts], "layout string, valid_from timestamp")
    found = shifts.attention_shifts(spark.createDataFrame(rows, "participant string, layout string, aoi string, duration_ms double"), regions)
    result = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert result.keys() == expected.keys() and len(result) > 4
    for key, values in expected.items():
        assert result[key] == pytest.approx(values, abs=1e-12)
