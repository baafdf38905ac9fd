"""Sessions published while the topic is read, against plain Python on made-up fixations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from gazelens.streaming import jobs
from gazelens.streaming.live_sessions import SESSIONS, published_sessions
from gazelens.streaming.snapshots import read_all_batches
from tests.helpers import BASE_TIME, envelope_df, fixation_payload

MINUTE = 60_000
START = int(BASE_TIME.timestamp() * 1000)


def expected_sessions(events, clock):
    """`events` are (log time, event time, participant, duration), times in ms."""
    times = defaultdict(list)
    for logged, at, person, duration in events:
        if duration >= 60 and abs(at - logged) <= 10 * MINUTE:
            times[person].append((at, duration))
    for person, found in times.items():
        runs = []
        for at, duration in sorted(found):
            if not runs or at - runs[-1][-1][0] > 30 * MINUTE:
                runs.append([])
            runs[-1].append((at, duration))
        for run in runs:
            yield person, run[0][0], run[-1][0], len(run), sum(d >= 250 for _, d in run), clock - 10 * MINUTE > run[-1][0] + 30 * MINUTE


@pytest.mark.parametrize("in_order", [True, False])
def test_sessions_equal_plain_ones_after_restarts(spark, tmp_path, in_order):
    rng = random.Random(5)
    events = []
    for _ in range(300):
        logged = START + rng.randrange(0, 30 * 60) * MINUTE
        off = rng.choice([0, 0, 3, -10, 10, 11, -11, 5000]) * MINUTE
        events.append((logged, logged + off, f"P{rng.randrange(6)}", rng.choice([59.0, 60.0, 249.0, 250.0])))
    if in_order:
        events.sort()
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")

    def run():
        jobs.start_live_sessions_job(spark, topic, out, str(tmp_path / "state")).awaitTermination()

    published = []
    for first in range(0, 300, 100):
        part = events[first : first + 100]
        payloads = [fixation_payload(at, 1, 1, duration, participant=person) for _, at, person, duration in part]
        times = [BASE_TIME + dt.timedelta(milliseconds=logged - START) for logged, *_ in part]
        rows = envelope_df(spark, [*payloads, "not JSON"], start_offset=first * 2, times=[*times, times[0]])
        rows.unionAll(rows.limit(20)).coalesce(1).write.mode("append").parquet(topic)
        run()
        published.append(read_all_batches(spark, f"{out}/sessions", SESSIONS).count())
        known = events[: first + 100]
        found = [tuple(row) for row in published_sessions(spark, out).collect()]
        assert sorted(found) == sorted(expected_sessions(known, max(e[0] for e in known)))
    assert published[0] > 0 and published == sorted(published)
    late = read_all_batches(spark, f"{out}/late", "log_offset long")
    assert late.count() == sum(abs(at - logged) > 10 * MINUTE and duration >= 60 for logged, at, _, duration in events)
    assert read_all_batches(spark, f"{out}/quarantine", "log_offset long").count() == 3


def test_a_pause_of_exactly_the_gap_does_not_end_a_session(spark, tmp_path):
    minutes = [0, 30, 61, 101, 101]
    payloads = [fixation_payload(START + m * MINUTE, 1, 1, 60.0, participant=p) for m, p in zip(minutes, "AAABB")]
    times = [BASE_TIME + dt.timedelta(minutes=m) for m in minutes]
    envelope_df(spark, payloads, times=times).write.parquet(str(tmp_path / "topic"))
    jobs.start_live_sessions_job(spark, str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    found = {(r.participant, (r.session_start_ms - START) // MINUTE): r.closed for r in published_sessions(spark, str(tmp_path / "out")).collect()}
    assert found == {("A", 0): True, ("A", 61): False, ("B", 101): False}
