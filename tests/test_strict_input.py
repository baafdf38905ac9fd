"""Payloads and event times that must neither pass for good nor end a job.  All payloads are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gazelens.operators.records import decode_fixation_topic
from gazelens.operators.sequences import visits
from gazelens.operators.stats import lateness_profile, minute_window
from gazelens.plans import batch
from tests.helpers import envelope_df

CASES = {
    '{"Xpos":1}}': "malformed",
    '{"Xpos":1}} junk': "malformed",
    '{"Xpos":1},"z":2': "malformed",
    '{"Xpos":1},"v":{"Xpos":9}': "malformed",
    '{"Xpos":1},{"Xpos":9}': "malformed",
    '{"Xpos":1}]}': "malformed",
    "1,2": "malformed",
    "[1]": "not_object",
    "null": "not_object",
    '{"Xpos":"12d"}': "bad_value",
    '{"FixationDuration":"3f"}': "bad_value",
    '{"FixationDuration":"0x1p3"}': "bad_value",
    '{"Xpos":"12","FixationDuration":"1.5e2"}': None,
}


def test_only_whole_documents_and_decimal_numbers_are_good(spark):
    rows = decode_fixation_topic(envelope_df(spark, list(CASES))).collect()
    assert {list(CASES)[r.log_offset]: r.reason for r in rows} == CASES


@pytest.mark.parametrize("ts", [-(2**63), 2**63 - 1])
def test_extreme_event_times_end_no_job(spark, ts):
    events = spark.createDataFrame([("t", dt.datetime(2026, 4, 6), ts)], "topic string, log_time timestamp, ts_ms long")
    assert events.select(minute_window()).first()[0] is None
    row = lateness_profile(events).first()
    assert (row.bucket, row.records) == (("future", 1) if ts > 0 else (">=1d", 1))


def test_minute_windows_and_lateness_edges(spark):
    late = [-1, 0, 999, 1000, 59_999, 60_000, 3_599_999, 3_600_000, 86_399_999, 86_400_000]
    arrival = 1_775_433_600_000
    rows = spark.range(1).select(
        F.lit("t").alias("topic"), F.timestamp_millis(F.lit(arrival)).alias("log_time"), F.explode(F.array(*(F.lit(arrival - k) for k in late))).alias("ts_ms")
    )
    found = {r.bucket: (r.records, r.max_lag_ms) for r in lateness_profile(rows).collect()}
    assert found == {
        "future": (1, -1), "<1s": (2, 999), "1s-1min": (2, 59_999), "1min-1h": (2, 3_599_999), "1h-1d": (2, 86_399_999), ">=1d": (1, 86_400_000)
    }
    starts = spark.createDataFrame([(0,), (59_999,), (60_000,), (-1,)], "ts_ms long").select(F.unix_millis(minute_window()).alias("m")).collect()
    assert [r.m for r in starts] == [0, 0, 60_000, -60_000]


def test_fixations_without_a_participant_make_no_visit(spark):
    rows = [("p", 1, 0, 1, "A", 80.0), ("p", 2, 0, 2, "A", 70.0), (None, 3, 0, 3, "A", 90.0), (None, 4, 0, 4, "B", 90.0)]
    frame = spark.createDataFrame(rows, "participant string, ts_ms long, log_partition int, log_offset long, aoi string, duration_ms double")
    assert [(r.aoi, r.visits, r.fixation_count, r.dwell_ms) for r in visits(frame).collect()] == [("A", 1, 2, 150.0)]


def test_statistics_shuffle_only_what_they_read(spark, small_tables):
    plan = batch.fixation_stats(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    distinct = next(line for line in plan.splitlines() if "Aggregate [log_partition" in line)
    assert "duration_ms" in distinct and "participant" not in distinct and "task" not in distinct
