"""Jobs over small made-up topics with their results written out by hand."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from gazelens.functions.avro_codec import encode_frames
from gazelens.plans import batch
from tests.helpers import UTC, click_payload, envelope_df, five_bands, fixation_payload, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    durations = [100.0, 250.0, 300.0, 90.0]
    ones = np.ones(4)
    frames = encode_frames(np.arange(4), ones, ones, ones, np.array(durations), pa.array(["A", "A", "A", "B"]), 1).to_pylist()
    low = envelope_df(spark, [*frames[:2], b"?"], keys=["low CL", "high CL", "low CL"])
    high = envelope_df(spark, frames[2:], partition=1, keys=["high CL", None])
    looks = [fixation_payload(0, 1, 1, 60, pupil) for pupil in (2.0, 4.0, "NaN")] + [fixation_payload(0, 400, 1, 60, "NaN"), fixation_payload(0, 1, 1, 59, 9.0)]
    at = [dt.datetime(2026, 4, 6, 0, 0, second, tzinfo=UTC) for second in (3, 1, 2, 2)]
    clicks = [click_payload(0, 1, 1, aoi) for aoi in ("A", "A", "B", "A")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("tables")),
        routed_fixations=low.unionByName(high), fixation_events=envelope_df(spark, looks),
        click_events=envelope_df(spark, clicks, times=at), screen_regions=five_bands(spark, dt.datetime(1969, 1, 1, tzinfo=UTC)),
    )


def test_labels_of_routed_records(spark, folder):
    labels = {(r.log_partition, r.log_offset): r.label for r in batch.load_label(spark, folder).collect()}
    assert labels == {(0, 0): "Low", (0, 1): "Low", (1, 0): "High", (1, 1): "High"}
    summary = {r.label: tuple(r)[1:] for r in batch.routed_load_summary(spark, folder).collect()}
    assert summary == {"Low": (2, 100.0, 250.0, 1, 1), "High": (2, 90.0, 300.0, 1, 1)}
    stats = {(r.aoi, r.label): tuple(r)[2:] for r in batch.routed_fixation_stats(spark, folder).collect()}
    assert stats == {("A", "Low"): (2, 350.0, 175.0), ("A", "High"): (1, 300.0, 300.0), ("B", "High"): (1, 90.0, 90.0)}


def test_pupil_sizes_leave_out_nan(spark, folder):
    found = {r.aoi: tuple(r)[1:] for r in batch.pupil_stats_by_aoi(spark, folder).collect()}
    assert found == {"BEST_SELLERS": (3, 2.0, 4.0, 3.0), "NEW_ARRIVALS": (1, None, None, None)}


def test_click_counts_follow_arrival(spark, folder):
    found = {r.log_offset: (r.aoi, r.click_count) for r in batch.click_count_changelog(spark, folder).collect()}
    assert found == {1: ("A", 1), 3: ("A", 2), 0: ("A", 3), 2: ("B", 1)}


def test_statistics_do_not_shuffle_unread_columns(spark, folder):
    plan = batch.fixation_stats(spark, folder)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any(name in line for line in moved for name in ("participant", "task", "payload"))
