"""Live tables that go on from restored ones, and minutes that close."""

import datetime as dt

from gazelens.operators.aoi import RegionIndex
from gazelens.plans import batch, streams
from gazelens.schemas import OFFSET_COMMITS_SCHEMA
from gazelens.streaming import jobs
from gazelens.streaming.snapshots import read_all_batches, read_latest
from tests.helpers import UTC, click_payload, envelope_df, five_bands, fixation_payload

NOW = dt.datetime(2026, 4, 6, 12, tzinfo=UTC)
NOW_MS = int(NOW.timestamp() * 1000)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_tables_go_on_from_restored_ones(spark, tmp_path):
    fx, ck, out = f"{tmp_path}/fx", f"{tmp_path}/ck", f"{tmp_path}/out"
    looks = [fixation_payload(NOW_MS, 10, 10, 100.0), fixation_payload(NOW_MS, 10, 10, 200.0), fixation_payload(NOW_MS, 400, 10, 60.0)]
    envelope_df(spark, looks).write.parquet(fx)
    envelope_df(spark, [click_payload(NOW_MS, 0, 0, "NEW_ARRIVALS")]).write.parquet(ck)
    restored = spark.createDataFrame(
        [
            ("fixationStats", "BEST_SELLERS", 10, 1000.0, 100.0, None),
            ("clickCount", "BEST_SELLERS", None, None, None, 4),
            ("clickCount", "old", None, None, None, 2),
            ("FixationClickStats", "BEST_SELLERS", 1, 1.0, 1.0, 1),
        ],
        streams.SNAPSHOT_SCHEMA,
    )
    read = spark.createDataFrame([("app", "fixations", 0, 1, NOW, None)], OFFSET_COMMITS_SCHEMA)

    def run(positions):
        _finish(
            jobs.start_gaze_app_job(
                spark, RegionIndex(five_bands(spark)), fx, ck, out, f"{tmp_path}/state",
                starting_tables=restored, positions=positions, group_id="app",
            )
        )
        return {(r.store, r.aoi): tuple(r)[2:] for r in read_latest(spark, f"{out}/snapshots", streams.SNAPSHOT_SCHEMA).collect()}

    expected = {
        ("fixationStats", "BEST_SELLERS"): (11, 1200.0, 1200 / 11, None),
        ("fixationStats", "NEW_ARRIVALS"): (1, 60.0, 60.0, None),
        ("clickCount", "BEST_SELLERS"): (None, None, None, 4),
        ("clickCount", "NEW_ARRIVALS"): (None, None, None, 1),
        ("clickCount", "old"): (None, None, None, 2),
        ("FixationClickStats", "BEST_SELLERS"): (11, 1200.0, 1200 / 11, 4),
        ("FixationClickStats", "NEW_ARRIVALS"): (1, 60.0, 60.0, 1),
    }
    assert run(read) == expected
    # Another start, a repeated copy and a later commit change nothing.
    envelope_df(spark, looks[1:2], start_offset=1).write.mode("append").parquet(fx)
    assert run(spark.createDataFrame([("app", "fixations", 0, 9, NOW, None)], OFFSET_COMMITS_SCHEMA)) == expected


def test_late_fixations_are_kept_apart(spark, tmp_path):
    minute = 60_000
    # Event times before the arrival at NOW; the minute of the second one ended exactly ten minutes before it.
    times = [NOW_MS - 10 * minute, NOW_MS - 11 * minute, NOW_MS - 11 * minute + 1, 0, NOW_MS + 9 * minute, 2**62]
    looks = [fixation_payload(t, 10, 10, 100.0) for t in times]
    envelope_df(spark, [*looks, "{"], times=[NOW] * 7).write.parquet(f"{tmp_path}/fx")
    out = f"{tmp_path}/out"
    _finish(
        jobs.start_minute_activity_job(
            spark, RegionIndex(five_bands(spark)), out, f"{tmp_path}/state", fixation_path=f"{tmp_path}/fx", late_after="10 minutes"
        )
    )
    rows = jobs.minute_totals(read_all_batches(spark, f"{out}/minutes", streams.FIXATION_MINUTES))
    found = {int(r.window_start.replace(tzinfo=UTC).timestamp() * 1000): (r.fixation_count, r.total_duration_ms, r.late_count) for r in rows.collect()}
    assert found == {
        times[0]: (1, 100.0, 0), times[1]: (0, 0.0, 2), 0: (0, 0.0, 1), times[4]: (1, 100.0, 0),
    }
    offsets = {n: sorted(r.log_offset for r in read_all_batches(spark, f"{out}/{n}", "log_offset long").collect()) for n in ("late", "undated", "quarantine")}
    assert offsets == {"late": [1, 2, 3], "undated": [5], "quarantine": [6]}


def test_quarantine_beside_live_tables(spark, tables_root, tmp_path):
    odd = f"{tables_root}/odd"
    for kind, table, expected in (
        ("fixations", "fixation_events", batch.fixation_decode_quarantine),
        ("clicks", "click_events", batch.click_decode_quarantine),
    ):
        for _ in range(2):
            _finish(jobs.start_quarantine_job(spark, f"{odd}/{table}.parquet", kind, f"{tmp_path}/{kind}", f"{tmp_path}/state-{kind}"))
        found = read_all_batches(spark, f"{tmp_path}/{kind}/quarantine", streams.QUARANTINE_SCHEMA)
        assert found.count() > 0
        assert sorted(map(str, found.collect())) == sorted(map(str, expected(spark, odd).select(found.columns).collect()))
