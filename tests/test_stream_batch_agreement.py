"""Every streaming job's final result equals its batch counterpart."""

import pytest
from pyspark.sql import functions as F

from gazelens.plans import batch, streams


@pytest.fixture(scope="module")
def odd(tables_root):
    return f"{tables_root}/odd"


def _same(a, b, approx=()):
    """Equal as multisets; columns in ``approx`` compared rounded."""
    def norm(df):
        return df.select(*[F.round(c, 6).alias(c) if c in approx else F.col(c) for c in df.columns])

    a, b = norm(a), norm(b.select(*a.columns))
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


STATS = ("total_duration_ms", "avg_duration_ms")

PAIRS = [
    (streams.fixation_source, batch.fixation_json_decode, ()),
    (streams.click_source, batch.click_json_decode, ()),
    (streams.routed_source, batch.avro_decode, ()),
    (streams.stream_fixation_stats, batch.fixation_stats, STATS),
    (streams.stream_click_count, batch.click_count, ()),
    (streams.stream_fixation_click_join, batch.fixation_click_join, STATS),
    (streams.fixation_click_monitor, batch.fixation_click_join, STATS),
    (streams.gaze_stream_app, batch.fixation_click_join, STATS),
    (streams.stream_pupil_stats, batch.pupil_stats_by_aoi, ("avg_pupil_size",)),
]


@pytest.mark.parametrize("live,batched,approx", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, odd, live, batched, approx):
    _same(live(spark, odd), batched(spark, odd), approx)


def test_routed_output_equals_batch_encoding(spark, odd):
    routed = streams.fixation_routing_job(spark, odd)
    expected = batch.branch_union(spark, odd).join(batch.avro_encode(spark, odd), ["log_partition", "log_offset"]).select(
        F.col("log_partition").alias("src_partition"),
        F.col("log_offset").alias("src_offset"),
        "partition",
        F.encode("record_key", "UTF-8").alias("record_key"),
        "value",
    )
    _same(routed, expected)


def test_tap_and_publish_equal_encoders(spark, odd):
    tap = streams.stream_tap(spark, odd)
    fx = batch.fixation_json_encode(spark, odd).select(F.lit("fixations-stream").alias("label"), "log_partition", "log_offset", F.col("json").alias("record"))
    ck = batch.click_json_encode(spark, odd).select(F.lit("clicks-stream").alias("label"), "log_partition", "log_offset", F.col("json").alias("record"))
    _same(tap, fx.unionByName(ck))
    pub = streams.event_publish(spark, odd)
    assert pub.count() == tap.count()
    assert pub.where(F.col("record_key").isNotNull()).count() == 0


def test_streaming_quarantine_equals_batch(spark, odd, tmp_path):
    from gazelens.plans.streams import QUARANTINE_SCHEMA
    from gazelens.streaming import jobs
    from gazelens.streaming.snapshots import read_all_batches

    q = jobs.start_decode_job(spark, f"{odd}/fixation_events.parquet", "fixations", str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert q.exception() is None
    streamed = read_all_batches(spark, str(tmp_path / "out" / "quarantine"), QUARANTINE_SCHEMA)
    _same(streamed.select("log_partition", "log_offset", "reason", "payload"), batch.fixation_decode_quarantine(spark, odd))
