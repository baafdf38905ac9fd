"""Streaming jobs over topic folders that grow between restarts."""

import math

from pyspark.sql import functions as F

import pytest

from gazelens.operators.aoi import RegionIndex
from gazelens.streaming import jobs
from gazelens.streaming.snapshots import SnapshotPublisher, finished_batches, read_all_batches, read_latest
from gazelens.plans.streams import ROUTED_OUTPUT_SCHEMA, SNAPSHOT_SCHEMA
from tests.helpers import click_payload, envelope_df, five_bands, fixation_payload

# Two micro-batches of fixations (ts, x, y, duration) and clicks (x, aoi).
BATCH1_FIX = [
    (1700000000000, 100, 200, 59.999),
    (1700000000100, 100, 200, 60.0),
    (1700000000200, 383, 0, 250.0),
    (1700000000300, 384, 1079, 249.5),
    (1700000000400, 800, 500, 579.5),
]
BATCH2_FIX = [
    (1700000000500, 1200, 500, float("nan")),
    (1700000000300, 384, 1079, 249.5),
    (1600000000000, 0, 0, 110.0),
    (1700000000600, 1920, 0, 100.0),
]
BATCH1_CLICK = [(10, "BEST_SELLERS"), (1900, "BEST_SELLERS"), (1200, "CUSTOMER_REVIEWS"), (10, None), (10, "best_sellers")]
BATCH2_CLICK = [(400, "NEW_ARRIVALS")]


def _write(df, folder, name):
    """Append one more file (a new arrival) to a topic folder."""
    assert name
    df.coalesce(1).write.mode("append").parquet(folder)


def _fix_file(spark, rows, start):
    return envelope_df(spark, [fixation_payload(*r) for r in rows], start_offset=start)


def _click_file(spark, rows, start):
    return envelope_df(spark, [click_payload(1700000000000, x, 0, a) for x, a in rows], start_offset=start)


def _joined(spark, root):
    snap = read_latest(spark, root, SNAPSHOT_SCHEMA).where("store = 'FixationClickStats'").collect()
    return {r.aoi: (r.fixation_count, r.total_duration_ms, r.avg_duration_ms, r.click_count) for r in snap}


@pytest.fixture()
def topics(spark, tmp_path):
    fx, ck = str(tmp_path / "fixations"), str(tmp_path / "clicks")
    _write(_fix_file(spark, BATCH1_FIX, 0), fx, "part-1")
    _write(_click_file(spark, BATCH1_CLICK, 0), ck, "part-1")
    return tmp_path, fx, ck


def test_live_tables_restart(spark, topics):
    tmp, fx, ck = topics
    index = RegionIndex(five_bands(spark))
    snaps, ckpt = str(tmp / "snapshots"), str(tmp / "checkpoint")

    def run():
        q = jobs.start_live_tables_job(spark, index, snaps, ckpt, fixation_path=fx, click_path=ck)
        q.awaitTermination()
        assert q.exception() is None

    run()
    assert _joined(spark, snaps) == {"BEST_SELLERS": (2, 310.0, 155.0, 2)}

    # second batch arrives, with a redelivered copy of an already counted record
    copy = _fix_file(spark, BATCH1_FIX[1:2], 1)
    _write(_fix_file(spark, BATCH2_FIX, 5).unionByName(copy), fx, "part-2")
    _write(_click_file(spark, BATCH2_CLICK, 5), ck, "part-2")
    run()
    assert _joined(spark, snaps) == {
        "BEST_SELLERS": (3, 420.0, 140.0, 2),
        "NEW_ARRIVALS": (2, 499.0, 249.5, 1),
    }
    stores = read_latest(spark, snaps, SNAPSHOT_SCHEMA)
    clicks = {r.aoi: r.click_count for r in stores.where("store = 'clickCount'").collect()}
    assert clicks == {"BEST_SELLERS": 2, "CUSTOMER_REVIEWS": 1, "best_sellers": 1, "NEW_ARRIVALS": 1}
    fixes = {r.aoi: r.fixation_count for r in stores.where("store = 'fixationStats'").collect()}
    assert fixes == {"BEST_SELLERS": 3, "NEW_ARRIVALS": 2, "TRENDING_COLLECTIONS": 1, "UNASSIGNED": 1}


def test_routing_exactly_once_across_restart(spark, topics):
    tmp, fx, _ = topics
    index = RegionIndex(five_bands(spark))
    out, ckpt = str(tmp / "routed"), str(tmp / "ckpt-routing")

    def run():
        q = jobs.start_routing_job(spark, fx, index, out, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    run()
    run()  # nothing new: no second copy
    first = read_all_batches(spark, f"{out}/routed", ROUTED_OUTPUT_SCHEMA)
    assert first.count() == 4
    _write(_fix_file(spark, BATCH2_FIX, 5), fx, "part-2")
    run()
    routed = read_all_batches(spark, f"{out}/routed", ROUTED_OUTPUT_SCHEMA).collect()
    assert len(routed) == 7
    assert len({(r.src_partition, r.src_offset) for r in routed}) == 7
    by_offset = {r.src_offset: r for r in routed}
    assert (by_offset[2].partition, by_offset[2].record_key) == (1, b"high CL")
    assert (by_offset[1].partition, by_offset[1].record_key) == (0, b"low CL")
    # the routed folder is split by partition number
    assert {r.partition for r in spark.read.parquet(f"{out}/routed").select("partition").collect()} == {0, 1}


def test_replayed_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "snaps")
    pub = SnapshotPublisher(root, keep=2)
    a = spark.createDataFrame([("x", 1)], "aoi string, n int")
    b = spark.createDataFrame([("x", 99)], "aoi string, n int")
    pub(a, 0)
    pub(b, 0)  # replay of batch 0 with different content is skipped
    assert spark.read.parquet(finished_batches(spark, root)[-1][1]).first().n == 1
    pub(a, 1)
    pub(a, 2)
    # batch 0 (published by this publisher) was pruned, keeping the newest two
    assert [i for i, _ in finished_batches(spark, root)] == [1, 2]


def test_stream_equals_batch(spark, topics):
    from gazelens.plans import batch

    tmp, fx, ck = topics
    _write(_fix_file(spark, BATCH2_FIX, 5), fx, "part-2")
    _write(_click_file(spark, BATCH2_CLICK, 5), ck, "part-2")
    tables = str(tmp / "tables")
    spark.read.parquet(fx).coalesce(1).write.parquet(f"{tables}/fixation_events.parquet")
    spark.read.parquet(ck).coalesce(1).write.parquet(f"{tables}/click_events.parquet")
    five_bands(spark).write.parquet(f"{tables}/screen_regions.parquet")
    index = RegionIndex(five_bands(spark))
    snaps = str(tmp / "s")
    q = jobs.start_live_tables_job(
        spark, index, snaps, str(tmp / "c"), fixation_path=fx, click_path=ck, max_files_per_trigger=1
    )
    q.awaitTermination()
    streamed = _joined(spark, snaps)
    batched = {
        r.aoi: (r.fixation_count, r.total_duration_ms, r.avg_duration_ms, r.click_count)
        for r in batch.fixation_click_join(spark, tables).collect()
    }
    assert streamed.keys() == batched.keys()
    for k in streamed:
        assert streamed[k][0] == batched[k][0] and streamed[k][3] == batched[k][3]
        assert math.isclose(streamed[k][1], batched[k][1])


def test_minute_windows_stream_equals_batch(spark, small_tables):
    from gazelens.plans import batch, streams

    for live, batched in (
        (streams.stream_aoi_minute_stats, batch.aoi_minute_stats),
        (streams.stream_click_minute_counts, batch.click_minute_counts),
    ):
        a = live(spark, small_tables)
        b = batched(spark, small_tables)
        key = ["aoi", "window_start"]
        count = [c for c in a.columns if c.endswith("_count")][0]
        assert a.count() == b.count()
        assert a.select(*key, count).exceptAll(b.select(*key, count)).count() == 0


def test_live_tables_on_rocksdb_state(spark, topics):
    from gazelens.session import RECOMMENDED_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    tmp, fx, ck = topics
    old = spark.conf.get(key)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        snaps = str(tmp / "rocks-snapshots")
        q = jobs.start_live_tables_job(
            spark, RegionIndex(five_bands(spark)), snaps, str(tmp / "rocks-ckpt"), fixation_path=fx, click_path=ck
        )
        q.awaitTermination()
        assert q.exception() is None
        assert _joined(spark, snaps) == {"BEST_SELLERS": (2, 310.0, 155.0, 2)}
    finally:
        spark.conf.set(key, old)


def test_whole_app_restart_and_micro_batches(spark, topics):
    from gazelens.plans.streams import ROUTED_OUTPUT_SCHEMA, SNAPSHOT_SCHEMA

    tmp, fx, ck = topics
    index = RegionIndex(five_bands(spark))
    out, ckpt = str(tmp / "app"), str(tmp / "app-ckpt")

    def run():
        q = jobs.start_gaze_app_job(spark, index, fx, ck, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None

    run()
    assert _joined(spark, f"{out}/snapshots") == {"BEST_SELLERS": (2, 310.0, 155.0, 2)}
    copy = _fix_file(spark, BATCH1_FIX[1:2], 1)
    _write(_fix_file(spark, BATCH2_FIX, 5), fx, "part-2")
    _write(copy, fx, "part-3")  # a redelivered copy arriving in a later micro-batch
    _write(_click_file(spark, BATCH2_CLICK, 5), ck, "part-2")
    run()
    assert _joined(spark, f"{out}/snapshots") == {
        "BEST_SELLERS": (3, 420.0, 140.0, 2),
        "NEW_ARRIVALS": (2, 499.0, 249.5, 1),
    }
    routed = read_all_batches(spark, f"{out}/routed", ROUTED_OUTPUT_SCHEMA).collect()
    assert sorted(r.src_offset for r in routed) == [1, 2, 3, 4, 6, 7, 8]


def test_consumer_report_job_resumes_and_commits(spark, small_tables, tmp_path):
    from gazelens.operators.consumer import resume_positions
    from gazelens.plans import batch, inputs
    from gazelens.schemas import OFFSET_COMMITS_SCHEMA

    positions = resume_positions(inputs.commits(spark, small_tables))
    out = str(tmp_path / "consumer")
    q = jobs.start_consumer_report_job(
        spark, f"{small_tables}/routed_fixations.parquet", positions, out, str(tmp_path / "ck"), group_id="load-readers"
    )
    q.awaitTermination()
    assert q.exception() is None
    report = read_all_batches(spark, f"{out}/report", "log_partition int, log_offset long, label string, line string")
    expected = batch.routed_consumer_report(spark, small_tables)
    assert report.count() == expected.count()
    assert report.exceptAll(expected.select(*report.columns)).count() == 0
    lines = spark.read.text(f"{out}/lines")
    assert lines.count() == report.count()
    new = read_all_batches(spark, f"{out}/commits", OFFSET_COMMITS_SCHEMA)
    ends = {r.log_partition: r.end for r in spark.read.parquet(f"{small_tables}/routed_fixations.parquet").groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end")).collect()}
    got = {r.log_partition: r.committed_offset for r in new.collect()}
    assert got and all(got[p] == ends[p] for p in got)


def test_consumer_sees_every_record_once_across_restarts(spark, small_tables, tmp_path):
    from gazelens.operators.consumer import resume_positions
    from gazelens.schemas import OFFSET_COMMITS_SCHEMA

    routed = spark.read.parquet(f"{small_tables}/routed_fixations.parquet").where("log_partition = 0").dropDuplicates(["log_offset"])
    half = routed.agg(F.percentile_approx("log_offset", 0.5)).first()[0]
    topic, out, mark = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "ck")
    commits = spark.createDataFrame([], OFFSET_COMMITS_SCHEMA)
    for part in (routed.where(F.col("log_offset") > half), routed.where(F.col("log_offset") <= half)):
        part.coalesce(1).write.mode("append").parquet(topic)
        query = jobs.start_consumer_report_job(spark, topic, resume_positions(commits), out, mark, group_id="load-readers")
        query.awaitTermination()
        assert query.exception() is None
        commits = read_all_batches(spark, f"{out}/commits", OFFSET_COMMITS_SCHEMA)
    seen = [
        r.log_offset
        for name in ("report", "poison")
        for r in read_all_batches(spark, f"{out}/{name}", "log_partition int, log_offset long").collect()
    ]
    assert sorted(seen) == sorted(r.log_offset for r in routed.collect())
    end = max(seen) + 1
    assert [r.committed_offset for r in commits.collect()] == [end, end]


def test_consumer_goes_on_from_its_commits_when_the_checkpoint_is_lost(spark, small_tables, tmp_path):
    from gazelens.operators.consumer import resume_positions
    from gazelens.schemas import OFFSET_COMMITS_SCHEMA

    routed = spark.read.parquet(f"{small_tables}/routed_fixations.parquet").dropDuplicates(["log_partition", "log_offset"])
    half = routed.where("log_partition = 0").agg(F.percentile_approx("log_offset", 0.5)).first()[0]
    topic = str(tmp_path / "topic")
    # The stream takes files in the order in which they were written, so the high offsets come first.
    for part in (routed.where(F.col("log_offset") > half), routed.where(F.col("log_offset") <= half)):
        part.coalesce(1).write.mode("append").parquet(topic)
    commits, seen, logs = spark.createDataFrame([], OFFSET_COMMITS_SCHEMA), set(), []
    for run, stop_after in (("first", 1), ("second", None)):
        out = str(tmp_path / run)
        query = jobs.start_consumer_report_job(
            spark, topic, resume_positions(commits), out, str(tmp_path / f"{run}-ck"), group_id="load-readers", max_files_per_trigger=1
        )
        query.awaitTermination()
        assert query.exception() is None
        read = lambda name: [f"{out}/{name}/batch_id={b}" for b in range(stop_after or 2)]
        rows = lambda name, schema: spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*read(name))
        # Only what was there after the first batch is known to the second run.
        seen |= {(r.log_partition, r.log_offset) for name in ("report", "poison") for r in rows(name, "log_partition int, log_offset long").collect()}
        commits = rows("commits", OFFSET_COMMITS_SCHEMA)
        logs.append({r.log_partition: r.committed_offset for r in commits.orderBy("committed_offset").collect()})
    records = {(r.log_partition, r.log_offset) for r in routed.collect()}
    assert seen == records
    lowest = {p: min(o for q, o in records if q == p and o <= half) for p in logs[0] if any(q == p and o <= half for q, o in records)}
    assert all(logs[0][p] == offset for p, offset in lowest.items())
    assert logs[1] == {p: max(o for q, o in records if q == p) + 1 for p, _ in records}
