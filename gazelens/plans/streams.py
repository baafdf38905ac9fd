"""Streaming jobs run over a folder of topic tables.

Each function starts the job on a fresh run folder (under the session's
checkpoint directory), lets it process everything available, and returns the
job's output read back as a batch DataFrame: the final state a live
deployment of the same job converges to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gazelens.operators.consumer import resume_positions
from gazelens.operators.records import CLICK_COLUMNS, FIXATION_COLUMNS
from gazelens.operators.store import restore_tables
from gazelens.plans import inputs
from gazelens.plans.inputs import CLICK_TABLE, FIXATION_TABLE, ROUTED_TABLE
from gazelens.schemas import (
    OFFSET_COMMITS_SCHEMA,
    CLICK_COUNT_STORE,
    CLICK_FIELDS,
    FIXATION_CLICK_STORE,
    FIXATION_FIELDS,
    FIXATION_STATS_STORE,
    SNAPSHOT_SCHEMA,
    spark_type,
)
from gazelens.sources.topics import table_path
from gazelens.streaming import jobs
from gazelens.streaming.live_sessions import published_sessions
from gazelens.streaming.snapshots import read_all_batches, read_latest
from gazelens.streaming.workspace import new_run_dir

_ID = [T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType())]
FIXATION_RECORD_SCHEMA = T.StructType(_ID + [T.StructField(f.column, spark_type(f.kind)) for f in FIXATION_FIELDS])
CLICK_RECORD_SCHEMA = T.StructType(_ID + [T.StructField(f.column, spark_type(f.kind)) for f in CLICK_FIELDS])
QUARANTINE_SCHEMA = T.StructType(
    _ID + [T.StructField("reason", T.StringType()), T.StructField("payload", T.BinaryType())]
)
ROUTED_RECORD_SCHEMA = T.StructType(
    _ID
    + [
        T.StructField("record_key", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("pupil_size", T.DoubleType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("aoi", T.StringType()),
    ]
)
ROUTED_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
PUPIL_SCHEMA = T.StructType(
    [
        T.StructField("aoi", T.StringType()),
        T.StructField("fixation_count", T.LongType()),
        T.StructField("min_pupil_size", T.DoubleType()),
        T.StructField("max_pupil_size", T.DoubleType()),
        T.StructField("avg_pupil_size", T.DoubleType()),
    ]
)
REPORT_SCHEMA = "log_partition int, log_offset bigint, label string, line string"
CONSUMER_GROUP = "load-readers"
APPLICATION_GROUP = "gazeflow"
STATS_COLUMNS = ("aoi", "fixation_count", "total_duration_ms", "avg_duration_ms")
JOINED_COLUMNS = (*STATS_COLUMNS, "click_count")


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _paths(tables_dir):
    return (
        table_path(tables_dir, FIXATION_TABLE),
        table_path(tables_dir, CLICK_TABLE),
        table_path(tables_dir, ROUTED_TABLE),
    )


# ------------------------------------------------------------------ sources
def fixation_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixation topic read as a checkpointed stream of typed fixations."""
    run = new_run_dir(spark, "fixation_source")
    _finish(jobs.start_decode_job(spark, _paths(tables_dir)[0], "fixations", f"{run}/out", f"{run}/checkpoint"))
    return read_all_batches(spark, f"{run}/out/records", FIXATION_RECORD_SCHEMA).select(*FIXATION_COLUMNS)


def click_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click topic read as a checkpointed stream of typed clicks."""
    run = new_run_dir(spark, "click_source")
    _finish(jobs.start_decode_job(spark, _paths(tables_dir)[1], "clicks", f"{run}/out", f"{run}/checkpoint"))
    return read_all_batches(spark, f"{run}/out/records", CLICK_RECORD_SCHEMA).select(*CLICK_COLUMNS)


def routed_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routed topic read from the earliest offset as a checkpointed stream."""
    run = new_run_dir(spark, "routed_source")
    _finish(jobs.start_routed_source_job(spark, _paths(tables_dir)[2], f"{run}/out", f"{run}/checkpoint"))
    return read_all_batches(spark, f"{run}/out/records", ROUTED_RECORD_SCHEMA).select(
        *[f.name for f in ROUTED_RECORD_SCHEMA.fields]
    )


# ------------------------------------------------------------------ routing
def _routing(spark, tables_dir, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    index = inputs.region_index(spark, tables_dir)
    _finish(jobs.start_routing_job(spark, _paths(tables_dir)[0], index, f"{run}/out", f"{run}/checkpoint"))
    routed = read_all_batches(spark, f"{run}/out/routed", ROUTED_OUTPUT_SCHEMA)
    return routed.select(*[f.name for f in ROUTED_OUTPUT_SCHEMA.fields])


def routed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed fixations written to a folder split by partition, read back."""
    return _routing(spark, tables_dir, "routed_sink")


def fixation_routing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stateless routing job from the raw fixation topic, output read back."""
    return _routing(spark, tables_dir, "fixation_routing_job")


# ------------------------------------------------------------------ live tables
def _snapshot(spark, tables_dir, job, *, fixations=True, clicks=True) -> DataFrame:
    run = new_run_dir(spark, job)
    fixation_path, click_path, _ = _paths(tables_dir)
    _finish(
        jobs.start_live_tables_job(
            spark,
            inputs.region_index(spark, tables_dir) if fixations else None,
            f"{run}/snapshots",
            f"{run}/checkpoint",
            fixation_path=fixation_path if fixations else None,
            click_path=click_path if clicks else None,
            quarantine_root=f"{run}/quarantine",
        )
    )
    return read_latest(spark, f"{run}/snapshots", SNAPSHOT_SCHEMA)


def _store(snapshot: DataFrame, store: str, columns) -> DataFrame:
    return snapshot.where(F.col("store") == store).select(*columns)


def stream_fixation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area fixation statistics kept current over the fixation stream."""
    snap = _snapshot(spark, tables_dir, "stream_fixation_stats", clicks=False)
    return _store(snap, FIXATION_STATS_STORE, STATS_COLUMNS)


def stream_click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area click counts kept current over the click stream."""
    snap = _snapshot(spark, tables_dir, "stream_click_count", fixations=False)
    return _store(snap, CLICK_COUNT_STORE, ("aoi", "click_count"))


def stream_fixation_click_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined per-area table kept current as either stream changes."""
    snap = _snapshot(spark, tables_dir, "stream_fixation_click_join")
    return _store(snap, FIXATION_CLICK_STORE, JOINED_COLUMNS)


def stream_materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest published snapshot of the three named per-area tables."""
    return _snapshot(spark, tables_dir, "stream_materialize")


def fixation_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _snapshot(spark, tables_dir, "fixation_monitor", clicks=False)
    return _store(snap, FIXATION_STATS_STORE, STATS_COLUMNS).where(F.col("fixation_count") > 0)


def click_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _snapshot(spark, tables_dir, "click_monitor", fixations=False)
    return _store(snap, CLICK_COUNT_STORE, ("aoi", "click_count")).where(F.col("click_count") > 0)


def fixation_click_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _snapshot(spark, tables_dir, "fixation_click_monitor")
    return _store(snap, FIXATION_CLICK_STORE, JOINED_COLUMNS).where(
        (F.col("fixation_count") > 0) & (F.col("click_count") > 0)
    )


def monitor_bodies(snapshot: DataFrame) -> DataFrame:
    """The three monitor views as JSON objects keyed by area.

    Each view has one entry per area (a bounded, already aggregated table),
    so folding it into one object is a small global aggregate.
    """
    stats = F.struct(
        F.col("fixation_count").alias("fixationCount"),
        F.col("total_duration_ms").alias("totalFixationDuration"),
        F.col("avg_duration_ms").alias("averageFixationDuration"),
    )
    views = [
        ("fixationMonitor", FIXATION_STATS_STORE, stats, F.col("fixation_count") > 0),
        ("clickMonitor", CLICK_COUNT_STORE, F.col("click_count"), F.col("click_count") > 0),
        (
            "fixationClickMonitor",
            FIXATION_CLICK_STORE,
            F.struct(stats.alias("fixationStats"), F.col("click_count").alias("clickCount")),
            (F.col("fixation_count") > 0) & (F.col("click_count") > 0),
        ),
    ]
    out = None
    for route, store, value, keep in views:
        body = snapshot.where((F.col("store") == store) & keep).agg(
            F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("aoi"), value)))).alias("body")
        )
        part = body.select(F.lit(route).alias("route"), "body")
        out = part if out is None else out.unionByName(part)
    return out


def monitor_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor export: one JSON object per view, keyed by area."""
    return monitor_bodies(_snapshot(spark, tables_dir, "monitor_json"))


def stream_pupil_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area pupil size min, max and mean kept current over the stream."""
    run = new_run_dir(spark, "stream_pupil_stats")
    index = inputs.region_index(spark, tables_dir)
    _finish(jobs.start_pupil_job(spark, _paths(tables_dir)[0], index, f"{run}/snapshots", f"{run}/checkpoint"))
    return read_latest(spark, f"{run}/snapshots", PUPIL_SCHEMA).select(*[f.name for f in PUPIL_SCHEMA.fields])


# ------------------------------------------------------------------ audit, publish, whole app
def stream_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled audit lines of every decoded input record."""
    run = new_run_dir(spark, "stream_tap")
    fx, ck, _ = _paths(tables_dir)
    _finish(jobs.start_tap_job(spark, fx, ck, f"{run}/tap", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/tap").select("label", "log_partition", "log_offset", "record")


def event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean JSON messages published to the two topic folders, read back."""
    run = new_run_dir(spark, "event_publish")
    fx, ck, _ = _paths(tables_dir)
    q1 = jobs.start_publish_job(spark, fx, "fixations", f"{run}/topics/fixations", f"{run}/checkpoint/fixations")
    q2 = jobs.start_publish_job(spark, ck, "clicks", f"{run}/topics/clicks", f"{run}/checkpoint/clicks")
    _finish(q1, q2)
    cols = ["topic", "src_partition", "src_offset", "record_key", "value"]
    return spark.read.parquet(f"{run}/topics/fixations").select(*cols).unionByName(
        spark.read.parquet(f"{run}/topics/clicks").select(*cols)
    )


def gaze_stream_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole application; returns the final joined per-area table.

    One streaming query reads both topics; each micro-batch is decoded and
    translated once and feeds the routed topic, the quarantine and the three
    per-area tables.
    """
    run = new_run_dir(spark, "gaze_stream_app")
    fx, ck, _ = _paths(tables_dir)
    index = inputs.region_index(spark, tables_dir)
    _finish(
        jobs.start_gaze_app_job(
            spark, index, fx, ck, f"{run}/out", f"{run}/checkpoint"
        )
    )
    snap = read_latest(spark, f"{run}/out/snapshots", SNAPSHOT_SCHEMA)
    return _store(snap, FIXATION_CLICK_STORE, JOINED_COLUMNS)


def live_tables_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-area tables after their state was lost: restored, then read on from the committed positions."""
    run = new_run_dir(spark, "live_tables_recovery")
    fx, ck, _ = _paths(tables_dir)
    _finish(
        jobs.start_gaze_app_job(
            spark, inputs.region_index(spark, tables_dir), fx, ck, f"{run}/out", f"{run}/checkpoint",
            starting_tables=restore_tables(inputs.changelog(spark, tables_dir)),
            positions=resume_positions(inputs.commits(spark, tables_dir)),
            group_id=APPLICATION_GROUP,
        )
    )
    return read_latest(spark, f"{run}/out/snapshots", SNAPSHOT_SCHEMA)


FIXATION_MINUTES = "aoi string, window_start timestamp, fixation_count bigint, total_duration_ms double, late_count bigint"
CLICK_MINUTES = "aoi string, window_start timestamp, click_count bigint"
LATE_AFTER = "10 minutes"


def _minutes(spark, tables_dir, job: str, schema: str, **topic) -> DataFrame:
    run = new_run_dir(spark, job)
    index = inputs.region_index(spark, tables_dir) if "fixation_path" in topic else None
    _finish(jobs.start_minute_activity_job(spark, index, f"{run}/out", f"{run}/checkpoint", **topic))
    return jobs.minute_totals(read_all_batches(spark, f"{run}/out/minutes", schema))


def _with_mean(minutes: DataFrame, *more: str) -> DataFrame:
    mean = F.try_divide("total_duration_ms", "fixation_count").alias("avg_duration_ms")
    return minutes.select("aoi", "window_start", "fixation_count", "total_duration_ms", mean, *more)


def stream_aoi_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area, per-minute fixation statistics kept by a streaming job."""
    return _with_mean(_minutes(spark, tables_dir, "stream_aoi_minute_stats", FIXATION_MINUTES, fixation_path=_paths(tables_dir)[0]))


def aoi_minute_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area, per-minute fixation statistics; fixations that arrive over ten minutes late are only counted."""
    topic = {"fixation_path": _paths(tables_dir)[0], "late_after": LATE_AFTER}
    return _with_mean(_minutes(spark, tables_dir, "aoi_minute_stats_stream", FIXATION_MINUTES, **topic), "late_count")


def stream_click_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area, per-minute click counts kept by a streaming job."""
    return _minutes(spark, tables_dir, "stream_click_minute_counts", CLICK_MINUTES, click_path=_paths(tables_dir)[1])


def live_gaze_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per participant session: its times, fixations, those of high cognitive load, and whether it is over."""
    run = new_run_dir(spark, "live_gaze_sessions")
    _finish(jobs.start_live_sessions_job(spark, _paths(tables_dir)[0], f"{run}/out", f"{run}/checkpoint"))
    return published_sessions(spark, f"{run}/out")


# ------------------------------------------------------------------ consumer
def _consume(spark, tables_dir, job: str, positions: DataFrame) -> str:
    """Run the consumer of the routed topic over the whole table; returns its output folder."""
    run = new_run_dir(spark, job)
    _finish(
        jobs.start_consumer_report_job(
            spark, _paths(tables_dir)[2], positions, f"{run}/out", f"{run}/checkpoint", group_id=CONSUMER_GROUP
        )
    )
    return f"{run}/out"


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One announcement per routed record, all of them also appended to a text folder."""
    everything = resume_positions(inputs.commits(spark, tables_dir)).limit(0)
    return read_all_batches(spark, f"{_consume(spark, tables_dir, 'load_report', everything)}/report", REPORT_SCHEMA)


def routed_consumer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announcements of the records after the group's committed positions, as the consumer job writes them."""
    positions = resume_positions(inputs.commits(spark, tables_dir))
    out = _consume(spark, tables_dir, "routed_consumer_report", positions)
    return read_all_batches(spark, f"{out}/report", REPORT_SCHEMA)


def consumer_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last position that the consumer job committed in each partition it read."""
    positions = resume_positions(inputs.commits(spark, tables_dir))
    out = _consume(spark, tables_dir, "consumer_commit_log", positions)
    log = read_all_batches(spark, f"{out}/commits", OFFSET_COMMITS_SCHEMA)
    last = F.max_by(F.struct("commit_time", "commit_metadata"), F.struct("committed_offset", "commit_time"))
    found = log.groupBy("group_id", "topic", "log_partition").agg(F.max("committed_offset").alias("committed_offset"), last.alias("last"))
    return found.select("group_id", "topic", "log_partition", "committed_offset", "last.commit_time", "last.commit_metadata")
