"""Streaming jobs of the gaze application.

Each ``start_*`` function builds and starts one ``StreamingQuery`` whose
progress lives in a checkpoint folder, so a stopped job restarted on the same
folder continues where it stopped: no record is lost and none is counted
twice.  Redelivered copies are removed with a keyed, stateful de-duplication;
pass ``dedupe_watermark`` to bound that state by arrival time when copies are
known to arrive within that delay of each other.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default
``{"availableNow": True}`` processes what is there and stops, while
``{"processingTime": "10 seconds"}`` runs continuously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gazelens.functions.avro_codec import with_avro_frames, with_decoded_frames
from gazelens.operators.aoi import RegionIndex
from gazelens.operators.fixations import translate
from gazelens.operators.records import (
    CLICK_COLUMNS,
    FIXATION_COLUMNS,
    click_json,
    decode_click_topic,
    decode_fixation_topic,
    fixation_json,
)
from gazelens.operators.routing import load_label, report_line, route
from gazelens.schemas import (
    OFFSET_COMMITS_SCHEMA,
    CLICK_COUNT_STORE,
    CLICK_TOPIC,
    DEFAULT_SCHEMA_ID,
    FIXATION_CLICK_STORE,
    FIXATION_STATS_STORE,
    FIXATION_TOPIC,
    RECORD_ID,
    ROUTED_TOPIC,
    SNAPSHOT_SCHEMA,
)
from gazelens.sources.topics import read_topic
from gazelens.operators.consumer import after_resume_position
from gazelens.operators.stats import DATED_MS, click_count, minute_window, pupil_stats
from gazelens.streaming.commit_log import ConsumerBatch
from gazelens.streaming.live_sessions import LiveSessionsBatch
from gazelens.streaming.snapshots import (
    BEFORE_FIRST,
    BatchFanOut,
    SnapshotPublisher,
    finished_batches,
    read_all_batches,
    read_latest,
    write_batch,
)

AVAILABLE_NOW = {"availableNow": True}
# Decoded fixation members that area lookup, routing and statistics use.
APP_FIXATION_COLUMNS = ("log_partition", "log_offset", "ts_ms", "x", "y", "pupil_size", "duration_ms")
FIXATION_LABEL = "fixations-stream"
CLICK_LABEL = "clicks-stream"


# ------------------------------------------------------------------ sources
def distinct_stream(df: DataFrame, keys=RECORD_ID, dedupe_watermark: str | None = None) -> DataFrame:
    if dedupe_watermark:
        return df.withWatermark("log_time", dedupe_watermark).dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))


def topic_stream(spark, source, max_files_per_trigger=None) -> DataFrame:
    """An envelope stream: ``source`` is a topic folder or an envelope
    streaming DataFrame (for example from ``read_kafka_topic``)."""
    if isinstance(source, DataFrame):
        return source
    return read_topic(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)


def _bad_payload() -> Column:
    # Only undecodable records keep their raw bytes (for the quarantine), so
    # the de-duplication shuffle carries decoded values, not payloads.
    return F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")


def decoded_fixation_stream(spark, path, *, max_files_per_trigger=None, dedupe_watermark=None, columns=FIXATION_COLUMNS) -> DataFrame:
    """Distinct fixation records of a topic stream, decoded map-side, with
    ``reason`` (and the raw payload of undecodable records)."""
    env = topic_stream(spark, path, max_files_per_trigger)
    decoded = decode_fixation_topic(env).select(*columns, "log_time", "reason", _bad_payload())
    return distinct_stream(decoded, RECORD_ID, dedupe_watermark)


def decoded_click_stream(spark, path, *, max_files_per_trigger=None, dedupe_watermark=None) -> DataFrame:
    """Distinct click records of a topic stream, decoded map-side, with
    ``reason`` (and the raw payload of undecodable records)."""
    env = topic_stream(spark, path, max_files_per_trigger)
    decoded = decode_click_topic(env).select(*CLICK_COLUMNS, "log_time", "reason", _bad_payload())
    return distinct_stream(decoded, RECORD_ID, dedupe_watermark)


def _good(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNull())


def _bad(df: DataFrame) -> DataFrame:
    return df.where(F.col("reason").isNotNull()).select("log_partition", "log_offset", "reason", "payload")


def _start(df: DataFrame, checkpoint: str, trigger, *, handler=None, mode="append", path=None, partition_by=()):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if handler is not None:
        return w.foreachBatch(handler).start()
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet").option("path", path).start()


def start_decode_job(
    spark: SparkSession,
    topic_path: str,
    kind: str,
    out_root: str,
    checkpoint: str,
    *,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """Typed records to ``<out_root>/records``, bad ones to ``quarantine``."""
    if kind == "fixations":
        stream = decoded_fixation_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger, dedupe_watermark=dedupe_watermark)
        cols = FIXATION_COLUMNS
    else:
        stream = decoded_click_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger, dedupe_watermark=dedupe_watermark)
        cols = CLICK_COLUMNS
    outputs = {
        "records": (lambda b: _good(b).select(*cols), ()),
        "quarantine": (_bad, ()),
    }
    return _start(stream, checkpoint, trigger, handler=BatchFanOut(out_root, outputs))


def start_quarantine_job(
    spark: SparkSession,
    topic_path: str,
    kind: str,
    out_root: str,
    checkpoint: str,
    *,
    trigger=None,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """The undecodable records of a topic, for jobs that keep only aggregates.

    Good records are dropped before the de-duplication, so its state holds the
    ids of bad records alone.
    """
    decode = decode_fixation_topic if kind == "fixations" else decode_click_topic
    bad = _bad(decode(topic_stream(spark, topic_path, max_files_per_trigger)))
    return _start(distinct_stream(bad), checkpoint, trigger, handler=BatchFanOut(out_root, {"quarantine": (lambda b: b, ())}))


def start_routed_source_job(
    spark: SparkSession,
    routed_path: str,
    out_root: str,
    checkpoint: str,
    *,
    schema_id: int = DEFAULT_SCHEMA_ID,
    trigger=None,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Decoded routed records to ``records``, undecodable ones to ``poison``.

    The stream starts at the earliest offset of every partition; its position
    is kept in the checkpoint, so a restart resumes after the last batch.
    """
    stream = with_decoded_frames(distinct_stream(topic_stream(spark, routed_path, max_files_per_trigger)), schema_id)

    def records(b):
        return _good(b).select(
            "log_partition", "log_offset", F.col("record_key").cast("string").alias("record_key"),
            "ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi",
        )

    outputs = {"records": (records, ()), "poison": (_bad, ())}
    return _start(stream, checkpoint, trigger, handler=BatchFanOut(out_root, outputs))


# ------------------------------------------------------------------ routing
def routed_frames(translated: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Routed records: source id, output partition, key bytes, Avro value."""
    framed = with_avro_frames(route(translated), schema_id)
    return framed.select(
        F.col("log_partition").alias("src_partition"),
        F.col("log_offset").alias("src_offset"),
        "partition",
        F.encode("record_key", "UTF-8").alias("record_key"),
        "value",
    )


def start_routing_job(
    spark: SparkSession,
    fixation_path: str,
    index: RegionIndex,
    out_root: str,
    checkpoint: str,
    *,
    schema_id: int = DEFAULT_SCHEMA_ID,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """Raw fixations to the routed topic folder, split by partition number.

    Decode, keep fixations of 60 ms or more, attach the area, key by load,
    choose the partition from the key and frame the value as Avro.  Bad
    records go to ``quarantine``.  Each batch is written under its batch id
    and skipped when replayed, so output is exactly-once across restarts.
    """
    stream = decoded_fixation_stream(
        spark, fixation_path, max_files_per_trigger=max_files_per_trigger,
        dedupe_watermark=dedupe_watermark, columns=APP_FIXATION_COLUMNS,
    )
    outputs = {
        "routed": (lambda b: routed_frames(translate(_good(b), index), schema_id), ("partition",)),
        "quarantine": (_bad, ()),
    }
    return _start(stream, checkpoint, trigger, handler=BatchFanOut(out_root, outputs))


def kafka_frame(routed: DataFrame, topic: str) -> DataFrame:
    """Routed records in the column layout of Spark's Kafka sink."""
    return routed.select(
        F.lit(topic).alias("topic"), F.col("record_key").alias("key"), "value", "partition"
    )


def start_kafka_routing_job(
    spark: SparkSession,
    fixations,
    index: RegionIndex,
    bootstrap_servers: str,
    checkpoint: str,
    *,
    topic: str = ROUTED_TOPIC,
    schema_id: int = DEFAULT_SCHEMA_ID,
    trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """The routing job writing straight to a Kafka topic, partition chosen
    per record.  Needs the Spark Kafka connector; the Kafka sink is
    at-least-once, so consumers should tolerate a replayed batch."""
    stream = decoded_fixation_stream(spark, fixations, dedupe_watermark=dedupe_watermark)
    out = kafka_frame(routed_frames(translate(_good(stream), index), schema_id), topic)
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


# ------------------------------------------------------------------ live tables
def live_area_totals(translated: DataFrame | None, clicks: DataFrame | None) -> DataFrame:
    """One row per area: fixation count, total duration, click count.

    Both inputs are tagged, stacked and aggregated once; the joined table is
    the rows where both counts are positive.  Either input can be left out.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = []
    if translated is not None:
        sides.append(translated.select("aoi", one.alias("is_fixation"), "duration_ms", none.alias("is_click")))
    if clicks is not None:
        no_duration = F.lit(None).cast("double").alias("duration_ms")
        labelled = clicks.where(F.col("aoi").isNotNull())
        sides.append(labelled.select("aoi", none.alias("is_fixation"), no_duration, one.alias("is_click")))
    return reduce(DataFrame.unionByName, sides).groupBy("aoi").agg(
        F.sum("is_fixation").alias("fixation_count"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.sum("is_click").alias("click_count"),
    )


def store_rows(totals: DataFrame) -> DataFrame:
    """The named per-area tables of one consistent snapshot, stacked.

    Each area row yields its entry in every store it belongs to, in one pass
    over the totals.
    """
    fc, cc, total = F.col("fixation_count"), F.col("click_count"), F.col("total_duration_ms")
    avg = total / fc
    none_l, none_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")

    def entry(store, keep, f, t, a, c):
        return F.when(
            keep,
            F.struct(
                F.lit(store).alias("store"),
                f.alias("fixation_count"),
                t.alias("total_duration_ms"),
                a.alias("avg_duration_ms"),
                c.alias("click_count"),
            ),
        )

    entries = [
        entry(FIXATION_STATS_STORE, fc > 0, fc, total, avg, none_l),
        entry(CLICK_COUNT_STORE, cc > 0, none_l, none_d, none_d, cc),
        entry(FIXATION_CLICK_STORE, (fc > 0) & (cc > 0), fc, total, avg, cc),
    ]
    e = F.col("__e")
    return (
        totals.select("aoi", F.explode(F.array(*entries)).alias("__e"))
        .where(e.isNotNull())
        .select(
            e["store"].alias("store"),
            "aoi",
            e["fixation_count"].alias("fixation_count"),
            e["total_duration_ms"].alias("total_duration_ms"),
            e["avg_duration_ms"].alias("avg_duration_ms"),
            e["click_count"].alias("click_count"),
        )
    )


def start_live_tables_job(
    spark: SparkSession,
    index: RegionIndex | None,
    snapshot_root: str,
    checkpoint: str,
    *,
    fixation_path: str | None = None,
    click_path: str | None = None,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
    keep_snapshots: int = 3,
    quarantine_root: str | None = None,
) -> StreamingQuery:
    """Keep the per-area tables current and publish a snapshot per batch.

    With both topics the snapshot holds ``fixationStats``, ``clickCount`` and
    ``FixationClickStats``; with one topic only its own table.  Undecodable
    records are not in the tables; they go to a folder per topic under
    ``quarantine_root`` if it is given.
    """
    fixations = topic_stream(spark, fixation_path, max_files_per_trigger) if fixation_path else None
    clicks = topic_stream(spark, click_path, max_files_per_trigger) if click_path else None
    handler = AreaTablesBatch(index, snapshot_root, quarantine_root, keep=keep_snapshots)
    return _start(decoded_topics(fixations, clicks, dedupe_watermark), checkpoint, trigger, handler=handler)


def start_pupil_job(
    spark: SparkSession,
    fixation_path: str,
    index: RegionIndex,
    snapshot_root: str,
    checkpoint: str,
    *,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """Keep per-area pupil size min, max and mean current; snapshot per batch."""
    fx = decoded_fixation_stream(
        spark, fixation_path, max_files_per_trigger=max_files_per_trigger,
        dedupe_watermark=dedupe_watermark, columns=APP_FIXATION_COLUMNS,
    )
    live = pupil_stats(translate(_good(fx), index))
    return _start(live, checkpoint, trigger, handler=SnapshotPublisher(snapshot_root), mode="complete")


# ------------------------------------------------------------------ audit and publishing
def start_tap_job(
    spark: SparkSession,
    fixation_path: str,
    click_path: str,
    out_path: str,
    checkpoint: str,
    *,
    trigger=None,
) -> StreamingQuery:
    """Every decoded input record, as JSON under a label naming its topic."""
    fx = fixation_json(_good(decoded_fixation_stream(spark, fixation_path))).select(
        F.lit(FIXATION_LABEL).alias("label"), "log_partition", "log_offset", F.col("json").alias("record")
    )
    ck = click_json(_good(decoded_click_stream(spark, click_path))).select(
        F.lit(CLICK_LABEL).alias("label"), "log_partition", "log_offset", F.col("json").alias("record")
    )
    return _start(fx.unionByName(ck), checkpoint, trigger, path=out_path)


def start_publish_job(
    spark: SparkSession,
    topic_path: str,
    kind: str,
    out_path: str,
    checkpoint: str,
    *,
    trigger=None,
) -> StreamingQuery:
    """Append clean JSON messages with null keys to a topic folder.

    The file sink commits each batch through its own log, so a rerun on the
    same checkpoint adds no second copy.
    """
    if kind == "fixations":
        rows, topic = fixation_json(_good(decoded_fixation_stream(spark, topic_path))), FIXATION_TOPIC
    else:
        rows, topic = click_json(_good(decoded_click_stream(spark, topic_path))), CLICK_TOPIC
    out = rows.select(
        F.lit(topic).alias("topic"),
        F.col("log_partition").alias("src_partition"),
        F.col("log_offset").alias("src_offset"),
        F.lit(None).cast("binary").alias("record_key"),
        F.col("json").alias("value"),
    )
    return _start(out, checkpoint, trigger, path=out_path)


# ------------------------------------------------------------------ activity over time
def start_minute_activity_job(
    spark: SparkSession,
    index: RegionIndex | None,
    out_root: str,
    checkpoint: str,
    *,
    fixation_path: str | None = None,
    click_path: str | None = None,
    late_after: str | None = None,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """Per area and minute of event time: fixation statistics or clicks.

    Every micro-batch appends to ``minutes`` what it adds to each minute it
    touches; ``minute_totals`` sums these rows.  So a late record counts in its
    own minute, while the job keeps no minute in its state and rewrites none.
    Undecodable records go to ``quarantine``.

    With ``late_after``, an interval such as ``10 minutes``, a fixation whose
    minute had ended that long before the record arrived is late: it goes to
    ``late`` and adds to ``late_count`` only.  Fixations with an event time
    outside the years 1 to 9999 then go to ``undated``.
    Exactly one of ``fixation_path`` and ``click_path`` is given.
    """
    reading = {"max_files_per_trigger": max_files_per_trigger, "dedupe_watermark": dedupe_watermark}
    outputs = {"quarantine": (_bad, ())}
    if click_path:
        stream = decoded_click_stream(spark, click_path, **reading)
        outputs["minutes"] = (
            lambda b: click_count(_good(b).withColumn("window_start", minute_window()), keys=("aoi", "window_start")), (),
        )
        return _start(stream, checkpoint, trigger, handler=BatchFanOut(out_root, outputs))

    late = F.lit(False)
    if late_after:
        late = F.expr(f"window_start + interval 1 minute <= log_time - interval {late_after}")
    dated = F.col("ts_ms").between(*DATED_MS) if late_after else F.lit(True)

    def located(b):
        rows = translate(_good(b), index, keep=("log_time",))
        return rows.withColumn("window_start", minute_window())

    def minutes(b):
        return located(b).where(dated).groupBy("aoi", "window_start").agg(
            F.count(F.when(~late, 1)).alias("fixation_count"),
            F.coalesce(F.sum(F.when(~late, F.col("duration_ms"))), F.lit(0.0)).alias("total_duration_ms"),
            F.count(F.when(late, 1)).alias("late_count"),
        )

    outputs["minutes"] = (minutes, ())
    if late_after:
        outputs["late"] = (lambda b: located(b).where(dated & late), ())
        outputs["undated"] = (lambda b: located(b).where(~dated), ())
    stream = decoded_fixation_stream(spark, fixation_path, columns=APP_FIXATION_COLUMNS, **reading)
    return _start(stream, checkpoint, trigger, handler=BatchFanOut(out_root, outputs))


def minute_totals(minutes: DataFrame) -> DataFrame:
    """The current value of every (area, minute) from the rows appended for it."""
    keys = ["aoi", "window_start"]
    return minutes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in minutes.columns if c not in keys])


def start_live_sessions_job(
    spark: SparkSession,
    fixation_path: str,
    out_root: str,
    checkpoint: str,
    *,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
) -> StreamingQuery:
    """Each participant's viewing sessions, published to ``sessions`` once they are over.

    ``live_sessions.published_sessions`` reads them together with those still open.
    Fixations whose event time is far from their arrival go to ``late`` and
    undecodable records to ``quarantine``.
    """
    columns = ("log_partition", "log_offset", "ts_ms", "duration_ms", "participant")
    stream = decoded_fixation_stream(
        spark, fixation_path, max_files_per_trigger=max_files_per_trigger, dedupe_watermark=dedupe_watermark, columns=columns
    )
    return _start(stream, checkpoint, trigger, handler=LiveSessionsBatch(out_root))


# ------------------------------------------------------------------ whole application
def merge_totals(previous: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Per-area running totals plus one batch's totals (counts and sums add)."""
    if previous is None:
        return increment
    both = previous.unionByName(increment)
    return both.groupBy("aoi").agg(
        F.sum("fixation_count").alias("fixation_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.sum("click_count").alias("click_count"),
    )


def totals_of_snapshot(snapshot: DataFrame) -> DataFrame:
    """Running totals back from a published snapshot's two base tables."""
    fx = snapshot.where(F.col("store") == FIXATION_STATS_STORE).select(
        "aoi", "fixation_count", "total_duration_ms", F.lit(0).cast("bigint").alias("click_count")
    )
    ck = snapshot.where(F.col("store") == CLICK_COUNT_STORE).select(
        "aoi", F.lit(0).cast("bigint").alias("fixation_count"),
        F.lit(None).cast("double").alias("total_duration_ms"), "click_count",
    )
    return merge_totals(fx, ck)


def decoded_topics(fixations: DataFrame | None, clicks: DataFrame | None, dedupe_watermark: str | None = None) -> DataFrame:
    """The distinct records of one or both topics in one narrow layout, under their ``topic``.

    Records are decoded map-side before copies are removed by (topic, record
    id), so raw bytes travel only for undecodable ones.
    """
    sides = []
    if fixations is not None:
        no_label = F.lit(None).cast("string").alias("aoi")
        sides.append(decode_fixation_topic(fixations).select(
            F.lit(FIXATION_TOPIC).alias("topic"), *APP_FIXATION_COLUMNS, no_label, "log_time", "reason", _bad_payload()
        ))
    if clicks is not None:
        unused = [F.lit(None).cast(t).alias(c) for c, t in (("ts_ms", "bigint"), ("x", "int"), ("y", "int"), ("pupil_size", "double"), ("duration_ms", "double"))]
        sides.append(decode_click_topic(clicks).select(
            F.lit(CLICK_TOPIC).alias("topic"), *RECORD_ID, *unused, "aoi", "log_time", "reason", _bad_payload()
        ))
    return distinct_stream(reduce(DataFrame.unionByName, sides), ("topic", *RECORD_ID), dedupe_watermark)


class AreaTablesBatch:
    """``foreachBatch`` handler over ``decoded_topics``: per-area tables, quarantine and routed fixations.

    Each micro-batch is decoded and translated once; the same translated rows
    feed the routed topic and the per-area tables, so a fixation's area and
    load key agree between them.  Outputs are keyed by batch id and written
    once, so a replayed batch changes nothing.  ``quarantine_root`` and
    ``routed_root`` are left out if None; without ``index`` only clicks count.
    """

    def __init__(
        self,
        index: RegionIndex | None,
        snapshot_root: str,
        quarantine_root: str | None = None,
        routed_root: str | None = None,
        *,
        schema_id: int = DEFAULT_SCHEMA_ID,
        keep: int = 3,
    ):
        self.index = index
        self.snapshot_root, self.quarantine_root, self.routed_root = snapshot_root, quarantine_root, routed_root
        self.schema_id = schema_id
        self.publisher = SnapshotPublisher(snapshot_root, keep=keep)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, held = batch.sparkSession, []

        def kept(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        try:
            batch = kept(batch)
            fixations, clicks = (batch.where(F.col("topic") == topic) for topic in (FIXATION_TOPIC, CLICK_TOPIC))
            if self.quarantine_root:
                write_batch(_bad(fixations), f"{self.quarantine_root}/fixations", batch_id)
                write_batch(_bad(clicks), f"{self.quarantine_root}/clicks", batch_id)
            translated = None
            if self.index is not None:
                translated = translate(_good(fixations).select(*APP_FIXATION_COLUMNS), self.index)
            if self.routed_root:
                translated = kept(translated)
                write_batch(routed_frames(translated, self.schema_id), self.routed_root, batch_id, ("partition",))
            done = finished_batches(spark, self.snapshot_root)
            if any(number == batch_id for number, _ in done):
                return
            before = [folder for number, folder in done if number < batch_id]
            previous = totals_of_snapshot(spark.read.schema(SNAPSHOT_SCHEMA).parquet(before[-1])) if before else None
            # One row per area, read by each stacked table.
            totals = kept(merge_totals(previous, live_area_totals(translated, _good(clicks))))
            self.publisher(store_rows(totals), batch_id)
        finally:
            for df in held:
                df.unpersist()


def _saved_positions(spark: SparkSession, positions: DataFrame, out_root: str) -> DataFrame:
    """The start positions of a job's first start, saved then and read at every later one."""
    write_batch(positions, f"{out_root}/starts", 0)
    return read_latest(spark, f"{out_root}/starts", positions.schema)


def start_gaze_app_job(
    spark: SparkSession,
    index: RegionIndex,
    fixations,
    clicks,
    out_root: str,
    checkpoint: str,
    *,
    schema_id: int = DEFAULT_SCHEMA_ID,
    trigger=None,
    max_files_per_trigger=None,
    dedupe_watermark=None,
    keep_snapshots: int = 3,
    starting_tables: DataFrame | None = None,
    positions: DataFrame | None = None,
    group_id: str | None = None,
) -> StreamingQuery:
    """The whole application as one streaming query.

    Both topics are read once and redelivered copies removed by record id;
    each micro-batch then writes undecodable records to ``quarantine``,
    routed fixations to ``routed`` (split by partition number) and a
    snapshot of the three per-area tables to ``snapshots``.

    A job whose state was lost goes on from ``starting_tables`` (as from
    ``store.restore_tables``) and reads each topic partition from the position
    of ``group_id`` in ``positions`` (as from ``consumer.resume_positions``).
    Both are saved at the first start, and restarts use the saved ones.
    """
    fixations = topic_stream(spark, fixations, max_files_per_trigger)
    clicks = topic_stream(spark, clicks, max_files_per_trigger)
    if starting_tables is not None:
        write_batch(store_rows(totals_of_snapshot(starting_tables)), f"{out_root}/snapshots", BEFORE_FIRST)
    if positions is not None:
        starts = _saved_positions(spark, positions, out_root)
        fixations = after_resume_position(fixations, starts, group_id, FIXATION_TOPIC)
        clicks = after_resume_position(clicks, starts, group_id, CLICK_TOPIC)
    handler = AreaTablesBatch(
        index, f"{out_root}/snapshots", f"{out_root}/quarantine", f"{out_root}/routed", schema_id=schema_id, keep=keep_snapshots
    )
    return _start(decoded_topics(fixations, clicks, dedupe_watermark), checkpoint, trigger, handler=handler)


# ------------------------------------------------------------------ consumer
def start_consumer_report_job(
    spark: SparkSession,
    routed,
    positions: DataFrame,
    out_root: str,
    checkpoint: str,
    *,
    group_id: str,
    topic: str = ROUTED_TOPIC,
    schema_id: int = DEFAULT_SCHEMA_ID,
    trigger=None,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """The routed-topic consumer as a streaming job.

    Starts at the group's resume position in each partition (``positions``
    as from ``consumer.resume_positions``; partitions without a commit start
    at the earliest offset), decodes each record, labels it by partition and
    writes per batch: ``report`` rows (partition, offset, label, line), the
    bare ``lines`` as text, ``poison`` records that cannot be decoded, and
    ``commits``: one new commit row per partition read, in the layout of the
    offset-commit table, recorded after the batch's other outputs.

    The start positions are saved at the first start, and a restart reads on from
    the checkpoint with the same ones.  Commits never fall and never pass a record
    of the topic that is still unread, so a job whose checkpoint was lost can start
    anew from them, with a new ``out_root``.
    """
    starts = _saved_positions(spark, positions, out_root)
    env = after_resume_position(topic_stream(spark, routed, max_files_per_trigger), starts, group_id, topic)
    stream = with_decoded_frames(distinct_stream(env), schema_id)

    def report(b):
        d = b.where(F.col("reason").isNull())
        return d.withColumn("label", load_label()).select(
            "log_partition", "log_offset", "label", report_line().alias("line")
        )

    def poison(b):
        return b.where(F.col("reason").isNotNull()).select("log_partition", "log_offset", "reason", "payload")

    def commits(progress):
        return progress.select(
            F.lit(group_id).alias("group_id"),
            F.lit(topic).alias("topic"),
            "log_partition",
            "committed_offset",
            F.current_timestamp().alias("commit_time"),
            F.lit(None).cast("string").alias("commit_metadata"),
        )

    outputs = {
        "report": (report, ()),
        "lines": (lambda b: report(b).select("line"), (), "text"),
        "poison": (poison, ()),
    }
    own = starts.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    folder = None if isinstance(routed, DataFrame) else routed
    handler = ConsumerBatch(out_root, outputs, ("report", "poison"), folder, own, commits)
    return _start(stream, checkpoint, trigger, handler=handler)
