"""Batch jobs over a folder of topic tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected.  The column lists are the public result layouts.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.functions.avro_codec import with_avro_frames, with_decoded_frames
from gazelens.operators import changelog as history
from gazelens.operators import archive, consumer, looks, participants, paths, periods, reach, segments, sequences, sessions, shifts, stats, store
from gazelens.operators.aoi import uniform_aoi
from gazelens.operators.fixations import CONTENT_COLUMNS, TRANSLATED_COLUMNS
from gazelens.operators.fixations import content_filter as project_content
from gazelens.operators.records import (
    CLICK_COLUMNS,
    FIXATION_COLUMNS,
    click_json,
    fixation_json,
)
from gazelens.operators.routing import load_label as label_of, report_line, route
from gazelens.plans import inputs
from gazelens.plans.materialize import materialized
from gazelens.plans.inputs import ROUTED_TABLE, TOPIC_TABLES
from gazelens.schemas import (
    CLICK_TOPIC,
    FIXATION_TOPIC,
    FIXATION_CLICK_STORE,
    FIXATION_STATS_STORE,
    HIGH_LOAD_KEY,
    HIGH_LOAD_LABEL,
    LOAD_THRESHOLD_MS,
    LOW_LOAD_KEY,
    RECORD_ID,
    ROUTED_TOPIC,
)
from gazelens.sources.topics import distinct_records
from gazelens.streaming.workspace import new_run_dir, work_root

STATS_COLUMNS = ("aoi", "fixation_count", "total_duration_ms", "avg_duration_ms")
ROUTED_COLUMNS = (
    "log_partition", "log_offset", "record_key", "ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi",
)
CONSUMER_GROUP = "load-readers"
# Side of a heatmap cell; it divides a 1920 x 1080 screen evenly.
HEATMAP_CELL_PX = 40
# What per-area duration statistics read of a fixation.
AREA_DURATION = ("aoi", "duration_ms")


# ------------------------------------------------------------ decoding
def fixation_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fixations, one per distinct record, lenient member rules."""
    return inputs.fixations(spark, tables_dir).select(*FIXATION_COLUMNS)


def click_json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clicks, one per distinct record."""
    return inputs.clicks(spark, tables_dir).select(*CLICK_COLUMNS)


def fixation_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation records that cannot be decoded, with the reason."""
    return inputs.fixation_quarantine(spark, tables_dir)


def click_decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records that cannot be decoded, with the reason."""
    return inputs.click_quarantine(spark, tables_dir)


# ------------------------------------------------------------ fixation pipeline
def content_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five attributes the analysis uses, per decoded fixation."""
    return project_content(inputs.fixations(spark, tables_dir, columns=CONTENT_COLUMNS))


def duration_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixations lasting at least 60 ms."""
    return project_content(inputs.kept_fixations(spark, tables_dir))


def translate_fixations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept fixations with double positions and their screen area."""
    return inputs.translated(spark, tables_dir)


def aoi_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout, region and area of every decoded fixation (all durations)."""
    return inputs.located_fixations(spark, tables_dir, ("layout", "region_id", "aoi"))


def aoi_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable uniform area of every decoded fixation."""
    fx = inputs.fixations(spark, tables_dir, columns=("ts_ms", "x", "y"))
    return fx.select("log_partition", "log_offset", uniform_aoi().alias("aoi"))


# ------------------------------------------------------------ routing
def _routed(spark, tables_dir, columns=TRANSLATED_COLUMNS) -> DataFrame:
    return route(inputs.translated(spark, tables_dir, columns=columns))


def load_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch 0 (under 250 ms) or 1 (250 ms or more) per translated fixation."""
    return _routed(spark, tables_dir, ("duration_ms",)).select("log_partition", "log_offset", "duration_ms", "branch")


def load_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing key of each translated fixation."""
    return _routed(spark, tables_dir, ("duration_ms",)).select("log_partition", "log_offset", "record_key")


def load_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output partition chosen from each routing key."""
    return _routed(spark, tables_dir, ("duration_ms",)).select("log_partition", "log_offset", "record_key", "partition")


def branch_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both load branches as the one stream written to the routed topic."""
    return _routed(spark, tables_dir).select(
        "log_partition", "log_offset", "record_key", "partition",
        "ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi",
    )


def avro_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed Avro message of each translated fixation."""
    return with_avro_frames(inputs.translated(spark, tables_dir)).select(
        "log_partition", "log_offset", "value"
    )


# ------------------------------------------------------------ per-area statistics
def fixation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation count, total and mean duration per screen area."""
    return stats.fixation_stats(inputs.translated(spark, tables_dir, columns=AREA_DURATION)).select(*STATS_COLUMNS)


def click_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per area label as sent."""
    return stats.click_count(inputs.clicks(spark, tables_dir, columns=("aoi",)))


def fixation_click_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: how long people looked at it and how often they clicked it."""
    return stats.fixation_click_join(
        stats.fixation_stats(inputs.translated(spark, tables_dir, columns=AREA_DURATION)),
        stats.click_count(inputs.clicks(spark, tables_dir, columns=("aoi",))),
    )


def join_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas on one side of the fixation-click join only, and both."""
    return stats.join_coverage(
        stats.fixation_stats(inputs.translated(spark, tables_dir, columns=AREA_DURATION)),
        stats.click_count(inputs.clicks(spark, tables_dir, columns=("aoi",))),
    )


def load_class_stats_by_aoi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation statistics per area and load class."""
    return stats.fixation_stats(_routed(spark, tables_dir, AREA_DURATION), keys=("aoi", "record_key")).select(
        "aoi", "record_key", "fixation_count", "total_duration_ms", "avg_duration_ms"
    )


def pupil_stats_by_aoi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean pupil size per area."""
    return stats.pupil_stats(inputs.translated(spark, tables_dir, columns=("aoi", "pupil_size")))


def participant_task_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation statistics per participant, task and area."""
    t = inputs.translated(spark, tables_dir, keep=("participant", "task"), columns=AREA_DURATION)
    return stats.fixation_stats(t, keys=("participant", "task", "aoi")).select(
        "participant", "task", "aoi", "fixation_count", "total_duration_ms", "avg_duration_ms"
    )


def aoi_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation statistics per area and minute of event time."""
    t = inputs.translated(spark, tables_dir, columns=("ts_ms", *AREA_DURATION)).withColumn("window_start", stats.minute_window())
    return stats.fixation_stats(t, keys=("aoi", "window_start")).select(
        "aoi", "window_start", "fixation_count", "total_duration_ms", "avg_duration_ms"
    )


def fixation_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 fixation duration per area."""
    return stats.duration_quantiles(inputs.translated(spark, tables_dir, columns=AREA_DURATION))


def approx_distinct_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct participants per area."""
    t = inputs.translated(spark, tables_dir, keep=("participant",), columns=("aoi",))
    return stats.distinct_participants(t)


def fixation_stats_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixation statistics per screen layout and area."""
    t = inputs.translated(spark, tables_dir, with_layout=True, columns=AREA_DURATION)
    return stats.fixation_stats(t, keys=("layout", "aoi")).select(
        "layout", "aoi", "fixation_count", "total_duration_ms", "avg_duration_ms"
    )


def fixation_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixations per layout and square screen cell, wherever the areas lie."""
    t = inputs.translated(spark, tables_dir, with_layout=True, columns=("x", "y"))
    cell = lambda position: F.floor(F.col(position) / HEATMAP_CELL_PX).cast("int").alias(f"cell_{position}")
    return t.groupBy("layout", cell("x"), cell("y")).agg(F.count(F.lit(1)).alias("fixation_count"))


def click_area_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per label as sent, layout in force and area at the clicked position."""
    c = inputs.located_clicks(spark, tables_dir)
    return c.groupBy("label", "layout", F.col("aoi").alias("located_aoi")).agg(F.count(F.lit(1)).alias("click_count"))


def click_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per area and minute of event time."""
    c = inputs.clicks(spark, tables_dir, columns=("ts_ms", "aoi")).withColumn("window_start", stats.minute_window())
    return stats.click_count(c, keys=("aoi", "window_start"))


def unknown_click_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click labels outside the five area names, with their bytes in hex."""
    return stats.unknown_click_areas(stats.click_count(inputs.clicks(spark, tables_dir, columns=("aoi",))))


def event_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixations and clicks per lateness bucket (arrival minus event time)."""
    return stats.lateness_profile(inputs.topic_events(spark, tables_dir))


# ------------------------------------------------------------ routed topic (consumer side)
def _routed_frames(spark, tables_dir) -> DataFrame:
    env = distinct_records(inputs.envelope(spark, tables_dir, ROUTED_TABLE))
    return with_decoded_frames(env)


def _good_routed(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("reason").isNull()).select(
        "log_partition",
        "log_offset",
        F.col("record_key").cast("string").alias("record_key"),
        "ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi",
    )


def avro_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded routed records with partition and key."""
    return _good_routed(_routed_frames(spark, tables_dir))


def routed_poison_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed records that cannot be decoded, with the reason."""
    return _routed_frames(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "log_partition", "log_offset", "reason", "payload"
    )


def load_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High or Low per decoded routed record, from its partition."""
    return avro_decode(spark, tables_dir).select(
        "log_partition", "log_offset", label_of().alias("label")
    )


def _report(routed: DataFrame) -> DataFrame:
    return routed.withColumn("label", label_of()).select(
        "log_partition", "log_offset", "label", report_line().alias("line")
    )


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One announcement line per decoded routed record."""
    return _report(avro_decode(spark, tables_dir))


def routed_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load label: counts, duration range, records disagreeing with the label."""
    r = avro_decode(spark, tables_dir).withColumn("label", label_of())
    high = F.col("label") == HIGH_LOAD_LABEL
    d = F.col("duration_ms")
    expected = F.when(high, F.lit(HIGH_LOAD_KEY)).otherwise(F.lit(LOW_LOAD_KEY))
    dur_bad = (high & (d < LOAD_THRESHOLD_MS)) | (~high & (d >= LOAD_THRESHOLD_MS))
    key_bad = F.col("record_key").isNull() | (F.col("record_key") != expected)
    return r.groupBy("label").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(d).alias("min_duration_ms"),
        F.max(d).alias("max_duration_ms"),
        F.count(F.when(dur_bad, 1)).alias("duration_mismatch"),
        F.count(F.when(key_bad, 1)).alias("key_mismatch"),
    )


def routed_fixation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area fixation statistics split by load label, from the routed topic."""
    r = avro_decode(spark, tables_dir).withColumn("label", label_of())
    return stats.fixation_stats(r, keys=("aoi", "label")).select(
        "aoi", "label", "fixation_count", "total_duration_ms", "avg_duration_ms"
    )


# ------------------------------------------------------------ consumer positions
def consumer_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest committed offset per group, topic and partition."""
    return consumer.resume_positions(inputs.commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records left unread after each resume position."""
    ends = None
    for topic, table in TOPIC_TABLES.items():
        # offsets only: a plain column scan, nothing to decode
        e = consumer.end_offsets(inputs.envelope(spark, tables_dir, table, decoding=False), topic)
        ends = e if ends is None else ends.unionByName(e)
    return consumer.consumer_lag(consumer_resume_positions(spark, tables_dir), ends)


def routed_consumer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines for routed records at or after the group's resume position."""
    positions = consumer_resume_positions(spark, tables_dir)
    pending = consumer.after_resume_position(
        avro_decode(spark, tables_dir), positions, CONSUMER_GROUP, ROUTED_TOPIC
    )
    return _report(pending)


# ------------------------------------------------------------ JSON forms
def fixation_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded fixations re-encoded under wire names."""
    return fixation_json(inputs.fixations(spark, tables_dir))


def click_json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded clicks re-encoded under wire names."""
    return click_json(inputs.clicks(spark, tables_dir))


def _store_records(spark, tables_dir, store_name: str) -> DataFrame:
    log = inputs.changelog(spark, tables_dir)
    log = log.where((store.store_of_topic(F.col("topic")) == store_name) & F.col("payload").isNotNull())
    return distinct_records(log, ("topic", "log_partition", "log_offset"))


def stats_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fixation statistics decoded to typed rows and re-encoded."""
    v = store.decode_stats_value()
    rows = _store_records(spark, tables_dir, FIXATION_STATS_STORE).select(
        "log_partition",
        "log_offset",
        F.col("record_key").cast("string").alias("aoi"),
        v["FixationCount"].alias("fixation_count"),
        v["TotalFixationDuration"].alias("total_duration_ms"),
        v["AverageFixationDuration"].alias("avg_duration_ms"),
    )
    return rows.withColumn("json", store.stats_json())


def joined_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored joined rows decoded to flat typed rows and re-encoded nested."""
    v = store.decode_joined_value()
    rows = _store_records(spark, tables_dir, FIXATION_CLICK_STORE).select(
        "log_partition",
        "log_offset",
        F.col("record_key").cast("string").alias("aoi"),
        v["FixationStats"]["FixationCount"].alias("fixation_count"),
        v["FixationStats"]["TotalFixationDuration"].alias("total_duration_ms"),
        v["FixationStats"]["AverageFixationDuration"].alias("avg_duration_ms"),
        v["ClickCount"].alias("click_count"),
    )
    return rows.withColumn("json", store.joined_json())


def store_changelog_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three per-area tables rebuilt from their changelogs."""
    return store.restore_tables(inputs.changelog(spark, tables_dir))


# ------------------------------------------------------------ history replay
# The replay reads its input twice (bucket totals and running rows), so the
# narrow input rows are materialised once instead of decoding twice.


def stats_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's fixation statistics after every arriving fixation."""
    t = materialized(
        inputs.translated(spark, tables_dir, keep=("log_time",)).select(
            "log_partition", "log_offset", "log_time", "aoi", "duration_ms"
        )
    )
    return history.stats_history(t)


def click_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's click count after every arriving click."""
    c = materialized(
        inputs.clicks(spark, tables_dir, keep=("log_time",))
        .where(F.col("aoi").isNotNull())
        .select("log_partition", "log_offset", "log_time", "aoi")
    )
    return history.click_history(c)


def fixation_click_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined row each arriving fixation or click produced."""
    merged = materialized(
        history.arrival_merge(
            inputs.translated(spark, tables_dir, keep=("log_time",)),
            inputs.clicks(spark, tables_dir, keep=("log_time",)),
        )
    )
    return history.joined_history_of_merged(merged)


# ------------------------------------------------------------ gaze sequences
def _sequence_input(spark, tables_dir) -> DataFrame:
    # Read twice by the sequence operator (bucket ends and the rows), so the
    # narrow rows are materialised once.
    return materialized(
        inputs.translated(spark, tables_dir, keep=("participant",)).select(
            "participant", "ts_ms", "log_partition", "log_offset", "aoi", "duration_ms"
        )
    )


def aoi_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fixation pairs per participant, by (from area, to area)."""
    return sequences.transitions(_sequence_input(spark, tables_dir)).select(
        "participant", "from_aoi", "to_aoi", "fixation_pairs"
    )


def aoi_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: visits, fixations, dwell time and mean dwell per visit."""
    return sequences.visits(_sequence_input(spark, tables_dir)).select(
        "aoi", "visits", "fixation_count", "dwell_ms", "avg_visit_dwell_ms"
    )


# ------------------------------------------------------------ participants and sessions
def _session_areas(spark, tables_dir) -> DataFrame:
    columns = ("ts_ms", *AREA_DURATION)
    return sessions.session_areas(inputs.translated(spark, tables_dir, keep=("participant",), with_layout=True, columns=columns))


def participant_session_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixations and dwell time per participant session, layout and area."""
    return _session_areas(spark, tables_dir).select(*sessions.SESSION, "layout", "aoi", "fixation_count", "dwell_ms")


def aoi_first_look(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and area: in how many sessions people looked at it, and how long it took them."""
    return sessions.first_looks(_session_areas(spark, tables_dir))


def participant_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participant names that mean the same person."""
    return participants.identities(inputs.fixations(spark, tables_dir, columns=("participant",)))


def participant_gaze_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participants in four segments by how they divide their attention among the areas."""
    return segments.gaze_segments(inputs.translated(spark, tables_dir, keep=("participant",), columns=AREA_DURATION))


def shared_gaze_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths from area to area that at least one in 1,000 viewing sessions holds."""
    return paths.shared_paths(inputs.translated(spark, tables_dir, keep=("participant",), columns=("ts_ms", "aoi")))


def weekly_reach(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Per area and date: fixations, people and median duration of the week up to then.

    Each day is summed up once in `summary_dir` (a new folder if None); a later run with
    the same folder adds the records that came since.
    """
    folder = summary_dir or new_run_dir(spark, "weekly_reach")
    reach.add_to_summaries(inputs.translated(spark, tables_dir, keep=("participant",), columns=("ts_ms", *AREA_DURATION)), folder)
    return reach.reach(spark, folder, days=7)


def layout_attention_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per change of layout and area: the mean change in people's share of attention, with its uncertainty."""
    looks = inputs.translated(spark, tables_dir, keep=("participant",), columns=AREA_DURATION, with_layout=True)
    return shifts.attention_shifts(looks, inputs.regions(spark, tables_dir))


def attention_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady attention, with the share of each area in them."""
    return periods.steady_periods(inputs.translated(spark, tables_dir, columns=("ts_ms", "aoi")))


def click_preceding_fixation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled click: when its area was last looked at before, and how long before."""
    clicks = materialized(inputs.clicks(spark, tables_dir, columns=("aoi", "ts_ms")).where("aoi is not null"))
    seen = materialized(inputs.translated(spark, tables_dir, columns=("aoi", "ts_ms")).select("aoi", "ts_ms").distinct())
    lead = F.try_subtract("ts_ms", "last_fixation_ms").alias("lead_ms")
    return looks.last_looks(clicks, seen).select("log_partition", "log_offset", "aoi", "last_fixation_ms", lead)


def event_archive(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Add both topics to an archive without resends, split by event date; return each date's records and resends.

    Only records that `archive_dir` does not hold yet are written, so archiving a table
    again adds nothing.  Without a folder, the tables of one `tables_dir` share an archive
    under the checkpoint folder.
    """
    folder = archive_dir or f"{work_root(spark)}/gazelens/event_archive/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
    parts = []
    for topic, records in ((FIXATION_TOPIC, inputs.archivable_fixations), (CLICK_TOPIC, inputs.archivable_clicks)):
        found = materialized(archive.without_resends(records(spark, tables_dir)))
        rows = found.where("reason is null").drop("reason", "payload")
        archive.add_new_rows(rows, f"{folder}/{topic}", ("event_date", "payload_digest"), ("event_date",))
        bad = found.where("reason is not null").select(*RECORD_ID, "reason", "payload")
        archive.add_new_rows(bad, f"{folder}/quarantine/{topic}", RECORD_ID)
        counts = rows.groupBy("event_date").agg(F.count("*").alias("records"), F.sum("resends").alias("resends"))
        parts.append(counts.select(F.lit(topic).alias("topic"), "event_date", "records", "resends"))
    return parts[0].unionByName(parts[1])
