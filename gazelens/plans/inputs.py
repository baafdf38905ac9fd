"""Shared inputs of the batch jobs: decoded, de-duplicated, translated records.

Each builder reads only the columns it needs; Catalyst prunes the rest at the
Parquet scan.  Redelivered copies are removed *after* the per-record map-side
work (decode, filter, area lookup) and on narrow rows, so the one shuffle on
the record id moves as few bytes as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.operators.aoi import RegionIndex
from gazelens.operators.fixations import CONTENT_COLUMNS, TRANSLATED_COLUMNS, duration_filter, translate
from gazelens.operators.records import (
    CLICK_COLUMNS,
    FIXATION_COLUMNS,
    decode_click_topic,
    decode_fixation_topic,
)
from gazelens.schemas import (
    RECORD_ID,
    CLICK_TOPIC,
    FIXATION_TOPIC,
    MIN_DURATION_MS,
    ROUTED_TOPIC,
)
from gazelens.sources.topics import (
    distinct_records,
    read_offset_commits,
    read_screen_regions,
    read_store_changelog,
    read_topic,
    table_path,
)

FIXATION_TABLE = "fixation_events"
CLICK_TABLE = "click_events"
ROUTED_TABLE = "routed_fixations"
CHANGELOG_TABLE = "store_changelog"
COMMITS_TABLE = "offset_commits"
REGIONS_TABLE = "screen_regions"

# Which table holds each topic of the message log.
TOPIC_TABLES = {
    FIXATION_TOPIC: FIXATION_TABLE,
    CLICK_TOPIC: CLICK_TABLE,
    ROUTED_TOPIC: ROUTED_TABLE,
}

# Session setting: over how many partitions batch jobs spread raw records before decoding them.
DECODE_PARTITIONS = "spark.gazelens.decodePartitions"


def envelope(spark: SparkSession, tables_dir: str, table: str, *, decoding: bool = True) -> DataFrame:
    """A topic table, spread as the session asks where its payloads will be decoded."""
    partitions = spark.conf.get(DECODE_PARTITIONS, None) if decoding else None
    return read_topic(spark, table_path(tables_dir, table), partitions=int(partitions) if partitions else None)


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_screen_regions(spark, table_path(tables_dir, REGIONS_TABLE))


def region_index(spark: SparkSession, tables_dir: str) -> RegionIndex:
    return RegionIndex(regions(spark, tables_dir))


def commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_offset_commits(spark, table_path(tables_dir, COMMITS_TABLE))


def changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store_changelog(spark, table_path(tables_dir, CHANGELOG_TABLE))


def decoded_fixations(spark, tables_dir) -> DataFrame:
    """Every fixation record with its decoded members and ``reason``."""
    return decode_fixation_topic(envelope(spark, tables_dir, FIXATION_TABLE))


def decoded_clicks(spark, tables_dir) -> DataFrame:
    """Every click record with its decoded members and ``reason``."""
    return decode_click_topic(envelope(spark, tables_dir, CLICK_TABLE))


# De-duplication shuffles every column it is given, and Spark cannot drop them
# afterwards.  Each builder below therefore filters first and takes the names of
# the columns its job reads; the record id is always among them.


def _narrow(rows: DataFrame, columns) -> DataFrame:
    return distinct_records(rows.select(*dict.fromkeys([*RECORD_ID, *columns])))


def _good(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def fixations(spark, tables_dir, keep=(), columns=FIXATION_COLUMNS) -> DataFrame:
    """Distinct fixations that decoded cleanly, with ``columns`` and ``keep``."""
    return _narrow(_good(decoded_fixations(spark, tables_dir)), [*columns, *keep])


def clicks(spark, tables_dir, keep=(), columns=CLICK_COLUMNS) -> DataFrame:
    """Distinct clicks that decoded cleanly, with ``columns`` and ``keep``."""
    return _narrow(_good(decoded_clicks(spark, tables_dir)), [*columns, *keep])


def located_fixations(spark, tables_dir, columns) -> DataFrame:
    """Distinct fixations of any duration with ``columns``, which may name layout, region_id and aoi."""
    return _narrow(region_index(spark, tables_dir).assign(_good(decoded_fixations(spark, tables_dir))), columns)


def located_clicks(spark, tables_dir) -> DataFrame:
    """Distinct clicks with their label as sent and the layout and area at their position."""
    labelled = _good(decoded_clicks(spark, tables_dir)).withColumnRenamed("aoi", "label")
    return _narrow(region_index(spark, tables_dir).assign(labelled), ("label", "layout", "aoi"))


def fixation_quarantine(spark, tables_dir) -> DataFrame:
    """Distinct fixation records that could not be decoded."""
    rows = distinct_records(decoded_fixations(spark, tables_dir).select(*RECORD_ID, "reason", "payload"))
    return rows.where(F.col("reason").isNotNull())


def click_quarantine(spark, tables_dir) -> DataFrame:
    """Distinct click records that could not be decoded."""
    rows = distinct_records(decoded_clicks(spark, tables_dir).select(*RECORD_ID, "reason", "payload"))
    return rows.where(F.col("reason").isNotNull())


def _archivable(decoded: DataFrame, columns) -> DataFrame:
    undecodable = F.col("reason").isNotNull()
    # Every undecodable record is kept, so its place in the log tells it apart, not its payload.
    place = F.concat_ws(" ", F.lit("record"), *RECORD_ID).cast("binary")
    digest = F.unhex(F.sha2(F.when(undecodable, place).otherwise(F.col("payload")), 256)).alias("payload_digest")
    return distinct_records(decoded.select(*columns, "log_time", "reason", digest, F.when(undecodable, F.col("payload")).alias("payload")))


def archivable_fixations(spark, tables_dir) -> DataFrame:
    """Every distinct fixation record with its arrival time and a digest of its payload; if undecodable, with the payload and a digest of its own."""
    return _archivable(decoded_fixations(spark, tables_dir), FIXATION_COLUMNS)


def archivable_clicks(spark, tables_dir) -> DataFrame:
    """Every distinct click record with its arrival time and a digest of its payload; if undecodable, with the payload and a digest of its own."""
    return _archivable(decoded_clicks(spark, tables_dir), CLICK_COLUMNS)


def kept_fixations(spark, tables_dir, keep=(), min_duration_ms=MIN_DURATION_MS) -> DataFrame:
    """Distinct decoded fixations that pass the duration filter."""
    kept = duration_filter(_good(decoded_fixations(spark, tables_dir)), min_duration_ms)
    return _narrow(kept, [*CONTENT_COLUMNS, *keep])


def translated(
    spark,
    tables_dir,
    keep=(),
    index: RegionIndex | None = None,
    with_layout: bool = False,
    min_duration_ms=MIN_DURATION_MS,
    columns=TRANSLATED_COLUMNS,
) -> DataFrame:
    """Distinct translated fixations: kept, widened, with their area.

    ``keep`` names extra decoded or envelope columns to carry along (for
    example ``log_time`` or ``participant``), ``columns`` the translated ones.
    """
    index = index or region_index(spark, tables_dir)
    rows = translate(_good(decoded_fixations(spark, tables_dir)), index, keep, min_duration_ms, with_layout)
    return _narrow(rows, [*columns, *keep, *(["layout", "region_id"] if with_layout else [])])


def topic_events(spark, tables_dir) -> DataFrame:
    """Distinct decoded fixations and clicks with topic, event and arrival time."""
    cols = ["log_partition", "log_offset", "log_time", "ts_ms"]
    fx = fixations(spark, tables_dir, columns=cols).select(F.lit(FIXATION_TOPIC).alias("topic"), *cols)
    ck = clicks(spark, tables_dir, columns=cols).select(F.lit(CLICK_TOPIC).alias("topic"), *cols)
    return fx.unionByName(ck)
