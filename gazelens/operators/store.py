"""Stored forms of the live tables: changelog values and their JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelens.schemas import CLICK_COUNT_STORE, FIXATION_CLICK_STORE, FIXATION_STATS_STORE

STATS_JSON_SCHEMA = "FixationCount bigint, TotalFixationDuration double, AverageFixationDuration double"
JOINED_JSON_SCHEMA = (
    "FixationStats struct<FixationCount: bigint, TotalFixationDuration: double, "
    "AverageFixationDuration: double>, ClickCount bigint"
)

_JSON_READ = {"allowNonNumericNumbers": "true"}
_NON_FINITE = '"(TotalFixationDuration|AverageFixationDuration)":"(NaN|Infinity|-Infinity)"'


def store_of_topic(topic: Column) -> Column:
    """Store name: the topic text between the application id and ``-changelog``."""
    return F.regexp_extract(topic, r"^[^-]+-(.*)-changelog$", 1)


def stats_json(count: str = "fixation_count", total: str = "total_duration_ms", avg: str = "avg_duration_ms") -> Column:
    """Stored JSON of a fixation-statistics value."""
    return F.regexp_replace(
        F.to_json(
            F.struct(
                F.col(count).alias("FixationCount"),
                F.col(total).alias("TotalFixationDuration"),
                F.col(avg).alias("AverageFixationDuration"),
            )
        ),
        _NON_FINITE,
        '"$1":$2',
    )


def joined_json() -> Column:
    """Stored JSON of a joined row, statistics nested."""
    return F.regexp_replace(
        F.to_json(
            F.struct(
                F.struct(
                    F.col("fixation_count").alias("FixationCount"),
                    F.col("total_duration_ms").alias("TotalFixationDuration"),
                    F.col("avg_duration_ms").alias("AverageFixationDuration"),
                ).alias("FixationStats"),
                F.col("click_count").alias("ClickCount"),
            )
        ),
        _NON_FINITE,
        '"$1":$2',
    )


def decode_stats_value(payload: str = "payload") -> Column:
    return F.from_json(F.col(payload).cast("string"), STATS_JSON_SCHEMA, _JSON_READ)


def decode_joined_value(payload: str = "payload") -> Column:
    return F.from_json(F.col(payload).cast("string"), JOINED_JSON_SCHEMA, _JSON_READ)


def decode_count_value(payload: str = "payload") -> Column:
    """An 8-byte big-endian signed count."""
    p = F.col(payload)
    # A negative target base makes conv read the 64 bits as two's complement.
    return F.when(F.octet_length(p) == 8, F.conv(F.hex(p), 16, -10).cast("bigint"))


def latest_values(changelog: DataFrame) -> DataFrame:
    """Latest record per (topic, partition, key); copies count once."""
    return changelog.groupBy("topic", "log_partition", "record_key").agg(
        F.max_by("payload", "log_offset").alias("payload"),
        F.max("log_offset").alias("log_offset"),
    )


def restore_tables(changelog: DataFrame) -> DataFrame:
    """The per-area tables as their changelogs leave them; deletions applied."""
    latest = latest_values(changelog).where(F.col("payload").isNotNull())
    store = store_of_topic(F.col("topic"))
    stats = decode_stats_value()
    joined = decode_joined_value()
    is_stats = store == FIXATION_STATS_STORE
    is_joined = store == FIXATION_CLICK_STORE
    is_count = store == CLICK_COUNT_STORE
    return latest.select(
        store.alias("store"),
        F.col("record_key").cast("string").alias("aoi"),
        F.when(is_stats, stats["FixationCount"]).when(is_joined, joined["FixationStats"]["FixationCount"]).alias("fixation_count"),
        F.when(is_stats, stats["TotalFixationDuration"]).when(is_joined, joined["FixationStats"]["TotalFixationDuration"]).alias("total_duration_ms"),
        F.when(is_stats, stats["AverageFixationDuration"]).when(is_joined, joined["FixationStats"]["AverageFixationDuration"]).alias("avg_duration_ms"),
        F.when(is_count, decode_count_value()).when(is_joined, joined["ClickCount"]).alias("click_count"),
    )
