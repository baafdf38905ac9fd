"""Readers for the message-log topics and the region, changelog and commit tables."""

from gazelens.sources.topics import (
    distinct_records,
    read_offset_commits,
    read_screen_regions,
    read_store_changelog,
    read_topic,
    read_kafka_topic,
    table_path,
)

__all__ = [
    "distinct_records",
    "read_offset_commits",
    "read_screen_regions",
    "read_store_changelog",
    "read_topic",
    "read_kafka_topic",
    "table_path",
]
