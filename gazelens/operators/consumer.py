"""Consumer-group positions over the offset-commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_KEYS = ("group_id", "topic", "log_partition")


def resume_positions(commits: DataFrame) -> DataFrame:
    """Where each group resumes in each topic partition.

    The latest commit (greatest ``commit_time``, then greatest offset) wins,
    even when it rewinds.  ``commits`` counts distinct commit rows.
    """
    distinct = commits.dropDuplicates()
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return distinct.groupBy(*GROUP_KEYS).agg(
        latest.alias("__w"), F.count(F.lit(1)).alias("commits")
    ).select(
        *GROUP_KEYS,
        F.col("__w")["committed_offset"].alias("committed_offset"),
        F.col("__w")["commit_time"].alias("commit_time"),
        "commits",
    )


def end_offsets(envelope: DataFrame, topic: str) -> DataFrame:
    """One past the greatest offset of each partition of a topic table."""
    return envelope.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset")
    ).withColumn("topic", F.lit(topic))


def consumer_lag(positions: DataFrame, ends: DataFrame) -> DataFrame:
    """Records left after each resume position (null where no data is known)."""
    return positions.join(ends, ["topic", "log_partition"], "left").select(
        *GROUP_KEYS,
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def after_resume_position(records: DataFrame, positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records at or after the group's committed offset in their partition.

    Partitions without a commit are read from the earliest offset.  The
    positions table has one row per partition of one topic; adaptive
    execution ships it to the tasks when its measured size is small.
    """
    starts = positions.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).select(
        "log_partition", F.col("committed_offset").alias("__start")
    )
    joined = records.join(starts, "log_partition", "left")
    return joined.where(
        F.col("__start").isNull() | (F.col("log_offset") >= F.col("__start"))
    ).drop("__start")
