"""Cognitive-load routing of translated fixations and its consumer side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelens.schemas import (
    HIGH_LOAD_KEY,
    HIGH_LOAD_LABEL,
    HIGH_LOAD_PARTITION,
    LOAD_THRESHOLD_MS,
    LOW_LOAD_KEY,
    LOW_LOAD_LABEL,
    LOW_LOAD_PARTITION,
)

TRANSLATED_COLUMNS = ("ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi")


def load_branch(duration: str = "duration_ms", threshold_ms: float = LOAD_THRESHOLD_MS) -> Column:
    """0 (low load) under the threshold, 1 (high load) at or above it."""
    d = F.col(duration)
    return F.when(d < F.lit(float(threshold_ms)), F.lit(0)).otherwise(F.lit(1))


def load_key(branch: str = "branch") -> Column:
    """Routing key of a load branch."""
    return F.when(F.col(branch) == 0, F.lit(LOW_LOAD_KEY)).otherwise(F.lit(HIGH_LOAD_KEY))


# Output partition of each routing key; any other key goes to that of low load.
KEY_PARTITIONS = {HIGH_LOAD_KEY: HIGH_LOAD_PARTITION}


def load_partition(key: str = "record_key", partitions: dict[str, int] = KEY_PARTITIONS, other: int = LOW_LOAD_PARTITION) -> Column:
    """Output partition chosen from the key alone: that of ``partitions``, or ``other`` for a key it lacks."""
    chosen = [F.when(F.col(key) == name, F.lit(partition)) for name, partition in partitions.items()]
    return F.coalesce(*chosen, F.lit(other)).cast("int")


def load_label(partition: str = "log_partition") -> Column:
    """Label a routed record by the partition it was read from."""
    return F.when(F.col(partition) == HIGH_LOAD_PARTITION, F.lit(HIGH_LOAD_LABEL)).otherwise(
        F.lit(LOW_LOAD_LABEL)
    )


def route(
    translated: DataFrame, threshold_ms: float = LOAD_THRESHOLD_MS, partitions: dict[str, int] = KEY_PARTITIONS, other: int = LOW_LOAD_PARTITION
) -> DataFrame:
    """Label every translated fixation with branch, key and output partition (see ``load_partition``).

    Both branches leave in one pass: the union of the two branch streams is
    the labelled stream itself, so nothing is split and re-joined.
    """
    return (
        translated.withColumn("branch", load_branch("duration_ms", threshold_ms))
        .withColumn("record_key", load_key("branch"))
        .withColumn("partition", load_partition("record_key", partitions, other))
    )


def branch(routed: DataFrame, which: int) -> DataFrame:
    """One branch (0 low, 1 high) of a routed stream."""
    return routed.where(F.col("branch") == which)


def translated_json(prefix: str = "") -> Column:
    """A decoded translated fixation as JSON under its wire names."""
    return F.to_json(
        F.struct(
            F.col(prefix + "ts_ms").alias("Timestamp"),
            F.col(prefix + "x").alias("Xpos"),
            F.col(prefix + "y").alias("Ypos"),
            F.col(prefix + "pupil_size").alias("PupilSize"),
            F.col(prefix + "duration_ms").alias("FixationDuration"),
            F.col(prefix + "aoi").alias("AOI"),
        ),
        {"ignoreNullFields": "false"},
    )


def report_line(label: str = "label") -> Column:
    """The consumer's line for one routed record."""
    body = F.regexp_replace(
        translated_json(),
        '"(Xpos|Ypos|PupilSize|FixationDuration)":"(NaN|Infinity|-Infinity)"',
        '"$1":$2',
    )
    return F.concat(
        F.lit("Received fixation event: "), body, F.lit("- Cognitive load: "), F.col(label)
    )
