"""Record layouts, wire names and the constants the dataflow is defined by."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five screen areas of interest, in their canonical order.
AOI_NAMES = (
    "BEST_SELLERS",
    "NEW_ARRIVALS",
    "TRENDING_COLLECTIONS",
    "CUSTOMER_REVIEWS",
    "SPECIAL_OFFERS",
)
# Area given to a fixation that lies in no region of the layout in force.
UNASSIGNED = "UNASSIGNED"

# Fixations shorter than this carry no attention signal (exactly 60 is kept).
MIN_DURATION_MS = 60.0
# Fixations at or above this duration count as high cognitive load.
LOAD_THRESHOLD_MS = 250.0

# Routing keys, output partitions and consumer labels of the two load classes.
LOW_LOAD_KEY = "low CL"
HIGH_LOAD_KEY = "high CL"
LOW_LOAD_PARTITION = 0
HIGH_LOAD_PARTITION = 1
LOW_LOAD_LABEL = "Low"
HIGH_LOAD_LABEL = "High"

# Topic names of the message log.
FIXATION_TOPIC = "fixations"
CLICK_TOPIC = "clicks"
ROUTED_TOPIC = "fixations-out"

# Names of the three live per-area tables.
FIXATION_STATS_STORE = "fixationStats"
CLICK_COUNT_STORE = "clickCount"
FIXATION_CLICK_STORE = "FixationClickStats"

# Schema registry id written into framed Avro messages.
DEFAULT_SCHEMA_ID = 1
# Seed of the repeatable uniform area assignment.
DEFAULT_AOI_SEED = 42

# Every topic table (and a Kafka source after renaming) has this layout.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)
RECORD_ID = ("log_partition", "log_offset")

STORE_CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("commit_metadata", T.StringType()),
    ]
)

SCREEN_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("layout", T.StringType()),
        T.StructField("aoi", T.StringType()),
        T.StructField("x0", T.IntegerType()),
        T.StructField("x1", T.IntegerType()),
        T.StructField("y0", T.IntegerType()),
        T.StructField("y1", T.IntegerType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class WireField:
    """One JSON member of a topic payload and the column it decodes into."""

    wire: str
    column: str
    kind: str  # "long", "int", "double" or "string"


# Fixation payload members, in wire order.
FIXATION_FIELDS = (
    WireField("Timestamp", "ts_ms", "long"),
    WireField("Xpos", "x", "int"),
    WireField("Ypos", "y", "int"),
    WireField("PupilSize", "pupil_size", "double"),
    WireField("FixationDuration", "duration_ms", "double"),
    WireField("FixationDispersion", "dispersion", "double"),
    WireField("EventSource", "event_source", "int"),
    WireField("Participant", "participant", "string"),
    WireField("Task", "task", "string"),
)

# Click payload members; the area name is lower case on the wire.
CLICK_FIELDS = (
    WireField("Timestamp", "ts_ms", "long"),
    WireField("X", "x", "double"),
    WireField("Y", "y", "double"),
    WireField("aoi", "aoi", "string"),
)


_SPARK_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


# A snapshot of the live per-area tables, stacked under their names.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("aoi", T.StringType()),
        T.StructField("fixation_count", T.LongType()),
        T.StructField("total_duration_ms", T.DoubleType()),
        T.StructField("avg_duration_ms", T.DoubleType()),
        T.StructField("click_count", T.LongType()),
    ]
)
