"""Typed fixation and click records decoded from their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gazelens.functions.json_codec import decode_payloads, encode_json
from gazelens.schemas import CLICK_FIELDS, FIXATION_FIELDS

RECORD_COLUMNS = ("log_partition", "log_offset")
FIXATION_COLUMNS = RECORD_COLUMNS + tuple(f.column for f in FIXATION_FIELDS)
CLICK_COLUMNS = RECORD_COLUMNS + tuple(f.column for f in CLICK_FIELDS)

# Double members whose NaN is written back as a bare token.
FIXATION_DOUBLE_WIRES = tuple(f.wire for f in FIXATION_FIELDS if f.kind == "double")
CLICK_DOUBLE_WIRES = tuple(f.wire for f in CLICK_FIELDS if f.kind == "double")


def decode_fixation_topic(envelope: DataFrame) -> DataFrame:
    """Every record with its decoded fixation members and a ``reason``."""
    return decode_payloads(envelope, FIXATION_FIELDS)


def decode_click_topic(envelope: DataFrame) -> DataFrame:
    """Every record with its decoded click members and a ``reason``."""
    return decode_payloads(envelope, CLICK_FIELDS)


def fixation_json(fixations: DataFrame) -> DataFrame:
    """Fixations re-encoded with wire names, one JSON text per record."""
    return fixations.select(
        *RECORD_COLUMNS,
        encode_json(FIXATION_FIELDS, non_finite_members=FIXATION_DOUBLE_WIRES).alias("json"),
    )


def click_json(clicks: DataFrame) -> DataFrame:
    """Clicks re-encoded with wire names, one JSON text per record."""
    return clicks.select(
        *RECORD_COLUMNS,
        encode_json(CLICK_FIELDS, non_finite_members=CLICK_DOUBLE_WIRES).alias("json"),
    )
