"""Projection, duration filter and translation of fixations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.schemas import MIN_DURATION_MS

CONTENT_COLUMNS = ("ts_ms", "x", "y", "pupil_size", "duration_ms")


def content_filter(fixations: DataFrame, keep=("log_partition", "log_offset")) -> DataFrame:
    """Keep the five attributes the analysis uses (plus the ``keep`` columns)."""
    return fixations.select(*keep, *CONTENT_COLUMNS)


def duration_filter(fixations: DataFrame, min_duration_ms: float = MIN_DURATION_MS) -> DataFrame:
    """Keep fixations lasting at least ``min_duration_ms``.

    NaN compares greater than every number in Spark, so it is excluded
    explicitly; decoded zeros and negative durations fall below the bound.
    """
    d = F.col("duration_ms")
    return fixations.where((d >= F.lit(float(min_duration_ms))) & ~F.isnan(d))


def widen_position(fixations: DataFrame) -> DataFrame:
    """Positions as doubles, as the translated-fixation record holds them."""
    return fixations.withColumn("x", F.col("x").cast("double")).withColumn(
        "y", F.col("y").cast("double")
    )


TRANSLATED_COLUMNS = ("log_partition", "log_offset", "ts_ms", "x", "y", "pupil_size", "duration_ms", "aoi")


def translate(
    fixations: DataFrame,
    index,
    keep=(),
    min_duration_ms: float = MIN_DURATION_MS,
    with_layout: bool = False,
) -> DataFrame:
    """Translated fixations: kept by duration, widened, with their area.

    ``index`` finds the areas: a ``RegionIndex`` or ``UniformAreas``; ``keep`` names extra columns to carry.
    Works on batch and streaming DataFrames alike.
    """
    base = content_filter(
        duration_filter(fixations, min_duration_ms), keep=("log_partition", "log_offset", *keep)
    )
    located = widen_position(index.assign(base))
    cols = [*TRANSLATED_COLUMNS, *keep] + (["layout", "region_id"] if with_layout else [])
    return located.select(*cols)
