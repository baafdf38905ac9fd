"""Per-area statistics: the aggregates behind the three live tables.

Aggregates run as partial aggregation before the shuffle, so a hot area (one
key holding a large share of the rows) costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.schemas import AOI_NAMES


def fixation_stats(translated: DataFrame, keys=("aoi",)) -> DataFrame:
    """Count, total and mean duration of fixations per group of ``keys``."""
    return (
        translated.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("fixation_count"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
        .withColumn("avg_duration_ms", F.col("total_duration_ms") / F.col("fixation_count"))
    )


def click_count(clicks: DataFrame, keys=("aoi",)) -> DataFrame:
    """Clicks per area label as sent; clicks without a label are dropped."""
    return (
        clicks.where(F.col("aoi").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def fixation_click_join(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner join of the two per-area tables on the exact area text.

    Both inputs are already aggregated to one row per area, so the join
    shuffles (or broadcasts) only those rows.
    """
    return stats.join(counts, "aoi", "inner").select(
        "aoi", "fixation_count", "total_duration_ms", "avg_duration_ms", "click_count"
    )


def join_coverage(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Every area on either side, with the side(s) it appears on."""
    joined = stats.select("aoi", "fixation_count").join(
        counts.select("aoi", "click_count"), "aoi", "full_outer"
    )
    side = (
        F.when(F.col("fixation_count").isNotNull() & F.col("click_count").isNotNull(), "both")
        .when(F.col("fixation_count").isNotNull(), "fixations_only")
        .otherwise("clicks_only")
    )
    return joined.select("aoi", "fixation_count", "click_count", side.alias("side"))


def pupil_stats(translated: DataFrame, keys=("aoi",)) -> DataFrame:
    """Min, max and mean pupil size per area; NaN sizes are left out."""
    p = F.when(~F.isnan("pupil_size"), F.col("pupil_size"))
    return translated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fixation_count"),
        F.min(p).alias("min_pupil_size"),
        F.max(p).alias("max_pupil_size"),
        F.avg(p).alias("avg_pupil_size"),
    )


# First and last epoch millisecond of the years 1 to 9999, which dates can name.
DATED_MS = (-62_135_596_800_000, 253_402_300_799_999)
# Timestamps count microseconds in a long; a minute is spared for rounding down.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - 60000


def event_date(ts: str = "ts_ms"):
    """UTC date of epoch-ms ``ts``; null outside the years 1 to 9999."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(ts) / 86_400_000).cast("int"))
    return F.when(F.col(ts).between(*DATED_MS), day)


def minute_window(ts: str = "ts_ms"):
    """Start of the one-minute tumbling window holding epoch-ms ``ts``.

    Times that no timestamp can hold (some 290,000 years away) share a null window.
    """
    t = F.col(ts)
    return F.when(t.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(t - F.pmod(t, F.lit(60000))))


def duration_quantiles(translated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of duration per area.

    ``percentile_approx`` keeps a mergeable sketch per area, so the hot
    area is summarised in partial sketches before the shuffle.  Relative rank
    error is at most 1/accuracy.
    """
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        translated.groupBy("aoi")
        .agg(F.count(F.lit(1)).alias("fixation_count"), q.alias("__q"))
        .select(
            "aoi",
            "fixation_count",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def distinct_participants(fixations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct participants per area (HyperLogLog++)."""
    return fixations.groupBy("aoi").agg(
        F.count(F.lit(1)).alias("fixation_count"),
        F.approx_count_distinct("participant", rsd).alias("participants"),
    )


def unknown_click_areas(counts: DataFrame) -> DataFrame:
    """Click labels that are not one of the five area names, exact text."""
    return counts.where(~F.col("aoi").isin(*AOI_NAMES)).select(
        "aoi", F.lower(F.hex(F.encode("aoi", "UTF-8"))).alias("aoi_hex"), "click_count"
    )


LATENESS_BUCKETS = (
    ("<1s", 1000),
    ("1s-1min", 60000),
    ("1min-1h", 3600000),
    ("1h-1d", 86400000),
)


def lateness_profile(events: DataFrame) -> DataFrame:
    """Records per (topic, lateness bucket), lateness = arrival - event time.

    A difference beyond the range of a long counts as the nearest long.
    """
    furthest = F.when(F.col("ts_ms") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    lag = F.coalesce(F.try_subtract(F.unix_millis("log_time"), F.col("ts_ms")), furthest)
    bucket = F.when(lag < 0, "future")
    for name, bound in LATENESS_BUCKETS:
        bucket = bucket.when(lag < bound, name)
    bucket = bucket.otherwise(">=1d")
    return (
        events.withColumn("lag_ms", lag)
        .withColumn("bucket", bucket)
        .groupBy("topic", "bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.max("lag_ms").alias("max_lag_ms"))
    )
