"""Per-participant gaze sequences: the fixation before each fixation.

Eye-tracking analyses look at consecutive fixations of one person: moving
from one area to another is a *transition*, staying is a *refixation*, and a
run of fixations in one area is a *visit*.  All need each fixation's
predecessor in event-time order within its participant.

A plain ``lag`` over ``partitionBy(participant)`` would sort one
participant's whole history in a single task, and one participant can hold
a large share of all rows.  So the order is cut into time buckets: ``lag``
runs within (participant, bucket), and the first fixation of a bucket takes
the last fixation of the participant's nearest earlier bucket, found on the
small table of per-bucket first and last rows.  Buckets holding a burst are
cut finer (see ``changelog.time_buckets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazelens.operators.changelog import time_buckets

# Target fixations per (participant, time bucket).
ROWS_PER_BUCKET = 250_000


def _width_ms(df: DataFrame, ts: str, rows_per_bucket: int) -> int:
    s = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if s is None or not s["n"] or s["lo"] is None:
        return 1
    buckets = max(1, -(-s["n"] // max(1, rows_per_bucket)))
    return max(1, -(-(s["hi"] - s["lo"] + 1) // buckets))


def with_previous(
    df: DataFrame,
    partition_col: str,
    order_cols,
    value_col: str,
    *,
    ts: str = "ts_ms",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    width_ms: int | None = None,
) -> DataFrame:
    """Append ``prev_<value_col>``: the value of the preceding row.

    Rows are ordered by ``order_cols`` (starting with ``ts``, a total order)
    within ``partition_col``; the first row of a partition gets null.
    """
    width = width_ms or _width_ms(df, ts, rows_per_bucket)
    prev = f"prev_{value_col}"
    bucketed = time_buckets(df, [partition_col], F.col(ts), width, rows_per_bucket)
    order = F.struct(*[F.col(c) for c in order_cols])

    # Last value of every (partition, bucket), and for each bucket the last
    # value of the nearest earlier non-empty bucket of the same partition.
    ends = bucketed.groupBy(partition_col, "__bucket").agg(F.max_by(value_col, order).alias("__last"))
    carry = ends.select(
        F.col(partition_col).alias("__c_part"),
        F.col("__bucket").alias("__c_bucket"),
        F.lag("__last").over(Window.partitionBy(partition_col).orderBy("__bucket")).alias("__carry"),
    )

    inside = Window.partitionBy(partition_col, "__bucket").orderBy(*order_cols)
    seq = bucketed.withColumn(prev, F.lag(value_col).over(inside)).withColumn(
        "__first", F.row_number().over(inside) == 1
    )
    cond = F.col(partition_col).eqNullSafe(F.col("__c_part")) & (F.col("__bucket") == F.col("__c_bucket"))
    joined = seq.join(carry, cond, "left")
    return joined.withColumn(
        prev, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col(prev))
    ).drop("__bucket", "__first", "__c_part", "__c_bucket", "__carry")


def transitions(fixations: DataFrame, **kw) -> DataFrame:
    """Consecutive fixation pairs per participant: (from area, to area) counts.

    Pairs with equal areas are refixations; the others are transitions.
    Fixations without a participant belong to no sequence and are left out.
    """
    seq = with_previous(fixations.where("participant is not null"), "participant", ["ts_ms", "log_partition", "log_offset"], "aoi", **kw)
    return (
        seq.where(F.col("prev_aoi").isNotNull())
        .groupBy("participant", F.col("prev_aoi").alias("from_aoi"), F.col("aoi").alias("to_aoi"))
        .agg(F.count(F.lit(1)).alias("fixation_pairs"))
    )


def visits(fixations: DataFrame, **kw) -> DataFrame:
    """Per area: visits (runs of consecutive fixations of one participant in
    the area), fixations, total dwell time and mean dwell per visit.

    Fixations without a participant belong to no visit and are left out.
    """
    seq = with_previous(fixations.where("participant is not null"), "participant", ["ts_ms", "log_partition", "log_offset"], "aoi", **kw)
    starts = F.col("prev_aoi").isNull() | (F.col("prev_aoi") != F.col("aoi"))
    return (
        seq.groupBy("aoi")
        .agg(
            F.count(F.when(starts, 1)).alias("visits"),
            F.count(F.lit(1)).alias("fixation_count"),
            F.sum("duration_ms").alias("dwell_ms"),
        )
        .withColumn("avg_visit_dwell_ms", F.col("dwell_ms") / F.col("visits"))
    )
