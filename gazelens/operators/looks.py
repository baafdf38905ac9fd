"""The last look at an area before each click on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MS = 60_000


def last_looks(clicks: DataFrame, fixations: DataFrame) -> DataFrame:
    """`clicks` with `last_fixation_ms`: the latest fixation on the clicked area up to the click.

    There are few areas and very many events, so each area's times are searched
    minute by minute.  Equal times are taken once: a minute of an area has at most
    60,000 of them, however many events share a time.  Earlier minutes contribute
    the last fixation of each.  Both inputs have (aoi, ts_ms) and are read twice.
    """
    seen = fixations.select("aoi", "ts_ms", F.col("ts_ms").alias("look"))
    wanted = clicks.select("aoi", "ts_ms", F.lit(None).cast("long").alias("look"))
    minute = F.expr(f"ts_ms div {MINUTE_MS} - if(ts_ms % {MINUTE_MS} < 0, 1, 0)")
    times = seen.unionByName(wanted).groupBy("aoi", "ts_ms").agg(F.max("look").alias("look")).withColumn("minute", minute)

    up_to_now = Window.partitionBy("aoi", "minute").orderBy("ts_ms")
    inside = times.withColumn("inside", F.max("look").over(up_to_now))
    earlier = Window.partitionBy("aoi").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("aoi", "minute").agg(F.max("look").alias("look")).select("aoi", "minute", F.max("look").over(earlier).alias("before"))
    found = inside.join(minutes, ["aoi", "minute"]).select("aoi", "ts_ms", F.coalesce("inside", "before").alias("last_fixation_ms"))
    return clicks.join(found, ["aoi", "ts_ms"], "left")
