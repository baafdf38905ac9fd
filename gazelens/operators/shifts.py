"""How a new screen layout moves people's attention between the areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Standard errors on either side of a mean that hold the true one in 95 % of cases.
CONFIDENCE = 1.96


def attention_shifts(fixations: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per layout, the one after it, and area: the mean change in people's share of attention, with its uncertainty.

    Only participants seen under both layouts count, each as one.  `fixations` has
    participant, layout, aoi and duration_ms; `layouts` has layout and valid_from.
    """
    starts = layouts.groupBy("layout").agg(F.min("valid_from").alias("start"))
    follows = starts.select("layout", F.lead("layout").over(Window.orderBy("start", "layout")).alias("next")).where("next is not null")
    pair = [F.col("layout").alias("layout_before"), F.col("next").alias("layout_after")]
    sides = follows.select(*pair, "layout", F.lit(False).alias("after")).unionAll(follows.select(*pair, F.col("next"), F.lit(True)))

    dwell = fixations.where("participant is not null and layout is not null").groupBy("participant", "layout", "aoi").agg(F.sum("duration_ms").alias("dwell"))
    keys = ["layout_before", "layout_after", "participant"]
    # A participant has one row per area here, so these groups stay small.
    seen = dwell.join(sides, "layout").groupBy(*keys).agg(
        F.collect_list(F.struct("aoi", "after", "dwell")).alias("looks"),
        F.sum(F.when(~F.col("after"), F.col("dwell"))).alias("all_before"),
        F.sum(F.when(F.col("after"), F.col("dwell"))).alias("all_after"),
    ).where("all_before is not null and all_after is not null")
    share = lambda after: F.sum(F.when(F.col("after") == after, F.col("dwell")).otherwise(0)) / F.first("all_after" if after else "all_before")
    shares = seen.select(*keys, "all_before", "all_after", F.inline("looks")).groupBy(*keys, "aoi").agg(
        share(False).alias("before"), share(True).alias("after")
    )

    pair_keys = keys[:2]
    people = seen.groupBy(*pair_keys).agg(F.count("*").alias("participants"))
    n, change = F.col("participants"), F.col("after") - F.col("before")
    means = shares.groupBy(*pair_keys, "aoi").agg(F.sum("before").alias("before"), F.sum("after").alias("after"), F.sum(change).alias("change"))
    means = means.join(people, pair_keys).select(
        *pair_keys, "aoi", "participants",
        (F.col("before") / n).alias("share_before"), (F.col("after") / n).alias("share_after"), (F.col("change") / n).alias("mean_change"),
    )
    # Those who looked at the area under neither layout did not change.
    spread = shares.select(*pair_keys, "aoi", change.alias("change")).join(means, [*pair_keys, "aoi"]).groupBy(*means.columns).agg(
        F.sum(F.pow(F.col("change") - F.col("mean_change"), 2)).alias("squares"), F.count("*").alias("looked")
    )
    squares = F.col("squares") + (n - F.col("looked")) * F.pow("mean_change", F.lit(2))
    error = F.when(n > 1, F.sqrt(squares / (n - 1) / n))
    found = spread.withColumn("std_error", error)
    margin = CONFIDENCE * F.col("std_error")
    return found.select(*means.columns, "std_error", (F.col("mean_change") - margin).alias("change_low"), (F.col("mean_change") + margin).alias("change_high"))
