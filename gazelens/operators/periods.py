"""Periods in which people divide their attention among the areas in a steady way.

Fixations are first counted per hour and area.  Where the periods begin depends
on all hours together, so this small table, which grows with the time covered and
not with the number of fixations, is divided in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazelens.operators.sessions import time_slot

HOUR_MS = 60 * 60 * 1000
#: What one more period must save in misfit.
PENALTY = 10.0


def best_starts(counts: np.ndarray, penalty: float) -> list[int]:
    """First rows of the periods with the least misfit plus `penalty` per period.

    `counts` has a row per hour and a column per area.  The misfit of a period is the
    squared difference between its shares and those of each hour, weighted by the
    hour's fixations.  Starts that can no longer be best for any later hour are
    dropped on the way, which loses no solution.
    """
    sizes = counts.sum(axis=1)
    # Differences from the overall shares keep the sums small, and so exact.
    apart = counts - np.outer(sizes, counts.sum(axis=0) / sizes.sum())
    before = lambda values: np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])
    size, area, square = before(sizes), before(apart), before((apart**2).sum(axis=1) / sizes)

    least, came_from = np.zeros(len(counts) + 1), np.zeros(len(counts) + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, len(counts) + 1):
        within = ((area[end] - area[starts]) ** 2).sum(axis=1) / (size[end] - size[starts])
        reached = least[starts] + square[end] - square[starts] - within
        best = int(np.argmin(reached))
        least[end], came_from[end] = reached[best] + penalty, starts[best]
        starts = np.append(starts[reached <= least[end] + 1e-7], end)
    found, end = [], len(counts)
    while end:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def steady_periods(fixations: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(start_ms, end_ms, aoi, fixation_count, share) for each period and area looked at in it.

    `fixations` has ts_ms and aoi.  Hours without a fixation belong to no period.
    """
    hours = fixations.groupBy(time_slot(HOUR_MS).alias("hour"), "aoi").agg(
        F.count("*").alias("fixation_count"), F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
    )

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="hour", columns="aoi", values="fixation_count").fillna(0).sort_index()
        starts = table.index.to_numpy()[best_starts(table.to_numpy(dtype=float), penalty)]
        return rows.assign(period=np.searchsorted(starts, rows["hour"], side="right"))

    placed = hours.groupBy().applyInPandas(divide, "hour long, aoi string, fixation_count long, first_ms long, last_ms long, period long")
    areas = placed.groupBy("period", "aoi").agg(
        F.sum("fixation_count").alias("fixation_count"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    )
    whole = Window.partitionBy("period")
    return areas.select(
        F.min("first_ms").over(whole).alias("start_ms"),
        F.max("last_ms").over(whole).alias("end_ms"),
        "aoi",
        "fixation_count",
        (F.col("fixation_count") / F.sum("fixation_count").over(whole)).alias("share"),
    )
