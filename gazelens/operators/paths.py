"""Paths from area to area that viewing sessions have in common.

A session is a sequence of stops, each the fixations on one area until the gaze
moves to another.  Fixations are put in order once, time slot by time slot, and only
the areas of the stops are kept: one short list for most sessions, several for a very
long one.  Shared paths grow by one stop at a time: a path can only be shared if its
beginning and its end are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gazelens.operators.sessions import PAUSE_MS, time_slot, with_times
from gazelens.plans.materialize import materialized

#: Of this many sessions, one at least has to hold a shared path.
SESSIONS_PER_PATH = 1000
#: A longer row of fixations or stops is cut.
ROWS_PER_BUCKET = 10_000
ORDER = ("ts_ms", "log_partition", "log_offset")
SESSION = ("participant", "session_start_ms")


def session_stops(fixations: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(participant, session_start_ms, part, stops): the areas of a session's stops in order, cut into parts from 0 on."""
    in_slot = Window.partitionBy("participant", "slot").orderBy(*ORDER)
    looks = fixations.where("participant is not null").select("participant", time_slot(PAUSE_MS).alias("slot"), *ORDER, "aoi")
    looks = looks.select("*", (F.row_number().over(in_slot) - 1).alias("n"), F.lag("aoi").over(in_slot).alias("before"))
    starts = (F.col("n") % rows_per_bucket == 0) | ~F.col("aoi").eqNullSafe(F.col("before"))
    pieces = looks.groupBy("participant", "slot", F.expr(f"n div {rows_per_bucket}").alias("piece")).agg(
        F.min("ts_ms").alias("first"),
        F.max("ts_ms").alias("last"),
        F.sort_array(F.collect_list(F.when(starts, F.struct("n", "aoi"))))["aoi"].alias("stops"),
    )
    timed = with_times(pieces.withColumn("slot", F.struct("slot", "piece")), PAUSE_MS)

    in_session = Window.partitionBy(*SESSION).orderBy("slot")
    # A stop may go on from one piece to the next.
    goes_on = F.col("stops")[0] == F.element_at(F.lag("stops").over(in_session), -1)
    joined = timed.select(*SESSION, "slot", F.when(goes_on, F.expr("slice(stops, 2, size(stops))")).otherwise(F.col("stops")).alias("stops"))
    earlier = F.sum(F.size("stops")).over(in_session.rowsBetween(Window.unboundedPreceding, -1))
    cut = joined.where(F.size("stops") > 0).withColumn("part", F.floor(F.coalesce(earlier, F.lit(0)) / rows_per_bucket))
    in_order = F.sort_array(F.collect_list(F.struct("slot", "stops")))["stops"]
    return cut.groupBy(*SESSION, "part").agg(F.flatten(in_order).alias("stops"))


def _runs(sessions: DataFrame, length: int) -> DataFrame:
    """(participant, session_start_ms, run): the different runs of `length` stops that end in each part of a session."""
    more = length - 1
    last = f"slice({{0}}, greatest(size({{0}}) - {more - 1}, 1), {more})"
    before = Window.partitionBy(*SESSION).orderBy("part").rowsBetween(-more, -1)
    led = sessions.withColumn("tail", F.expr(last.format("stops"))).withColumn("lead", F.flatten(F.collect_list("tail").over(before)))
    whole = led.select(*SESSION, F.concat(F.expr(last.format("lead")), "stops").alias("stops")).where(F.size("stops") >= length)
    return whole.select(*SESSION, F.expr(f"explode(array_distinct(transform(sequence(1, size(stops) - {more}), i -> slice(stops, i, {length}))))").alias("run"))


def shared_paths(fixations: DataFrame, sessions_per_path: int = SESSIONS_PER_PATH, **buckets) -> DataFrame:
    """(path, stops, sessions, participants): runs of two or more stops that enough sessions hold.

    That is two sessions at least, and one in `sessions_per_path` of all.  `fixations` has
    participant, ts_ms, log_partition, log_offset and aoi; rows without a participant are
    in no session.  `buckets` goes to `session_stops`.
    """
    sessions = materialized(session_stops(fixations, **buckets))
    least = max(2, -(-sessions.where("part = 0").count() // sessions_per_path))
    text = lambda run: F.array_join(run, " > ")

    found, length = [], 1
    while True:
        length += 1
        runs = _runs(sessions, length)
        if found:
            # Few paths are shared: sessions have `sessions_per_path` times their mean number of stops at most.
            known = F.broadcast(found[-1].select(F.col("path").alias("known")))
            for start in (1, 2):
                runs = runs.join(known, text(F.slice("run", start, length - 1)) == F.col("known"), "left_semi")
        each = runs.select(text("run").alias("path"), *SESSION).distinct()
        people = each.groupBy("path", "participant").agg(F.count("*").alias("sessions"))
        counted = people.groupBy("path").agg(F.sum("sessions").alias("sessions"), F.count("*").alias("participants"))
        shared = materialized(counted.where(F.col("sessions") >= least).select("path", F.lit(length).alias("stops"), "sessions", "participants"))
        found.append(shared)
        if shared.isEmpty():
            return reduce(DataFrame.unionAll, found)
