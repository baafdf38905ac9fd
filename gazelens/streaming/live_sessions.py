"""Viewing sessions, published as soon as nothing can join them any more.

A micro-batch is summed up to pieces of sessions, which are joined with the
sessions still open after the batch before.  Those that the log's clock has left
behind are published and leave the open ones, so that a batch costs as much as
the sessions going on, whatever the length of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.operators.fixations import duration_filter
from gazelens.operators.sessions import PAUSE_MS, joined_pieces, session_pieces
from gazelens.streaming.snapshots import SnapshotPublisher, finished_batches, read_all_batches, read_latest, write_batch

#: How far the event time of a fixation may be from the time the log received it.
DELAY_MS = 10 * 60 * 1000
SESSIONS = "participant string, session_start_ms bigint, session_end_ms bigint, fixation_count bigint, high_load_count bigint"
#: The state after a batch: the open sessions, each with the log's latest time, and a row without a participant for that time alone.
STATE = f"{SESSIONS}, clock timestamp"


def on_time(delay_ms: int = DELAY_MS) -> Column:
    """Whether event time and log time are at most `delay_ms` apart."""
    # As decimals, since event times of broken clocks can pass the range of microseconds.
    apart = F.col("ts_ms").cast("decimal(20,0)") * 1000 - F.unix_micros("log_time")
    return F.abs(apart) <= delay_ms * 1000


def _over(clock: Column, pause_ms: int, delay_ms: int) -> Column:
    return F.unix_micros(clock) > (F.col("session_end_ms") + pause_ms + delay_ms) * 1000


class LiveSessionsBatch:
    """``foreachBatch`` handler: `sessions` that are over, `late` fixations, `quarantine` and the `open` sessions.

    Each output is written once per batch, and a replayed batch starts from the same open
    sessions as at first, so nothing is lost or counted twice.
    """

    def __init__(self, root: str, pause_ms: int = PAUSE_MS, delay_ms: int = DELAY_MS, keep: int = 3):
        self.root, self.pause_ms, self.delay_ms = root, pause_ms, delay_ms
        self.publisher = SnapshotPublisher(f"{root}/open", keep=keep)

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        done = [folder for number, folder in finished_batches(spark, f"{self.root}/open") if number < batch_id]
        return spark.read.schema(STATE).parquet(done[-1]) if done else spark.createDataFrame([], STATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, held = batch.sparkSession, []

        def kept(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        try:
            batch = kept(batch)
            bad = batch.where("reason is not null").select("log_partition", "log_offset", "reason", "payload")
            write_batch(bad, f"{self.root}/quarantine", batch_id)
            looks = duration_filter(batch.where("reason is null and participant is not null")).drop("reason", "payload")
            write_batch(looks.where(~on_time(self.delay_ms)), f"{self.root}/late", batch_id)

            before = self._state(spark, batch_id)
            clock = batch.select("log_time").unionAll(before.select("clock")).agg(F.max("log_time").alias("clock"))
            pieces = session_pieces(looks.where(on_time(self.delay_ms)), self.pause_ms)
            pieces = pieces.unionByName(before.where("participant is not null").drop("clock"))
            current = kept(joined_pieces(pieces, self.pause_ms).join(F.broadcast(clock)))
            over = _over(F.col("clock"), self.pause_ms, self.delay_ms)
            write_batch(current.where(over).drop("clock"), f"{self.root}/sessions", batch_id)
            self.publisher(current.where(~over).unionByName(clock, allowMissingColumns=True), batch_id)
        finally:
            for df in held:
                df.unpersist()


def published_sessions(spark: SparkSession, root: str, pause_ms: int = PAUSE_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """All sessions so far, with `closed` for those that nothing can join any more.

    A reader that runs ahead in one topic partition may publish a session before it has
    read all of it in another.  The rest then comes as a session of its own and is joined here.
    """
    state = read_latest(spark, f"{root}/open", STATE)
    pieces = read_all_batches(spark, f"{root}/sessions", SESSIONS).unionByName(state.where("participant is not null").drop("clock"))
    clock = state.agg(F.max("clock").alias("clock"))
    return joined_pieces(pieces, pause_ms).join(F.broadcast(clock)).withColumn("closed", _over(F.col("clock"), pause_ms, delay_ms)).drop("clock")
