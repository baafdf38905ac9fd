"""Positions that a streaming consumer commits after each finished batch.

A topic read from files can deliver high offsets before low ones, and offsets may
jump where nothing is missing.  So a gap among the records read is looked up in
the topic: a position goes up to the first record that is still unread, and to one
past the greatest offset where there is none.  Only the range of the gap is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.sources.topics import read_topic
from gazelens.streaming.snapshots import BatchFanOut, read_all_batches, read_batch, write_batch

PROGRESS_SCHEMA = "log_partition int, committed_offset long, end_offset long"
_RECORD = "log_partition int, log_offset long"


class ConsumerBatch:
    """``foreachBatch`` handler: a batch's outputs first, then what they allow to commit.

    ``progress`` holds, per partition read so far, the committed offset and one past
    the greatest offset read.  Each batch builds on that of the batch before it.
    ``records`` names the outputs that together hold every record read, and ``topic``
    is the folder they came from, or None for a log that delivers in offset order.
    """

    def __init__(self, root: str, outputs: dict, records: tuple[str, ...], topic: str | None, starts: DataFrame, commit_row):
        self.root, self.write_outputs = root, BatchFanOut(root, outputs)
        self.records, self.topic, self.starts, self.commit_row = records, topic, starts, commit_row

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_outputs(batch, batch_id)
        write_batch(self._progress(batch, batch_id), f"{self.root}/progress", batch_id)
        read = batch.select("log_partition").distinct()
        progress = read_batch(batch.sparkSession, f"{self.root}/progress", batch_id, PROGRESS_SCHEMA)
        write_batch(self.commit_row(progress.join(read, "log_partition", "left_semi")), f"{self.root}/commits", batch_id)

    def _progress(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        before = read_batch(spark, f"{self.root}/progress", batch_id - 1, PROGRESS_SCHEMA)
        read = batch.groupBy("log_partition").agg(
            F.min("log_offset").alias("first"), F.max("log_offset").alias("last"), F.count_distinct("log_offset").alias("n")
        )
        starts = self.starts.select("log_partition", F.col("committed_offset").alias("start"))
        low, high = F.coalesce("committed_offset", "start"), F.coalesce("end_offset", "start")
        # Nothing was open before this batch, and it goes on right there without a gap.
        closed = (low == high) & (F.col("first") == low) & (F.col("last") + 1 - F.col("first") == F.col("n"))
        state = before.join(read, "log_partition", "full").join(starts, "log_partition", "left").select(
            "log_partition", low.alias("low"), F.greatest("end_offset", F.col("last") + 1).alias("end_offset"), "n", closed.alias("closed")
        )
        # One row per topic partition; those that this batch did not read stay where they are.
        rows = state.collect()
        open_ = [row for row in rows if row.n and not row.closed]
        unread = self._first_unread(spark, open_) if self.topic and open_ else {}
        position = lambda r: max(unread.get(r.log_partition, r.end_offset), r.low or 0) if r.n else r.low
        return spark.createDataFrame([(r.log_partition, position(r), r.end_offset) for r in rows], PROGRESS_SCHEMA)

    def _first_unread(self, spark, open_: list) -> dict[int, int]:
        """The lowest offset of each open partition that the topic holds and no output does."""
        ranges = spark.createDataFrame([(r.log_partition, r.low, r.end_offset) for r in open_], "log_partition int, low long, high long")
        lows = [r.low for r in open_]
        within = F.col("log_offset") < max(r.end_offset for r in open_)
        if None not in lows:
            within &= F.col("log_offset") >= min(lows)
        held = read_topic(spark, self.topic).select("log_partition", "log_offset").where(within)
        inside = (F.col("low").isNull() | (F.col("log_offset") >= F.col("low"))) & (F.col("log_offset") < F.col("high"))
        held = held.join(F.broadcast(ranges), "log_partition").where(inside)
        for name in self.records:
            done = read_all_batches(spark, f"{self.root}/{name}", _RECORD).where(within)
            held = held.join(done, ["log_partition", "log_offset"], "left_anti")
        return {r.log_partition: r.first for r in held.groupBy("log_partition").agg(F.min("log_offset").alias("first")).collect()}
