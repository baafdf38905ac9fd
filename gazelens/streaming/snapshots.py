"""Per-batch outputs written atomically and idempotently from ``foreachBatch``.

Each micro-batch writes its rows into a fresh attempt folder
``<root>/batch_id=<n>/attempt=<uuid>``.  Spark's output committer adds
``_SUCCESS`` only once the whole folder is written, and readers take only a
finished attempt, so nobody sees half a batch.  A batch replayed after a
failure finds its finished attempt and skips the write, so a replay changes
nothing; an unfinished attempt of a crashed run is simply ignored.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from gazelens.streaming import workspace

# The tables a job starts from, if any, are the snapshot before its first batch.
BEFORE_FIRST = -1
_BATCH = re.compile(r"batch_id=(-?\d+)$")


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _finished_attempt(spark: SparkSession, batch_path: str) -> str | None:
    done = sorted(
        d for d in workspace.list_dirs(spark, batch_path) if workspace.exists(spark, f"{d}/_SUCCESS")
    )
    return done[0] if done else None


def finished_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, finished attempt folder) of every published batch."""
    out = []
    for d in workspace.list_dirs(spark, root):
        m = _BATCH.search(d.rstrip("/"))
        if not m:
            continue
        attempt = _finished_attempt(spark, d)
        if attempt:
            out.append((int(m.group(1)), attempt))
    return sorted(out)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by=(), fmt: str = "parquet", **options) -> str | None:
    """Write one batch's rows unless that batch is already published.

    Returns the attempt folder written, or None when the batch was skipped.
    ``fmt`` is a Spark file format (``parquet``, or ``text`` for one string
    column), ``options`` are those of its writer.
    """
    spark = df.sparkSession
    target = batch_dir(root, batch_id)
    if _finished_attempt(spark, target):
        return None
    attempt = f"{target}/attempt=run-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(attempt)
    return attempt


def read_all_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Union of every finished batch (an append-only output)."""
    dirs = [d for _, d in finished_batches(spark, root)]
    if not dirs:
        return workspace.empty_frame(spark, schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*dirs).drop("batch_id", "attempt")


def read_batch(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """The rows of one finished batch; none if there is no such batch."""
    attempt = _finished_attempt(spark, batch_dir(root, batch_id))
    return spark.read.schema(schema).parquet(attempt) if attempt else workspace.empty_frame(spark, schema)


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest finished snapshot (a complete table per batch)."""
    done = finished_batches(spark, root)
    if not done:
        return workspace.empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(done[-1][1])


class SnapshotPublisher:
    """``foreachBatch`` handler publishing one complete snapshot per batch.

    Keeps the newest ``keep`` snapshots it published itself and removes older
    ones it wrote in the same run; it never deletes anything it did not make.
    """

    def __init__(self, root: str, transform=None, keep: int = 3):
        self.root = root
        self.transform = transform
        self.keep = keep
        self.published: list[tuple[str, bool]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.transform(batch) if self.transform else batch
        own_folder = not workspace.exists(spark, batch_dir(self.root, batch_id))
        written = write_batch(rows, self.root, batch_id)
        if written:
            self.published.append((written, own_folder))
        while len(self.published) > self.keep:
            attempt, own_folder = self.published.pop(0)
            workspace.delete_tree(spark, attempt)
            folder = attempt.rsplit("/", 1)[0]
            if own_folder and not workspace.list_dirs(spark, folder):
                workspace.delete_tree(spark, folder)


class BatchFanOut:
    """``foreachBatch`` handler writing several outputs of one micro-batch.

    ``outputs`` maps a name to ``(function of the batch, partition columns)``
    or ``(function, partition columns, file format)``.
    The batch is cached once, so every output shares one decode.
    """

    def __init__(self, root: str, outputs: dict):
        self.root = root
        self.outputs = outputs

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, spec in self.outputs.items():
                fn, parts = spec[0], spec[1]
                fmt = spec[2] if len(spec) > 2 else "parquet"
                write_batch(fn(batch), f"{self.root}/{name}", batch_id, parts, fmt)
        finally:
            batch.unpersist()
