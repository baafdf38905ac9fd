"""A clean archive of a topic: decoded records without the producers' resends."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelens.operators.stats import event_date
from gazelens.plans.materialize import materialized
from gazelens.schemas import RECORD_ID
from gazelens.streaming.snapshots import finished_batches, read_all_batches, write_batch


def without_resends(records: DataFrame, digest: str = "payload_digest") -> DataFrame:
    """The first record of every payload to arrive, with `resends`, the number of later ones.

    Records are told apart by `digest`; `event_date` is the UTC date of the event, null
    outside the years 1 to 9999.  Equal payloads have equal event times, so resends
    belong to the date of the record that stays.
    """
    kept = [c for c in records.columns if c not in ("log_time", *RECORD_ID, digest)]
    first = F.min(F.struct("log_time", *RECORD_ID, *kept)).alias("first")
    found = records.groupBy(digest).agg(first, (F.count("*") - 1).alias("resends")).select("first.*", digest, "resends")
    return found.withColumn("event_date", event_date("ts_ms"))


def add_new_rows(rows: DataFrame, folder: str, keys, partition_by=()) -> None:
    """Append those `rows` to an archive folder whose `keys` it does not hold yet.

    `rows` are read more than once.  Their `payload_digest`, if any, is binary; the
    archive holds it as hex text.
    """
    spark = rows.sparkSession
    batches = finished_batches(spark, folder)
    new = rows
    if batches:
        held = _digest_as(F.unhex, read_all_batches(spark, folder, _digest_as(_hex, rows).schema)).select(*keys)
        same = reduce(and_, (rows[key].eqNullSafe(held[key]) for key in keys))
        new = materialized(rows.join(held, same, "left_anti"))
    if not new.isEmpty():
        # Rebalancing brings a date together in few files and splits a very large one.
        new = new.hint("rebalance", *partition_by) if partition_by else new
        write_batch(_digest_as(_hex, new), folder, batches[-1][0] + 1 if batches else 0, partition_by, compression="zstd")


def _hex(digest):
    return F.lower(F.hex(digest))


def _digest_as(form, rows: DataFrame) -> DataFrame:
    return rows.withColumn("payload_digest", form("payload_digest")) if "payload_digest" in rows.columns else rows
