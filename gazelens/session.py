"""Session settings suited to large gaze and click workloads."""

from __future__ import annotations

# Adaptive execution sizes shuffles and joins from measured data (small
# aggregates are broadcast, skewed shuffle partitions split); RocksDB keeps
# large streaming state (the de-duplication ids) off the JVM heap, with
# changelog checkpoints so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(builder):
    """Apply ``RECOMMENDED_CONF`` to a ``SparkSession.Builder``."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
