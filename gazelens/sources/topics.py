"""Topic sources.

A topic is a table of log records ``(log_offset, log_partition, log_time,
record_key, payload)``.  It is read from Parquet with a fixed schema (never
inferred), either as a batch or as a stream, or from Kafka, whose source
columns are renamed into the same envelope so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.schemas import (
    ENVELOPE_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    RECORD_ID,
    SCREEN_REGIONS_SCHEMA,
    STORE_CHANGELOG_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _read(spark: SparkSession, path: str, schema, streaming: bool, max_files_per_trigger: int | None):
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A file stream watches a folder; a single table file is watched
            # through its folder with a filter on its name.
            folder, name = path.rstrip("/").rsplit("/", 1)
            return reader.option("pathGlobFilter", name).parquet(folder)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_topic(
    spark: SparkSession,
    path: str,
    *,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read a topic table (folder or file of Parquet) in the envelope layout.

    A table stored as a few large row groups is read by as few tasks.  With
    ``partitions`` its raw records are spread over that many before decoding, at
    the price of a shuffle; tables of many files do not need it.
    """
    df = _read(spark, path, ENVELOPE_SCHEMA, streaming, max_files_per_trigger)
    return df.repartition(partitions) if partitions and not streaming else df


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    extra_options: dict | None = None,
) -> DataFrame:
    """Read a Kafka topic into the envelope layout.

    Needs the Spark Kafka connector on the classpath.  Positions are kept in
    the streaming checkpoint, so a restarted query resumes where it stopped.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def distinct_records(df: DataFrame, keys=RECORD_ID) -> DataFrame:
    """One row per record id.

    Redelivered copies of a record share its id *and every other value*, and
    everything derived from a record is a pure function of it, so on a batch
    a plain ``distinct`` over the (already narrowed) columns removes exactly
    the copies.  It runs as a hash aggregate with map-side combine, where a
    keyed ``dropDuplicates`` would need ``first()`` buffers and a sort.

    On a stream the keyed ``dropDuplicates`` keeps every seen id in state, so
    a copy arriving in a later micro-batch is still recognised.
    """
    if df.isStreaming:
        return df.dropDuplicates(list(keys))
    return df.distinct()


def read_screen_regions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCREEN_REGIONS_SCHEMA).parquet(path)


def read_store_changelog(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    return _read(spark, path, STORE_CHANGELOG_SCHEMA, streaming, None)


def read_offset_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSET_COMMITS_SCHEMA).parquet(path)
