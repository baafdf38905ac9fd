"""Optional paths: bounded de-duplication state, grid-join lookup, spreading."""

from gazelens.operators.aoi import RegionIndex, UniformAreas, uniform_aoi
from gazelens.operators.routing import route
from gazelens.operators.stats import fixation_stats
from gazelens.plans import inputs
from gazelens.sources.topics import read_topic
from gazelens.streaming import jobs
from gazelens.streaming.snapshots import read_latest
from gazelens.plans.streams import SNAPSHOT_SCHEMA


def test_grid_lookup_equals_packed_lookup_on_sample_data(spark, tables_root):
    folder = f"{tables_root}/odd"
    regions = inputs.regions(spark, folder)
    fx = inputs.fixations(spark, folder).select("log_partition", "log_offset", "ts_ms", "x", "y")
    packed = RegionIndex(regions).assign(fx)
    grid = RegionIndex(regions, max_broadcast_rows=0, cell_px=100).assign(fx)
    cols = ["log_partition", "log_offset", "layout", "region_id", "aoi"]
    a, b = packed.select(*cols), grid.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_watermarked_dedupe_gives_same_tables(spark, tables_root, tmp_path):
    folder = f"{tables_root}/sf0.001"
    index = inputs.region_index(spark, folder)
    fx, ck = f"{folder}/fixation_events.parquet", f"{folder}/click_events.parquet"
    out = {}
    for name, wm in (("exact", None), ("bounded", "1 day")):
        q = jobs.start_live_tables_job(
            spark, index, str(tmp_path / name / "s"), str(tmp_path / name / "c"),
            fixation_path=fx, click_path=ck, dedupe_watermark=wm,
        )
        q.awaitTermination()
        assert q.exception() is None
        out[name] = read_latest(spark, str(tmp_path / name / "s"), SNAPSHOT_SCHEMA)
    cols = ["store", "aoi", "fixation_count", "click_count"]
    assert out["exact"].count() == out["bounded"].count()
    assert out["exact"].select(*cols).exceptAll(out["bounded"].select(*cols)).count() == 0


def test_raw_records_are_spread_only_on_request(spark, tables_root):
    from gazelens.plans import inputs

    folder = f"{tables_root}/sf0.001"
    as_stored = read_topic(spark, f"{folder}/fixation_events.parquet").rdd.getNumPartitions()
    assert inputs.envelope(spark, folder, "fixation_events").rdd.getNumPartitions() == as_stored
    spark.conf.set(inputs.DECODE_PARTITIONS, "7")
    try:
        assert inputs.envelope(spark, folder, "fixation_events").rdd.getNumPartitions() == 7
    finally:
        spark.conf.unset(inputs.DECODE_PARTITIONS)


def test_kafka_sink_layout(spark):
    from gazelens.streaming.jobs import kafka_frame

    routed = spark.createDataFrame(
        [(0, 1, 1, b"high CL", b"\x00\x00\x00\x00\x01")],
        "src_partition int, src_offset long, partition int, record_key binary, value binary",
    )
    row = kafka_frame(routed, "fixations-out").first()
    assert kafka_frame(routed, "fixations-out").columns == ["topic", "key", "value", "partition"]
    assert (row.topic, row.key, row.partition) == ("fixations-out", b"high CL", 1)


def test_statistics_take_any_area_resolver(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    found = {r.aoi: r.fixation_count for r in fixation_stats(inputs.translated(spark, folder, index=UniformAreas(seed=5))).collect()}
    kept = inputs.kept_fixations(spark, folder).withColumn("aoi", uniform_aoi(seed=5))
    assert found == {r.aoi: r["count"] for r in kept.groupBy("aoi").count().collect()} and len(found) == 5


def test_keys_go_to_the_partitions_asked_for(spark):
    rows = spark.createDataFrame([(100.0,), (300.0,)], "duration_ms double")
    partitions = lambda **options: [r.partition for r in route(rows, **options).orderBy("duration_ms").collect()]
    assert partitions() == [0, 1]
    assert partitions(partitions={"low CL": 4, "high CL": 2}) == [4, 2]
    assert partitions(partitions={"low CL": 4}, other=7) == [4, 7]
