import datetime as dt

from pyspark.sql import functions as F

from gazelens.operators.aoi import RegionIndex, uniform_aoi
from gazelens.schemas import SCREEN_REGIONS_SCHEMA
from tests.helpers import UTC

T1 = dt.datetime(2026, 1, 1, tzinfo=UTC)
T2 = dt.datetime(2026, 2, 1, tzinfo=UTC)


def _ms(t):
    return int(t.timestamp() * 1000)


def _regions(spark):
    rows = [
        # v1 leaves y >= 500 uncovered
        (1, "v1", "BEST_SELLERS", 0, 960, 0, 500, 1, T1),
        (2, "v1", "NEW_ARRIVALS", 960, 1920, 0, 500, 1, T1),
        # v2 has an overlapping high-priority region and a tie broken by id
        (3, "v2", "BEST_SELLERS", 0, 1920, 0, 1080, 1, T2),
        (4, "v2", "SPECIAL_OFFERS", 100, 200, 100, 200, 5, T2),
        (6, "v2", "CUSTOMER_REVIEWS", 300, 400, 300, 400, 3, T2),
        (5, "v2", "TRENDING_COLLECTIONS", 300, 400, 300, 400, 3, T2),
    ]
    return spark.createDataFrame(rows, SCREEN_REGIONS_SCHEMA)


POINTS = [
    # (id, ts, x, y, expected layout, region, aoi)
    (1, _ms(T1) - 1, 10, 10, None, None, "UNASSIGNED"),  # before every layout
    (2, _ms(T1), 10, 10, "v1", 1, "BEST_SELLERS"),  # valid_from is inclusive
    (3, _ms(T1) + 5, 959, 499, "v1", 1, "BEST_SELLERS"),
    (4, _ms(T1) + 5, 960, 0, "v1", 2, "NEW_ARRIVALS"),  # x1 is exclusive
    (5, _ms(T1) + 5, 10, 500, "v1", None, "UNASSIGNED"),  # uncovered strip
    (6, _ms(T2), 150, 150, "v2", 4, "SPECIAL_OFFERS"),  # priority wins
    (7, _ms(T2), 350, 350, "v2", 5, "TRENDING_COLLECTIONS"),  # smaller id wins a tie
    (8, _ms(T2), 1920, 5, "v2", None, "UNASSIGNED"),  # off screen
    (9, _ms(T2), -1, 5, "v2", None, "UNASSIGNED"),
]


def _points(spark):
    return spark.createDataFrame(
        [(0, p[0], p[1], p[2], p[3]) for p in POINTS],
        "log_partition int, log_offset long, ts_ms long, x int, y int",
    )


def _check(rows):
    got = {r.log_offset: (r.layout, r.region_id, r.aoi) for r in rows}
    for p in POINTS:
        assert got[p[0]] == (p[4], p[5], p[6]), p


def test_broadcast_lookup(spark):
    index = RegionIndex(_regions(spark))
    assert index.broadcast
    _check(index.assign(_points(spark)).collect())


def test_shuffle_lookup_agrees(spark):
    index = RegionIndex(_regions(spark), max_broadcast_rows=0, cell_px=64)
    assert not index.broadcast
    _check(index.assign(_points(spark)).collect())


def test_far_positions_times_and_regions(spark):
    far = 2**31 - 1
    rows = [(1, "a", "BEST_SELLERS", -far, far, -far, far, 1, T1), (2, "a", "NEW_ARRIVALS", 90000, 90010, 0, 10, 2, T1)]
    index = RegionIndex(spark.createDataFrame(rows, SCREEN_REGIONS_SCHEMA))
    points = [(1, 2**63 - 1, 90005.5, 0.0), (2, -(2**63), 5.0, 5.0), (3, _ms(T2), float("nan"), 5.0), (4, _ms(T2), -9e9, 5.0), (5, _ms(T2), -9e8, 5.0)]
    found = index.assign(spark.createDataFrame(points, "id int, ts_ms long, x double, y double")).collect()
    assert {r.id: r.aoi for r in found} == {1: "NEW_ARRIVALS", 2: "UNASSIGNED", 3: "UNASSIGNED", 4: "UNASSIGNED", 5: "BEST_SELLERS"}


def test_thousands_of_layouts_and_regions_in_a_stream(spark, tmp_path):
    hour = 3_600_000
    layouts = spark.range(5000).selectExpr(
        "id as region_id", "concat('layout ', id) as layout", "concat('area ', id) as aoi", "0 as x0", "100 as x1", "0 as y0", "100 as y1",
        "1 as priority", f"timestamp_millis(id * {hour}) as valid_from",
    )
    index = RegionIndex(layouts)
    spark.range(0, 5000, 7).selectExpr("id", f"id * {hour} + 5 as ts_ms", "50 as x", "99 as y").write.parquet(f"{tmp_path}/points")
    points = spark.readStream.schema("id long, ts_ms long, x int, y int").parquet(f"{tmp_path}/points")
    out = index.assign(points).writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/state")
    out.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    found = spark.read.parquet(f"{tmp_path}/out")
    assert found.count() == 715
    assert found.where("aoi != concat('area ', id) or layout != concat('layout ', id)").count() == 0


def test_uniform_aoi_is_md5_based(spark):
    df = spark.createDataFrame([(1700000000100, 100, 200), (5, -3, 0)], "ts_ms long, x int, y int")
    got = [r.aoi for r in df.select(uniform_aoi().alias("aoi")).collect()]
    # md5('42|1700000000100|100|200') starts with e3057b91 = 3808782993; mod 5 = 3
    assert got[0] == "CUSTOMER_REVIEWS"
    import hashlib

    h = int(hashlib.md5(b"42|5|-3|0").hexdigest()[:8], 16)
    names = ["BEST_SELLERS", "NEW_ARRIVALS", "TRENDING_COLLECTIONS", "CUSTOMER_REVIEWS", "SPECIAL_OFFERS"]
    assert got[1] == names[h % 5]
    assert df.select(uniform_aoi().alias("a")).where(F.col("a").isNull()).count() == 0


def test_lambda_lookup_agrees(spark, monkeypatch):
    import gazelens.operators.aoi as aoi

    monkeypatch.setattr(aoi, "MAX_UNROLLED", 0)
    _check(RegionIndex(_regions(spark)).assign(_points(spark)).collect())


def test_same_start_layouts_and_empty_table(spark):
    rows = [
        (1, "a", "BEST_SELLERS", 0, 100, 0, 100, 1, T1),
        (2, "b", "NEW_ARRIVALS", 0, 100, 0, 100, 1, T1),
    ]
    index = RegionIndex(spark.createDataFrame(rows, SCREEN_REGIONS_SCHEMA))
    pts = spark.createDataFrame([(0, 1, _ms(T1), 5, 5)], "log_partition int, log_offset long, ts_ms long, x int, y int")
    r = index.assign(pts).first()
    assert (r.layout, r.aoi) == ("b", "NEW_ARRIVALS")
    empty = RegionIndex(spark.createDataFrame([], SCREEN_REGIONS_SCHEMA))
    r = empty.assign(pts).first()
    assert (r.layout, r.region_id, r.aoi) == (None, None, "UNASSIGNED")
