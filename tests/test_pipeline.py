"""The fixation and click dataflow over small hand-built topics."""

import math

import pytest

from gazelens.plans import batch
from tests.helpers import click_payload, envelope_df, five_bands, fixation_payload, write_tables

# Fixations: (ts, x, y, duration); positions fall in five vertical bands.
FIXATIONS = [
    (1700000000000, 100, 200, 59.999),  # too short
    (1700000000100, 100, 200, 60.0),  # exactly 60 is kept, low load
    (1700000000200, 383, 0, 250.0),  # exactly 250 is high load
    (1700000000300, 384, 1079, 249.5),
    (1700000000400, 800, 500, 579.5),  # never clicked
    (1700000000500, 1200, 500, float("nan")),  # dropped
    (1700000000300, 384, 1079, 249.5),  # producer resend at a new offset: counted
    (1600000000000, 0, 0, 110.0),  # years late: counted
    (1700000000600, 1920, 0, 100.0),  # off screen
]
CLICKS = [
    (1700000000000, 10, 0, "BEST_SELLERS"),
    (1700000000000, 1900, 0, "BEST_SELLERS"),  # label wins over position
    (1700000000000, 1200, 0, "CUSTOMER_REVIEWS"),  # never joined
    (1700000000000, 10, 0, None),  # dropped
    (1700000000000, 10, 0, "best_sellers"),  # separate key
    (1700000000000, 400, 0, "NEW_ARRIVALS"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    fx = envelope_df(spark, [fixation_payload(*f) for f in FIXATIONS])
    # a redelivered copy of offset 1 (same partition and offset)
    fx = fx.unionByName(fx.where("log_offset = 1"))
    ck = envelope_df(spark, [click_payload(*c) for c in CLICKS])
    return write_tables(spark, folder, fixation_events=fx, click_events=ck, screen_regions=five_bands(spark))


def test_join(spark, tables):
    rows = {r.aoi: r for r in batch.fixation_click_join(spark, tables).collect()}
    assert set(rows) == {"BEST_SELLERS", "NEW_ARRIVALS"}
    b = rows["BEST_SELLERS"]
    assert (b.fixation_count, b.total_duration_ms, b.avg_duration_ms, b.click_count) == (3, 420.0, 140.0, 2)
    n = rows["NEW_ARRIVALS"]
    assert (n.fixation_count, n.total_duration_ms, n.avg_duration_ms, n.click_count) == (2, 499.0, 249.5, 1)


def test_stats_and_coverage(spark, tables):
    stats = {r.aoi: r.fixation_count for r in batch.fixation_stats(spark, tables).collect()}
    assert stats == {"BEST_SELLERS": 3, "NEW_ARRIVALS": 2, "TRENDING_COLLECTIONS": 1, "UNASSIGNED": 1}
    cov = {r.aoi: (r.fixation_count, r.click_count, r.side) for r in batch.join_coverage_report(spark, tables).collect()}
    assert cov["TRENDING_COLLECTIONS"] == (1, None, "fixations_only")
    assert cov["CUSTOMER_REVIEWS"] == (None, 1, "clicks_only")
    assert cov["best_sellers"] == (None, 1, "clicks_only")
    assert cov["BEST_SELLERS"] == (3, 2, "both")


def test_load_classes(spark, tables):
    keys = {r.log_offset: (r.record_key, r.partition) for r in batch.load_partition(spark, tables).collect()}
    assert keys[1] == ("low CL", 0) and keys[2] == ("high CL", 1) and keys[3] == ("low CL", 0)
    assert 0 not in keys and 5 not in keys
    by_class = batch.load_class_stats_by_aoi(spark, tables).collect()
    total = sum(r.fixation_count for r in by_class)
    assert total == batch.translate_fixations(spark, tables).count() == 7


def test_changelog_ends_at_stats(spark, tables):
    hist = batch.stats_changelog(spark, tables).collect()
    assert len(hist) == 7
    last = {}
    for r in sorted(hist, key=lambda r: r.log_offset):
        last[r.aoi] = r
    stats = {r.aoi: r for r in batch.fixation_stats(spark, tables).collect()}
    for aoi, r in last.items():
        assert r.fixation_count == stats[aoi].fixation_count
        assert math.isclose(r.total_duration_ms, stats[aoi].total_duration_ms)


def test_empty_click_side_gives_empty_join(spark, tmp_path):
    fx = envelope_df(spark, [fixation_payload(*FIXATIONS[1])])
    ck = envelope_df(spark, [click_payload(1, 1, 1, None)])
    folder = write_tables(spark, str(tmp_path), fixation_events=fx, click_events=ck, screen_regions=five_bands(spark))
    assert batch.fixation_click_join(spark, folder).count() == 0
