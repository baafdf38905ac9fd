"""Invariants of the jobs over the sample tables (small and odd copies)."""

import math

import pytest
from pyspark.sql import functions as F

from gazelens.plans import batch

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, tables_root):
    return f"{tables_root}/{request.param}"


def _distinct_ids(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").select("log_partition", "log_offset").distinct()


@pytest.mark.parametrize(
    "table,good,bad",
    [
        ("fixation_events", batch.fixation_json_decode, batch.fixation_decode_quarantine),
        ("click_events", batch.click_json_decode, batch.click_decode_quarantine),
        ("routed_fixations", batch.avro_decode, batch.routed_poison_records),
    ],
)
def test_decode_and_quarantine_partition_the_records(spark, folder, table, good, bad):
    g = good(spark, folder).select("log_partition", "log_offset")
    b = bad(spark, folder).select("log_partition", "log_offset")
    ids = _distinct_ids(spark, folder, table)
    assert g.count() + b.count() == ids.count()
    assert g.unionByName(b).distinct().count() == ids.count()


def test_reasons_are_known(spark, folder):
    reasons = {r.reason for r in batch.fixation_decode_quarantine(spark, folder).select("reason").distinct().collect()}
    assert reasons <= {"empty", "malformed", "not_object", "bad_value", "non_finite"}
    poison = {r.reason for r in batch.routed_poison_records(spark, folder).select("reason").distinct().collect()}
    assert poison <= {"empty", "bad_magic", "unknown_schema", "bad_body"}


def _by(rows, key, val):
    out = {}
    for r in rows:
        out[r[key]] = out.get(r[key], 0) + r[val]
    return out


def test_breakdowns_add_up_to_fixation_stats(spark, folder):
    stats = {r.aoi: r.fixation_count for r in batch.fixation_stats(spark, folder).collect()}
    assert sum(stats.values()) == batch.translate_fixations(spark, folder).count()
    for job in (
        batch.load_class_stats_by_aoi,
        batch.participant_task_stats,
        batch.aoi_minute_stats,
        batch.fixation_stats_by_layout,
    ):
        assert _by(job(spark, folder).collect(), "aoi", "fixation_count") == stats, job.__name__
    pupil = {r.aoi: r.fixation_count for r in batch.pupil_stats_by_aoi(spark, folder).collect()}
    assert pupil == stats


def test_click_breakdowns(spark, folder):
    counts = {r.aoi: r.click_count for r in batch.click_count(spark, folder).collect()}
    assert None not in counts
    assert _by(batch.click_minute_counts(spark, folder).collect(), "aoi", "click_count") == counts
    unknown = batch.unknown_click_areas(spark, folder).collect()
    for r in unknown:
        assert bytes.fromhex(r.aoi_hex).decode("utf-8") == r.aoi and counts[r.aoi] == r.click_count
    known = {"BEST_SELLERS", "NEW_ARRIVALS", "TRENDING_COLLECTIONS", "CUSTOMER_REVIEWS", "SPECIAL_OFFERS"}
    assert {r.aoi for r in unknown} == set(counts) - known


def test_join_matches_coverage(spark, folder):
    joined = {r.aoi for r in batch.fixation_click_join(spark, folder).collect()}
    cov = batch.join_coverage_report(spark, folder).collect()
    assert {r.aoi for r in cov if r.side == "both"} == joined
    for r in cov:
        assert (r.fixation_count is None) == (r.side == "clicks_only")
        assert (r.click_count is None) == (r.side == "fixations_only")


def test_quantiles_within_one_percent_rank(spark, folder):
    durations = {}
    for r in batch.translate_fixations(spark, folder).select("aoi", "duration_ms").collect():
        durations.setdefault(r.aoi, []).append(r.duration_ms)
    for r in batch.fixation_duration_quantiles(spark, folder).collect():
        vals = durations[r.aoi]
        n = len(vals)
        assert r.fixation_count == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for d in vals if d < v)
            at_most = sum(1 for d in vals if d <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_distinct_participants_estimate(spark, folder):
    exact = (
        batch.translate_fixations(spark, folder)
        .join(batch.fixation_json_decode(spark, folder).select("log_partition", "log_offset", "participant"), ["log_partition", "log_offset"])
        .groupBy("aoi")
        .agg(F.countDistinct("participant").alias("n"))
        .collect()
    )
    est = {r.aoi: r.participants for r in batch.approx_distinct_participants(spark, folder).collect()}
    for r in exact:
        assert abs(est[r.aoi] - r.n) <= max(2, 0.05 * r.n)


def test_changelog_last_rows_equal_stats(spark, folder):
    stats = {r.aoi: r for r in batch.fixation_stats(spark, folder).collect()}
    hist = batch.stats_changelog(spark, folder)
    last = hist.groupBy("aoi").agg(F.max("fixation_count").alias("n"), F.max_by("total_duration_ms", "fixation_count").alias("t")).collect()
    assert {r.aoi for r in last} == set(stats)
    for r in last:
        assert r.n == stats[r.aoi].fixation_count
        assert math.isclose(r.t, stats[r.aoi].total_duration_ms, rel_tol=1e-9)
    joined = {r.aoi: r for r in batch.fixation_click_join(spark, folder).collect()}
    jh = batch.fixation_click_changelog(spark, folder)
    jl = jh.groupBy("aoi").agg(F.max("fixation_count").alias("f"), F.max("click_count").alias("c")).collect()
    assert {r.aoi: (r.f, r.c) for r in jl} == {a: (r.fixation_count, r.click_count) for a, r in joined.items()}


def test_lateness_profile_counts_every_record(spark, folder):
    prof = batch.event_lateness_profile(spark, folder).collect()
    by_topic = _by(prof, "topic", "records")
    assert by_topic["fixations"] == batch.fixation_json_decode(spark, folder).count()
    assert by_topic["clicks"] == batch.click_json_decode(spark, folder).count()


def test_consumer_report_resumes(spark, folder):
    full = {(r.log_partition, r.log_offset): r.line for r in batch.load_report(spark, folder).collect()}
    resumed = batch.routed_consumer_report(spark, folder).collect()
    starts = {
        r.log_partition: r.committed_offset
        for r in batch.consumer_resume_positions(spark, folder).collect()
        if r.group_id == "load-readers" and r.topic == "fixations-out"
    }
    expected = {k for k in full if k[1] >= starts.get(k[0], -1)}
    assert {(r.log_partition, r.log_offset) for r in resumed} == expected
    for r in resumed:
        assert r.line == full[(r.log_partition, r.log_offset)]
        assert r.line.startswith("Received fixation event: {") and r.line.endswith("- Cognitive load: " + r.label)


def _python_area(regions, ts, x, y):
    """Layout in force and containing region, by brute force."""
    starts = sorted({(r.vf, r.layout) for r in regions})
    in_force = [s for s in starts if s[0] <= ts]
    if not in_force:
        return None, None, "UNASSIGNED"
    vf, layout = max(in_force)
    hits = [r for r in regions if (r.vf, r.layout) == (vf, layout) and r.x0 <= x < r.x1 and r.y0 <= y < r.y1]
    if not hits:
        return layout, None, "UNASSIGNED"
    best = min(hits, key=lambda r: (-r.priority, r.region_id))
    return layout, best.region_id, best.aoi


def test_area_stats_and_join_by_brute_force(spark, folder):
    regions = spark.read.parquet(f"{folder}/screen_regions.parquet").select(
        "region_id", "layout", "aoi", "x0", "x1", "y0", "y1", "priority", F.unix_millis("valid_from").alias("vf")
    ).collect()
    fixes = batch.fixation_json_decode(spark, folder).collect()
    located = {}
    stats = {}
    for f in fixes:
        located[(f.log_partition, f.log_offset)] = _python_area(regions, f.ts_ms, f.x, f.y)
        d = f.duration_ms
        if d >= 60 and not math.isnan(d):
            aoi = located[(f.log_partition, f.log_offset)][2]
            n, t = stats.get(aoi, (0, 0.0))
            stats[aoi] = (n + 1, t + d)
    got_regions = {(r.log_partition, r.log_offset): (r.layout, r.region_id, r.aoi) for r in batch.aoi_regions(spark, folder).collect()}
    assert got_regions == located
    got = {r.aoi: r for r in batch.fixation_stats(spark, folder).collect()}
    assert set(got) == set(stats)
    for aoi, (n, t) in stats.items():
        assert got[aoi].fixation_count == n
        assert math.isclose(got[aoi].total_duration_ms, t, rel_tol=1e-12)
    clicks = {}
    for c in batch.click_json_decode(spark, folder).collect():
        if c.aoi is not None:
            clicks[c.aoi] = clicks.get(c.aoi, 0) + 1
    joined = {r.aoi: (r.fixation_count, r.click_count) for r in batch.fixation_click_join(spark, folder).collect()}
    assert joined == {a: (stats[a][0], clicks[a]) for a in stats if a in clicks}


def test_results_do_not_depend_on_partitioning(spark, folder):
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set(key, n)
            rows = batch.fixation_click_join(spark, folder).collect()
            results.append({r.aoi: (r.fixation_count, round(r.total_duration_ms, 6), r.click_count) for r in rows})
    finally:
        spark.conf.set(key, old)
    assert results[0] == results[1]


def test_results_do_not_depend_on_row_order(spark, tables_root, tmp_path):
    src = f"{tables_root}/odd"
    shuffled = str(tmp_path / "shuffled")
    for t in ("fixation_events", "click_events", "screen_regions"):
        df = spark.read.parquet(f"{src}/{t}.parquet")
        # the same rows in another order and split
        df.orderBy(F.rand(seed=3)).repartition(3).write.parquet(f"{shuffled}/{t}.parquet")
    def key(rows):
        return {r.aoi: (r.fixation_count, round(r.total_duration_ms, 6), r.click_count) for r in rows}
    assert key(batch.fixation_click_join(spark, src).collect()) == key(batch.fixation_click_join(spark, shuffled).collect())
    a = batch.stats_changelog(spark, src).select("log_partition", "log_offset", "fixation_count")
    b = batch.stats_changelog(spark, shuffled).select("log_partition", "log_offset", "fixation_count")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_heatmap_and_click_areas_agree_with_the_plain_counts(spark, folder):
    cells = batch.fixation_heatmap(spark, folder).collect()
    assert all(-100 < r.cell_x < 100 for r in cells)
    by_layout = {}
    for r in cells:
        by_layout[r.layout] = by_layout.get(r.layout, 0) + r.fixation_count
    expected = {}
    for r in batch.fixation_stats_by_layout(spark, folder).collect():
        expected[r.layout] = expected.get(r.layout, 0) + r.fixation_count
    assert by_layout == expected
    labels = {}
    for r in batch.click_area_check(spark, folder).collect():
        assert r.located_aoi is not None
        labels[r.label] = labels.get(r.label, 0) + r.click_count
    labels.pop(None, None)
    assert labels == {r.aoi: r.click_count for r in batch.click_count(spark, folder).collect()}
