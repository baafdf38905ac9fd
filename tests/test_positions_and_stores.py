import datetime as dt
import struct

import duckdb
import pytest

from gazelens.operators import consumer, store
from gazelens.plans import batch, oracle
from gazelens.schemas import OFFSET_COMMITS_SCHEMA, STORE_CHANGELOG_SCHEMA
from tests.helpers import UTC, write_tables

T0 = dt.datetime(2026, 4, 6, tzinfo=UTC)


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def test_resume_positions_rewind_and_copies(spark):
    rows = [
        ("g", "fixations", 0, 10, _t(1), None),
        ("g", "fixations", 0, 10, _t(1), None),  # repeated row counts once
        ("g", "fixations", 0, 25, _t(5), "note"),
        ("g", "fixations", 0, 20, _t(9), None),  # latest commit rewinds: it still wins
        ("g", "fixations", 1, 7, _t(3), None),
        ("g", "fixations", 1, 9, _t(3), None),  # same time: greater offset wins
    ]
    pos = consumer.resume_positions(spark.createDataFrame(rows, OFFSET_COMMITS_SCHEMA))
    got = {r.log_partition: (r.committed_offset, r.commits) for r in pos.collect()}
    assert got == {0: (20, 3), 1: (9, 2)}


def test_resume_filter_and_lag(spark):
    commits = spark.createDataFrame(
        [("readers", "fixations-out", 0, 3, _t(1), None), ("other", "fixations-out", 1, 100, _t(1), None)],
        OFFSET_COMMITS_SCHEMA,
    )
    pos = consumer.resume_positions(commits)
    records = spark.createDataFrame([(0, o) for o in range(6)] + [(1, o) for o in range(4)], "log_partition int, log_offset long")
    after = consumer.after_resume_position(records, pos, "readers", "fixations-out").collect()
    # partition 0 resumes at 3; partition 1 has no commit of this group: read from the start
    assert sorted((r.log_partition, r.log_offset) for r in after) == [(0, 3), (0, 4), (0, 5)] + [(1, o) for o in range(4)]
    ends = consumer.end_offsets(spark.createDataFrame([(0, 5), (1, 3)], "log_partition int, log_offset long"), "fixations-out")
    lag = {r.group_id: (r.end_offset, r.lag) for r in consumer.consumer_lag(pos, ends).collect()}
    assert lag == {"readers": (6, 3), "other": (4, -96)}


def test_restore_applies_latest_and_deletions(spark):
    def row(topic, off, key, payload):
        return (f"gazeflow-{topic}-changelog", 0, off, _t(off), key.encode(), payload)

    stats = b'{"FixationCount":2,"TotalFixationDuration":300.5,"AverageFixationDuration":150.25}'
    rows = [
        row("fixationStats", 0, "A", b'{"FixationCount":1,"TotalFixationDuration":1.0,"AverageFixationDuration":1.0}'),
        row("fixationStats", 1, "A", stats),
        row("fixationStats", 1, "A", stats),  # copy
        row("fixationStats", 2, "B", stats),
        row("fixationStats", 3, "B", None),  # deletion
        row("clickCount", 0, "best_sellers ", struct.pack(">q", 5)),
        row("clickCount", 1, "C", struct.pack(">q", 1)),
        row("clickCount", 2, "C", None),
        row("clickCount", 3, "C", struct.pack(">q", 1)),  # count restarts after deletion
        row("FixationClickStats", 0, "A", b'{"FixationStats":' + stats + b',"ClickCount":4}'),
    ]
    out = store.restore_tables(spark.createDataFrame(rows, STORE_CHANGELOG_SCHEMA)).collect()
    got = {(r.store, r.aoi): (r.fixation_count, r.total_duration_ms, r.avg_duration_ms, r.click_count) for r in out}
    assert got == {
        ("fixationStats", "A"): (2, 300.5, 150.25, None),
        ("clickCount", "best_sellers "): (None, None, None, 5),
        ("clickCount", "C"): (None, None, None, 1),
        ("FixationClickStats", "A"): (2, 300.5, 150.25, 4),
    }


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ["offset_commits", "fixation_events", "click_events", "routed_fixations", "store_changelog"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(UTC).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize(
    "name,sql",
    [
        ("consumer_resume_positions", oracle.CONSUMER_RESUME_POSITIONS_SQL),
        ("consumer_lag", oracle.CONSUMER_LAG_SQL),
        ("store_changelog_restore", oracle.STORE_CHANGELOG_RESTORE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_reference_sql(spark, tables_root, name, sql, scale):
    folder = f"{tables_root}/{scale}"
    expected = sorted(tuple(_norm(v) for v in r) for r in _duck(folder, sql))
    got = sorted(tuple(_norm(v) for v in r) for r in getattr(batch, name)(spark, folder).collect())
    assert got == expected


def test_json_roundtrips(spark, tmp_path):
    stats = b'{"FixationCount":3,"TotalFixationDuration":0.1,"AverageFixationDuration":0.03333333333333333}'
    rows = [
        ("gazeflow-fixationStats-changelog", 0, 0, T0, b"A", stats),
        ("gazeflow-fixationStats-changelog", 0, 1, T0, b"A", None),
        ("gazeflow-FixationClickStats-changelog", 0, 0, T0, b"A", b'{"FixationStats":' + stats + b',"ClickCount":9}'),
    ]
    folder = write_tables(spark, str(tmp_path), store_changelog=spark.createDataFrame(rows, STORE_CHANGELOG_SCHEMA))
    s = batch.stats_json_roundtrip(spark, folder).collect()
    assert len(s) == 1 and s[0].json.encode() == stats
    j = batch.joined_json_roundtrip(spark, folder).collect()
    assert len(j) == 1 and j[0].click_count == 9 and j[0].json.encode() == b'{"FixationStats":' + stats + b',"ClickCount":9}'
