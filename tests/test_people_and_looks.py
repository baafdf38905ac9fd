"""Sessions, first looks, looks before clicks, participant names and the archive, against plain Python."""

import datetime as dt
import random

import pytest

from gazelens.operators import archive
from gazelens.operators.archive import without_resends
from gazelens.operators.looks import last_looks
from gazelens.operators.participants import identities
from gazelens.plans import batch
from tests.helpers import UTC

FIXATIONS = "participant string, ts_ms long, layout string, aoi string, duration_ms double"


def test_last_look_before_each_click(spark):
    draw = random.Random(6)
    time = lambda: draw.choice([0, -(2**63), 2**63 - 1, draw.randint(-500_000, 500_000), draw.randint(0, 100)])
    seen = [(draw.choice("XY"), time()) for _ in range(150)]
    clicks = [(i, draw.choice(["X", "Y", "other"]), time()) for i in range(300)]
    found = last_looks(spark.createDataFrame(clicks, "id int, aoi string, ts_ms long"), spark.createDataFrame(seen, "aoi string, ts_ms long")).collect()
    expected = {i: max((t for a, t in seen if a == aoi and t <= ts), default=None) for i, aoi, ts in clicks}
    assert len(found) == len(clicks) and {r.id: r.last_fixation_ms for r in found} == expected


def test_names_of_one_person(spark):
    names = ["P7", " p7", "Ｐ７　", "p7", "p7", "7", "", " ", None, "Straße", "STRASSE", "a b"]
    found = identities(spark.createDataFrame([(n,) for n in names], "participant string")).collect()
    assert {r.participant: (r.person, r.main_spelling, r.fixation_count) for r in found} == {
        "P7": ("p7", "p7", 1), " p7": ("p7", "p7", 1), "Ｐ７　": ("p7", "p7", 1), "p7": ("p7", "p7", 2), "7": ("7", "7", 1),
        "": ("", "", 1), " ": ("", "", 1), "Straße": ("strasse", "STRASSE", 1), "STRASSE": ("strasse", "STRASSE", 1), "a b": ("a b", "a b", 1),
    }


def test_archive_keeps_the_first_of_equal_payloads(spark):
    at = lambda second: dt.datetime(2026, 4, 6, 0, 0, second, tzinfo=UTC)
    rows = [(0, 5, 0, "A", at(3), "x"), (1, 1, 0, "A", at(1), "x"), (0, 2, 0, "A", at(1), "x"), (0, 9, -1, "B", at(1), "y"), (0, 10, 2**62, "B", at(1), "z")]
    found = without_resends(spark.createDataFrame(rows, "log_partition int, log_offset long, ts_ms long, aoi string, log_time timestamp, payload_digest string"))
    assert {r.log_offset: (r.log_partition, r.aoi, r.resends, str(r.event_date)) for r in found.collect()} == {
        2: (0, "A", 2, "1970-01-01"), 9: (0, "B", 0, "1969-12-31"), 10: (0, "B", 0, "None"),
    }


def test_archive_sorts_out_resends_once(spark, tables_root, tmp_path, monkeypatch):
    plans, add = [], archive.add_new_rows

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        add(rows, *args)

    monkeypatch.setattr(archive, "add_new_rows", noted)
    counts = batch.event_archive(spark, f"{tables_root}/odd", str(tmp_path / "archive"))
    assert counts.count() and len(plans) == 4
    assert not [plan for plan in plans if "Exchange" in plan or "Aggregate" in plan]


def test_jobs_agree_on_sample_tables(spark, tables_root, tmp_path):
    odd = f"{tables_root}/odd"
    archived = batch.event_archive(spark, odd, str(tmp_path / "archive")).collect()
    for topic, decoded in (("fixations", batch.fixation_json_decode), ("clicks", batch.click_json_decode)):
        assert sum(r.records + r.resends for r in archived if r.topic == topic) == decoded(spark, odd).count()
    kept = batch.inputs.translated(spark, odd, keep=("participant",), columns=("duration_ms",)).where("participant is not null").count()
    assert sum(r.fixation_count for r in batch.participant_session_dwell(spark, odd).collect()) == kept
    clicks = batch.click_preceding_fixation(spark, odd).collect()
    assert len(clicks) == batch.click_json_decode(spark, odd).where("aoi is not null").count()
    assert any(r.lead_ms is not None for r in clicks) and all(r.lead_ms is None or r.lead_ms >= 0 for r in clicks)
    assert batch.aoi_first_look(spark, odd).where("showings_looked > showings").count() == 0
    assert sum(r.fixation_count for r in batch.participant_identities(spark, odd).collect()) >= kept
