import json

from gazelens.plans.streams import SNAPSHOT_SCHEMA, monitor_bodies


def test_monitor_bodies(spark):
    rows = [
        ("fixationStats", "BEST_SELLERS", 2, 310.0, 155.0, None),
        ("fixationStats", "TRENDING_COLLECTIONS", 1, 579.5, 579.5, None),
        ("clickCount", "BEST_SELLERS", None, None, None, 2),
        ("clickCount", "best_sellers", None, None, None, 1),
        ("FixationClickStats", "BEST_SELLERS", 2, 310.0, 155.0, 2),
    ]
    out = {r.route: json.loads(r.body) for r in monitor_bodies(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)).collect()}
    assert out["fixationClickMonitor"] == {
        "BEST_SELLERS": {
            "fixationStats": {"fixationCount": 2, "totalFixationDuration": 310.0, "averageFixationDuration": 155.0},
            "clickCount": 2,
        }
    }
    assert out["clickMonitor"] == {"BEST_SELLERS": 2, "best_sellers": 1}
    assert set(out["fixationMonitor"]) == {"BEST_SELLERS", "TRENDING_COLLECTIONS"}


def test_empty_views_are_empty_objects(spark):
    out = {r.route: r.body for r in monitor_bodies(spark.createDataFrame([], SNAPSHOT_SCHEMA)).collect()}
    assert out == {"fixationMonitor": "{}", "clickMonitor": "{}", "fixationClickMonitor": "{}"}
