import random
from collections import defaultdict

from gazelens.operators.segments import gaze_segments


def _segments(spark, rows):
    return gaze_segments(spark.createDataFrame(rows, "participant string, aoi string, duration_ms double")).collect()


def test_everybody_is_in_the_nearest_segment(spark):
    draw = random.Random(3)
    rows = [(f"P{i}", draw.choice("ABC"), float(draw.randint(60, 500))) for i in range(200) for _ in range(draw.randint(1, 6))]
    ms = defaultdict(lambda: [0.0, 0.0, 0.0])
    for person, area, duration in rows:
        ms[person]["ABC".index(area)] += duration
    profiles = {person: [x / sum(own) for x in own] for person, own in ms.items()}
    found = {r.participant: r.segment for r in _segments(spark, [*rows, (None, "A", 99.0)])}
    assert found.keys() == profiles.keys() and set(found.values()) == {0, 1, 2, 3}
    centres = {}
    for segment in range(4):
        members = [profiles[p] for p, s in found.items() if s == segment]
        centres[segment] = [sum(axis) / len(members) for axis in zip(*members)]
    away = lambda profile, centre: sum((a - b) ** 2 for a, b in zip(profile, centre)) ** 0.5
    for person, segment in found.items():
        assert away(profiles[person], centres[segment]) <= min(away(profiles[person], c) for c in centres.values()) + 0.01


def test_few_profiles_and_no_rows(spark):
    rows = [("a", "X", 100.0), ("b", "X", 70.0), ("b", "X", 70.0), ("c", "Y", 60.0)]
    found = {r.participant: (r.segment, r.fixation_count) for r in _segments(spark, rows)}
    assert found["a"][0] == found["b"][0] != found["c"][0] and found["b"][1] == 2
    assert _segments(spark, []) == []
