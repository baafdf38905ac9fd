"""Periods of steady attention, against every possible division of a few hours and on made-up shifts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from gazelens.operators.periods import HOUR_MS, best_starts, steady_periods


def cost(counts, starts, penalty):
    total = 0.0
    for first, last in itertools.pairwise([*starts, len(counts)]):
        part = counts[first:last]
        share = part.sum(axis=0) / part.sum()
        total += penalty + sum(hour.sum() * ((hour / hour.sum() - share) ** 2).sum() for hour in part)
    return total


@pytest.mark.parametrize("seed", range(40))
def test_no_division_is_better(seed):
    rng = np.random.default_rng(seed)
    counts = rng.integers(0, rng.choice([3, 40, 400]), (rng.integers(1, 10), 3)).astype(float)
    counts[:, 0] += 1
    later = range(1, len(counts))
    divisions = [(0, *cuts) for k in range(len(counts)) for cuts in itertools.combinations(later, k)]
    assert cost(counts, best_starts(counts, 2.0), 2.0) == pytest.approx(min(cost(counts, d, 2.0) for d in divisions), abs=1e-7)


def test_shifts_are_found_and_flat_hours_stay_together(spark):
    rng = random.Random(2)
    hours = [*range(-3, 4), 9, *range(20, 25)]
    rows = [(h * HOUR_MS + rng.randrange(HOUR_MS), rng.choice("AAAB" if h < 9 else "ABBB")) for h in hours for _ in range(200)]
    found = steady_periods(spark.createDataFrame(rows, "ts_ms long, aoi string")).collect()
    expected = {}
    for part in ([r for r in rows if r[0] < 9 * HOUR_MS], [r for r in rows if r[0] >= 9 * HOUR_MS]):
        for aoi, n in Counter(aoi for _, aoi in part).items():
            expected[min(part)[0], max(part)[0], aoi] = (n, n / len(part))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_no_fixations_no_periods(spark):
    assert steady_periods(spark.createDataFrame([], "ts_ms long, aoi string")).count() == 0
