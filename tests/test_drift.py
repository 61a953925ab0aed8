"""Feature drift against the exact distance between two samples."""

from __future__ import annotations

import numpy as np

from sensorcast.operators import drift
from sensorcast.plans import drift_jobs
from sensorcast.schema import SAMPLE_FEATURES


def exact(a, b):
    a, b = (np.sort(np.array([v for v in side if v is not None and v == v])) for side in (a, b))
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_distance_is_near_the_exact_one(spark):
    rng = np.random.default_rng(4)
    # Made-up values: continuous, with many ties, signed zeros, and without overlap.
    before = {"x": rng.normal(0, 1, 5000), "ties": rng.integers(0, 4, 5000) * 1.0, "zero": np.full(5000, -0.0), "apart": rng.random(5000), "none": np.full(5000, np.nan)}
    after = {"x": rng.normal(0.3, 1.2, 700), "ties": rng.integers(1, 9, 700) * 1.0, "zero": np.zeros(700), "apart": rng.random(700) + 2, "none": np.ones(700)}
    a, b = (spark.createDataFrame(list(zip(*(map(float, v) for v in side.values()), strict=True)), list(side)) for side in (before, after))
    found = {r.feature: r for r in drift.feature_drift(a, b, list(before)).collect()}
    back = {r.feature: r.distance for r in drift.feature_drift(b, a, list(before)).collect()}
    for name in ("x", "ties", "zero", "apart"):
        assert abs(found[name].distance - exact(before[name], after[name])) <= 0.003
        assert found[name].distance == back[name] and found[name].n_before == 5000 and found[name].n_after == 700
    assert found["zero"].distance == 0 and found["apart"].distance == 1
    assert found["none"].distance is None and found["none"].n_before == 0


def test_live_feed_has_every_feature(spark, sf001):
    rows = drift_jobs.live_feature_drift(spark, sf001).collect()
    assert sorted(r.feature for r in rows) == sorted(SAMPLE_FEATURES)
    assert all(r.n_train > 0 and r.n_live > 0 and 0 <= r.distance <= 1 for r in rows)
