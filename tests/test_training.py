"""Learned jobs: presets, cross-validation report, save and reload, and decisions from the saved model."""

from __future__ import annotations

import time
from dataclasses import replace
from multiprocessing.pool import ThreadPool

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sensorcast.plans import models, training
from sensorcast.schema import UNAGGREGATED, preset


@pytest.fixture(scope="module")
def per_sample(spark, sf01):
    return training.ensure_model(spark, sf01, UNAGGREGATED.name)


def test_unknown_preset_raises():
    with pytest.raises(ValueError):
        preset("regression")


def test_report_laws(per_sample):
    r = per_sample.report
    assert r["best_depth"] in UNAGGREGATED.depth_grid
    assert 0.5 < r["accuracy"] <= 1.0  # clearly better than one class in three
    assert r["n_train"] > r["n_test"] > 0
    best = max(UNAGGREGATED.depth_grid, key=lambda d: (r["avg_metrics"][str(d)], -d))
    assert best == r["best_depth"]
    assert sorted(per_sample.labels) == ["fast", "medium", "slow"]


def test_depth_choice():
    assert training.best_depth({10: 0.5, 20: 0.7, 30: 0.7}) == 20
    assert training.best_depth({5: None, 10: None}) == 5


@pytest.fixture(scope="module")
def packed_rows(spark):
    """Made-up rows whose classes overlap, so that trees of different depths judge differently."""
    noise = [F.rand(i) * 3 + F.col("id") % 3 for i in range(3)]
    rows = spark.range(600).select((F.col("id") % 3).cast("double").alias("label_index"), (F.col("id") % 2).alias("fold"), array_to_vector(F.array(*noise)).alias("features"))
    return rows.persist()


def test_cross_validation_grows_one_tree_per_fold(packed_rows):
    small, grown = replace(UNAGGREGATED, pca_k=3, depth_grid=(1, 3, 30), num_folds=2), []

    def tree(chosen, depth):
        grown.append(depth)
        return training.classifier(chosen, depth)

    together = training.cross_validate(packed_rows, small, tree)
    assert grown == [30, 30]
    alone = {d: training.cross_validate(packed_rows, replace(small, depth_grid=(d,)))[d] for d in small.depth_grid}
    assert together == pytest.approx(alone) and len(set(alone.values())) == 3


def test_folds_share_passes_over_the_rows(spark, packed_rows, monkeypatch):
    """However many folds, there are as many jobs, also where upper levels are grown before branches are dealt to tasks."""
    small = replace(UNAGGREGATED, pca_k=3, depth_grid=(3, 8))
    in_one_task = training.cross_validate(packed_rows, small)
    monkeypatch.setattr(training.branches, "ROWS_PER_TASK", 200)
    jobs_run, found = {}, {}
    for folds in (2, 6):
        rows = packed_rows.withColumn("fold", F.monotonically_increasing_id() % folds)
        spark.sparkContext.setJobGroup(f"{folds} folds", "")
        found[folds] = training.cross_validate(rows, small)
        jobs_run[folds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{folds} folds"))
    assert jobs_run[2] == jobs_run[6] > 0
    assert all(found[6][depth] == pytest.approx(in_one_task[depth], abs=0.1) and found[6][depth] > 0.5 for depth in small.depth_grid)


def test_one_projection_is_solved_at_a_time(packed_rows, monkeypatch):
    running, most = [], []

    def fit(self, rows):
        running.append(1)
        most.append(len(running))
        time.sleep(0.1)
        running.pop()

    monkeypatch.setattr(training.PCA, "fit", fit)
    with ThreadPool(4) as pool:
        pool.map(lambda _: training.fit_projection(packed_rows, UNAGGREGATED), range(4))
    assert most == [1, 1, 1, 1]


def test_refit_finds_the_components_without_the_solver_that_may_not_converge(packed_rows, monkeypatch):
    small = replace(UNAGGREGATED, pca_k=2)
    usual = training.fit_projection(packed_rows, small)

    def fit(self, rows):
        raise RuntimeError("NotConvergedException")

    monkeypatch.setattr(training.PCA, "fit", fit)
    _, found, tree = training.fit_packed(packed_rows, small, training.classifier(small, 5)).stages
    assert abs(found.pc.toArray()) == pytest.approx(abs(usual.pc.toArray()))
    assert found.explainedVariance.toArray() == pytest.approx(usual.explainedVariance.toArray())
    assert found.getK() == 2 and 1 < tree.depth <= 5


def test_cross_validation_fits_and_saves(spark, sf01, per_sample):
    models.save_model(spark, replace(per_sample, report={"avg_metrics": {}}), models.registry_path(spark, sf01, UNAGGREGATED.name))
    rows = training.cross_validate_job(spark, sf01).orderBy("max_depth").collect()
    assert [r.max_depth for r in rows] == list(UNAGGREGATED.depth_grid)
    assert all(0.5 < r.avg_accuracy <= 1 for r in rows) and sum(r.is_best for r in rows) == 1
    saved = models.load_model(spark, models.registry_path(spark, sf01, UNAGGREGATED.name), UNAGGREGATED.name)
    assert saved.report["avg_metrics"] == {str(r.max_depth): r.avg_accuracy for r in rows}


def test_recordings_with_nan_values_are_kept(spark, sf01):
    report = training.train_per_recording(spark, sf01).first()
    assert report.best_depth in preset("aggregated").depth_grid
    assert report.n_train > 5 and report.n_test > 0 and 0 <= report.accuracy <= 1


def test_tree_and_chain(spark, sf01):
    tree = training.fit_tree(spark, sf01, max_depth=4).first()
    assert tree.depth <= 4 and tree.n_nodes <= 31 and tree.train_accuracy > 0.5
    predicted = training.fit_classifier_chain(spark, sf01)
    assert predicted.selectExpr("avg(int(label = predicted_label))").first()[0] > 0.6
