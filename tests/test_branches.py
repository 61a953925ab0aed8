"""Decision trees whose lower levels are grown branch by branch."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from sensorcast.operators import branches


@pytest.mark.parametrize("kind", [DecisionTreeClassifier, DecisionTreeRegressor])
def test_branches_join_into_the_tree_that_judges_held_out_rows(spark, monkeypatch, kind):
    """Made-up rows: the label depends on both features in a way that two levels can't tell apart."""
    monkeypatch.setattr(branches, "TOP_LEVELS", 2)
    monkeypatch.setattr(branches, "ROWS_PER_TASK", 500)
    x, y = (F.floor(F.rand(seed) * 16) / 2 for seed in (1, 2))
    rows = spark.range(4000).select("id", x.alias("x"), y.alias("y")).withColumn("label", ((F.floor("x") + F.floor("y")) % 3).cast("double"))
    rows = rows.select("id", "label", array_to_vector(F.array("x", "y")).alias("features"), (F.col("id") % 4 > 0).alias("fits")).persist()
    tree, fitted_on = kind(maxDepth=12), rows.where("fits")

    whole = branches.fit(tree, fitted_on)
    assert 2 < whole.depth <= 12 and whole.getMaxDepth() == 12
    judged = whole.transform(rows.where("NOT fits"))
    right, by_levels = (m.transform(rows.where("NOT fits")).where("abs(prediction - label) < 0.01").count() for m in (whole, tree.fit(fitted_on)))
    assert right > by_levels - 50

    below = branches.predict_below(branches.fit_top(tree, fitted_on), rows, 4000, F.col("fits"), (5, 12))
    assert sorted(r.at_12 for r in below.collect()) == pytest.approx(sorted(r.prediction for r in judged.collect()))
    shallow = branches.fit(kind(maxDepth=5), fitted_on).transform(rows.where("NOT fits"))
    assert sorted(r.at_5 for r in below.collect()) == pytest.approx(sorted(r.prediction for r in shallow.collect()))
