"""Votes, label order and accuracy on small hand-made inputs, ties included."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorcast.operators import votes
from sensorcast.plans.training import accuracy


def test_tied_vote_goes_to_lowest_index(spark):
    df = spark.createDataFrame([("r", float(p)) for p in (2, 1, 2, 1, 0)], "k string, prediction double")
    assert votes.majority_vote(df, ["k"]).first().prediction == 1.0
    top = votes.top_class(votes.prediction_counts(df, ["k"]), ["k"]).first()
    assert (top.prediction, top.votes, top.n) == (1.0, 2, 5)
    ranks = votes.rank_classes(votes.prediction_counts(df, ["k"]), ["k"]).orderBy("rank").collect()
    assert [(r.prediction, r.rank) for r in ranks] == [(1.0, 1), (2.0, 2), (0.0, 3)]


def test_empty_input_gives_no_decision(spark):
    df = spark.createDataFrame([("r", None)], "k string, prediction double")
    assert votes.majority_vote(df, ["k"]).count() == 0


def test_label_order_ties_alphabetical(spark):
    df = spark.createDataFrame([(x,) for x in ("b", "a", "c", "c")], "label string")
    got = {r.label: r.label_index for r in votes.class_index(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_plain_accuracy(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 2.0)], "label_index double, prediction double"
    )
    n, correct = accuracy(df)
    assert correct / n == 0.75


def test_tallies_decide_like_counts(spark):
    df = spark.createDataFrame([("r", float(p)) for p in (2, 1, 2, 1, 0)], "k string, prediction double")
    winner, n_votes = votes.decide_from_tallies(3)
    row = df.groupBy("k").agg(*votes.class_tallies(F.col("prediction"), 3)).select(winner.alias("w"), n_votes.alias("v")).first()
    assert (row.w, row.v) == (1.0, 2)
