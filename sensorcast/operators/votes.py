"""From per-sample predictions to decisions: vote tallies, majority, ranking, decoding and confusion.

Class indices follow a label order: classes numbered 0, 1, 2, ... by
descending frequency, ties alphabetical. Tallies are aggregated before
anything is joined or ranked, so the ranking window sees at most one row per
class and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prediction_counts(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Per key and predicted class present: ``n`` samples. Rows without a prediction are left out."""
    return (
        scored.where(F.col(prediction).isNotNull())
        .groupBy(*keys, prediction)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _winner(prediction: str) -> F.Column:
    # Most votes first; among equal votes the smaller class index wins.
    return F.struct(F.col("n"), F.negative(F.col(prediction)))


def top_class(counts: DataFrame, keys: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Per key: the winning class, its ``votes`` and ``n`` (all predicted samples)."""
    return counts.groupBy(*keys).agg(
        F.max_by(prediction, _winner(prediction)).alias(prediction),
        F.max_by("n", _winner(prediction)).alias("votes"),
        F.sum("n").alias("n"),
    )


def majority_vote(scored: DataFrame, keys: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Per key with a predicted sample: the most frequent prediction, ties to the smallest."""
    return top_class(prediction_counts(scored, keys, prediction), keys, prediction).select(*keys, prediction)


def rank_classes(counts: DataFrame, keys: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Adds ``rank``: 1 for the most frequent class of each key, equal counts ordered by the smaller class."""
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(prediction))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_index(labelled: DataFrame, label: str = "label") -> DataFrame:
    """label, n and ``label_index``: 0.0 for the most frequent class, ties alphabetical.

    The input is reduced to one row per class before the (global) ranking
    window, so that window sees only as many rows as there are classes.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).where(F.col(label).isNotNull())
    w = Window.orderBy(F.desc("n"), F.asc(label))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def decode(scored: DataFrame, index: DataFrame, prediction: str = "prediction", name: str = "label") -> DataFrame:
    """Adds ``name``: the class numbered ``prediction`` in ``index`` (null if none).

    ``index`` has one row per class, so it is broadcast.
    """
    lookup = index.select(F.col("label_index").alias(prediction), F.col("label").alias(name))
    return scored.join(F.broadcast(lookup), prediction, "left")


def decode_with_labels(prediction: F.Column, labels: Sequence[str]) -> F.Column:
    """Class name of a prediction index through a fitted label order."""
    expr = F.lit(None).cast("string")
    for i, lab in reversed(list(enumerate(labels))):
        expr = F.when(prediction == F.lit(float(i)), F.lit(lab)).otherwise(expr)
    return expr


def class_tallies(prediction: F.Column, n_classes: int) -> list[F.Column]:
    """One count per class index, for aggregations that decide without a second pass."""
    return [F.count_if(prediction == F.lit(float(i))).alias(f"votes_{i}") for i in range(n_classes)]


def decide_from_tallies(n_classes: int) -> tuple[F.Column, F.Column]:
    """(winning index, its votes) from ``votes_0 .. votes_k``; ties go to the lower index."""
    v = F.array(*[F.col(f"votes_{i}") for i in range(n_classes)])
    votes = F.array_max(v)
    winner = (F.array_position(v, votes) - 1).cast("double")
    return winner, votes
