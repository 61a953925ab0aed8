"""Text quality by a sparse set of rules over text statistics.

Small trees are grown on labelled documents. Every path from a root to a node is a rule: a conjunction of bounds on
statistics. A logistic model with a lasso penalty weighs the rules and drops most of them. What is left is compiled
into one Spark column, so scoring a corpus runs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.language import held_out
from sensorcast.llm.storage import stored, table

#: Training takes about this many labelled documents, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
TREES, DEPTH = 20, 3
PENALTY = 0.001
GOOD_FROM = 0.7

#: One bound of a rule: statistic, whether it must be above, and the bound.
Bound = tuple[str, bool, float]


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def _left(text: Column, removed: str) -> Column:
    """Characters that remain when all matches are removed."""
    return F.length(F.regexp_replace(text, removed, ""))


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; all are 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_chars, n_words = F.length(text), F.size(words)
    return {
        "log_words": F.log1p(n_words),
        "word_length": _share(n_chars, n_words),
        "distinct_words": _share(F.size(F.array_distinct(words)), n_words),
        "symbols": _share(_left(text, r"[\p{L}\p{N}\s.,]+"), n_chars),
        "capitals": _share(_left(text, "[^A-Z]+"), n_chars),
        "digits": _share(_left(text, "[^0-9]+"), n_chars),
        "lines": _share(_left(text, r"[^\n]+"), n_words),
    }


@dataclass
class RuleModel:
    rules: list[tuple[tuple[Bound, ...], float]]
    bias: float

    def score(self) -> Column:
        """Chance of good quality, from columns named like the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total = total + F.when(condition(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def condition(rule: tuple[Bound, ...]) -> Column:
    out = F.lit(True)
    for name, above, bound in rule:
        out = out & ((F.col(name) > bound) if above else (F.col(name) <= bound))
    return out


def tree_rules(description: str, names: list[str]) -> list[tuple[Bound, ...]]:
    """The distinct paths of a tree ensemble, from its printed form, with one bound per statistic and direction."""
    rules: dict[tuple[Bound, ...], None] = {}
    path: list[tuple[int, Bound]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if not found:
            continue
        indent = len(found[1])
        path = [p for p in path if p[0] < indent]
        path.append((indent, (names[int(found[2])], found[3] == ">", float(found[4]))))
        tightest: dict[tuple[str, bool], float] = {}
        for _, (name, above, bound) in path:
            known = tightest.get((name, above), bound)
            tightest[name, above] = max(known, bound) if above else min(known, bound)
        rules[tuple(sorted((n, a, b) for (n, a), b in tightest.items()))] = None
    return list(rules)


def train(measured: DataFrame, labels: DataFrame) -> RuleModel:
    """Learn from measured documents (doc_id and the statistics) and labels (doc_id, quality of 0 or 1).

    About TRAINING_DOCUMENTS labelled documents are used. With labels of one kind only, or none, the model has no rules
    and gives the share of good labels, a half without labels.
    """
    names = list(statistics(F.lit("")))
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).where("label IN (0, 1)")
    n, good = known.agg(F.count("*"), F.sum("label")).first()
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(place < TRAINING_DOCUMENTS / max(1, n))
    sample = stored(measured.join(chosen, "doc_id").select("label", *names).coalesce(4), "quality")
    if sample.select("label").distinct().count() < 2:
        share = min(max((good or 0) / n, 1e-3), 1 - 1e-3) if n else 0.5
        return RuleModel([], float(log(share / (1 - share))))
    features = sample.select("label", array_to_vector(F.array(*(F.col(c).cast("double") for c in names))).alias("features")).persist()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=1).fit(features)
    features.unpersist()
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return RuleModel([], float(log(good / n / (1 - good / n))))
    fired = sample.select("label", array_to_vector(F.array(*(condition(r).cast("double") for r in rules))).alias("features")).persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(fired)
    fired.unpersist()
    return RuleModel([(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w], float(lasso.intercept))


def score(measured: DataFrame, model: RuleModel) -> DataFrame:
    """doc_id and score of measured documents, one row per input row."""
    return measured.select("doc_id", model.score().alias("score"))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text."""
    return documents.select("doc_id", *(c.cast("double").alias(name) for name, c in statistics(F.col("text")).items()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the documents that are not held out."""
    measured = stored(measure(table(spark, tables_dir, "documents")), "quality")
    model = train(measured.where(~held_out()), table(spark, tables_dir, "labels").where(~held_out()))
    return score(measured, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
