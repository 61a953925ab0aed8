"""The upper levels of the trees of all cross-validation folds, grown together.

A fold's tree learns from the rows outside the fold, projected on their own
principal components. Folds share most rows, so each pass over the rows serves
all folds: one for the components, and one for each level that is needed until
a task can hold a branch. ``operators.branches`` grows the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.operators import branches
from sensorcast.operators.branches import BINS, LEAF, matrix

#: The fold whose tree a row is for.
TREE = "tree"
#: Rows whose values give the numbers to split at, as many as Spark ML takes.
CANDIDATE_ROWS = 10_000
ROWS_AT_ONCE = 1 << 16


@dataclass
class FoldTops:
    """What the folds' trees have in common with a Spark ML tree, as far as ``branches`` asks."""

    target: str
    numClasses: int
    folds: np.ndarray
    projections: list[np.ndarray]
    #: For each level, by tree and node, the feature and number to split at; infinite if the node isn't split.
    splits: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def getLabelCol(self) -> str:
        return self.target

    def getFeaturesCol(self) -> str:
        return "projected"

    def getMaxDepth(self) -> int:
        return len(self.splits)

    def tree(self) -> Column:
        """The place in ``folds`` of the tree that a leaf belongs to."""
        return F.floor(F.col(LEAF) / (1 << len(self.splits)))

    def place(self, x: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows' projection for a tree, and the node of its last level that they are in."""
        projected, node, rows = (x @ self.projections[tree]).astype("float32"), np.zeros(len(x), int), np.arange(len(x))
        for feature, cut in self.splits:
            node = 2 * node + (projected[rows, feature[tree][node]] > cut[tree][node])
        return projected, node

    def transform(self, rows: DataFrame) -> DataFrame:
        """Each row once for each tree, with the leaf it falls into. Leaves are numbered through all trees."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x, y, fold in _chunks(batches):
                for tree, held_out in enumerate(self.folds):
                    projected, node = self.place(x, tree)
                    arrays = pa.FixedSizeListArray.from_arrays(projected.ravel(), projected.shape[1]).cast(pa.list_(pa.float32()))
                    leaf = (node + (tree << len(self.splits))).astype(float)
                    yield pa.RecordBatch.from_pydict({LEAF: leaf, "projected": arrays, self.target: y, "fold": fold, TREE: np.full(len(x), held_out)})

        return _plain(rows, self.target).mapInArrow(place, f"{LEAF} double, projected array<float>, {self.target} double, fold bigint, {TREE} bigint")


def grow_tops(rows: DataFrame, n_rows: int, folds: list[int], features: str, target: str, classify: bool, k: int, most_levels: int) -> FoldTops:
    """Tops of the trees that leave out one of ``folds`` each, deep enough that a task can hold some of their branches."""
    rows = rows.withColumnRenamed(features, "features")
    classes, projections = _projections(rows, folds, target, k)
    tops = FoldTops(target, classes if classify else 0, np.array(folds), projections)
    levels = min(most_levels, max(0, int(np.ceil(np.log2(2 * n_rows / branches.ROWS_PER_TASK)))))
    cuts = _candidates(rows, n_rows, tops) if levels else []
    for _ in range(levels):
        tops.splits.append(_next_level(rows, tops, cuts))
    return tops


def _plain(rows: DataFrame, target: str) -> DataFrame:
    return rows.select(vector_to_array("features").alias("x"), F.col(target).cast("double").alias("y"), F.col("fold").cast("bigint").alias("fold"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Features, target and fold of some batches at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            yield _arrays(held)
            held = []
    if sum(b.num_rows for b in held):
        yield _arrays(held)


def _arrays(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    return (matrix(batches, "x"), *[np.concatenate([b[c].to_numpy() for b in batches]) for c in ("y", "fold")])


def _merged(parts: Iterator[tuple[float, np.ndarray, np.ndarray]]) -> tuple[float, np.ndarray, np.ndarray]:
    """Number of rows, mean and products of deviations from it of several sets of rows together."""
    n, mean, products = 0.0, 0.0, 0.0
    for other_n, other_mean, other_products in parts:
        apart, both = other_mean - mean, n + other_n
        products = products + other_products + np.outer(apart, apart) * (n * other_n / both)
        n, mean = both, mean + apart * (other_n / both)
    return n, mean, products


def principal_components(rows: DataFrame, features: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The top ``k`` principal components of all rows, a column each, and the share of the variance that each explains."""
    found = _moments_by_fold(rows.withColumnRenamed(features, "features"), "fold")
    variances, components = np.linalg.eigh(_merged(_moments(found))[2])
    shares = np.maximum(variances, 0) / max(variances.sum(), np.finfo(float).tiny)
    return components[:, ::-1][:, :k], shares[::-1][:k]


def _projections(rows: DataFrame, folds: list[int], target: str, k: int) -> tuple[int, list[np.ndarray]]:
    """Number of classes, if the target is one, and for each fold the top ``k`` principal components of the other rows."""
    found = _moments_by_fold(rows, target)
    by_fold = dict(zip(found["fold"].to_pylist(), _moments(found)))
    # eigh puts the largest last.
    components = [np.linalg.eigh(_merged(part for f, part in by_fold.items() if f != fold)[2])[1][:, ::-1][:, :k] for fold in folds]
    return int(max(found["top"].to_pylist())) + 1, components


def _moments_by_fold(rows: DataFrame, target: str) -> pa.Table:
    """For each fold the highest target and what ``_merged`` adds up."""
    schema = "fold bigint, top double, n double, mean array<double>, products array<double>"

    def row(fold: int, top: float, n: float, mean: np.ndarray, products: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"fold": [fold], "top": [top], "n": [n], "mean": [mean], "products": [products.ravel()]})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, fold in _chunks(batches):
            for f in np.unique(fold):
                part = x[fold == f]
                mean = part.mean(0)
                yield row(f, y.max(), float(len(part)), mean, (part - mean).T @ (part - mean))

    def merge(parts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([row(parts["fold"][0].as_py(), max(parts["top"].to_pylist()), *_merged(_moments(parts)))])

    return _plain(rows, target).mapInArrow(measure, schema).groupBy("fold").applyInArrow(merge, schema).toArrow().sort_by("fold")


def _moments(parts: pa.Table) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    for n, mean, products in zip(*[parts[c].to_pylist() for c in ("n", "mean", "products")]):
        yield n, np.array(mean), np.array(products).reshape(len(mean), -1)


def _candidates(rows: DataFrame, n_rows: int, tops: FoldTops) -> list[np.ndarray]:
    """For each tree, by feature, the numbers between quantile bins of some of its rows."""
    some = _plain(rows.sample(min(1.0, CANDIDATE_ROWS / n_rows), seed=42), tops.target).toArrow().to_batches()
    x, _, fold = _arrays(some)
    shares = np.arange(1, BINS) / BINS
    return [np.quantile(tops.place(x[fold != held_out], tree)[0], shares, axis=0).T for tree, held_out in enumerate(tops.folds)]


def _next_level(rows: DataFrame, tops: FoldTops, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each node of the last level, from sums over all rows by bin."""
    classes, nodes = tops.numClasses, 1 << len(tops.splits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [0] * len(tops.folds)
        for x, y, fold in _chunks(batches):
            for tree, held_out in enumerate(tops.folds):
                fits = fold != held_out
                projected, node = tops.place(x[fits], tree)
                first = branches.first_bins(node, y[fits], nodes, classes)
                binned = [np.searchsorted(cuts[tree][f], projected[:, f]) for f in range(projected.shape[1])]
                sums[tree] = sums[tree] + np.stack([branches.bin_sums(first, bins, y[fits], nodes, classes) for bins in binned], 2)
        for tree, found in enumerate(sums):
            if np.ndim(found):
                by_node = np.moveaxis(found, 1, 0).reshape(nodes, -1).astype(float)
                yield pa.RecordBatch.from_pydict({TREE: np.full(nodes, tree), "node": np.arange(nodes), "sums": list(by_node)})

    def choose(parts: pa.Table) -> pa.Table:
        tree, node = parts[TREE][0].as_py(), parts["node"][0].as_py()
        sums = matrix(parts.to_batches(), "sums").sum(0).reshape(classes or 2, -1, BINS)
        purity, last = branches.best_bins(sums, classes)
        whole = sums[:, 0].sum(-1)
        unsplit = ((whole**2).sum() if classes else whole[1] ** 2) / max(whole.sum() if classes else whole[0], 1)
        feature = int(purity.argmax())
        cut = cuts[tree][feature][last[feature]] if purity[feature] > unsplit * (1 + 1e-10) else np.inf
        return pa.table({TREE: [tree], "node": [node], "feature": [feature], "cut": [float(cut)]})

    counted = _plain(rows, tops.target).mapInArrow(count, f"{TREE} bigint, node bigint, sums array<double>")
    best = counted.groupBy(TREE, "node").applyInArrow(choose, f"{TREE} bigint, node bigint, feature bigint, cut double").toArrow()
    feature, cut = np.zeros((len(tops.folds), nodes), int), np.full((len(tops.folds), nodes), np.inf)
    at = best[TREE].to_numpy(), best["node"].to_numpy()
    feature[at], cut[at] = best["feature"].to_numpy(), best["cut"].to_numpy()
    return feature, cut
