"""The lower levels of a decision tree, grown branch by branch.

Spark ML grows a tree level by level, and for each level every task sends
statistics of all open nodes. That suits the few nodes near the root. Further
down there are more nodes the more rows there are, so their rows are shuffled by
branch instead, and each branch is grown by the task that holds it. As in Spark
ML, a feature is split between quantile bins (here those of the branch), and the
split that lowers the Gini impurity or variance most is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast import workspace

LEAF = "leaf"
#: Levels that Spark ML grows.
TOP_LEVELS = 10
BINS = 32
ROWS_PER_TASK = 1 << 17


def fit_top(estimator: Estimator, rows: DataFrame) -> Model:
    """The tree of ``estimator`` down to ``TOP_LEVELS``; it numbers the leaves that rows fall into."""
    return estimator.copy({estimator.maxDepth: min(TOP_LEVELS, estimator.getMaxDepth())}).setLeafCol(LEAF).fit(rows)


def predict_below(top: Model, rows: DataFrame, n_rows: int, fits: Column, depths: tuple[int, ...]) -> DataFrame:
    """Predictions for the rows that don't fit, by a tree grown below ``top`` on those that do.

    ``top`` may also be the tops of several trees (``operators.fold_trees``).
    Columns: ``leaf`` of ``top``, the label and ``at_<depth>`` for each of
    ``depths``, none of them above the leaves of ``top``.
    """
    target, classes, reached = top.getLabelCol(), getattr(top, "numClasses", 0), top.getMaxDepth()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf, x, y, fits in _whole(batches):
            _, branch = np.unique(leaf, return_inverse=True)
            held = ~fits
            at, open_rows, node, held_x, prediction = {}, np.arange(held.sum()), branch[held], x[held], np.zeros(held.sum())
            levels = _grow(x[fits], y[fits], branch[fits], branch.max() + 1, max(depths) - reached, classes)
            for depth, (total, feature, cut, child) in enumerate(levels, reached):
                prediction[open_rows] = _prediction(total, classes)[node]
                at[depth] = prediction.copy() if depth in depths else None
                split = child[node] >= 0
                open_rows, node = open_rows[split], node[split]
                node = child[node] + (held_x[open_rows, feature[node]] > cut[node])
            columns = [leaf[held], y[held], *[at.get(depth, prediction) for depth in depths]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [LEAF, target, *[f"at_{depth}" for depth in depths]])

    schema = ", ".join(f"{c} double" for c in (LEAF, target, *[f"at_{depth}" for depth in depths]))
    return _by_branch(top, rows, n_rows, fits).mapInArrow(predict, schema)


def fit(estimator: Estimator, rows: DataFrame) -> Model:
    """The whole tree of ``estimator`` as a Spark ML model."""
    top = fit_top(estimator, rows)
    levels = estimator.getMaxDepth() - TOP_LEVELS
    if levels <= 0:
        return top.setLeafCol("")
    classes = getattr(top, "numClasses", 0)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaf, x, y, _ in _whole(batches):
            leaves, branch = np.unique(leaf, return_inverse=True)
            first = 0
            for total, feature, cut, child in _grow(x, y, branch, len(leaves), levels, classes):
                n = len(total)
                columns = {
                    "task": np.full(n, TaskContext.get().partitionId()),
                    "node": first + np.arange(n),
                    LEAF: np.full(n, -1) if first else leaves.astype("int64"),
                    "child": np.where(child < 0, -1, first + n + child),
                    "feature": feature,
                    "cut": cut,
                    "stats": pa.FixedSizeListArray.from_arrays(total.ravel(), total.shape[1]).cast(pa.list_(pa.float64())),
                }
                yield pa.RecordBatch.from_pydict(columns)
                first += n

    schema = "task bigint, node bigint, leaf bigint, child bigint, feature bigint, cut double, stats array<double>"
    below = _by_branch(top, rows, rows.count(), F.lit(True)).mapInArrow(nodes, schema).toArrow()
    top.setLeafCol("").set(top.maxDepth, estimator.getMaxDepth())
    return _joined(top, below.sort_by([("task", "ascending"), ("node", "ascending")]), rows)


def _by_branch(top: Model, rows: DataFrame, n_rows: int, fits: Column) -> DataFrame:
    placed, name = top.transform(rows), top.getFeaturesCol()
    features = F.col(name) if isinstance(placed.schema[name].dataType, T.ArrayType) else vector_to_array(name, "float32")
    columns = placed.select(LEAF, features.alias("features"), F.col(top.getLabelCol()).alias("target"), fits.alias("fits"))
    return columns.repartition(n_rows // ROWS_PER_TASK + 1, LEAF)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """leaf, features, target and fits of all rows of a task, if it has any."""
    if parts := list(batches):
        rows = pa.Table.from_batches(parts)
        if rows.num_rows:
            yield (rows[LEAF].to_numpy(), matrix(parts, "features"), *[rows[c].to_numpy().copy() for c in ("target", "fits")])


def matrix(batches: list[pa.RecordBatch], column: str) -> np.ndarray:
    """A column of arrays of one length, with a row for each."""
    return np.concatenate([b[column].flatten().to_numpy() for b in batches]).reshape(sum(b.num_rows for b in batches), -1)


def _totals(node: np.ndarray, y: np.ndarray, n: int, classes: int) -> np.ndarray:
    """By node a count for each class, or the count, sum and sum of squares of a number."""
    if classes:
        return np.bincount(node * classes + y.astype(int), minlength=n * classes).reshape(n, classes).astype(float)
    return np.stack([np.bincount(node, weights, n) for weights in (None, y, y * y)], -1)


def _count(total: np.ndarray, classes: int) -> np.ndarray:
    return np.maximum(total.sum(-1) if classes else total[..., 0], 1)


def _purity(total: np.ndarray, classes: int) -> np.ndarray:
    """Over the parts of a split, the sum of this is highest where Gini impurity or variance is lowest."""
    return ((total**2).sum(-1) if classes else total[..., 1] ** 2) / _count(total, classes)


def _prediction(total: np.ndarray, classes: int) -> np.ndarray:
    return total.argmax(-1).astype(float) if classes else total[..., 1] / _count(total, classes)


def first_bins(group: np.ndarray, y: np.ndarray, n: int, classes: int) -> np.ndarray:
    """Where in ``bin_sums`` the bins of each row's group, and class, begin."""
    return (y.astype(int) * n + group if classes else group) * BINS


def bin_sums(first: np.ndarray, bins: np.ndarray, y: np.ndarray, n: int, classes: int) -> np.ndarray:
    """By group and bin a count for each class, or the count and sum of a number; these come first."""
    if classes:
        return np.bincount(first + bins, minlength=classes * n * BINS).reshape(classes, n, BINS)
    return np.stack([np.bincount(first + bins, weights, n * BINS).reshape(n, BINS) for weights in (None, y)])


def best_bins(sums: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each group of ``bin_sums`` the highest purity that a split between bins gives, and the last bin to its left."""
    left = sums.cumsum(-1).astype(float)
    right = left[..., -1:] - left
    if classes:
        purity = sum(c * c for c in left) / np.maximum(left.sum(0), 1) + sum(c * c for c in right) / np.maximum(right.sum(0), 1)
    else:
        purity = left[1] ** 2 / np.maximum(left[0], 1) + right[1] ** 2 / np.maximum(right[0], 1)
    last = purity.argmax(-1)
    return np.take_along_axis(purity, last[..., None], -1)[..., 0], last


def _quantile_bins(x: np.ndarray, branch: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """By feature each value's bin among those of its branch, and by feature, branch and bin the number that parts it from
    later bins."""
    size = np.bincount(branch, minlength=n)
    start = np.cumsum(size) - size
    branch = branch.astype("uint16") if n <= 1 << 16 else branch  # short integers sort faster
    group, place = np.sort(branch, kind="stable"), np.arange(len(branch))
    bins, cuts = np.empty(x.shape[::-1], "uint8"), np.full((x.shape[1], n, BINS), np.inf)
    for f in range(x.shape[1]):
        order = np.argsort(x[:, f])
        order = order[np.argsort(branch[order], kind="stable")]
        value = x[order, f].astype(float)
        same = np.append(False, (value[1:] == value[:-1]) & (group[1:] == group[:-1]))[: len(value)]
        first = np.maximum.accumulate(np.where(same, 0, place))
        bins[f, order] = found = (first - start[group]) * BINS // size[group]
        begins = 1 + np.flatnonzero((found[1:] != found[:-1]) & (group[1:] == group[:-1]))
        cuts[f, group[begins], found[begins] - 1] = (value[begins - 1] + value[begins]) / 2
    return bins, np.minimum.accumulate(cuts[..., ::-1], -1)[..., ::-1]


def _grow(x: np.ndarray, y: np.ndarray, branch: np.ndarray, n: int, levels: int, classes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Grows ``n`` branches at once. For the nodes of each level: statistics, feature and number to split at, and the place
    of the left child in the next level, before the right one (-1 for a leaf)."""
    bins, cuts = _quantile_bins(x, branch, n)
    node, owner = branch, np.arange(n)
    for level in range(levels + 1):
        n = len(owner)
        total = _totals(node, y, n, classes)
        best = _purity(total, classes) * (1 + 1e-10)  # more than rounding
        split, feature, last = np.zeros(n, bool), np.zeros(n, int), np.zeros(n, int)
        # A split gives at most this purity. Nodes that have it, most of those far down, are left out early.
        mixed = np.flatnonzero(((total.sum(1) if classes else total[:, 2]) > best) & (level < levels))
        place = np.full(n, -1)
        place[mixed] = np.arange(len(mixed))
        x, y, bins, node = _kept(place[node] >= 0, x, y, bins, node)
        first = first_bins(place[node], y, len(mixed), classes)
        for f in range(x.shape[1] if len(mixed) else 0):
            purity, at = best_bins(bin_sums(first, bins[f], y, len(mixed), classes), classes)
            better = purity > best[mixed]
            nodes = mixed[better]
            split[nodes], best[nodes], feature[nodes], last[nodes] = True, purity[better], f, at[better]
        cut = cuts[feature, owner, last]
        child = np.where(split, 2 * np.cumsum(split) - 2, -1)
        yield total, feature, cut, child
        if not split.any():
            return
        x, y, bins, node = _kept(split[node], x, y, bins, node)
        node = child[node] + (x[np.arange(len(x)), feature[node]] > cut[node])
        owner = np.repeat(owner[split], 2)


def _kept(rows: np.ndarray, x: np.ndarray, y: np.ndarray, bins: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
    return (x, y, bins, node) if rows.all() else (x[rows], y[rows], bins[:, rows], node[rows])


def _joined(top: Model, below: pa.Table, rows: DataFrame) -> Model:
    """``top`` with its leaves replaced by the branches grown below them, by way of the saved form of the model."""
    spark, classes = rows.sparkSession, getattr(top, "numClasses", 0)
    path = workspace.run_dir(spark, "trees")
    top.save(path)
    saved = spark.read.parquet(f"{path}/data").orderBy("id")
    schema, saved = saved.schema, saved.toArrow()
    task, node, leaf, child, feature, cut = (below[c].to_numpy() for c in ("task", "node", LEAF, "child", "feature", "cut"))
    # Ids count the nodes. The root of a branch takes that of its leaf; leaves are numbered in the order of their ids.
    leaf_ids = np.flatnonzero(saved["leftChild"].to_numpy() < 0)
    ids = np.where(leaf >= 0, leaf_ids[leaf], saved.num_rows - 1 + np.cumsum(leaf < 0))
    starts = np.flatnonzero(node == 0)
    left = np.where(child < 0, -1, ids[np.repeat(starts, np.diff(np.append(starts, len(node)))) + child])
    total = np.stack(below["stats"].to_numpy()) if len(node) else np.empty((0, 1))
    count = _count(total, classes)
    impurity = 1 - _purity(total, classes) / count if classes else np.maximum(total[:, 2] / count - (total[:, 1] / count) ** 2, 0)
    share = np.zeros(saved.num_rows + len(node))
    share[ids] = impurity * count
    gain = np.where(left < 0, -1.0, impurity - (share[left] + share[left + 1]) / count)
    grown = {
        "id": ids,
        "prediction": _prediction(total, classes),
        "impurity": impurity,
        "impurityStats": below["stats"],
        "rawCount": count.astype("int64"),
        "gain": gain,
        "leftChild": left,
        "rightChild": np.where(left < 0, -1, left + 1),
        "split": [{"featureIndex": f, "leftCategoriesOrThreshold": [c], "numCategories": -1} if at >= 0 else {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1} for f, c, at in zip(feature.tolist(), cut.tolist(), left.tolist())],
    }
    arrays = [pa.array(grown[f.name], f.type) if not isinstance(grown[f.name], pa.ChunkedArray) else grown[f.name].cast(f.type) for f in saved.schema]
    inner = saved.filter(pa.array(~np.isin(np.arange(saved.num_rows), ids)))
    whole = pa.concat_tables([inner, pa.Table.from_arrays(arrays, schema=saved.schema)]).sort_by("id")
    spark.createDataFrame(whole, schema).write.mode("overwrite").parquet(f"{path}/data")
    return type(top).load(path)
