"""Training the speed classifiers: label numbering, feature packing, PCA, a Gini decision tree, and
k-fold cross-validation of the tree depth with keyed folds.

Two presets mirror the two strategies: ``unaggregated`` trains on single
samples (20 features, 20 components, depths 10/20/30, 10 folds) and
``aggregated`` on whole-recording summaries (102 features, 60 components,
depths 5/10/20/30, 3 folds). The label order is fitted once on the training
rows and shared by every fold, so a fold that misses a class cannot renumber
or fail. Only the packed features, label and fold are cached for the fits and
released afterwards. A fold grows one tree of the greatest depth: a tree grows
from the top and its splits don't depend on its limit, so the trees of smaller
depths are contained in it. All folds share the passes over the rows
(``operators.fold_trees``), and levels far from the root are grown branch by
branch (``operators.branches``).
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.feature import PCA, IndexToString, PCAModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.predicates import is_complete
from sensorcast.functions.stats import flatten_summary, summary_arrays
from sensorcast.operators import branches, fold_trees
from sensorcast.operators.splits import recording_trains, sample_trains, with_fold
from sensorcast.plans import duckdb_sql as sql
from sensorcast.plans import models
from sensorcast.plans.common import corpus
from sensorcast.schema import AGGREGATED, CHANNELS, UNAGGREGATED, UNAGGREGATED_ALL_CHANNELS, Preset, preset as preset_named

LABEL = "label"
LABEL_INDEX = "label_index"
FEATURES = "features"
PCA_FEATURES = "pcaFeatures"
RECORDING_SPLIT = "unaggregated_recording_split"

# Growing a level of a tree moves each task's statistics of all open nodes, so trees are fitted by no more tasks than
# their rows need, or than can run at once.
ROWS_PER_TASK = 1 << 18
FEWEST_ROWS = 1 << 14

# Principal components come from a LAPACK port that keeps values in static fields. Solves that run at once in one JVM
# overwrite each other's and may then fail to converge.
_ONE_SOLVE_AT_A_TIME = Lock()


def label_indexer(train: DataFrame) -> StringIndexerModel:
    """Classes numbered 0.0, 1.0, ... by descending training frequency, ties alphabetical."""
    return StringIndexer(inputCol=LABEL, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc").fit(train)


def assembler(features: tuple[str, ...]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES)


def chain(preset: Preset, max_depth: int | None = None) -> Pipeline:
    """Feature packing, unscaled projection on the top ``pca_k`` components and a Gini tree."""
    tree = DecisionTreeClassifier(
        featuresCol=PCA_FEATURES,
        labelCol=LABEL_INDEX,
        impurity="gini",
        maxDepth=max_depth or preset.depth_grid[0],
        minInstancesPerNode=1,
        minInfoGain=0.0,
        seed=preset.seed,
    )
    return Pipeline(
        stages=[assembler(preset.features), PCA(k=preset.pca_k, inputCol=FEATURES, outputCol=PCA_FEATURES), tree]
    )


def sample_training_set(spark: SparkSession, tables_dir: str, preset: Preset, split_by_recording: bool = False) -> DataFrame:
    """Distinct active corpus samples with ``trains``, ``fold`` and ``complete``; incomplete ones can't be learned from."""
    rows = corpus(spark, tables_dir).select("recording_id", "line_no", LABEL, "rotations", *preset.features)
    trains = recording_trains(preset.train_percent) if split_by_recording else sample_trains(preset.train_percent)
    return with_fold(rows.withColumn("complete", is_complete(preset.features)).withColumn("trains", trains), preset.num_folds)


def recording_training_set(spark: SparkSession, tables_dir: str, preset: Preset = AGGREGATED) -> DataFrame:
    """One row per recording: its class and the 102 summary features, over the values that are numbers.

    A recording in which a channel has no number at all is not ``complete``.
    """
    numbers = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in CHANNELS]
    summary = corpus(spark, tables_dir).select("recording_id", LABEL, *numbers).groupBy("recording_id", LABEL).agg(*summary_arrays())
    rows = summary.select("recording_id", LABEL, *flatten_summary()).withColumn("complete", is_complete(preset.features))
    return with_fold(rows.withColumn("trains", recording_trains(preset.train_percent)), preset.num_folds, by_recording=True)


def training_set(spark: SparkSession, tables_dir: str, preset: Preset, split_by_recording: bool = False) -> DataFrame:
    if preset.name == AGGREGATED.name:
        return recording_training_set(spark, tables_dir, preset)
    return sample_training_set(spark, tables_dir, preset, split_by_recording)


def packed(rows: DataFrame, preset: Preset, *columns: str | Column) -> DataFrame:
    """``columns`` of a training set and its features as one vector, which all fits can read from a cache."""
    vectors = assembler(preset.features).setHandleInvalid("keep").transform(rows)
    return vectors.select(*columns, FEATURES, "complete", "fold", "trains")


def in_fewer_tasks(rows: DataFrame, n_rows: int) -> DataFrame:
    at_once = min(n_rows // FEWEST_ROWS, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.coalesce(max(1, n_rows // ROWS_PER_TASK, at_once))


def share_right(prediction: Column) -> Column:
    """Accuracy of a column of predicted label indices."""
    return F.avg((prediction == F.col(LABEL_INDEX)).cast("double"))


def classifier(preset: Preset, max_depth: int) -> DecisionTreeClassifier:
    return chain(preset, max_depth).getStages()[-1]


def fit_projection(packed: DataFrame, preset: Preset) -> PCAModel:
    """The top ``pca_k`` principal components of the packed features."""
    with _ONE_SOLVE_AT_A_TIME:
        return PCA(k=preset.pca_k, inputCol=FEATURES, outputCol=PCA_FEATURES).fit(packed)


def solved_projection(packed: DataFrame, preset: Preset) -> PCAModel:
    """As ``fit_projection``, in one pass over the rows and with numpy's solver, which always converges on finite numbers."""
    components, shares = fold_trees.principal_components(packed, FEATURES, preset.pca_k)
    matrix = DenseMatrix(*components.shape, components.ravel("F"))
    context = packed.sparkSession.sparkContext
    values = [_py2java(context, v) for v in (matrix, DenseVector(shares))]
    model = PCAModel._create_from_java_class("org.apache.spark.ml.feature.PCAModel", PCA().uid, *values)
    model.set(model.k, preset.pca_k)
    return model.setInputCol(FEATURES).setOutputCol(PCA_FEATURES)


def fit_packed(packed: DataFrame, preset: Preset, tree: Estimator) -> PipelineModel:
    """The whole chain, from feature columns to predictions, fitted on rows whose features are packed already."""
    packed = in_fewer_tasks(packed, packed.count())
    projection = solved_projection(packed, preset)
    return PipelineModel([assembler(preset.features), projection, branches.fit(tree, projection.transform(packed))])


def cross_validate(
    train: DataFrame,
    preset: Preset,
    tree: Callable[[Preset, int], Estimator] = classifier,
    measure: Callable[[Column], Column] = share_right,
    target: str = LABEL_INDEX,
) -> dict[int, float | None]:
    """Mean held-out measure (accuracy) of each tree depth over the keyed ``fold`` column of packed rows.

    The projection and the deepest tree are fitted once per fold and serve all
    depths, and the folds' trees grow side by side. A fold counts if it has rows
    and leaves at least two to fit on; without such a fold every depth's measure
    is None.
    """
    sizes = {r["fold"]: r["n"] for r in train.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    usable = [fold for fold, n in sorted(sizes.items()) if total - n >= 2]
    if not usable:
        return dict.fromkeys(preset.depth_grid)
    train = in_fewer_tasks(train, total)
    deepest = [tree(preset, max(preset.depth_grid)) for _ in usable]
    classify = isinstance(deepest[0], DecisionTreeClassifier)
    tops = fold_trees.grow_tops(train, total, usable, FEATURES, target, classify, preset.pca_k, min(preset.depth_grid))
    scored = branches.predict_below(tops, train, total * len(usable), F.col("fold") != F.col(fold_trees.TREE), preset.depth_grid)
    by_fold = scored.groupBy(tops.tree()).agg(*[measure(F.col(f"at_{depth}")).alias(f"at_{depth}") for depth in preset.depth_grid]).collect()
    return {d: sum(f[f"at_{d}"] for f in by_fold) / len(by_fold) for d in preset.depth_grid}


def best_depth(accuracies: dict[int, float | None]) -> int:
    """Depth with the highest mean accuracy; ties, and depths that could not be compared, to the smallest."""
    return min(accuracies, key=lambda depth: (-(accuracies[depth] or 0.0), depth))


def accuracy(scored: DataFrame) -> tuple[int, int]:
    """(rows, correct predictions)."""
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(LABEL_INDEX)).alias("c")
    ).first()
    return int(row["n"]), int(row["c"])


def train(
    spark: SparkSession,
    tables_dir: str,
    preset: Preset,
    split_by_recording: bool = False,
    save_to: str | None = None,
) -> models.SavedModel:
    """Tunes, refits, evaluates on the held-out rows and saves the model of ``preset``.

    The report holds n_train, n_test, n_dropped, best_depth, accuracy,
    avg_metrics per depth and the label counts of the training input.
    """
    rows = training_set(spark, tables_dir, preset, split_by_recording)
    every = packed(rows, preset, "recording_id", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A recording has one label, so the recordings of all labels add up.
        counts = every.groupBy("complete", "trains", LABEL).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("recording_id").alias("recordings")).collect()
        n_dropped = sum(r["n"] for r in counts if not r["complete"])
        n_test_recordings = sum(r["recordings"] for r in counts if r["complete"] and not r["trains"])
        label_counts = {r[LABEL]: r["n"] for r in sorted(counts, key=lambda r: (-r["n"], r[LABEL])) if r["complete"] and r["trains"]}
        n_train = sum(label_counts.values())
        data = every.where("complete")
        indexer = StringIndexerModel.from_labels(list(label_counts), inputCol=LABEL, outputCol=LABEL_INDEX)
        train_rows = indexer.transform(data.where("trains"))
        accuracies = cross_validate(train_rows, preset)
        depth = best_depth(accuracies)
        best = fit_packed(train_rows, preset, classifier(preset, depth))
        _, projection, tree = best.stages
        test_rows = indexer.transform(data.where(~F.col("trains")))
        n_test, n_correct = accuracy(tree.transform(projection.transform(test_rows)))
    finally:
        every.unpersist()
    report = {
        "n_train": n_train,
        "n_test": n_test,
        "n_dropped": n_dropped,
        "n_test_recordings": n_test_recordings,
        "best_depth": depth,
        "accuracy": (n_correct / n_test) if n_test else None,
        "avg_metrics": {str(d): a for d, a in accuracies.items()},
        "label_counts": label_counts,
    }
    schema = T.StructType([T.StructField(c, T.DoubleType(), True) for c in preset.features])
    saved = models.SavedModel(best, preset, list(indexer.labels), schema, report)
    path = save_to or models.registry_path(spark, tables_dir, preset.name)
    models.save_model(spark, saved, path)
    return saved


def ensure_model(spark: SparkSession, tables_dir: str, preset_name: str) -> models.SavedModel:
    """The saved model of ``preset_name`` for these tables, training it first if none was saved."""
    path = models.registry_path(spark, tables_dir, preset_name)
    if models.read_metadata(spark, path) is not None:
        return models.load_model(spark, path, preset_name)
    return train(spark, tables_dir, preset_named(preset_name))


def train_recording_split_model(spark: SparkSession, tables_dir: str) -> models.SavedModel:
    """The per-sample model trained with whole recordings held out, saved under a name of its own."""
    path = models.registry_path(spark, tables_dir, RECORDING_SPLIT)
    return train(spark, tables_dir, UNAGGREGATED, split_by_recording=True, save_to=path)


def ensure_recording_split_model(spark: SparkSession, tables_dir: str) -> models.SavedModel:
    """The saved per-sample model that has not seen the held-out recordings, training it first if none was saved."""
    path = models.registry_path(spark, tables_dir, RECORDING_SPLIT)
    if models.read_metadata(spark, path) is not None:
        return models.load_model(spark, path, UNAGGREGATED.name)
    return train_recording_split_model(spark, tables_dir)


REPORT_SCHEMA = "n_train bigint, n_test bigint, n_dropped bigint, best_depth int, accuracy double"


def _report_frame(spark: SparkSession, saved: models.SavedModel, with_recordings: bool = False) -> DataFrame:
    r = saved.report
    if with_recordings:
        return spark.createDataFrame(
            [(r["n_train"], r["n_test"], r["n_dropped"], r["n_test_recordings"], r["best_depth"], r["accuracy"])],
            "n_train bigint, n_test bigint, n_dropped bigint, n_test_recordings bigint, best_depth int, accuracy double",
        )
    return spark.createDataFrame(
        [(r["n_train"], r["n_test"], r["n_dropped"], r["best_depth"], r["accuracy"])], REPORT_SCHEMA
    )


def train_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and evaluate the per-sample classifier; one report row."""
    return _report_frame(spark, train(spark, tables_dir, UNAGGREGATED))


def train_per_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save and evaluate the per-recording classifier on channel summaries; one report row."""
    return _report_frame(spark, train(spark, tables_dir, AGGREGATED))


def train_per_sample_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sample classifier over all 34 channels; one report row."""
    return _report_frame(spark, train(spark, tables_dir, UNAGGREGATED_ALL_CHANNELS))


def train_on_recording_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-sample classifier with whole recordings held out; one report row."""
    return _report_frame(spark, train_recording_split_model(spark, tables_dir), with_recordings=True)


def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 10-fold accuracy per tree depth of the per-sample chain and which depth is best.

    The best depth is refitted on all training rows and saved as the tuned
    per-sample model.
    """
    saved = train(spark, tables_dir, UNAGGREGATED)
    grid = UNAGGREGATED.depth_grid
    metrics = [saved.report["avg_metrics"].get(str(d)) for d in grid]
    best = saved.report["best_depth"]
    return spark.createDataFrame(
        [(d, m, d == best) for d, m in zip(grid, metrics)], "max_depth int, avg_accuracy double, is_best boolean"
    )


def _complete_split_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_training_set(spark, tables_dir, UNAGGREGATED).where("complete")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete sample's 20 features packed into one vector, shown position by position."""
    rows = corpus(spark, tables_dir).where(is_complete(UNAGGREGATED.features))
    packed = assembler(UNAGGREGATED.features).transform(rows.select("recording_id", "line_no", *UNAGGREGATED.features))
    return packed.select(
        "recording_id", "line_no", F.posexplode(vector_to_array(F.col(FEATURES))).alias("pos", "value")
    ).select("recording_id", "line_no", F.col("pos").cast("int").alias("pos"), "value")


def pca_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared length of each complete sample's projection on the training rows' 20 principal components."""
    rows = _complete_split_samples(spark, tables_dir)
    packed = assembler(UNAGGREGATED.features).transform(rows)
    model = fit_projection(packed.where("trains"), UNAGGREGATED)
    arr = vector_to_array(F.col(PCA_FEATURES))
    return model.transform(packed).select(
        "recording_id", "line_no", F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x).alias("norm2")
    )


def fit_tree(spark: SparkSession, tables_dir: str, max_depth: int = 10) -> DataFrame:
    """A Gini tree of depth at most ``max_depth`` on the projected training features: its shape and training accuracy."""
    train_rows = _complete_split_samples(spark, tables_dir).where("trains")
    indexed = label_indexer(train_rows).transform(train_rows)
    fitted = chain(UNAGGREGATED, max_depth).fit(indexed)
    tree = fitted.stages[-1]
    n, correct = accuracy(fitted.transform(indexed))
    return spark.createDataFrame(
        [(max_depth, tree.depth, tree.numNodes, correct / n if n else None)],
        "max_depth int, depth int, n_nodes int, train_accuracy double",
    )


def fit_classifier_chain(spark: SparkSession, tables_dir: str, max_depth: int = 10) -> DataFrame:
    """Label numbering, packing, projection and a depth-10 tree fitted as one estimator; predictions on the test samples."""
    rows = _complete_split_samples(spark, tables_dir)
    estimator = Pipeline(
        stages=[StringIndexer(inputCol=LABEL, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc"), *chain(UNAGGREGATED, max_depth).getStages()]
    )
    fitted: PipelineModel = estimator.fit(rows.where("trains"))
    labels = fitted.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return decoded.transform(fitted.transform(rows.where(~F.col("trains")))).select(
        "recording_id", "line_no", LABEL, "predicted_label"
    )


# Reference SQL (DuckDB) for the exact parts: feature packing and, with all 20 components kept, the projection length.
ASSEMBLE_FEATURES_SQL = sql.with_prelude(
    f"""
SELECT recording_id, line_no, CAST(pos AS INTEGER) AS pos, value FROM (
  SELECT recording_id, line_no, unnest(range(20)) AS pos, unnest([{', '.join(UNAGGREGATED.features)}]) AS value
  FROM corpus WHERE {sql.complete()}
)
"""
)

PCA_PROJECT_SQL = sql.with_prelude(
    f"SELECT recording_id, line_no, {' + '.join(f'{c} * {c}' for c in UNAGGREGATED.features)} AS norm2 "
    f"FROM corpus WHERE {sql.complete()}"
)
