"""Split, fold and label-order jobs over the labelled corpus, plus per-class percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import sketches, splits, votes
from sensorcast.plans import duckdb_sql as sql
from sensorcast.plans.common import corpus


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split of the labelled samples by their own keyed hash."""
    rows = corpus(spark, tables_dir).select("recording_id", "line_no", "label")
    return splits.with_split(rows)


def split_by_recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split by whole recording."""
    rows = corpus(spark, tables_dir).select("recording_id", "label")
    return splits.split_by_recording(rows).select("recording_id", "label", "n_samples", "split")


def assign_folds(spark: SparkSession, tables_dir: str, num_folds: int = 10) -> DataFrame:
    """Reproducible cross-validation fold of each training sample."""
    rows = corpus(spark, tables_dir).select("recording_id", "line_no").where(splits.sample_trains())
    return splits.with_fold(rows, num_folds)


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's label order: classes numbered by descending training frequency."""
    rows = corpus(spark, tables_dir).select("recording_id", "line_no", "label").where(splits.sample_trains())
    return votes.class_index(rows).select("label", "n", "label_index")


def samples_per_class_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test samples per class."""
    return splits.samples_per_class_and_split(corpus(spark, tables_dir).select("recording_id", "line_no", "label"))


def approx_channel_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5th, 50th and 95th percentile of each per-sample feature per class, from mergeable sketches."""
    return sketches.approx_percentiles(corpus(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above.
SPLIT_TRAIN_TEST_SQL = sql.with_prelude(
    f"SELECT recording_id, line_no, label, CASE WHEN {sql.SAMPLE_TRAINS} THEN 'train' ELSE 'test' END AS split FROM corpus"
)

SPLIT_BY_RECORDING_SQL = sql.with_prelude(
    f"""
SELECT recording_id, label, count(*) AS n_samples,
       CASE WHEN {sql.RECORDING_TRAINS} THEN 'train' ELSE 'test' END AS split
FROM corpus GROUP BY recording_id, label
"""
)

ASSIGN_FOLDS_SQL = sql.with_prelude(
    f"""
SELECT recording_id, line_no, CAST({sql.h("'fold:' || " + sql.SAMPLE_KEY_TEXT)} % 10 AS INTEGER) AS fold
FROM corpus WHERE {sql.SAMPLE_TRAINS}
"""
)

INDEX_LABELS_SQL = sql.with_prelude(
    f"""
SELECT label, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM corpus WHERE {sql.SAMPLE_TRAINS} GROUP BY label
"""
)

SAMPLES_PER_CLASS_AND_SPLIT_SQL = sql.with_prelude(
    f"""
SELECT label, CASE WHEN {sql.SAMPLE_TRAINS} THEN 'train' ELSE 'test' END AS split, count(*) AS n
FROM corpus GROUP BY ALL
"""
)
