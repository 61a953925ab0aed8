"""Decision jobs driven by a rule-made stand-in prediction (``emg_0`` modulo 3).

They exercise counting, voting, ranking, decoding and evaluation without a
fitted model, so their results are exact; the model-driven jobs reuse the same
operators with learned predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.functions.predicates import stand_in_prediction
from sensorcast.operators import labelling, votes
from sensorcast.operators.samples import filter_active
from sensorcast.operators.splits import sample_trains
from sensorcast.plans import duckdb_sql as sql
from sensorcast.plans.common import corpus
from sensorcast.sources import tables

RECORDING = ["recording_id"]


def _predicted_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_samples(spark, tables_dir).select("recording_id", "gyro_x", "emg_0")
    return filter_active(raw).select("recording_id", stand_in_prediction().alias("prediction"))


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per predicted class within each recording."""
    return votes.prediction_counts(_predicted_active(spark, tables_dir), RECORDING)


def majority_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequently predicted class of each recording, ties to the lowest index."""
    return votes.majority_vote(_predicted_active(spark, tables_dir), RECORDING)


def rank_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's predicted classes ranked by their sample counts."""
    counts = votes.prediction_counts(_predicted_active(spark, tables_dir), RECORDING)
    return votes.rank_classes(counts, RECORDING)


def top_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning class of each recording with its vote count and all predicted samples."""
    counts = votes.prediction_counts(_predicted_active(spark, tables_dir), RECORDING)
    return votes.top_class(counts, RECORDING)


def _corpus_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus(spark, tables_dir).select(
        "recording_id", "line_no", "label", stand_in_prediction().alias("prediction")
    )


def decode_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class indices turned back into names through the corpus' label order."""
    rows = _corpus_predicted(spark, tables_dir)
    index = votes.class_index(rows)
    counts = rows.where(F.col("prediction").isNotNull()).groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
    return votes.decode(counts, index).select("prediction", "label", "n")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True against predicted speed classes of the corpus samples."""
    rows = _corpus_predicted(spark, tables_dir)
    index = votes.class_index(rows)
    counts = (
        rows.where(F.col("prediction").isNotNull())
        .groupBy(F.col("label").alias("true_label"), "prediction")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return votes.decode(counts, index, name="predicted_label").select("true_label", "predicted_label", "n")


def recording_decision_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of recordings whose majority decision names their true class."""
    rows = _corpus_predicted(spark, tables_dir)
    index = votes.class_index(rows)
    truth = rows.groupBy("recording_id").agg(F.min("label").alias("true_label"))
    decided = votes.decode(votes.majority_vote(rows, RECORDING), index, name="decision")
    return (
        decided.join(truth, "recording_id")
        .agg(
            F.count(F.lit(1)).alias("n_recordings"),
            F.count_if(F.col("decision") == F.col("true_label")).alias("n_correct"),
        )
        .select(
            "n_recordings",
            "n_correct",
            F.when(F.col("n_recordings") > 0, F.col("n_correct") / F.col("n_recordings")).alias("accuracy"),
        )
    )


def evaluate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain accuracy of the stand-in predictions on the held-out samples."""
    rows = _corpus_predicted(spark, tables_dir).withColumn("trains", sample_trains())
    index = votes.class_index(rows.where("trains"))
    test = rows.where(~F.col("trains") & F.col("prediction").isNotNull())
    scored = test.join(F.broadcast(index.select("label", "label_index")), "label", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label_index")).alias("n_correct"),
    ).select("n", "n_correct", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy"))


def evaluate_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of a rule-made rotation prediction (5000 + 25 * emg_0)."""
    rows = labelling.regression_samples(
        tables.sensor_files(spark, tables_dir),
        tables.raw_samples(spark, tables_dir).select("recording_id", "line_no", "gyro_x", "emg_0"),
    )
    valid = rows.where(F.col("emg_0").isNotNull() & ~F.isnan("emg_0"))
    err = (F.lit(5000.0) + F.lit(25.0) * F.col("emg_0")) - F.col("label")
    return valid.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse")).select(
        "n", F.when(F.col("n") > 0, F.sqrt("mse")).alias("rmse")
    )


# Reference SQL (DuckDB) for the jobs above.
_COUNTS = f"""
p AS (SELECT recording_id, {sql.STAND_IN} AS prediction FROM raw_samples WHERE {sql.ACTIVE}),
counts AS (SELECT recording_id, prediction, count(*) AS n FROM p WHERE prediction IS NOT NULL GROUP BY ALL)
"""

PREDICTION_COUNTS_SQL = f"WITH {_COUNTS} SELECT recording_id, prediction, n FROM counts"

MAJORITY_VOTE_SQL = f"""WITH {_COUNTS}
SELECT recording_id, prediction FROM counts
QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY n DESC, prediction) = 1
"""

RANK_CLASSES_SQL = f"""WITH {_COUNTS}
SELECT recording_id, prediction, n,
       CAST(row_number() OVER (PARTITION BY recording_id ORDER BY n DESC, prediction) AS INTEGER) AS rank
FROM counts
"""

TOP_CLASS_SQL = f"""WITH {_COUNTS}
SELECT recording_id, prediction, n AS votes, sum(n) OVER (PARTITION BY recording_id) AS n FROM counts
QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY n DESC, prediction) = 1
"""

_INDEXED = f"""
cp AS (SELECT recording_id, line_no, label, {sql.STAND_IN} AS prediction FROM corpus),
ci AS (SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS label_index FROM corpus GROUP BY label)
"""

DECODE_CLASS_SQL = sql.with_prelude_and(
    _INDEXED,
    """
SELECT p.prediction, ci.label, count(*) AS n FROM cp p LEFT JOIN ci ON ci.label_index = p.prediction
WHERE p.prediction IS NOT NULL GROUP BY p.prediction, ci.label
""",
)

CONFUSION_COUNTS_SQL = sql.with_prelude_and(
    _INDEXED,
    """
SELECT p.label AS true_label, ci.label AS predicted_label, count(*) AS n
FROM cp p LEFT JOIN ci ON ci.label_index = p.prediction
WHERE p.prediction IS NOT NULL GROUP BY p.label, ci.label
""",
)

RECORDING_DECISION_ACCURACY_SQL = sql.with_prelude_and(
    _INDEXED
    + """,
cnt AS (SELECT recording_id, prediction, count(*) AS n FROM cp WHERE prediction IS NOT NULL GROUP BY ALL),
dec AS (SELECT recording_id, prediction FROM cnt
        QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY n DESC, prediction) = 1),
truth AS (SELECT recording_id, min(label) AS true_label FROM corpus GROUP BY recording_id)
""",
    """
SELECT count(*) AS n_recordings, count(*) FILTER (WHERE ci.label = t.true_label) AS n_correct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE ci.label = t.true_label) AS DOUBLE) / count(*) END AS accuracy
FROM dec d JOIN truth t USING (recording_id) LEFT JOIN ci ON ci.label_index = d.prediction
""",
)

EVALUATE_ACCURACY_SQL = sql.with_prelude_and(
    f"""
r AS (SELECT *, {sql.SAMPLE_TRAINS} AS trains, {sql.STAND_IN} AS prediction FROM corpus),
ci AS (SELECT label, row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS label_index FROM r WHERE trains GROUP BY label)
""",
    """
SELECT count(*) AS n, count(*) FILTER (WHERE r.prediction = ci.label_index) AS n_correct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE r.prediction = ci.label_index) AS DOUBLE) / count(*) END AS accuracy
FROM r LEFT JOIN ci USING (label) WHERE NOT r.trains AND r.prediction IS NOT NULL
""",
)

EVALUATE_RMSE_SQL = sql.with_prelude_and(
    f"""
rs AS (
  SELECT s.recording_id, s.line_no, s.emg_0, CAST(v.rotations AS DOUBLE) AS label
  FROM raw_samples s JOIN valid v USING (recording_id) WHERE {sql.ACTIVE}
  QUALIFY row_number() OVER (PARTITION BY s.recording_id, s.line_no) = 1
)
""",
    f"""
SELECT count(*) AS n, CASE WHEN count(*) > 0 THEN sqrt(avg(power(5000 + 25 * emg_0 - label, 2))) END AS rmse
FROM rs WHERE emg_0 IS NOT NULL AND NOT {sql.isnan('emg_0')}
""",
)
