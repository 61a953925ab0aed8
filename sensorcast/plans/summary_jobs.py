"""Channel summary jobs: over all active samples, per recording, per recording and second, and across corpora."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.operators import summaries
from sensorcast.plans import duckdb_sql as sql
from sensorcast.plans.common import corpus
from sensorcast.sources import tables

# Corpus A of the union: recordings landed before this instant (UTC).
CORPUS_A_LANDED_BEFORE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def summarize_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, mean and maximum of every channel over all active samples, as one row."""
    return summaries.summarize_channels(tables.raw_samples(spark, tables_dir))


def summarize_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-recording training table: class and 102 statistics over the active samples."""
    return summaries.summarize_recordings(corpus(spark, tables_dir)).drop("n_active")


def summarize_recording_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel summaries per recording and whole second of device time."""
    return summaries.summarize_recording_windows(corpus(spark, tables_dir))


def union_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of two corpora stacked: A landed before 2026-03-16, B the session and replay folders."""
    files = tables.sensor_files(spark, tables_dir).select("recording_id", "landed_at")
    rows = corpus(spark, tables_dir).select("recording_id", "file_path", "label", "gyro_x")
    summary = (
        rows.groupBy("recording_id", "file_path", "label")
        .agg(F.count(F.lit(1)).alias("n_active"), F.avg("gyro_x").alias("avg_gyro_x"))
        .join(files, "recording_id")
    )
    a = summary.where(F.col("landed_at") < F.lit(CORPUS_A_LANDED_BEFORE))
    b = summary.where(F.col("file_path").contains("/session-") | F.col("file_path").startswith("landing/replay/"))
    cols = ["recording_id", "label", "n_active", "avg_gyro_x"]
    return summaries.union_summaries(a=a.select(*cols), b=b.select(*cols))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active training samples per speed class."""
    return corpus(spark, tables_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))



# Reference SQL (DuckDB) for the jobs above.
SUMMARIZE_CHANNELS_SQL = f"SELECT {sql.summary_lists()} FROM raw_samples WHERE {sql.ACTIVE}"

SUMMARIZE_RECORDINGS_SQL = sql.with_prelude(
    f"SELECT recording_id, label, {sql.summary_lists()} FROM corpus GROUP BY recording_id, label"
)

SUMMARIZE_RECORDING_WINDOWS_SQL = sql.with_prelude(
    f"""
SELECT recording_id, label, to_timestamp(epoch_us(recorded_at) // 1000000) AS window_start,
       count(*) AS n_active, {sql.summary_lists()}
FROM corpus WHERE recorded_at IS NOT NULL GROUP BY ALL
"""
)

UNION_SUMMARIES_SQL = sql.with_prelude_and(
    """
s AS (
  SELECT c.recording_id, c.file_path, c.label, count(*) AS n_active, avg(c.gyro_x) AS avg_gyro_x, f.landed_at
  FROM corpus c JOIN sensor_files f USING (recording_id) GROUP BY c.recording_id, c.file_path, c.label, f.landed_at
)
""",
    """
SELECT 'a' AS corpus, recording_id, label, n_active, avg_gyro_x FROM s
WHERE landed_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
UNION ALL
SELECT 'b' AS corpus, recording_id, label, n_active, avg_gyro_x FROM s
WHERE contains(file_path, '/session-') OR starts_with(file_path, 'landing/replay/')
""",
)

LABEL_COUNTS_SQL = sql.with_prelude("SELECT label, count(*) AS n FROM corpus GROUP BY label")
