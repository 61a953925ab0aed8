"""Attaching the speed class or rotation count of a recording's file name to its samples.

The catalogue side of every join here has one row per recording, far fewer
than samples. ``join_recordings`` spreads long recordings over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.operators.catalog import current_recordings, labelled_recordings
from sensorcast.operators.samples import SAMPLE_KEY, filter_active, join_recordings
from sensorcast.schema import CHANNELS


def label_classes(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Every sample (repeats kept) of a validly named recording file: recording_id, line_no, rotations, label."""
    recs = labelled_recordings(files).select("recording_id", "rotations", "label")
    return join_recordings(samples, recs).select(*SAMPLE_KEY, "rotations", "label")


def label_regression(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Every sample (repeats kept) of a validly named recording file with ``label`` = rotations as a double."""
    recs = labelled_recordings(files).select("recording_id", F.col("rotations").cast("double").alias("label"))
    return join_recordings(samples, recs).select(*SAMPLE_KEY, "label")


def corpus_samples(files: DataFrame, samples: DataFrame, active_only: bool = False) -> DataFrame:
    """Distinct samples of the current, validly named recordings.

    Columns: recording_id, file_path, line_no, rotations, label, recorded_at and
    the 34 channels.
    """
    if active_only:
        samples = filter_active(samples)
    recs = current_recordings(files).select("recording_id", "file_path", "rotations", "label")
    rows = join_recordings(samples.select(*SAMPLE_KEY, "recorded_at", *CHANNELS), recs, distinct=True)
    return rows.select("recording_id", "file_path", "line_no", "rotations", "label", "recorded_at", *CHANNELS)


def regression_samples(files: DataFrame, samples: DataFrame, active_only: bool = True) -> DataFrame:
    """Distinct samples of every validly named recording version, ``label`` = rotations as a double."""
    if active_only:
        samples = filter_active(samples)
    recs = labelled_recordings(files).select("recording_id", F.col("rotations").cast("double").alias("label"))
    return join_recordings(samples, recs, distinct=True)
