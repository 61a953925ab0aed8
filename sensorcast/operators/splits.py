"""Reproducible train/test splits and cross-validation folds from keyed hashes.

A sample trains when ``h('42:' + recording_id + ':' + line_no) mod 100 < 70``;
a recording when ``h('42:' + recording_id) mod 100 < 70``. Folds use the
prefix ``fold:``. Membership depends on the row's own key only, never on
partitioning or other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.hashing import fold_of, in_training

TRAIN = "train"
TEST = "test"
SEED_PREFIX = "42:"


def sample_trains(percent: int = 70) -> Column:
    return in_training(SEED_PREFIX, percent, "recording_id", "line_no")


def recording_trains(percent: int = 70) -> Column:
    return in_training(SEED_PREFIX, percent, "recording_id")


def with_split(df: DataFrame, by_recording: bool = False, percent: int = 70) -> DataFrame:
    """Adds ``split``: ``train`` or ``test``."""
    trains = recording_trains(percent) if by_recording else sample_trains(percent)
    return df.withColumn("split", F.when(trains, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def with_fold(df: DataFrame, num_folds: int, by_recording: bool = False) -> DataFrame:
    """Adds ``fold`` in ``0 .. num_folds-1``."""
    keys = ("recording_id",) if by_recording else ("recording_id", "line_no")
    return df.withColumn("fold", fold_of(num_folds, *keys))


def samples_per_class_and_split(labelled: DataFrame) -> DataFrame:
    return with_split(labelled).groupBy("label", "split").agg(F.count(F.lit(1)).alias("n"))


def split_by_recording(labelled: DataFrame) -> DataFrame:
    """Per recording: its label, sample count and split."""
    return with_split(
        labelled.groupBy("recording_id", "label").agg(F.count(F.lit(1)).alias("n_samples")), by_recording=True
    )
