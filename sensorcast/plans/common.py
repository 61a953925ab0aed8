"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.operators import labelling
from sensorcast.sources import tables


def corpus(spark: SparkSession, tables_dir: str, active_only: bool = True) -> DataFrame:
    """Distinct (active) samples of the current, validly named recordings, labelled by class."""
    return labelling.corpus_samples(
        tables.sensor_files(spark, tables_dir), tables.raw_samples(spark, tables_dir), active_only=active_only
    )
