"""Whether the live feed still looks like the samples that the saved models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.functions.predicates import is_active
from sensorcast.operators.drift import feature_drift
from sensorcast.plans.common import corpus
from sensorcast.schema import SAMPLE_FEATURES
from sensorcast.sources import feed, tables


def live_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between training and live values of each per-sample feature, over active samples."""
    live = feed.parse_json_lines(tables.live_lines(spark, tables_dir)).where(is_active())
    drift = feature_drift(corpus(spark, tables_dir), live, SAMPLE_FEATURES)
    return drift.withColumnsRenamed({"n_before": "n_train", "n_after": "n_live"})
