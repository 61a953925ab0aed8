"""Saving and loading tuned models together with their preset, label order and input schema.

A model folder holds ``model`` (the Spark ML model) and ``metadata`` (one JSON
row written by Spark, so any shared file system works). Loading checks the
preset, so a per-recording model is never used to score samples or vice versa.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from sensorcast import workspace
from sensorcast.schema import Preset, preset as preset_named


@dataclass
class SavedModel:
    """A tuned model (the refitted best chain) and what is stored with it."""

    model: PipelineModel
    preset: Preset
    labels: list[str]
    schema: T.StructType
    report: dict


def save_model(spark: SparkSession, saved: SavedModel, path: str) -> None:
    """Writes the model and its metadata below ``path``, overwriting an earlier model there."""
    saved.model.write().overwrite().save(f"{path}/model")
    meta = {
        "preset": saved.preset.name,
        "labels": json.dumps(saved.labels),
        "schema": saved.schema.json(),
        "report": json.dumps(saved.report, default=str),
    }
    spark.createDataFrame([meta]).coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """The metadata stored at ``path``, or None when no model was saved there."""
    try:
        rows = spark.read.json(f"{path}/metadata").collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def load_model(spark: SparkSession, path: str, expected_preset: str) -> SavedModel:
    """Loads the model at ``path``; raises ``ValueError`` when it was saved under another preset."""
    meta = read_metadata(spark, path)
    if meta is None:
        raise ValueError(f"no model saved at {path}")
    if meta["preset"] != expected_preset:
        raise ValueError(f"model at {path} was saved under preset {meta['preset']!r}, not {expected_preset!r}")
    return SavedModel(
        model=PipelineModel.load(f"{path}/model"),
        preset=preset_named(meta["preset"]),
        labels=json.loads(meta["labels"]),
        schema=T.StructType.fromJson(json.loads(meta["schema"])),
        report=json.loads(meta["report"]),
    )


def registry_path(spark: SparkSession, tables_dir: str, preset_name: str) -> str:
    """Where the model trained from the tables below ``tables_dir`` under ``preset_name`` is kept."""
    return workspace.stable_dir(spark, "models", workspace.fingerprint(tables_dir.rstrip("/")), preset_name)
