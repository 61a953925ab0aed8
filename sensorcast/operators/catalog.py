"""The landing catalogue: which file versions are recordings, which are current, which names are bad.

``sensor_files`` holds one row per landed file version. A path may land again
later under a new ``recording_id`` (a re-upload); the version in force of a
path is its latest ``landed_at``, ties to the larger ``recording_id``.
All operators here are aggregations keyed by path, name or digest, so a path
with very many versions is combined map-side and never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.predicates import is_active
from sensorcast.functions.rotations import is_recording, rotations_from_filename, speed_class

def version_order() -> F.Column:
    """Order of a path's versions: landed_at, then recording_id."""
    return F.struct("landed_at", "recording_id")

STATUS_NOT_RECORDING = "not_recording"
STATUS_BAD_NAME = "bad_name"
STATUS_SUPERSEDED = "superseded"
STATUS_CURRENT = "current"
BAD_NAME_REASON = "unreadable_rotations"


def with_rotations(files: DataFrame) -> DataFrame:
    """Adds ``is_recording``, ``rotations`` and ``label`` derived from ``file_name``."""
    return (
        files.withColumn("is_recording", is_recording(F.col("file_name")))
        .withColumn("rotations", rotations_from_filename(F.col("file_name")))
        .withColumn("label", speed_class(F.col("rotations")))
    )


def recording_files(files: DataFrame) -> DataFrame:
    """Rows whose ``file_name`` ends in ``.json``; other files are never recordings."""
    return files.where(is_recording(F.col("file_name")))


def latest_file_versions(files: DataFrame) -> DataFrame:
    """One row per exact ``file_path``: the version in force and how many versions landed."""
    latest = F.max_by(F.struct("recording_id", "file_name", "landed_at", "checksum"), version_order())
    return files.groupBy("file_path").agg(latest.alias("v"), F.count(F.lit(1)).alias("n_versions")).select(
        "file_path",
        F.col("v.recording_id").alias("recording_id"),
        F.col("v.file_name").alias("file_name"),
        F.col("v.landed_at").alias("landed_at"),
        F.col("v.checksum").alias("checksum"),
        "n_versions",
    )


def current_recordings(files: DataFrame) -> DataFrame:
    """Version in force of every ``.json`` path with a readable name: recording_id, file_path,
    file_name, landed_at, checksum, rotations, label."""
    current = latest_file_versions(recording_files(files)).drop("n_versions")
    return with_rotations(current).where(F.col("rotations").isNotNull()).drop("is_recording")


def labelled_recordings(files: DataFrame) -> DataFrame:
    """Every version of every ``.json`` file with a readable name: recording_id, file_path, rotations, label."""
    return (
        with_rotations(recording_files(files))
        .where(F.col("rotations").isNotNull())
        .select("recording_id", "file_path", "file_name", "landed_at", "rotations", "label")
    )


def bad_names(files: DataFrame) -> DataFrame:
    """Recording files whose stem is not a readable number, with a quarantine ``reason``."""
    return (
        with_rotations(recording_files(files))
        .where(F.col("rotations").isNull())
        .select("recording_id", "file_path", "file_name", "landed_at", F.lit(BAD_NAME_REASON).alias("reason"))
    )


def duplicate_file_contents(files: DataFrame) -> DataFrame:
    """Digests held by two or more catalogue rows; null digests never match."""
    return (
        files.where(F.col("checksum").isNotNull())
        .groupBy("checksum")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.countDistinct("file_path").alias("n_paths"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("n_files") >= 2)
    )


def line_counts(samples: DataFrame, distinct: bool) -> DataFrame:
    """Per recording: ``n_lines`` and ``n_active``; over distinct line numbers when ``distinct``."""
    rows = samples.select("recording_id", "line_no", is_active().alias("active"))
    if distinct:
        rows = rows.dropDuplicates(["recording_id", "line_no"])
    return rows.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("active")).alias("n_active")
    )


def recording_catalog(files: DataFrame, samples: DataFrame) -> DataFrame:
    """Every catalogue row with its parsed rotations, class, status, sample counts and copies elsewhere."""
    per_path = files.groupBy("file_path").agg(F.max(version_order()).alias("latest"))
    per_name = files.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_name"))
    per_name_path = files.groupBy("file_name", "file_path").agg(F.count(F.lit(1)).alias("n_name_path"))
    counts = line_counts(samples, distinct=True)
    status = (
        F.when(~F.col("is_recording"), STATUS_NOT_RECORDING)
        .when(F.col("rotations").isNull(), STATUS_BAD_NAME)
        .when(version_order() < F.col("latest"), STATUS_SUPERSEDED)
        .otherwise(STATUS_CURRENT)
    )
    return (
        with_rotations(files)
        .join(per_path, "file_path")
        .join(per_name, "file_name")
        .join(per_name_path, ["file_name", "file_path"])
        .join(counts, "recording_id", "left")
        .select(
            "recording_id",
            "file_path",
            "file_name",
            "is_recording",
            "rotations",
            "label",
            status.alias("status"),
            F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
            (F.col("n_name") - F.col("n_name_path")).cast("bigint").alias("n_copies"),
        )
    )
