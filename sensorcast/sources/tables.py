"""Readers for the three tables the jobs start from.

``sensor_files``: one row per landed file version (recording_id, file_path,
file_name, landed_at, size_bytes, checksum).
``raw_samples``: one row per JSON line read from a file (recording_id, line_no,
recorded_at and the 34 channels).
``live_lines``: the live feed, one row per received text line (received_at,
sender, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.schema import CHANNELS

SENSOR_FILES = "sensor_files"
RAW_SAMPLES = "raw_samples"
LIVE_LINES = "live_lines"

LIVE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("sender", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SENSOR_FILES)


def raw_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_SAMPLES)


def live_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LIVE_LINES)


def live_lines_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, with_position: bool = False) -> DataFrame:
    """The live feed as a stream of ``live_lines*.parquet`` in ``tables_dir``, each a file or a folder of part files.

    ``with_position`` adds ``file`` (its time and path, in order of arrival) and
    ``row_index``, the place of a line in its file.
    """
    reader = spark.readStream.schema(LIVE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(f"{tables_dir.rstrip('/')}/{LIVE_LINES}*.parquet")
    if not with_position:
        return lines
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file")
    return lines.select("*", file, F.col("_metadata.row_index").alias("row_index"))


SAMPLE_COLUMNS = ("recording_id", "line_no", "recorded_at", *CHANNELS)
