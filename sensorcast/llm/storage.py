"""Intermediate tables in the cluster's shared folder.

A step whose result is used several times is written once and read back: later jobs don't repeat it, and a lost
executor costs nothing that was finished.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import sensorcast
from sensorcast import workspace


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df as Parquet below the shared folder and return it read back."""
    spark = df.sparkSession
    path = workspace.run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(df: DataFrame) -> None:
    """Delete a table that `stored` returned in this run and that nothing reads any more."""
    jvm = df.sparkSession._jvm
    for folder in {file.rpartition("/")[0] for file in df.inputFiles()}:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def share_import_path(spark: SparkSession) -> None:
    """Let Python workers find this package where the calling process found it.

    This serves local sessions started from any folder. Clusters get the package with --py-files or an installation.
    """
    root, settings = str(Path(sensorcast.__file__).parents[1]), spark.sparkContext.environment
    known = [p for p in settings.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        settings["PYTHONPATH"] = os.pathsep.join([*known, root])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a folder."""
    share_import_path(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
