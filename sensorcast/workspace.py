"""Where jobs keep what they write: models, corpora, stream checkpoints and result tables.

Everything lives below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir`` or the context's checkpoint directory). A
local session that names none gets a fresh local folder; on a cluster, where
executors would write to disks of their own, the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_DIR = "sensorcast"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, registering a local one only for a local session without any."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sensorcast-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fingerprint(text: str) -> str:
    """Short stable digest used to key outputs by their input location."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that later runs find again, e.g. a model registry entry."""
    return "/".join([shared_root(spark), PACKAGE_DIR, *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return "/".join([shared_root(spark), PACKAGE_DIR, "runs", job, uuid.uuid4().hex])
