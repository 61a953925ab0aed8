"""Rotation counts and speed classes read from file names, including odd names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sensorcast.functions.rotations import rotations_from_filename, speed_class

CASES = [
    ("0950.json", Decimal("950")),
    ("1e4.json", Decimal("10000")),
    (" 5120.json", Decimal("5120")),
    ("5120 .json", Decimal("5120")),
    ("4_334.json", Decimal("4334")),
    ("7000.00.json", Decimal("7000")),
    ("4334.5.json", Decimal("4334.5")),
    ("-300.json", Decimal("-300")),
    ("٤٣٣٤.json", Decimal("4334")),
    ("abc.json", None),
    (".json", None),
    ("r5000.json", None),
    ("take-2.json", None),
    ("4__334.json", None),
    ("_1.json", None),
    ("Infinity.json", None),
    ("NaN.json", None),
    ("4334.JSON", None),
    ("4334.json.bak", None),
    ("notes.txt", None),
]


def test_rotations_from_filename(spark):
    df = spark.createDataFrame([(n,) for n, _ in CASES], "file_name string")
    got = {r.file_name: r.r for r in df.select("file_name", rotations_from_filename(F.col("file_name")).alias("r")).collect()}
    for name, expected in CASES:
        assert got[name] == expected, name


def test_class_bounds(spark):
    rows = [(Decimal(x),) for x in ("3999", "3999.5", "4000", "4334", "6999", "7000", "-300")] + [(None,)]
    df = spark.createDataFrame(rows, "r decimal(18,6)")
    labels = [r.label for r in df.select(speed_class(F.col("r")).alias("label")).collect()]
    assert labels == ["slow", "slow", "medium", "medium", "medium", "fast", "slow", None]
