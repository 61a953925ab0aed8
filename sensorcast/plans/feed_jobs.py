"""Batch jobs over the live feed table: parsing, quarantine, schema inference and distinct lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.timebuckets import utc_day
from sensorcast.sources import feed, tables


def parse_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines parsed into samples; arrays expand, blank and malformed lines give none."""
    return feed.parse_json_lines(tables.live_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that yield no sample, counted by reason per sender and UTC day."""
    bad = feed.bad_lines(tables.live_lines(spark, tables_dir))
    return bad.groupBy("sender", utc_day(F.col("received_at")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Per top-level field of the feed's objects, as written: ``field`` and ``data_type``.

    bigint if all values are integers, double if all are numbers, boolean if
    all are true or false, string otherwise. Nulls fit any type; a field
    without another value is a string.
    """
    text = feed.clean_text(F.col("value"))
    objects = feed.parse_elements(text, T.MapType(T.StringType(), T.VariantType()))
    fields = lines.select(F.explode(objects).alias("object")).select(F.explode("object").alias("field", "value"))
    kind = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    # Integers beyond a bigint are read as decimals of 19 digits or more; 1.0 as one of few.
    whole = (kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    number = whole | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    kinds = fields.select("field", whole.alias("whole"), number.alias("number"), (kind == "BOOLEAN").alias("boolean"), (kind == "VOID").alias("void"))
    known = kinds.groupBy("field").agg(*[F.bool_and(F.when(~F.col("void"), F.col(c))).alias(c) for c in ("whole", "number", "boolean")])
    data_type = F.when(F.col("whole"), "bigint").when(F.col("number"), "double").when(F.col("boolean"), "boolean").otherwise("string")
    return known.select("field", data_type.alias("data_type"))


def infer_sample_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names and types of the feed's samples, as stored with a model."""
    return infer_schema(tables.live_lines(spark, tables_dir))
