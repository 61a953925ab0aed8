"""Reading the live feed: one text line per received message.

A good line is, after surrounding white space and one leading byte-order mark
are removed, a JSON object (one sample) or a JSON array of objects (a burst,
one sample per element). Everything else - blank lines, header text, truncated
JSON, bare values - yields no sample and is quarantined with a reason.

Channel fields are read as doubles: an absent, null or non-number field is
null, while NaN written as a number stays NaN. Works on batch and streaming
DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorcast.functions.text import strip_line
from sensorcast.schema import CHANNELS

REASON_BLANK = "blank"
REASON_NOT_JSON = "not_json"

# Quoted spellings in channel fields that Spark's JSON reader would otherwise turn into special doubles.
_QUOTED_SPECIAL_NUMBER = rf'("(?:{"|".join(CHANNELS)})"\s*:\s*)"[+-]?(?:NaN|Infinity|INF|Inf)"'
_MAY_HOLD_QUOTED_SPECIAL_NUMBER = r'"[+-]?(?:NaN|Inf|INF)'
_STRICT = {"allowSingleQuotes": "false"}

SAMPLE_ELEMENT = T.StructType(
    [
        T.StructField("label", T.VariantType(), True),
        T.StructField("timestamp", T.LongType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in CHANNELS],
    ]
)


def clean_text(value: Column) -> Column:
    """The line without surrounding white space and leading byte-order mark; most lines have neither."""
    return F.when(value.startswith("{") & value.endswith("}"), value).otherwise(strip_line(value))


def parse_elements(text: Column, element: T.DataType) -> Column:
    """Array with the objects of a good line; null for a line that is not one object or array of objects.

    The text is read inside brackets of its own, so text after the JSON value
    is an error or gives a second element. Each line is read once: the lambda
    binds what was read before it is looked at.
    """
    is_object = text.startswith("{")
    wrapped = F.when(is_object, F.concat(F.lit("[["), text, F.lit("]]"))).when(text.startswith("["), F.concat(F.lit("["), text, F.lit("]")))
    read = F.from_json(wrapped, T.ArrayType(T.ArrayType(element)), _STRICT)

    def objects(values: Column) -> Column:
        good = (F.size(values) == 1) & F.forall(values[0], lambda o: o.isNotNull()) & (~is_object | (F.size(values[0]) == 1))
        return F.when(good, values[0])

    return F.transform(F.array(read), objects)[0]


def parse_samples(text: Column) -> Column:
    """Array of sample structs for a good line; null for a line that is not an object or array of objects."""
    unquoted = F.regexp_replace(text, _QUOTED_SPECIAL_NUMBER, "$1null")
    return parse_elements(F.when(text.rlike(_MAY_HOLD_QUOTED_SPECIAL_NUMBER), unquoted).otherwise(text), SAMPLE_ELEMENT)


def with_parsed(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (cleaned line), ``samples`` (array or null), ``n_samples`` and ``bad_reason``; parsed lines stay as they are."""
    if "samples" in lines.columns:
        return lines
    text = clean_text(F.col("value"))
    return (
        lines.withColumn("text", text)
        .withColumn("samples", parse_samples(F.col("text")))
        .withColumn("n_samples", F.coalesce(F.size("samples"), F.lit(0)))
        .withColumn(
            "bad_reason",
            F.when(F.col("samples").isNotNull(), F.lit(None).cast("string"))
            .when(F.length("text") == 0, F.lit(REASON_BLANK))
            .otherwise(F.lit(REASON_NOT_JSON)),
        )
    )


def string_label(variant: Column) -> Column:
    """The ``label`` field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"), F.variant_get(variant, "$", "string"))


def explode_samples(parsed: DataFrame, keep: tuple[str, ...] = ("received_at", "sender")) -> DataFrame:
    """One row per sample of the good lines: the ``keep`` columns, ``position`` (1-based), ``label``,
    ``device_ts`` and the 34 channels."""
    # Fields are taken from each sample before the rows are made: taken afterwards, Spark would parse the line for each field.
    fields = F.transform(
        "samples",
        lambda s, i: F.struct(
            (i + 1).cast("int").alias("position"), string_label(s["label"]).alias("label"), s["timestamp"].alias("device_ts"), *[s[c].alias(c) for c in CHANNELS]
        ),
    )
    return parsed.select(*keep, F.inline(fields))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Samples of the feed: received_at, sender, label and the 34 channels; bad lines give none."""
    return explode_samples(with_parsed(lines)).select("received_at", "sender", "label", *CHANNELS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no sample, with ``reason`` ``blank`` or ``not_json``."""
    return (
        with_parsed(lines)
        .where(F.col("bad_reason").isNotNull())
        .select("received_at", "sender", "value", F.col("bad_reason").alias("reason"))
    )
