"""Sample-level cleaning and quality operators over ``raw_samples``-shaped DataFrames.

A repeated row is an exact copy of its first reading, so de-duplication keeps
any one row per ``(recording_id, line_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.functions.predicates import count_missing, is_active, is_complete
from sensorcast.schema import CHANNELS, SAMPLE_FEATURES

SAMPLE_KEY = ["recording_id", "line_no"]

# Line numbers per block when ordering the lines of a recording; bounds the rows one window task sorts.
LINES_PER_BLOCK = 1 << 16

# Parts into which every recording is dealt when samples meet the catalogue.
PARTS = 32


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """One row per ``(recording_id, line_no)``; values are kept exactly (null, NaN, -0.0)."""
    return samples.dropDuplicates(SAMPLE_KEY)


def join_recordings(samples: DataFrame, recordings: DataFrame, distinct: bool = False) -> DataFrame:
    """Samples with the columns of their recording (one row per ``recording_id``); others are dropped.

    Each recording is dealt into ``PARTS`` parts by line number, and the few
    catalogue rows are repeated for them, so a recording that holds a large
    share of all samples is joined and de-duplicated by many tasks. With
    ``distinct``, copies of a line are removed while rows hold only
    fixed-width columns, in the same shuffle.
    """
    parts = recordings.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = samples.withColumn("part", F.pmod("line_no", F.lit(PARTS)).cast("int"))
    if distinct:
        rows = rows.join(parts.select("recording_id", "part"), ["recording_id", "part"], "left_semi").dropDuplicates([*SAMPLE_KEY, "part"])
    return rows.join(parts, ["recording_id", "part"]).drop("part")


def filter_active(samples: DataFrame) -> DataFrame:
    """Rows taken while the device was moving."""
    return samples.where(is_active())


def select_features(samples: DataFrame, features: Sequence[str] = SAMPLE_FEATURES) -> DataFrame:
    """``recording_id``, ``line_no`` and the model's features in order, values unchanged."""
    return samples.select(*SAMPLE_KEY, *features)


def incomplete_samples(samples: DataFrame, features: Sequence[str] = SAMPLE_FEATURES) -> DataFrame:
    """Active rows with at least one feature null or NaN, and how many are missing."""
    return (
        filter_active(samples)
        .select(*SAMPLE_KEY, count_missing(features).alias("n_missing"))
        .where(F.col("n_missing") > 0)
    )


def complete_samples(samples: DataFrame, features: Sequence[str] = SAMPLE_FEATURES) -> DataFrame:
    """Rows whose features are all present and numbers."""
    return samples.where(is_complete(features))


def channel_quality_profile(samples: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per channel: rows, nulls, NaNs, zeros and the range of the numeric values.

    One wide ungrouped aggregate (a single pass with map-side partial
    aggregation), turned into one row per channel afterwards.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(channels):
        col = F.col(c)
        numeric = F.when(~F.isnan(col), col)
        aggs += [
            F.count_if(col.isNull()).alias(f"null_{i}"),
            F.count_if(F.isnan(col)).alias(f"nan_{i}"),
            F.count_if(col == F.lit(0.0)).alias(f"zero_{i}"),
            F.min(numeric).alias(f"min_{i}"),
            F.max(numeric).alias(f"max_{i}"),
        ]
    wide = samples.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"null_{i}").alias("n_null"),
                F.col(f"nan_{i}").alias("n_nan"),
                F.col(f"zero_{i}").alias("n_zero"),
                F.col(f"min_{i}").alias("min_value"),
                F.col(f"max_{i}").alias("max_value"),
            )
            for i, c in enumerate(channels)
        ]
    )
    return wide.select(F.inline(rows))


def active_share_per_recording(samples: DataFrame) -> DataFrame:
    """Per recording over distinct lines: lines, active lines, their share and whether it was idle throughout."""
    rows = samples.select(*SAMPLE_KEY, is_active().alias("active")).dropDuplicates(SAMPLE_KEY)
    return (
        rows.groupBy("recording_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("active").alias("n_active"))
        .select(
            "recording_id",
            "n_lines",
            "n_active",
            (F.col("n_active") / F.col("n_lines")).cast("double").alias("active_share"),
            (F.col("n_active") == 0).alias("idle_throughout"),
        )
    )


def clock_glitches(samples: DataFrame) -> DataFrame:
    """Backward jumps of the device clock along the line order of each recording.

    Lines are ordered within blocks of ``LINES_PER_BLOCK`` line numbers, so
    one window task never sorts more than one block of one recording, however
    long the recording. The step into each block is then taken from the last
    timed line of the preceding block. Exact copies of a line compare equal
    and are counted once.
    """
    timed = samples.where(F.col("recorded_at").isNotNull()).select(
        "recording_id",
        "line_no",
        F.unix_micros("recorded_at").alias("t"),
        F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"),
    )
    in_block = Window.partitionBy("recording_id", "block").orderBy("line_no")
    stepped = timed.select(
        "recording_id",
        "block",
        "line_no",
        "t",
        F.lag("line_no").over(in_block).alias("prev_line"),
        F.lag("t").over(in_block).alias("prev_t"),
    ).where(F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line_no")))
    back = F.col("prev_t") - F.col("t")
    blocks = stepped.groupBy("recording_id", "block").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.count_if(back > 0).alias("n_glitches"),
        F.max(F.when(back > 0, back)).alias("max_back"),
        F.min_by("t", "line_no").alias("first_t"),
        F.max_by("t", "line_no").alias("last_t"),
    )
    across = Window.partitionBy("recording_id").orderBy("block")
    joined = blocks.withColumn("prev_block_t", F.lag("last_t").over(across))
    boundary = F.col("prev_block_t") - F.col("first_t")
    return (
        joined.groupBy("recording_id")
        .agg(
            F.sum("n_timed").alias("n_timed"),
            (F.sum("n_glitches") + F.count_if(boundary > 0)).alias("n_glitches"),
            F.greatest(F.max("max_back"), F.max(F.when(boundary > 0, boundary))).alias("max_back_us"),
        )
        .where(F.col("n_timed") >= 2)
        .select(
            "recording_id",
            F.col("n_timed").cast("bigint").alias("n_timed"),
            F.col("n_glitches").cast("bigint").alias("n_glitches"),
            F.coalesce("max_back_us", F.lit(0)).cast("bigint").alias("max_back_us"),
        )
    )
