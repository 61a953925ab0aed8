"""Channel statistics as aggregate expressions.

Spark's ``min``/``max`` rank NaN above every number and ``avg`` of a NaN is NaN,
while nulls are ignored; the summaries rely on exactly that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.schema import CHANNEL_GROUPS, CHANNELS


def summary_arrays(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """``min_values``, ``avg_values`` and ``max_values``: arrays with one element per channel."""
    return [
        F.array(*[F.min(c) for c in channels]).alias("min_values"),
        F.array(*[F.avg(c) for c in channels]).alias("avg_values"),
        F.array(*[F.max(c) for c in channels]).alias("max_values"),
    ]


def partial_summary(channels: Sequence[str] = CHANNELS) -> list[Column]:
    """Arrays from which ``merged_summary`` makes the summary of several sets of rows together."""
    parts = {"min_values": F.min, "sums": F.sum, "counts": F.count, "max_values": F.max}
    return [F.array(*[f(c) for c in channels]).alias(name) for name, f in parts.items()]


def merged_summary(n_channels: int = len(CHANNELS)) -> list[Column]:
    """The arrays of ``summary_arrays`` from rows of ``partial_summary``."""
    each = range(n_channels)
    means = [F.try_divide(F.sum(F.col("sums")[i]), F.sum(F.col("counts")[i])) for i in each]
    return [
        F.array(*[F.min(F.col("min_values")[i]) for i in each]).alias("min_values"),
        F.array(*means).alias("avg_values"),
        F.array(*[F.max(F.col("max_values")[i]) for i in each]).alias("max_values"),
    ]


def flatten_summary() -> list[Column]:
    """The 102 named statistics (``min_emg_0`` ...) read back from the three arrays, grouped per channel group."""
    index = {c: i for i, c in enumerate(CHANNELS)}
    cols = []
    for prefix, suffixes in CHANNEL_GROUPS:
        for stat in ("min", "avg", "max"):
            for s in suffixes:
                name = prefix + s
                cols.append(F.col(f"{stat}_values")[index[name]].alias(f"{stat}_{name}"))
    return cols
