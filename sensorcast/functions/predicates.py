"""Row predicates on samples."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.schema import ACTIVITY_CHANNEL


def is_active(col: str = ACTIVITY_CHANNEL) -> Column:
    """The device was moving: the activity channel is present and not zero (``-0.0`` is zero, NaN is kept)."""
    c = F.col(col)
    return c.isNotNull() & (c != F.lit(0.0))


def is_missing(col: str) -> Column:
    """The value is null or NaN."""
    c = F.col(col)
    return c.isNull() | F.isnan(c)


def is_complete(cols: Iterable[str]) -> Column:
    """Every listed value is present and a number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c)
    return cond


def count_missing(cols: Iterable[str]) -> Column:
    """How many of the listed values are null or NaN, as INT."""
    total = F.lit(0)
    for c in cols:
        total = total + is_missing(c).cast("int")
    return total.cast("int")


def stand_in_prediction(col: str = "emg_0") -> Column:
    """Rule-made class index used where a fitted model is not needed: ``emg_0`` modulo 3, non-negative.

    Null when ``emg_0`` is null or NaN.
    """
    c = F.col(col)
    # Adding 0.0 turns a -0.0 remainder into 0.0.
    return F.when(~is_missing(col), (F.pmod(c, F.lit(3.0)) + F.lit(0.0)).cast("double"))
