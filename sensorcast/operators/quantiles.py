"""Exact percentiles from counts, without ordering a group's values in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    condition = F.lit(True)
    for k in keys:
        condition = condition & left[k].eqNullSafe(right[k])
    return condition


def exact_percentiles(counts: DataFrame, keys: Sequence[str], value: str, n: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group of ``keys``: one column for each of ``percents`` (name to whole percent).

    ``counts`` says ``n`` times how often the BIGINT ``value`` occurs; a value may
    have several rows, and key columns may be null. A percentile is the smallest
    occurring value that at least that share of the group doesn't exceed.

    Values are found 16 bits at a time from the top. Each step adds up the
    counts of one more digit below the part already known, so a window never
    orders more than 65,536 rows, whatever the size of the group.
    """
    keys = list(keys)
    wanted = F.explode(F.create_map(*[F.lit(x) for pair in percents.items() for x in pair])).alias("name", "percent")
    totals = counts.groupBy(*keys).agg(F.sum(n).alias("total"))
    found = totals.select(*keys, "total", wanted).select(*keys, "name", F.expr("(total * percent + 99) div 100").alias("rank"), F.lit(None).cast("bigint").alias("prefix"))
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright(value, shift)
        # The topmost digit has nothing known above it.
        above = F.shiftright(value, shift + DIGIT_BITS) if shift + DIGIT_BITS < 64 else F.lit(None).cast("bigint")
        digits = counts.groupBy(*keys, above.alias("prefix"), digit.alias("digit")).agg(F.sum(n).alias("n_digit"))
        up_to = Window.partitionBy(*keys, "prefix").orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        digits = digits.withColumn("last", F.sum("n_digit").over(up_to))
        at = found.join(digits, _same(found, digits, [*keys, "prefix"]) & (found["rank"] <= digits["last"]) & (found["rank"] > digits["last"] - digits["n_digit"]))
        found = at.select(*[found[k] for k in keys], found["name"], (found["rank"] - digits["last"] + digits["n_digit"]).alias("rank"), digits["digit"].alias("prefix"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == name, F.col("prefix"))).alias(name) for name in percents])
