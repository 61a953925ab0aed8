"""How far two sets of samples have moved apart, feature by feature.

The distance is the largest difference between the two cumulative distributions (Kolmogorov-Smirnov). Each side is
reduced to quantile sketches, which tasks build on their own and Spark merges, so no values are sorted or moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quantiles kept of each feature, and the accuracy of their ranks. Together they shift a distance by 0.0012 at most.
STEPS, ACCURACY = 1000, 10_000


def quantiles(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: n (values that are neither null nor NaN) and STEPS + 1 quantiles from least to largest."""
    # Adding zero makes -0.0 equal 0.
    values = samples.select(*(F.when(~F.isnan(c), F.col(c) + F.lit(0.0)).alias(c) for c in features))
    shares = [i / STEPS for i in range(STEPS + 1)]
    sketches = values.agg(*(F.struct(F.count(c).alias("n"), F.percentile_approx(c, shares, ACCURACY).alias("q")).alias(c) for c in features))
    return sketches.select(F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c)["n"].alias("n"), F.col(c)["q"].alias("q")) for c in features))))


def feature_drift(before: DataFrame, after: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: n_before, n_after and distance (0 to 1, null if a side has no values)."""
    a = quantiles(before, features).select("feature", F.col("n").alias("n_before"), F.col("q").alias("a"))
    b = quantiles(after, features).select("feature", F.col("n").alias("n_after"), F.col("q").alias("b"))
    distance = F.expr(f"""
        array_max(transform(array_union(a, b), x -> abs(size(filter(a, v -> v <= x)) - size(filter(b, v -> v <= x))))) / {STEPS + 1}D""")
    return a.join(b, "feature").select("feature", "n_before", "n_after", F.when((F.col("n_before") > 0) & (F.col("n_after") > 0), distance).alias("distance"))
