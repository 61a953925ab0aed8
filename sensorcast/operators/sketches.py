"""Approximate statistics that stay cheap at any scale: mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.predicates import is_missing
from sensorcast.schema import SAMPLE_FEATURES

# Quantile sketch accuracy: rank error at most n / accuracy (0.1% of n).
PERCENTILE_ACCURACY = 1000


def approx_percentiles(
    labelled: DataFrame,
    features: Sequence[str] = SAMPLE_FEATURES,
    quantiles: Sequence[float] = (0.05, 0.5, 0.95),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Per label and feature: exact ``n`` and approximate percentiles over the numeric values.

    One aggregation per label with one sketch per feature; sketches merge
    map-side, so a dominant class costs no more than a small one.
    """
    aggs = []
    for i, c in enumerate(features):
        numeric = F.when(~is_missing(c), F.col(c))
        aggs += [
            F.count(numeric).alias(f"n_{i}"),
            F.percentile_approx(numeric, list(quantiles), accuracy).alias(f"q_{i}"),
        ]
    wide = labelled.groupBy("label").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n_{i}").alias("n"),
                *[F.col(f"q_{i}")[j].alias(f"p{int(round(q * 100)):02d}") for j, q in enumerate(quantiles)],
            )
            for i, c in enumerate(features)
        ]
    )
    return wide.select("label", F.inline(rows)).where(F.col("n") > 0)
