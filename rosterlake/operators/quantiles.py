"""Exact quantiles per key."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.windows import SlicedWindow, sum_preceding, sum_over_key


def exact_quantiles(
    rows: DataFrame, key: str, value: str, **probabilities: Fraction
) -> DataFrame:
    """Return `n_values` per key and, for each named probability q, the value at rank ceil(q * n).

    Null values are ignored. Only distinct values are sorted, and hot keys are sorted in multiple slices.
    """
    rows = rows.dropna(subset=value)
    count = F.col("count")
    ranked = SlicedWindow(rows, key, [value]).apply(
        rows.groupBy(key, value).count(),
        n_below=sum_preceding(count),
        n_values=sum_over_key(count),
    )
    cumulative_count = F.col("n_below") + count
    quantiles = (
        F.min(
            F.when(
                cumulative_count * q.denominator >= F.col("n_values") * q.numerator,
                F.col(value),
            )
        ).alias(name)
        for name, q in probabilities.items()
    )
    return ranked.groupBy(key).agg(F.sum(count).alias("n_values"), *quantiles)
