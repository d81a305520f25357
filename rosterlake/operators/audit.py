"""Row counts, previews and dataset reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.hashing import fingerprint

PREVIEW_ROWS = 20


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, recording each one's name in `label_col`. Missing columns are null."""
    labeled = (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )


def count_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of `stage` and `n_rows` for each named DataFrame."""
    counts = {name: df.agg(F.count("*").alias("n_rows")) for name, df in stages.items()}
    return union_with_label(counts, "stage")


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return `n` arbitrary rows or, with `order_by`, the first `n` and their `position`. Avoids a full sort."""
    if not order_by:
        return df.limit(n)
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def compare_rows(expected: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the expected, actual, missing and extra row counts for each `target`.

    Rows are compared on all columns of `expected` with null-safe equality, and duplicates count. All
    targets share one shuffle, which carries only row fingerprints and their counts.
    """
    dfs = [expected, *targets.values()]
    combined = union_with_label(
        {str(n): df.select(expected.columns) for n, df in enumerate(dfs)}, "_side"
    )
    fingerprint_counts = combined.groupBy(*fingerprint(*expected.columns)).agg(
        *(
            F.count_if(F.col("_side") == str(n)).alias(f"_in_{n}")
            for n in range(len(dfs))
        )
    )
    summaries = []
    for n, target in enumerate(targets, start=1):
        n_expected = F.col("_in_0")
        n_actual = F.col(f"_in_{n}")
        counts = {
            "n_expected": n_expected,
            "n_actual": n_actual,
            "n_missing": F.greatest(n_expected - n_actual, F.lit(0)),
            "n_extra": F.greatest(n_actual - n_expected, F.lit(0)),
        }
        totals = (
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        )
        summaries.append(F.struct(F.lit(target).alias("target"), *totals))
    return fingerprint_counts.agg(F.array(*summaries).alias("targets")).select(
        F.inline("targets")
    )
