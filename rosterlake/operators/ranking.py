"""Top-N rows per key, including ties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.joins import skew_aware_join


def top_n_per_group(
    df: DataFrame, key: str, value: str, places: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `places` rows per key by `value`, including ties, with a 1-based rank in `rank_col`.

    A plain rank would shuffle all of a key's ties to one task. Instead, each task emits at most `places`
    values per key, and the top values are joined back. Null keys form a group; null values are dropped.
    """
    df = df.dropna(subset=value)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(value)))
    top_rows = df.select(key, value, row_number.alias(rank_col)).where(
        F.col(rank_col) <= places
    )
    join_key = F.struct(key, value).alias("_entry")
    top_values = (
        top_rows.groupBy(key, value)
        .agg(F.min(rank_col).alias(rank_col))
        .select(join_key, rank_col)
    )
    return skew_aware_join(
        df.select("*", join_key), top_values, "_entry", how="inner"
    ).drop("_entry")
