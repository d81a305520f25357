"""Deterministic sampling and frequent-value detection for large datasets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.hashing import hash_bucket

# Hash buckets per potentially frequent value. More buckets mean fewer false-positive candidates.
BUCKETS_PER_CANDIDATE = 32


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` random rows per group, or all if it has fewer, adding the group size as `n_population`.

    The sample depends only on the unique `id_col` and the seed, not on the physical data layout.
    Spark applies the limit within each task first, so at most `size` rows per group and task are
    shuffled.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.xxhash64(F.lit(seed), id_col), id_col
    )
    sampled = df.withColumn("_ticket", F.row_number().over(window)).where(
        F.col("_ticket") <= size
    )
    group_sizes = df.groupBy(F.col(group_col).alias("_group")).agg(
        F.count("*").alias("n_population")
    )
    same_group = F.col(group_col).eqNullSafe(F.col("_group"))
    return sampled.join(group_sizes, same_group).select(*df.columns, "n_population")


def find_frequent_values(
    df: DataFrame, keys: Mapping[str, Column], min_share: float
) -> DataFrame:
    """Return `key_column`, `key_value` (as a string) and `count` for values in at least `min_share` of rows.

    The first pass counts rows in a fixed number of hash buckets. A frequent value must fall in a frequent
    bucket, and each key has at most 1 / `min_share` of those. The second pass counts values only in those
    buckets, so most rare values are never shuffled. Null counts as a value.
    """
    key_value_pairs = (
        F.struct(F.lit(name).alias("key_column"), key.cast("string").alias("key_value"))
        for name, key in keys.items()
    )
    bucket = hash_bucket(int(BUCKETS_PER_CANDIDATE / min_share), "key_value")
    unpivoted = df.select(F.inline(F.array(*key_value_pairs))).withColumn(
        "bucket", bucket
    )
    min_count = F.sum("count").over(Window.partitionBy("key_column")) * min_share
    is_frequent = F.col("count") >= F.col("min_count")
    bucket_counts = (
        unpivoted.groupBy("key_column", "bucket")
        .count()
        .withColumn("min_count", min_count)
    )
    frequent_buckets = F.broadcast(bucket_counts.where(is_frequent).drop("count"))
    candidates = unpivoted.join(frequent_buckets, ["key_column", "bucket"])
    value_counts = candidates.groupBy("key_column", "key_value", "min_count").count()
    return value_counts.where(is_frequent).drop("min_count")
