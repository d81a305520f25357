"""Replay stored records as a stream in incremental batches, for backfills and testing."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.sources.arrivals import MAX_BATCH_BYTES, create_file_stream_reader
from rosterlake.storage.folders import Folder
from rosterlake.storage.scratch import create_scratch_folder

DEFAULT_NUM_BATCHES = 3


def split_at(
    df: DataFrame, order_col: Column, split_points: Sequence
) -> list[DataFrame]:
    """Split `df` into ascending ranges of the non-null `order_col`. Each split point starts a new range."""
    splits = []
    for lower, upper in pairwise([None, *split_points, None]):
        split_df = df if lower is None else df.where(order_col >= lower)
        splits.append(split_df if upper is None else split_df.where(order_col < upper))
    return splits


def compute_split_points(
    df: DataFrame, order_col: Column, n: int = DEFAULT_NUM_BATCHES
) -> list[int]:
    """Return the quantiles of a non-null numeric column that split `df` into `n` roughly equal parts."""
    probabilities = [index / n for index in range(1, n)]
    return df.agg(F.percentile_approx(order_col, probabilities, 100)).first()[0] or [
        0
    ] * len(probabilities)


def replay(
    df: DataFrame, order_col: Column | None = None, n: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Yield a stream over `df` `n` times, making one more batch available each time.

    Batches follow the numeric `order_col` in ascending order, or are unordered if it is omitted. All are
    written in one pass, then moved one at a time into the stream's source folder.
    """
    spark = df.sparkSession
    if order_col is None:
        batch_index = F.pmod(F.xxhash64("*"), F.lit(n))
    else:
        batch_index = sum(
            (
                (order_col >= point).cast("int")
                for point in compute_split_points(df, order_col, n)
            ),
            F.lit(0),
        )
    root = create_scratch_folder(spark, "replay")
    staging = Folder(spark, f"{root}/waiting")
    source = Folder(spark, f"{root}/inbox")
    df.withColumn("instalment", batch_index).write.partitionBy("instalment").parquet(
        staging.uri
    )
    source.create()
    # Files within a batch are unordered, so an ordered replay must read them in a single micro-batch.
    max_batch_bytes = MAX_BATCH_BYTES if order_col is None else None
    stream = create_file_stream_reader(spark, df.schema, max_batch_bytes).parquet(
        source.uri, recursiveFileLookup=True
    )
    staged_partitions = staging.names()
    for partition in (f"instalment={index}" for index in range(n)):
        if partition in staged_partitions:
            staging.move_child(partition, source)
        yield stream
