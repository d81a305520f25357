"""Fuzzy matching within a small edit distance, using equi-joins with no false negatives.

Strings within the maximum distance always share a *signature* (blocking key) of one of two types:

- Deletion: both strings become equal after deleting at most that many characters from each. A string
  has many such signatures, but each has a bounded number of candidates regardless of reference size.
- Segment: if a string is split into k + 1 segments, k edits leave at least one intact. A string has
  few such signatures, but any number of strings may share one.

Long strings use segment signatures, unless a segment is so frequent that deletions are cheaper.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.frames import repartition_small_input
from rosterlake.operators.joins import skew_aware_join
from rosterlake.sinks.parquet import WriteResult
from rosterlake.storage.scratch import write_scratch

MAX_SHORT_TEXT_LENGTH = 64


def find_nearest_matches(
    queries: DataFrame,
    reference: DataFrame,
    max_distance: int = 2,
    short_text: int = MAX_SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Return `text`, `nearest` and `distance` for each query with a reference string within `max_distance`.

    Both inputs have one column of distinct strings and are scanned more than once. The Levenshtein
    distance counts insertions, deletions and substitutions of code points. Ties resolve to the first
    reference string in code point order.
    """
    queries, reference = (
        repartition_small_input(df.toDF("text"), "text") for df in (queries, reference)
    )
    length = F.length("text")
    reference_segments = _segment_signatures(
        reference.where(length > short_text), max_distance, slack=0
    )
    query_segments = _segment_signatures(
        queries.where(length > short_text - max_distance), max_distance, max_distance
    )
    n_deletions = F.pow(F.max(length), max_distance) / math.factorial(max_distance)
    segment_stats = reference_segments.groupBy("signature").agg(
        (F.count("*") > n_deletions).alias("is_crowded")
    )
    hot_segments = write_scratch(
        segment_stats.where("is_crowded").select("signature"), "crowded-pieces"
    )

    index = _build_signatures(
        reference.where(length <= short_text),
        reference_segments,
        hot_segments,
        max_distance,
    )
    short_queries = queries.where(length <= short_text + max_distance)
    probes = _build_signatures(
        short_queries, query_segments, hot_segments, max_distance
    ).drop("variant")

    # Reference strings that differ only in the deleted characters are interchangeable, so keep only the
    # first. This aggregation and the join share one shuffle.
    index = (
        index.repartition("signature")
        .groupBy("signature", "variant")
        .agg(F.min("text").alias("nearest"))
    )
    # Prevent a broadcast join: Spark's size estimate ignores the fan-out from exploding signatures.
    candidates = probes.join(index.hint("merge"), "signature")
    distance = F.levenshtein("text", "nearest", max_distance).alias("distance")
    matches = candidates.select("text", distance, "nearest").where(
        F.col("distance") >= 0
    )
    best_matches = matches.groupBy("text").agg(
        F.min(F.struct("distance", "nearest")).alias("best")
    )
    return best_matches.select("text", "best.nearest", "best.distance")


def _build_signatures(
    texts: DataFrame, segments: DataFrame, hot_segments: WriteResult, max_distance: int
) -> DataFrame:
    """Return deletion signatures for the short `texts` and strings with a hot segment, plus all other `segments`."""
    if hot_segments.n_rows:
        hot_rows = skew_aware_join(
            segments, hot_segments.read(), "signature", how="left_semi"
        )
        texts = texts.union(
            repartition_small_input(hot_rows.select("text").distinct(), "text")
        )
        segments = skew_aware_join(
            segments, hot_segments.read(), "signature", how="left_anti"
        )
    return _deletion_signatures(texts, max_distance).unionByName(
        segments.withColumn("variant", F.xxhash64("text"))
    )


def _deletion_signatures(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Generate a `signature` per deletion of up to `max_deletions` characters; `variant` identifies the positions."""
    variants = texts.withColumns(
        {"rest": F.col("text"), "at": F.lit(1), "variant": F.lit(0)}
    )
    for _ in range(max_deletions):
        # Positions are non-decreasing to avoid duplicate combinations; the position past the end is a no-op.
        position = F.explode(F.sequence("at", F.length("rest") + 1)).alias("at")
        is_deletion = F.col("at") <= F.length("rest")
        variants = variants.select("text", "rest", "variant", position).withColumns(
            {
                "rest": F.overlay("rest", F.lit(""), "at", 1),
                "variant": F.when(is_deletion, F.xxhash64("variant", "at")).otherwise(
                    F.col("variant")
                ),
            }
        )
    return variants.select(F.xxhash64("rest").alias("signature"), "variant", "text")


def _segment_signatures(texts: DataFrame, max_distance: int, slack: int) -> DataFrame:
    """Generate a `signature` per segment, letting string length and segment offset vary by up to `slack`."""

    def explode_range(low: int, high: int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high)))

    combinations = (
        texts.withColumn("growth", explode_range(-slack, slack))
        .withColumn("length", F.length("text") + F.col("growth"))
        .withColumn("piece", explode_range(0, max_distance))
        .withColumn("shift", explode_range(-slack, slack))
    )
    segment_length = F.floor(F.col("length") / (max_distance + 1)).cast("int")
    segment = F.substr(
        "text", F.col("piece") * segment_length + F.col("shift") + 1, segment_length
    )
    return combinations.select(
        F.xxhash64("length", "piece", segment).alias("signature"), "text"
    )
