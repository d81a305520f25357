"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration relabels every node with the lowest-hash node found to be reachable from it, whose hash
is no higher than that of any neighbour. This removes a constant fraction of the nodes regardless of
the graph's shape, so even a long chain converges in a logarithmic number of progressively cheaper
iterations. Contraction stops when no edges remain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.joins import skew_aware_join
from rosterlake.sinks.parquet import WriteResult
from rosterlake.storage.scratch import materialize, write_scratch


def connected_components_by_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Run `connected_components`, linking values of `node_col` that share a non-null `key`.

    Each key's nodes are linked to its minimum node, so a key with n nodes produces n - 1 edges.
    """
    df = df.select(node_col, key).dropna()
    node_bounds = df.groupBy(key).agg(
        F.min(node_col).alias("_hub"), F.max(node_col).alias("_other")
    )
    shared_keys = materialize(
        node_bounds.where(F.col("_hub") != F.col("_other")).drop("_other"),
        "shared-keys",
    )
    return connected_components(
        skew_aware_join(df, shared_keys, key, how="inner").select(node_col, "_hub")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node linked to another in the two-column `edges`.

    Each component is labelled with one of its nodes. Every iteration is checkpointed to the shared
    scratch directory, so losing an executor only recomputes the current iteration.
    """
    remaining_edges = _checkpoint_edges(edges.toDF("a", "b"))
    label_maps = []
    while remaining_edges.n_rows:
        label_map = materialize(
            _select_component_labels(remaining_edges.read(), seed=len(label_maps)),
            "moves",
        )
        remaining_edges = _checkpoint_edges(
            _relabel_nodes(
                _relabel_nodes(remaining_edges.read(), "a", label_map), "b", label_map
            )
        )
        label_maps.append(label_map)

    labels = (
        label_maps.pop()
        if label_maps
        else remaining_edges.read().toDF("node", "component")
    )
    for label_map in reversed(label_maps):
        labels = materialize(
            _relabel_nodes(label_map, "component", labels), "components"
        )
    return labels


def min_reachable_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each node in a batch of edges. Nodes are indexed from 0."""
    parents = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents


def _checkpoint_edges(edges: DataFrame) -> WriteResult:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return write_scratch(
        canonical_edges.where(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _select_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ),
    )
    candidates = ranked.mapInArrow(
        _propose_component_labels,
        ranked.select("a", "b_rank", "b").toDF("node", "rank", "target").schema,
    )
    return candidates.groupBy("node").agg(F.min_by("target", "rank").alias("component"))


def _propose_component_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each node in a batch with the lowest-hash node reachable through that batch's edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(order)
        roots = min_reachable_nodes(
            len(order), *np.split(np.argsort(order)[indices], 2)
        )
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[order][roots], "target": nodes.take(roots)}
        )


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label from `label_map`, leaving unmapped nodes unchanged."""
    joined = skew_aware_join(df, label_map.toDF(column, "_target"), column)
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
