"""Selection and multiplication of the *tiles* (pairs of row blocks) of a similarity self-join.

A *posting* records one of a row's rarest keys. It has the row's `node`, `block`, `size` and `copies`, the
`key`, and `largest_partner`: the maximum size of a matching row if this is the first key they share.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import Ragged, lengths_to_offsets
from rosterlake.llm.corpus import stage
from rosterlake.llm.sparse_product import count_overlaps
from rosterlake.operators.components import connected_components, min_reachable_nodes
from rosterlake.operators.joins import skew_aware_join

# A key with postings in more blocks than this is a hot key. Affects performance only, not results.
CROWDED_BLOCKS = 8


@dataclass(frozen=True)
class TiledProduct:
    """Finds row pairs in `matrix` (`node`, `size`, `keys`) with a Jaccard similarity of at least `percent`."""

    matrix: DataFrame
    percent: int

    def all_links(self, postings: DataFrame) -> DataFrame:
        """Return `node`-to-`hub` edges spanning each component, where `n_links` sums to each node's link count."""
        return self._multiply(build_tile_entries(postings, postings))

    def spanning_links(self, postings: DataFrame) -> DataFrame:
        """Return `node`-to-`hub` edges spanning the same components as `all_links`, without finding every link.

        Rows with a hot key are first compared only with the key's most frequent block, which connects most
        of them. Only rows outside the key's largest component then need to be compared with the rest.
        """
        hot_keys = stage(
            _mode_per_key(postings, "block").where(F.col("n_kinds") > CROWDED_BLOCKS),
            "crowded-keys",
        )
        if not hot_keys.n_rows:
            return self.all_links(postings).drop("n_links")
        with_mode = skew_aware_join(postings, hot_keys.read(), "key")
        is_deferred = F.col("commonest").isNotNull() & (
            F.col("block") != F.col("commonest")
        )
        flagged = stage(
            with_mode.select(*postings.columns, is_deferred.alias("waits")),
            "split-postings",
        ).read()
        edges = self._links_of_active(flagged)

        deferred = flagged.where("waits").join(
            connected_components(edges), "node", "left"
        )
        labelled = stage(
            deferred.withColumn("component", F.coalesce("component", "node")),
            "waiting-postings",
        ).read()
        with_mode = skew_aware_join(
            labelled,
            stage(_mode_per_key(labelled, "component"), "largest-groups").read(),
            "key",
        )
        in_largest_component = F.col("component") == F.col("commonest")
        return edges.unionByName(
            self._links_of_active(with_mode.withColumn("waits", in_largest_component))
        )

    def _links_of_active(self, postings: DataFrame) -> DataFrame:
        """Compute edges, skipping candidate pairs in which both postings are deferred (`waits` is true)."""
        active = postings.where(~F.col("waits"))
        deferred = postings.where("waits")
        return self._multiply(
            build_tile_entries(postings, active).unionByName(
                build_tile_entries(active, deferred)
            )
        ).drop("n_links")

    def _multiply(self, entries: DataFrame) -> DataFrame:
        tiles = entries.distinct().join(self.matrix, "node")
        percent = self.percent
        by_tile = tiles.groupBy(
            F.least("block", "partner").alias("low"),
            F.greatest("block", "partner").alias("high"),
        )
        links = by_tile.applyInArrow(
            lambda tile: multiply_tile(tile, percent),
            "node long, hub long, n_links long",
        )
        return stage(links, "links").read()


def build_tile_entries(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Pair each row of `postings` with every `partner` block of `other_postings` that may contain a match."""
    block_stats = other_postings.groupBy("key", F.col("block").alias("partner")).agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("accepted"),
        F.when(F.count("*") == 1, F.min("node")).alias("only_node"),
    )
    size_filter = (F.col("smallest") <= F.col("largest_partner")) & (
        F.col("size") <= F.col("accepted")
    )
    is_self_match = F.col("node").eqNullSafe(F.col("only_node"))
    candidates = skew_aware_join(postings, block_stats, "key", how="inner").where(
        size_filter & ~is_self_match
    )
    return candidates.select("node", "block", "copies", "partner")


def multiply_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the tile-local link count and component representative (`hub`) of each row with a match."""
    node, block, partner, size, copies = (
        tile[name].to_numpy() for name in ("node", "block", "partner", "size", "copies")
    )
    keys = tile["keys"].combine_chunks()
    matrix = Ragged(
        keys.flatten().to_numpy(), lengths_to_offsets(keys.value_lengths().to_numpy())
    )
    # Block-level size bounds are looser than row-level bounds, so one side of a tile may be empty.
    left = np.flatnonzero(block <= partner)
    right = np.flatnonzero(block >= partner)
    if block[0] == partner[0]:
        overlaps = np.triu(count_overlaps(matrix, matrix), 1)
    else:
        overlaps = count_overlaps(matrix.take(left), matrix.take(right))
    src, dst = np.nonzero(
        overlaps * (100 + percent) >= percent * (size[left, None] + size[right])
    )
    src, dst = left[src], right[dst]
    n_links = np.bincount(src, copies[dst], len(node)) + np.bincount(
        dst, copies[src], len(node)
    )
    hubs = node[min_reachable_nodes(len(node), src, dst)]
    return pa.table(
        {"node": node, "hub": hubs, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)


def _mode_per_key(postings: DataFrame, name: str) -> DataFrame:
    """Return the mode (`commonest`) and distinct count (`n_kinds`) of column `name` for each key."""
    counts = postings.groupBy("key", name).count().groupBy("key")
    return counts.agg(
        F.max(F.struct("count", name))[name].alias("commonest"),
        F.count("*").alias("n_kinds"),
    )
