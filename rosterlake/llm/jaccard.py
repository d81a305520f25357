"""Exact Jaccard similarity self-join of documents, computed as a blocked product of the shingle incidence matrix.

Multiplying the document-by-shingle matrix by its transpose gives every pairwise overlap. Bounds derived
from set sizes (Xiao, Wang, Lin and Yu, 2008) prune most of that work without false negatives:

1. A shingle unique to one document contributes to no overlap, and a document with too many of them
   cannot match any other. Similar documents of equal size that differ only in unique shingles, such as
   duplicates or templated text, have the same links and collapse into one row.
2. The remaining rows are partitioned into blocks of bounded weight, with similar rows colocated.
3. Similar rows must share one of their rarest shingles (prefix filtering). These determine which
   *tiles*, or pairs of blocks, a row is assigned to.
4. Each task multiplies a tile. Instead of pairs, it returns each row's link count and one edge per row
   that preserves the tile's connected components.

Shingles are compared by 52-bit hashes. Counting the links in a cluster of n rows takes n² steps in total,
distributed over as many tiles as needed. Deduplication does not need counts, so it skips tiles
whose rows are already known to be in the same cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.census import shared_keys
from rosterlake.llm.corpus import (
    document_identity,
    filter_documents,
    document_sort_key,
    stage,
    sanitize_text,
)
from rosterlake.llm.tiles import TiledProduct
from rosterlake.llm.words import hash_shingles
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import skew_aware_join, with_group_aggregates

BYTES_PER_WORD = 6
# Maximum rows and entries per block. A single-row block may exceed the entry limit.
BLOCK_ROWS = 1_024
BLOCK_ENTRIES = 1 << 19


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    A-Z is lowercased first. A text shorter than `width` words is one shingle. Null, empty and blank texts
    have no shingles and match nothing, and long texts are never truncated. Duplicate rows link to each
    other, null ids sort last, and empty input produces an empty result.
    """

    width: int = 5
    percent: int = 80
    id_column: str = "doc_id"
    text_column: str = "text"
    block_rows: int = BLOCK_ROWS

    def __post_init__(self):
        if min(self.width, self.percent, self.block_rows) < 1 or self.percent > 100:
            raise ValueError(
                "width and block_rows must be positive, and percent between 1 and 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, `n_shingles`, `n_links` and `component_id`, the smallest id in its component.

        Other columns are ignored.
        """
        incidence, matrix_rows, product = self._matrix(docs)
        links = product.all_links(self._postings(matrix_rows))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.zeroifnull("n_links") + F.col("copies") - 1
        link_counts = matrix_rows.join(degrees, "node", "left").select(
            "node", "digest", "first", n_links.alias("n_links")
        )
        return _with_cluster_representatives(
            incidence, link_counts, links.drop("n_links")
        ).select(
            F.col("identity.id").alias(self.id_column),
            F.col("size").alias("n_shingles"),
            F.col("leader.identity.id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each near-duplicate cluster, with all its columns."""
        incidence, matrix_rows, product = self._matrix(docs)
        edges = product.spanning_links(self._postings(matrix_rows))
        clustered = _with_cluster_representatives(
            incidence, matrix_rows.select("node", "digest", "first"), edges
        )
        keep_flags = clustered.withColumn(
            "kept", F.col("leader.serial") == F.col("serial")
        )
        return filter_documents(docs, keep_flags, self.id_column, self.text_column)

    def _matrix(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, TiledProduct]:
        """Return the incidence matrix of all documents, its distinct rows, and its product with its transpose."""
        incidence = self._incidence(docs)
        matrix_rows = stage(self._blocked_rows(incidence), "matrix-rows").read()
        return (
            incidence,
            matrix_rows,
            TiledProduct(
                incidence.select(F.col("serial").alias("node"), "size", "keys"),
                self.percent,
            ),
        )

    def _incidence(self, docs: DataFrame) -> DataFrame:
        """Return every document, with its shared shingles as `keys` if there are enough to reach the threshold.

        Documents with the same `digest` link to each other and have the same neighbors.
        """
        texts = docs.select(
            document_identity(self.id_column, self.text_column),
            sanitize_text(self.text_column).alias("text"),
        )
        shingled = shared_keys(
            texts, lambda chunk: hash_shingles(chunk, self.width), BYTES_PER_WORD
        )
        is_candidate = (F.col("size") > 0) & (F.size("keys") >= self._least_overlap())
        keys = F.when(is_candidate, F.col("keys")).alias("keys")
        serial = F.monotonically_increasing_id().alias("serial")
        # For equal-size documents with the same shared shingles, the intersection is exactly those shingles.
        is_collapsible = F.size("keys").cast("long") * (
            100 + self.percent
        ) >= 2 * self.percent * F.col("size")
        shared_digest = F.unhex(
            F.format_string(
                "%016x%016x", F.xxhash64("size", "keys"), F.xxhash64("keys", "size")
            )
        )
        digest = (
            F.when(is_candidate & is_collapsible, shared_digest)
            .otherwise(F.col("digest"))
            .alias("digest")
        )
        return stage(
            shingled.select("identity", "size", digest, keys, serial), "incidence"
        ).read()

    def _blocked_rows(self, incidence: DataFrame) -> DataFrame:
        """Return one `node` per candidate `digest`, with its `block` and the `prefix` of its rarest shingles."""
        candidates = incidence.where(F.col("keys").isNotNull()).withColumns(
            {
                "prefix": F.slice(
                    "keys", 1, (F.size("keys") - self._least_overlap() + 1).cast("int")
                ),
                # Near-duplicates usually have sizes of the same magnitude and the same minimum hash.
                "magnitude": F.ceil(F.log2("size")),
                "least_key": F.array_min("keys"),
            }
        )
        nodes = candidates.groupBy("digest", "size", "magnitude", "least_key").agg(
            F.min("serial").alias("node"),
            F.min(document_sort_key()).alias("first"),
            F.count("*").alias("copies"),
            F.any_value("prefix").alias("prefix"),
        )
        sort_columns = ["magnitude", "least_key", "size", "node"]
        row_capacity = F.floor(BLOCK_ENTRIES / F.pow(F.lit(2), "magnitude"))
        rows_per_block = F.greatest(
            F.least(row_capacity, F.lit(self.block_rows)), F.lit(1)
        )
        block_id = F.call_function(
            "div", F.monotonically_increasing_id(), rows_per_block
        ) * 64 + F.col("magnitude")
        return (
            nodes.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .withColumn("block", block_id)
        )

    def _postings(self, matrix_rows: DataFrame) -> DataFrame:
        """Return one posting per shingle in each row's prefix. See `tiles` for the format."""
        postings = matrix_rows.select(
            "node",
            "block",
            "size",
            "copies",
            F.size("prefix").alias("n"),
            F.posexplode("prefix").alias("place", "key"),
        )
        # Positional filter: if this is the first shingle two rows share, only it and later shingles can overlap.
        max_overlap = self._least_overlap() + F.col("n") - 1 - F.col("place")
        max_match_size = F.call_function(
            "div", max_overlap * (100 + self.percent), F.lit(self.percent)
        ) - F.col("size")
        return postings.select(
            "node",
            "block",
            "size",
            "copies",
            "key",
            max_match_size.alias("largest_partner"),
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a row must share with any similar row."""
        return F.call_function("div", F.col("size") * self.percent + 99, F.lit(100))


def _with_cluster_representatives(
    incidence: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add each document's cluster representative as `leader`, along with any extra columns from its node."""
    components = nodes.join(connected_components(edges), "node", "left")
    labelled = stage(
        components.withColumn("component", F.coalesce("component", "node")),
        "linked-sets",
    ).read()
    clustered = with_group_aggregates(labelled, "component", leader=F.min("first"))
    representatives = stage(
        clustered.drop("node", "first", "component"), "set-leaders"
    ).read()
    joined = skew_aware_join(incidence.drop("keys"), representatives, "digest")
    return joined.withColumn("leader", F.coalesce("leader", document_sort_key()))
