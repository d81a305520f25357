"""Exact deduplication of each new batch against all previous batches, using only built-in Spark functions.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is reduced to
one row per digest, and a sort-merge anti-join finds the digests missing from the index. The index is
never shuffled, and texts are not shuffled until the retained rows are fetched.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.corpus import (
    document_identity,
    filter_documents,
    document_sort_key,
    stage,
    sanitize_text,
)
from rosterlake.llm.words import WHITESPACE_PATTERN
from rosterlake.operators.joins import skew_aware_join
from rosterlake.storage.folders import Folder

BUCKET_COUNT_FILE = "bucket-count"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text after collapsing each whitespace run to a single space."""
    # Single spaces are already normalized, and skipping them avoids about 90% of replacements.
    return F.unhex(
        F.sha2(
            F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "), 256
        )
    )


class DigestIndex:
    """A persistent index mapping each text `digest` to the `batch` that added it and its row's `keep_id`.

    If no index exists at `root`, one is created with `n_buckets` buckets, defaulting to the number of
    shuffle partitions. An existing index keeps its bucket count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        root_folder = Folder(spark, root)
        data_folder = Folder(spark, f"{root}/digests")
        if BUCKET_COUNT_FILE not in root_folder.names():
            data_folder.create()
            root_folder.add_file(
                BUCKET_COUNT_FILE,
                str(n_buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.spark = spark
        self.n_buckets = int(root_folder.read_text(BUCKET_COUNT_FILE))
        # Spark reads bucketing metadata only from the catalog, so each session registers the folder as a table.
        self.table = (
            f"digest_index_{hashlib.sha256(root_folder.uri.encode()).hexdigest()[:24]}"
        )
        location = data_folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """Return the current index entries, including those added by other sessions."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return self._in_buckets(digests).join(
            self.read().hint("merge"), "digest", "left_anti"
        )

    def add(
        self,
        docs: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index a batch and return each row's id, `keep_id`, `group_size`, `kept` and `text_sha256`.

        Among duplicate texts, the first one indexed is kept. Within a batch, the smallest id is kept, with
        null ids last, and only one copy of a repeated row is marked `kept`. Texts are compared in full
        regardless of length, and null is treated as empty. `group_size` counts only rows in this batch.
        Other columns are ignored, and an empty batch returns no rows. Re-adding a batch under the same
        name is idempotent and returns the same result, so a failed run is safe to retry.
        """
        return self._add(docs, batch, id_column, text_column).select(
            F.col("identity.id").alias(id_column),
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(
        self,
        docs: DataFrame,
        batch: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Index a batch as `add` does, and return the deduplicated rows with all their columns."""
        return filter_documents(
            docs, self._add(docs, batch, id_column, text_column), id_column, text_column
        )

    def _add(
        self, docs: DataFrame, batch: str, id_column: str, text_column: str
    ) -> DataFrame:
        hashed = docs.select(
            document_identity(id_column, text_column),
            text_digest(sanitize_text(text_column)).alias("digest"),
            F.monotonically_increasing_id().alias("serial"),
        )
        digests = stage(hashed, "digests").read()
        grouped = digests.groupBy("digest").agg(
            F.min(document_sort_key()).alias("first"), F.count("*").alias("group_size")
        )
        groups = stage(grouped, "digest-groups").read()

        entries = groups.select(
            "digest",
            F.col("first.identity.id").alias("keep_id"),
            F.lit(batch).alias("batch"),
        )
        # Stage new entries before appending, so that a retried task cannot read this batch's own writes.
        self._in_buckets(
            stage(self.unseen(entries), "new-digests").read()
        ).write.insertInto(self.table)

        indexed = self._in_buckets(groups).join(self.read().hint("merge"), "digest")
        is_from_batch = (F.col("batch") == batch) & F.col("keep_id").eqNullSafe(
            F.col("first.identity.id")
        )
        keep_serial = F.when(is_from_batch, F.col("first.serial")).alias("winner")
        group_results = stage(
            indexed.select("digest", "keep_id", "group_size", keep_serial),
            "digest-outcomes",
        ).read()
        joined = skew_aware_join(digests, group_results, "digest", how="inner")
        return joined.withColumn("kept", F.col("serial").eqNullSafe(F.col("winner")))

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")
