"""Exact deduplication of long substrings across documents, using run-length indexes.

A corpus-wide index does not fit in one task, so it is partitioned by content without missing any matches:

1. Anchor document frequencies (see `fragments`) identify the candidate regions of each text.
   Identical texts are deduplicated before the next step.
2. Fragments with shared anchors are sharded by anchor. To prevent skew, windows with a hot anchor are
   sharded individually instead, and each task sends the bytes of identical fragments only for the
   earliest document that contains them.
3. Each shard builds a `RunIndex` of its distinct fragments, streams the later fragments through it, and
   marks the positions where their matching statistics reach the minimum match length.
4. The marked ranges are joined back to their documents, merged into spans and removed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    lookup_sorted,
    run_offsets,
    hash_spans,
    stable_argsort,
)
from rosterlake.llm.census import HASHED_BYTES, KEY_MASK, shared_keys
from rosterlake.llm.corpus import (
    wrap_rows,
    iter_chunks,
    document_identity,
    stage,
    sanitize_text,
    unwrap_rows,
    with_computed_columns,
)
from rosterlake.llm.fragments import (
    Windows,
    factorize_fragments,
    mark_duplicate_windows,
)
from rosterlake.operators.joins import skew_aware_join

HOT_ANCHOR_THRESHOLD = 16_384
WINDOWS_PER_FRAGMENT = 64
SHARD_FRAGMENTS = 1 << 16
DEALT_BYTES = 16 << 20

# Fragment metadata: the source document's id and staged row id, the byte range in its text, and the shard key.
ORIGIN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("serial", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("key", "<u4"),
    ]
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a `width`-byte substring that also occurs in a document with a smaller id.

    Anchors found in more than `hot_documents` documents are sharded per window, which does not affect results.
    """

    width: int = 50
    id_column: str = "doc_id"
    text_column: str = "text"
    hot_documents: int = HOT_ANCHOR_THRESHOLD

    def __post_init__(self):
        if self.width < 2:
            raise ValueError("width must be at least 2")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the removed `spans` as byte offsets, their total length `n_removed`, and the remaining `kept_bytes`.

        Matches are computed on the input text, and a span may end inside a multi-byte character. Nothing is
        removed from null, empty or short texts, and long texts are searched in full. Rows with the same id,
        including duplicate rows, are not deduplicated against each other, and null ids sort last. Empty
        input produces empty output, and existing columns with the output names are overwritten.
        """
        wrapped_df = wrap_rows(
            docs,
            document_identity(self.id_column, self.text_column),
            sanitize_text(self.text_column).alias("text"),
        )
        marked_df = skew_aware_join(
            wrapped_df.drop("text"), self._findings(wrapped_df.drop("row")), "identity"
        )
        # Extract the text from the row struct after the join to avoid shuffling it twice.
        marked_df = marked_df.withColumn(
            "text", F.col("row")[self.text_column]
        ).withColumn("text", sanitize_text("text"))
        full_text_marks = F.array(F.octet_length("text").cast("long"))
        marks = (
            F.when(F.col("is_copy"), full_text_marks)
            .otherwise(F.col("marks"))
            .alias("marks")
        )
        schema = "spans array<struct<start: long, end: long>>, n_removed long, kept_bytes binary"
        deduplicated_df = with_computed_columns(
            marked_df, F.struct("text", marks), schema, _remove_marked_spans
        )
        return unwrap_rows(
            deduplicated_df,
            **{name: F.col(name) for name in ("spans", "n_removed", "kept_bytes")},
        )

    def _findings(self, texts: DataFrame) -> DataFrame:
        """For each `identity` with bytes to remove, flag an exact duplicate as `is_copy` or list its `marks`."""
        candidates = stage(self._holders(texts), "anchors").read()
        canonical_df = candidates.groupBy("content").agg(
            F.min_by(F.struct("identity", "shared", "hot"), _rank()).alias("first")
        )
        numbered_df = canonical_df.select(
            "content", "first.*", F.monotonically_increasing_id().alias("serial")
        )
        n_fragments = F.sum(F.size("shared") + self._windows_per_anchor * F.size("hot"))
        canonical_stage = stage(numbered_df, "distinct-texts", n_fragments=n_fragments)

        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            (canonical_stage.metrics["n_fragments"] or 0) // SHARD_FRAGMENTS,
            n_partitions,
        )
        # Sort so that a retried task emits the same payloads.
        canonical_texts = (
            texts.dropDuplicates(["identity"])
            .join(canonical_stage.read(), "identity")
            .sortWithinPartitions("identity")
        )
        payloads_df = canonical_texts.select(
            "text", _rank().alias("id"), "serial", "shared", "hot"
        ).mapInArrow(
            lambda batches: self._deal(batches, n_shards),
            "shard long, origins binary, fragments binary",
        )
        matches = payloads_df.groupBy("shard").applyInArrow(
            lambda payloads: self._match(payloads), "serial long, mark long"
        )
        marks = matches.groupBy("serial").agg(F.collect_list("mark").alias("marks"))
        content_marks = (
            canonical_stage.read()
            .select("content", "serial", _rank().alias("first_id"))
            .join(marks, "serial", "left")
        )

        joined_df = skew_aware_join(
            candidates.select("identity", "content"),
            stage(content_marks, "marks").read(),
            "content",
        )
        is_copy = _rank() > F.col("first_id")
        flagged_df = joined_df.select(
            "identity",
            is_copy.alias("is_copy"),
            F.when(~is_copy, F.col("marks")).alias("marks"),
        )
        removals_df = flagged_df.where(
            F.col("is_copy") | F.col("marks").isNotNull()
        ).dropDuplicates(["identity"])
        return stage(removals_df, "findings").read()

    @property
    def _windows_per_anchor(self) -> int:
        return self.width // 4 + 1

    def _holders(self, texts: DataFrame) -> DataFrame:
        """Return documents that share anchors, with their `shared` (upper 32 bits suffice) and `hot` anchor keys."""

        def extract_anchors(chunk: Ragged) -> Ragged:
            windows = Windows.by_anchor(chunk, self.width)
            return Ragged(windows.keys, np.searchsorted(windows.starts, chunk.bounds))

        n_hot = F.size(
            F.filter("frequencies", lambda count: count > self.hot_documents)
        )
        return (
            shared_keys(texts, extract_anchors, self._windows_per_anchor)
            .where(F.size("keys") > 0)
            .select(
                "identity",
                F.struct("identity.text_hash", "digest").alias("content"),
                F.transform(
                    "keys", lambda key: F.shiftright(key, 32).cast("int")
                ).alias("shared"),
                F.slice("keys", F.size("keys") - n_hot + 1, n_hot).alias("hot"),
            )
        )

    def _deal(
        self, batches: Iterator[pa.RecordBatch], n_shards: int
    ) -> Iterator[pa.RecordBatch]:
        bypass_shards = itertools.count(
            -1 - (TaskContext.get().partitionId() << 32), -1
        )
        buffer, n_bytes = [], 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch.to_struct_array(), HASHED_BYTES)
        ):
            for origins, data in self._shared_fragments(chunk):
                buffer.append((origins, data))
                n_bytes += len(data)
                if n_bytes >= DEALT_BYTES:
                    yield _pack_shard_payloads(buffer, n_shards, next(bypass_shards))
                    buffer, n_bytes = [], 0
        if buffer:
            yield _pack_shard_payloads(buffer, n_shards, next(bypass_shards))

    def _shared_fragments(
        self, chunk: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the origins and bytes of the fragments in `chunk` that may match another document."""
        texts = Ragged.from_arrow(chunk.field("text"))
        shared_anchors, hot_anchors = (
            chunk.field(name).flatten().to_numpy() for name in ("shared", "hot")
        )
        runs = Windows.by_anchor(texts, self.width)
        is_shared, _ = lookup_sorted(
            np.sort(shared_anchors.view(np.uint32)),
            (runs.keys >> np.uint64(32)).astype(np.uint32),
        )
        is_hot, _ = lookup_sorted(
            np.sort(hot_anchors.view(np.uint64)), runs.keys & KEY_MASK
        )
        regular_runs = runs.take(is_shared & ~is_hot).split(WINDOWS_PER_FRAGMENT)
        hot_windows = runs.take(is_hot).split(1)
        for windows in (regular_runs, hot_windows):
            for offset in range(0, len(windows.starts), SHARD_FRAGMENTS):
                batch = windows.take(slice(offset, offset + SHARD_FRAGMENTS))
                lengths = batch.counts + self.width - 1
                row_indices = np.searchsorted(texts.bounds, batch.starts, "right") - 1
                keys = (
                    batch.keys
                    if windows is regular_runs
                    else hash_spans(texts.values, batch.starts, batch.starts + lengths)
                )
                origins = np.empty(len(row_indices), ORIGIN_DTYPE)
                for name in ("id", "serial"):
                    origins[name] = chunk.field(name).to_numpy()[row_indices]
                origins["start"], origins["length"], origins["key"] = (
                    batch.starts - texts.starts[row_indices],
                    lengths,
                    keys,
                )
                yield origins, Ragged.gather(texts.values, batch.starts, lengths).values

    def _match(self, payloads: pa.Table) -> pa.Table:
        """Return one shard's duplicate byte ranges, with document offsets packed as `start << 32 | end`."""
        origins = _unpack_shard_payloads(payloads["origins"], ORIGIN_DTYPE)
        data = _unpack_shard_payloads(payloads["fragments"], np.uint8)
        starts = origins["start"].astype(np.int64)
        lengths = origins["length"]
        if payloads["shard"][0].as_py() >= 0:
            fragments = Ragged(data, lengths_to_offsets(lengths))
            is_duplicate = mark_duplicate_windows(
                fragments, origins["key"], origins["id"], self.width
            )
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
            )
            fragment_indices = (
                np.searchsorted(fragments.bounds, run_starts, "right") - 1
            )
            starts = (
                starts[fragment_indices]
                + run_starts
                - fragments.starts[fragment_indices]
            )
            lengths = run_ends - run_starts + self.width - 1
            origins = origins[fragment_indices]
        return pa.table(
            {
                "serial": origins["serial"].copy(),
                "mark": starts << 32 | starts + lengths,
            }
        )


def _rank() -> Column:
    return F.coalesce("identity.id", F.lit(np.iinfo(np.int64).max))


def _pack_shard_payloads(
    buffer: list[tuple[np.ndarray, np.ndarray]], n_shards: int, bypass_shard: int
) -> pa.RecordBatch:
    """Pack one row per shard. Known duplicate fragments need no search and go to `bypass_shard` without text."""
    origins, data = map(np.concatenate, zip(*buffer))
    fragments = Ragged(data, lengths_to_offsets(origins["length"]))
    fragment_codes = factorize_fragments(fragments)
    min_doc_ids = np.full(len(origins), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, fragment_codes, origins["id"])
    shards = np.where(
        origins["id"] > min_doc_ids[fragment_codes], n_shards, origins["key"] % n_shards
    )
    order = stable_argsort(shards)
    origins = origins[order]
    fragments = Ragged.from_arrow(fragments.to_binary().take(order))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = []
    for start, end in itertools.pairwise(run_offsets(shards[order])):
        shard = int(shards[order[start]])
        text = fragments.values[fragments.bounds[start] : fragments.bounds[end]]
        shard, text = (
            (bypass_shard, b"") if shard == n_shards else (shard, text.tobytes())
        )
        payloads.append(
            {
                "shard": shard,
                "origins": compress(origins[start:end].tobytes()),
                "fragments": compress(text),
            }
        )
    return pa.RecordBatch.from_pylist(payloads)


def _unpack_shard_payloads(payloads: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, payloads.to_pylist())),
        dtype,
    )


def _remove_marked_spans(chunk: pa.StructArray) -> dict:
    """Merge overlapping or adjacent marked ranges in each text and remove the bytes they cover."""
    texts = Ragged.from_arrow(chunk.field("text"))
    mark_lists = chunk.field("marks")
    row_indices = np.repeat(
        np.arange(len(texts)), mark_lists.value_lengths().fill_null(0).to_numpy()
    )
    marks = np.sort(
        mark_lists.flatten().to_numpy() + texts.starts[row_indices] * (1 << 32 | 1)
    )
    starts = marks >> 32
    max_ends = np.maximum.accumulate(marks & 0xFFFFFFFF)
    is_span_start = run_start_mask(row_indices)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    row_indices = row_indices[is_span_start]

    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    n_removed = Ragged(ends - starts, span_offsets).sums()
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    kept_bytes = texts.values[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    spans = pa.StructArray.from_arrays(
        [starts - texts.starts[row_indices], ends - texts.starts[row_indices]],
        ["start", "end"],
    )
    return {
        "spans": pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        "n_removed": n_removed,
        "kept_bytes": Ragged(
            kept_bytes, lengths_to_offsets(texts.lengths - n_removed)
        ).to_binary(),
    }
