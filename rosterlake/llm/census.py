"""Find the hashed keys that each document shares with others, and their document frequencies.

Most n-grams in a corpus occur once, and shuffling a row for each would cost many times the text size.
Instead, a task sorts the keys of a *block* of documents and sends one packed slice to each *bucket* of the
key space, with one entry and count per distinct key. Even a hot key found in a third of all documents takes
only one entry per block. Each bucket sums the counts and returns only the shared keys to each block.

Blocks and buckets have fixed sizes, which bounds task memory. Slices therefore shrink as the corpus
grows, and at several terabytes the shuffle costs as much as one row per key would.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    batch_by_weight,
    run_offsets,
    mix64,
    stable_argsort,
)
from rosterlake.llm.corpus import iter_chunks

# A 64-bit entry packs the upper 52 bits of a key, followed by the document's row index within its block.
ROW_BITS = 12
ROW_MASK = np.uint64((1 << ROW_BITS) - 1)
KEY_MASK = ~ROW_MASK
BLOCK_BYTES = 8 << 20
BUCKET_ENTRIES = 1 << 19
# Hashing expands each input byte to at least eight bytes, and the result should fit in the CPU cache.
HASHED_BYTES = 1 << 17


def shared_keys(
    docs: DataFrame, keys_of: Callable[[Ragged], Ragged], bytes_per_key: int
) -> DataFrame:
    """Summarize each (`identity`, `text`) row by the set of 64-bit keys that `keys_of` extracts from it.

    Returns `identity`, the set's `size` and 128-bit `digest`, the `keys` shared with other rows, and
    their document `frequencies`. Keys are sorted by frequency and then by value, so the ordering is
    consistent across rows. `bytes_per_key` is an estimate used only to size the buckets.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        n_bytes // (bytes_per_key * BUCKET_ENTRIES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    document_fields = f"identity: {docs.schema['identity'].dataType.simpleString()}, size: long, digest: binary"
    message_schema = f"bucket long, block long, entries binary, counts binary, documents array<struct<{document_fields}>>"
    # Sort so that a retried task builds the same blocks.
    bucketed = docs.sortWithinPartitions("identity").mapInArrow(
        partial(_deal, keys_of, n_buckets), message_schema
    )
    shared_counts = bucketed.groupBy("bucket").applyInArrow(
        _count_shared_keys, message_schema
    )
    output_schema = (
        f"struct<{document_fields}, keys: array<long>, frequencies: array<int>>"
    )
    return shared_counts.groupBy("block").applyInArrow(
        _assemble_documents, output_schema
    )


def _deal(
    keys_of: Callable[[Ragged], Ragged],
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        weights = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES >> ROW_BITS
        )
        for row_slice, block_id in zip(
            batch_by_weight(weights, BLOCK_BYTES), block_ids
        ):
            entries = _entries(keys_of, batch["text"][row_slice])
            documents = _summarize_documents(batch["identity"][row_slice], entries)
            by_key = Ragged(entries, run_offsets(entries & KEY_MASK))
            first_entries = entries[by_key.starts]
            buckets = (
                (first_entries >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
            ).view(np.int64)
            bucket_offsets = run_offsets(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bucket_offsets[:-1]],
                    "block": np.full(len(bucket_offsets) - 1, block_id),
                    "entries": Ragged(first_entries, bucket_offsets).to_binary(),
                    "counts": Ragged(
                        by_key.lengths.astype(np.uint16), bucket_offsets
                    ).to_binary(),
                    "documents": pa.nulls(len(bucket_offsets) - 1, documents.type),
                }
            )
            # Data not needed for counting passes through a dedicated negative bucket for this block.
            remaining_entries = np.delete(entries, by_key.starts).tobytes()
            yield pa.record_batch(
                {
                    "bucket": [-1 - block_id],
                    "block": [block_id],
                    "entries": [remaining_entries],
                    "counts": [b""],
                    "documents": documents,
                }
            )


def _entries(keys_of: Callable[[Ragged], Ragged], texts: pa.Array) -> np.ndarray:
    """Return a block's distinct entries in ascending order."""
    key_chunks = [
        keys_of(Ragged.from_arrow(chunk)) for chunk in iter_chunks(texts, HASHED_BYTES)
    ]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint64),
        np.concatenate([keys.lengths for keys in key_chunks]),
    )
    entries = np.concatenate([keys.values for keys in key_chunks]) & KEY_MASK | rows
    entries.sort()
    return entries[run_start_mask(entries)]


def _summarize_documents(identities: pa.Array, entries: np.ndarray) -> pa.Array:
    """Return a single list holding the identity, size and digest of each document in a block."""
    rows = (entries & ROW_MASK).view(np.int64)
    hashes = entries & KEY_MASK
    digest_halves = np.zeros((2, len(identities)), np.uint64)
    for half in digest_halves:
        hashes = mix64(hashes)
        np.add.at(half, rows, hashes)
    digests = Ragged(
        digest_halves.T.ravel(), 2 * np.arange(len(identities) + 1)
    ).to_binary()
    sizes = pa.array(np.bincount(rows, minlength=len(identities)))
    documents = pa.StructArray.from_arrays(
        [identities, sizes, digests], ["identity", "size", "digest"]
    )
    return pa.ListArray.from_arrays([0, len(documents)], documents)


def _count_shared_keys(slices: pa.Table) -> pa.Table:
    """Sum the key counts across a bucket's slices and keep only the shared keys."""
    if slices["bucket"][0].as_py() < 0:
        return slices
    entries = Ragged.from_arrow(slices["entries"], np.uint64)
    order = np.argsort(entries.values)
    counts = Ragged.from_arrow(slices["counts"], np.uint16).values[order]
    by_key = Ragged(counts, run_offsets(entries.values[order] & KEY_MASK))
    totals = np.empty(len(order), np.int32)
    totals[order] = np.repeat(
        np.minimum(by_key.sums(), np.iinfo(np.int32).max), by_key.lengths
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(entries.count(is_shared))
    updated = {
        "entries": Ragged(entries.values[is_shared], offsets),
        "counts": Ragged(totals[is_shared], offsets),
    }
    columns = {
        name: updated[name].to_binary() if name in updated else slices[name]
        for name in slices.column_names
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _assemble_documents(messages: pa.Table) -> pa.Table:
    """Rebuild a block's documents from its pass-through data and the shared key counts from each bucket."""
    is_passthrough = messages["documents"].is_valid()
    passthrough = messages.filter(is_passthrough)
    shared_counts = (
        messages.filter(pc.invert(is_passthrough)).drop("documents").sort_by("bucket")
    )
    documents = passthrough["documents"].combine_chunks().flatten()
    first_entries = Ragged.from_arrow(shared_counts["entries"], np.uint64).values
    entries = np.sort(
        np.concatenate(
            [first_entries, Ragged.from_arrow(passthrough["entries"], np.uint64).values]
        )
    )
    keys = entries & KEY_MASK
    rows = (entries & ROW_MASK).view(np.int64)
    totals = np.repeat(
        Ragged.from_arrow(shared_counts["counts"], np.int32).values,
        np.diff(run_offsets(keys)),
    )
    order = stable_argsort(rows << 31 | totals)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(documents)))
    return (
        pa.Table.from_struct_array(documents)
        .append_column(
            "keys", Ragged(keys[order].view(np.int64), offsets).to_lists(pa.int64())
        )
        .append_column(
            "frequencies", Ragged(totals[order], offsets).to_lists(pa.int32())
        )
    )
