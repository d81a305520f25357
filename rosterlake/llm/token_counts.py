"""Exact token counts without encoding every text or shuffling words.

A text's token count is the sum over its pre-tokens, each looked up in two tiers: a broadcast hash table
of frequent pre-tokens, then a worker-local cache. The tokenizer runs only when both miss. The tiers affect
only performance, so the table can be built from a sample. Pre-tokens are keyed by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake.llm.arrays import Ragged
from rosterlake.llm.caches import CACHE_BITS, DirectMappedCache
from rosterlake.llm.corpus import (
    CHUNK_BYTES,
    WorkerSingleton,
    iter_chunks,
    sample_texts,
    sanitize_text,
    with_computed_columns,
)
from rosterlake.llm.vocabularies import Vocabulary, open_vocabulary

SAMPLE_ROWS = 5_000
# With two slots per word and nine bytes per slot, the broadcast table takes at most 2.4 MB.
FREQUENT_WORDS = 1 << 17


class TokenCountTable:
    """An open-addressing hash table from pre-token hashes to token counts of 1 to 255."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        self._mask = (1 << max(2 * len(keys) - 1, 1).bit_length()) - 1
        self._keys, self._lengths = np.zeros(self._mask + 1, np.uint64), np.zeros(
            self._mask + 1, np.uint8
        )
        pending = np.flatnonzero((lengths > 0) & (lengths <= np.iinfo(np.uint8).max))
        slots = keys[pending].view(np.int64) & self._mask
        while len(pending):
            is_empty = self._lengths[slots] == 0
            self._keys[slots[is_empty]] = keys[pending[is_empty]]
            is_inserted = self._keys[slots] == keys[pending]
            self._lengths[slots[is_inserted]] = lengths[pending[is_inserted]]
            pending = pending[~is_inserted]
            slots = (slots[~is_inserted] + 1) & self._mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 if the key is missing."""
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = keys.view(np.int64) & self._mask
        while len(pending):
            lengths = self._lengths[slots]
            is_match = self._keys[slots] == keys[pending]
            counts[pending] = lengths * is_match
            collisions = np.flatnonzero(~is_match & (lengths > 0))
            pending = pending[collisions]
            slots = (slots[collisions] + 1) & self._mask
        return counts


class TokenCounter:
    """Counts tokens on a worker using the broadcast table and a local cache, falling back to the tokenizer."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        count_table: TokenCountTable,
        cache_bits: int = CACHE_BITS,
    ):
        self._vocabulary = vocabulary
        self._frequent = count_table
        self._recent = DirectMappedCache(cache_bits, np.uint32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words, offsets = self._vocabulary.split(texts)
        keys = words.hashes()
        lengths = self._frequent.find(keys)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._recent.get(
            keys[misses],
            lambda uncached: self._vocabulary.encode(
                words.take(misses[uncached])
            ).lengths,
        )
        return Ragged(lengths, offsets).sums()


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count for the full text without special tokens.

    The lookup table holds the top `frequent_words` pre-tokens from at most `sample_rows` texts. Null or
    empty texts have 0 tokens, duplicate rows are each counted, empty input gives empty output, and an
    existing `n_tokens` column is overwritten.
    """
    spark = docs.sparkSession
    vocabulary = open_vocabulary(tokenizer_path)
    count_table = _build_token_count_table(
        sample_texts(docs, text_column, sample_rows), vocabulary, frequent_words
    )
    counter = WorkerSingleton(spark, lambda: TokenCounter(vocabulary, count_table))
    return with_computed_columns(
        docs,
        sanitize_text(text_column),
        "n_tokens long",
        lambda texts: {"n_tokens": counter.get().count(texts)},
    )


def _build_token_count_table(
    sample: DataFrame, vocabulary: Vocabulary, n_words: int
) -> TokenCountTable:
    def find_top_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_counts = pa.table(
            {"values": pa.array([], pa.binary()), "counts": pa.array([], pa.int64())}
        )
        for texts in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch["text"], 4 * CHUNK_BYTES)
        ):
            chunk_counts = pa.Table.from_struct_array(
                vocabulary.split(texts)[0].to_binary().value_counts()
            )
            groups = pa.concat_tables([word_counts, chunk_counts]).group_by(
                "values", use_threads=False
            )
            merged_counts = groups.aggregate([("counts", "sum")]).rename_columns(
                word_counts.column_names
            )
            word_counts = merged_counts.sort_by([("counts", "descending")])[
                : 2 * n_words
            ]
        words = Ragged.from_arrow(word_counts["values"][:n_words])
        yield pa.record_batch(
            {
                "key": words.hashes().view(np.int64),
                "length": vocabulary.encode(words).lengths,
            }
        )

    top_words = sample.mapInArrow(find_top_words, "key long, length long").toArrow()
    return TokenCountTable(
        top_words["key"].to_numpy().view(np.uint64), top_words["length"].to_numpy()
    )
