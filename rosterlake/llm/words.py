"""Words and word n-grams. A word is a maximal run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    mix64,
    hash_spans,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Byte offsets of the words in a batch of texts; `bounds` gives each text's range of words."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Find the word boundaries in UTF-8 texts."""
        in_word = non_whitespace_mask(texts.values)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends), self.bounds
        )


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_windows(words: Ragged, width: int) -> np.ndarray:
    """Hash the window of `width` words starting at each word, truncated at the end of its text."""
    hashes = words.values.copy()
    remaining = words.remaining()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += words.values[offset:] * (remaining[:-offset] > offset)
    return mix64(hashes)


def hash_shingles(texts: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles, lowercasing A-Z and keeping duplicates.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    data = texts.values
    lowercased = data | ((data >= ord("A")) & (data <= ord("Z"))).view(
        np.uint8
    ) * np.uint8(0x20)
    words = Words.of(Ragged(lowercased, texts.bounds)).hashes()
    is_shingle_start = words.remaining() >= width
    is_shingle_start[words.starts[words.lengths > 0]] = True
    return Ragged(
        hash_windows(words, width)[is_shingle_start],
        lengths_to_offsets(words.count(is_shingle_start)),
    )
