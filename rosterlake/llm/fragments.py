"""Split texts into keyed fragments that colocate identical byte windows, then find the duplicate windows.

A window's *anchor* is its minimizer: the smallest hash among its substrings of about half its length
(Schleimer, Wilkerson and Aiken, 2003). Identical windows share an anchor, and adjacent windows usually do
too. A *fragment* is the text covered by a run of windows with the same anchor, so each window belongs to
exactly one fragment, and all its occurrences are in fragments with the same anchor.
"""

from dataclasses import dataclass

import numpy as np

from rosterlake.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    uint64_windows,
    batch_by_weight,
    concat_ranges,
    run_offsets,
    mix64,
)
from rosterlake.llm.run_index import RunIndex

# Budget for the bytes indexed and streamed per `RunIndex`. A single section may exceed it.
INDEX_BYTES = 1 << 19


@dataclass(frozen=True)
class Windows:
    """Runs of consecutive windows, each with a byte offset into the batch, a window count and a key."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    @classmethod
    def by_anchor(cls, texts: Ragged, width: int) -> "Windows":
        """Group all `width`-byte windows into maximal runs that share an anchor."""
        anchor_bytes = width // 16 * 8 or width // 2
        packed_bytes = uint64_windows(texts.values).copy()
        n_positions = max(len(texts.values) - anchor_bytes + 1, 0)
        hashes = np.zeros(n_positions, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes ^= hashes >> np.uint64(32)
            hashes ^= (
                packed_bytes[offset : offset + n_positions]
                & BYTE_MASKS[min(anchor_bytes, 8)]
            )
            hashes *= GOLDEN_GAMMA
        anchors = _sliding_minimum(hashes, width - anchor_bytes + 1)

        limits = np.maximum(texts.ends - width + 1, texts.starts)
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[: len(anchors)] = run_start_mask(anchors)
        is_boundary[texts.bounds] = is_boundary[limits] = True
        boundaries = np.flatnonzero(is_boundary)
        is_valid = boundaries[:-1] < np.repeat(
            limits, np.diff(np.searchsorted(boundaries, texts.bounds))
        )
        starts = boundaries[:-1][is_valid]
        return cls(starts, np.diff(boundaries)[is_valid], mix64(anchors[starts]))

    def take(self, runs: np.ndarray) -> "Windows":
        """Return the selected runs."""
        return Windows(self.starts[runs], self.counts[runs], self.keys[runs])

    def split(self, max_windows: int) -> "Windows":
        """Split the runs so that each has at most `max_windows` windows."""
        n_parts = -(-self.counts // max_windows)
        parent_runs = self.take(np.repeat(np.arange(len(n_parts)), n_parts))
        offsets = max_windows * concat_ranges(0, n_parts)
        return Windows(
            parent_runs.starts + offsets,
            np.minimum(parent_runs.counts - offsets, max_windows),
            parent_runs.keys,
        )


def factorize_fragments(fragments: Ragged) -> np.ndarray:
    """Return an integer code per fragment. Codes are equal if and only if the fragments are equal."""
    return fragments.to_binary().dictionary_encode().indices.to_numpy()


def mark_duplicate_windows(
    fragments: Ragged, keys: np.ndarray, ids: np.ndarray, width: int
) -> np.ndarray:
    """Mark the start of each `width`-byte window that also occurs in a fragment with the same key and a smaller id.

    Each key's distinct fragments are ranked by their smallest id, so a fragment's candidates form a prefix
    of that list. The prefix is split into power-of-two sections by the bits of its length. Fragments share
    sections, so n fragments are indexed and streamed log n times, with no pairwise comparison.
    """
    is_duplicate = np.zeros(len(fragments.values), bool)
    distinct_indices, query_indices, section_starts, section_sizes = _plan_searches(
        factorize_fragments(fragments), keys, ids
    )
    searches = Ragged(query_indices, run_offsets(section_sizes, section_starts))
    indexed = Ragged.gather(
        distinct_indices,
        section_starts[searches.starts],
        section_sizes[searches.starts],
    )
    max_length = int(fragments.lengths.max(initial=0))
    for section_batch in batch_by_weight(
        (indexed.lengths + searches.lengths) * max_length, INDEX_BYTES
    ):
        texts = indexed.take(section_batch)
        patterns = searches.take(section_batch)
        index = RunIndex(fragments.take(texts.values), texts.owners())
        sections = patterns.owners()
        lengths = fragments.lengths[patterns.values]
        for query_batch in batch_by_weight(lengths, INDEX_BYTES):
            positions = concat_ranges(
                fragments.starts[patterns.values[query_batch]], lengths[query_batch]
            )
            stream = Ragged(
                fragments.values[positions], lengths_to_offsets(lengths[query_batch])
            )
            is_duplicate[
                positions[
                    index.matching_statistics(stream, sections[query_batch], width)
                    >= width
                ]
            ] = True
    return is_duplicate


def _plan_searches(
    fragment_codes: np.ndarray, keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ranked distinct fragments, and each search's query fragment, section start and section size."""
    order = np.lexsort((ids, keys))
    is_new = np.zeros(len(order), bool)
    is_new[np.unique(fragment_codes[order], return_index=True)[1]] = True
    n_distinct_before = lengths_to_offsets(is_new)[:-1]
    key_start = np.maximum.accumulate(n_distinct_before * run_start_mask(keys[order]))
    n_candidates = (
        np.maximum.accumulate(
            n_distinct_before * run_start_mask(keys[order], ids[order])
        )
        - key_start
    )

    sizes = 1 << np.arange(int(n_candidates.max(initial=0)).bit_length())
    bits, queries = np.nonzero(n_candidates & sizes[:, None])
    starts = key_start[queries] + (n_candidates[queries] & -2 * sizes[bits])
    return order[is_new], order[queries], starts, sizes[bits]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
