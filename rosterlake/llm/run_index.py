"""A run-length compressed Burrows-Wheeler transform (BWT) index with streaming matching statistics.

The BWT of repetitive text has few runs of equal bytes. The index stores only those runs, and samples the
suffix array only at run boundaries (Gagie, Navarro and Prezza, 2020). Patterns are scanned backwards. On a
mismatch with the BWT, the search jumps to the nearer boundary of a run of the required byte, and uses its
suffix array sample to compute the remaining match length (Boucher et al., "PHONI", 2021).

Texts are partitioned into numbered *sections* with disjoint alphabets, so that one index can serve
many small independent searches in the same vectorized operations.
"""

import numpy as np

from rosterlake.llm.arrays import (
    BYTE_MASKS,
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    uint64_windows,
    run_offsets,
    stable_argsort,
)

# Appended to every text. This byte never occurs in UTF-8, so matches cannot cross text boundaries.
TERMINATOR = 0xFF


class RunIndex:
    """A run-length BWT index over UTF-8 fragments `texts`, where `sections` gives the section of each."""

    def __init__(self, texts: Ragged, sections: np.ndarray):
        terminated = Ragged(
            np.insert(texts.values, texts.ends, TERMINATOR),
            lengths_to_offsets(texts.lengths + 1),
        )
        byte_sections = np.repeat(sections, terminated.lengths)
        self._ahead = uint64_windows(terminated.values)
        self._n_rows = len(terminated.values)
        suffixes = _build_suffix_array(
            self._ahead[:-1], byte_sections, terminated.remaining()
        )

        bwt = byte_sections[suffixes] << 8 | terminated.values[suffixes - 1]
        offsets = run_offsets(bwt)
        symbol_order = stable_argsort(bwt[offsets[:-1]])
        starts = offsets[:-1][symbol_order]
        lengths = np.diff(offsets)[symbol_order]
        self.n_runs = len(starts)
        self._keys = bwt[starts] * self._n_rows + starts
        # Pad both ends with a sentinel run so that every lookup has two neighbours.
        self._symbols = np.pad(bwt[starts], 1, constant_values=-1)
        self._starts = np.pad(starts, 1)
        self._lengths = np.pad(lengths, 1, constant_values=1)
        self._targets = np.pad(lengths_to_offsets(lengths)[:-1], 1)
        self._first_samples = np.pad(suffixes[starts], 1)
        self._last_samples = np.pad(suffixes[starts + lengths - 1], 1)

    def matching_statistics(
        self, patterns: Ragged, sections: np.ndarray, min_length: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within the pattern's section.

        A pattern's scan stops early once a match of `min_length` bytes is impossible; unscanned bytes get 0.
        """
        statistics = np.zeros(len(patterns.values), np.int64)
        pattern_pos = patterns.ends - 1
        pattern_start = patterns.starts
        section_bits = sections << 8
        # Per-pattern state: the BWT row, the text position of its suffix, and the match length.
        row, text_pos, match_length = np.zeros((3, len(patterns)), np.int64)
        while True:
            n_remaining = pattern_pos - pattern_start + 1
            is_active = (n_remaining > 0) & (match_length + n_remaining >= min_length)
            if not is_active.all():
                state = (
                    pattern_pos,
                    pattern_start,
                    section_bits,
                    row,
                    text_pos,
                    match_length,
                )
                (
                    pattern_pos,
                    pattern_start,
                    section_bits,
                    row,
                    text_pos,
                    match_length,
                ) = (x[is_active] for x in state)
            if not len(pattern_pos):
                return statistics
            # An empty match has no row yet, so use -1 to force a jump to a sampled row.
            symbol = section_bits | patterns.values[pattern_pos]
            row = np.where(match_length, row, -1)
            run = np.searchsorted(self._keys, symbol * self._n_rows + row, "right")
            offset = row - self._starts[run]
            misses = np.flatnonzero(
                (self._symbols[run] != symbol) | (offset >= self._lengths[run])
            )
            if len(misses):
                run[misses], offset[misses], text_pos[misses], match_length[misses] = (
                    self._jump(
                        run[misses],
                        symbol[misses],
                        text_pos[misses],
                        match_length[misses],
                    )
                )
            row = self._targets[run] + offset
            text_pos = text_pos - 1
            match_length = match_length + 1
            statistics[pattern_pos] = match_length
            pattern_pos = pattern_pos - 1

    def _jump(
        self,
        prev_run: np.ndarray,
        symbol: np.ndarray,
        text_pos: np.ndarray,
        match_length: np.ndarray,
    ) -> tuple:
        """Jump to the end of the previous run or the start of the next, whichever preserves the longer match.

        Return the run, offset, text position and match length. The length is -1 if the section lacks the symbol.
        """
        runs = np.stack([prev_run, prev_run + 1])
        samples = np.stack(
            [self._last_samples[prev_run], self._first_samples[prev_run + 1]]
        )
        limits = np.where(self._symbols[runs] == symbol, match_length, -1)
        lcp = self._common_length(
            samples.ravel(), np.tile(text_pos, 2), limits.ravel()
        ).reshape(2, -1)
        use_next = lcp[1] > lcp[0]
        offset = np.where(use_next, 0, self._lengths[prev_run] - 1)
        return (
            prev_run + use_next,
            offset,
            np.where(use_next, samples[1], samples[0]),
            lcp.max(axis=0),
        )

    def _common_length(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) in bytes at text positions `a` and `b`, capped at `limits`."""
        lcp = np.zeros(len(a), np.int64)
        pending = np.flatnonzero(limits > 0)
        while len(pending):
            n_matched = lcp[pending]
            diff_bits = (
                self._ahead[a[pending] + n_matched]
                ^ self._ahead[b[pending] + n_matched]
            )
            lcp[pending] = n_matched + (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            pending = pending[(diff_bits == 0) & (n_matched + 8 < limits[pending])]
        return np.minimum(lcp, limits)


def _build_suffix_array(
    windows: np.ndarray, sections: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting by section first and breaking ties by position."""
    prefix_length = 4
    prefixes = (
        (windows & BYTE_MASKS[np.minimum(remaining, prefix_length)])
        .astype(np.uint32)
        .byteswap()
    )
    keys = sections << 32 | prefixes
    suffixes = np.arange(len(windows))
    rows = np.arange(len(windows))
    suffix_array = np.empty_like(suffixes)
    rank = np.empty_like(suffixes)
    while len(rows):
        key_order = stable_argsort(keys)
        suffix_array[rows] = suffixes = suffixes[key_order]
        is_group_start = run_start_mask(keys[key_order]) | (
            remaining[suffixes] <= prefix_length
        )
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * len(windows) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
