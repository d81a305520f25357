"""Vectorized NumPy utilities for processing batches of texts within a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Mask n selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary column, interpreting each value as an array of `dtype`."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence[int]]) -> "Ragged":
        """Build a ragged array from Python lists of 32-bit integers."""
        list_array = pa.array(rows, pa.large_list(pa.int32()))
        return cls(list_array.values.to_numpy(), list_array.offsets.to_numpy())

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy possibly overlapping slices of `values` into a new ragged array."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.bounds[:-1]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each row."""
        return self.bounds[1:]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position (inclusive) to the end of its row."""
        return np.repeat(self.ends, self.lengths) - np.arange(len(self.values))

    def take(self, indexer: np.ndarray | slice) -> "Ragged":
        """Select rows by integer indices, boolean mask or slice."""
        return Ragged.gather(self.values, self.starts[indexer], self.lengths[indexer])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Unsigned sums wrap on overflow."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row of bytes."""
        return hash_spans(self.values, self.starts, self.ends)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array, which Spark transfers much faster than numeric lists."""
        offsets_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())

    def to_lists(self, value_type: pa.DataType) -> pa.Array:
        """Convert the rows to an Arrow list array with elements of `value_type`."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values, value_type)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def batch_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, end)
        start = end


def lookup_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search `sorted_keys` for each key. Return a match mask and indices, which are valid only for matches."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[indices] == keys, indices


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of non-negative integers.

    When the key and index fit in 64 bits together, sorting them as one packed integer is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << np.uint64(index_bits) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded 8-byte sliding window as a uint64 at every offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span `data[start:end]`."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    block_lengths = np.minimum(
        np.repeat(lengths[long_spans], n_extra_blocks) - offsets, 8
    )
    blocks = (
        windows[np.repeat(starts[long_spans], n_extra_blocks) + offsets]
        & BYTE_MASKS[block_lengths]
    )
    hashes[long_spans] += Ragged(
        mix64(blocks ^ mix64(offsets)), lengths_to_offsets(n_extra_blocks)
    ).sums()
    return mix64(hashes)
