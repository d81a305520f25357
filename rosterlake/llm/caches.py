"""Fixed-size caches with vectorized lookups over arrays of 64-bit hashes."""

from collections.abc import Callable

import numpy as np

from rosterlake.llm.arrays import Ragged, concat_ranges

CACHE_BITS = 21
# A cache entry holds a word's id count and up to this many ids. Longer words are re-encoded every time.
MAX_CACHED_IDS = 7


class DirectMappedCache:
    """A cache with 2 ** `bits` slots, where a new key evicts the key currently in its slot."""

    def __init__(self, bits: int, dtype):
        self._shift = np.uint64(64 - bits)
        # Empty slots hold a sentinel key that maps to a different slot, so they never produce a hit.
        self._keys = np.zeros(1 << bits, np.uint64)
        self._keys[0] = np.iinfo(np.uint64).max
        self._values = np.zeros(1 << bits, dtype)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hit mask and the cached values, which are only valid for hits."""
        slots = self._places(keys)
        return self._keys[slots] == keys, self._values.take(slots, axis=0)

    def store(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Cache a value for each key. Keys must be distinct."""
        slots = self._places(keys)
        self._keys[slots] = keys
        is_stored = self._keys[slots] == keys
        self._values[slots[is_stored]] = values[is_stored]

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for every key. `compute` receives one index into `keys` per distinct missing key."""
        is_hit, values = self.find(keys)
        if not is_hit.all():
            misses = np.flatnonzero(~is_hit)
            unique_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            computed = compute(misses[first_indices])
            self.store(unique_keys, computed)
            values[misses] = computed[inverse]
        return values

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


class CachedEncoder:
    """Encodes words as ids, calling `encode` only for cache misses."""

    def __init__(
        self, encode: Callable[[Ragged], Ragged], n_ids: int, bits: int = CACHE_BITS
    ):
        self._encode = encode
        self._dtype = np.min_scalar_type(n_ids - 1)
        self._memo = DirectMappedCache(bits, (self._dtype, 1 + MAX_CACHED_IDS))

    def __call__(self, words: Ragged) -> Ragged:
        keys = words.hashes()
        is_hit, entries = self._memo.find(keys)
        misses = np.flatnonzero(~is_hit)
        unique_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        encoded = self._encode(words.take(misses[first_indices]))
        self._remember(unique_keys, encoded)

        starts = np.arange(len(words)) * entries.shape[1] + 1
        lengths = entries[:, 0].astype(np.int64)
        starts[misses], lengths[misses] = (
            entries.size + encoded.starts[inverse],
            encoded.lengths[inverse],
        )
        return Ragged.gather(
            np.concatenate([entries.ravel(), encoded.values.astype(self._dtype)]),
            starts,
            lengths,
        )

    def _remember(self, keys: np.ndarray, encoded: Ragged) -> None:
        is_cacheable = encoded.lengths <= MAX_CACHED_IDS
        cacheable = encoded.take(is_cacheable)
        entries = np.zeros((len(cacheable), 1 + MAX_CACHED_IDS), self._dtype)
        entries[:, 0] = cacheable.lengths
        entries[cacheable.owners(), concat_ranges(1, cacheable.lengths)] = (
            cacheable.values
        )
        self._memo.store(keys[is_cacheable], entries)
