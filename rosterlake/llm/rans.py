"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i is assigned to lane i modulo the lane count. Lanes have independent states and share one stream
of 32-bit words, so each step advances all lanes at once. The encoded data begins with the lane states.
"""

import zlib
from functools import cached_property

import numpy as np

from rosterlake.llm.arrays import lengths_to_offsets

# States stay in the interval [STATE_LOWER_BOUND, 2 ** 63).
STATE_LOWER_BOUND = 1 << 31
# Target lane length, which keeps the overhead of storing lane states to about 0.25 bits per symbol.
SYMBOLS_PER_LANE = 256


class FrequencyTable:
    """Symbol frequencies that sum to a power of two, shared by all blocks encoded with this table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, "<i8")
        self._starts = lengths_to_offsets(self.frequencies)
        self._bits = int(self._starts[-1]).bit_length() - 1
        if self._bits < 1 or self._starts[-1] != 1 << self._bits:
            raise ValueError("frequencies must add up to a power of two")

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts to a power-of-two total, giving every observed symbol a frequency of at least 1."""
        total = 1 << len(counts).bit_length() + 4
        is_observed = counts > 0
        frequencies = is_observed + (
            counts / max(counts.sum(), 1) * (total - is_observed.sum())
        ).astype(np.int64)
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @property
    def checksum(self) -> int:
        """CRC-32 of the frequencies, used to identify this table."""
        return zlib.crc32(self.frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode `symbols` as the final lane states followed by the renormalisation words in decoding order."""
        frequencies = self.frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("a symbol has no frequency")
        lanes = np.full(_lane_count(len(symbols)), STATE_LOWER_BOUND)
        words = []
        for offset in reversed(range(0, len(symbols), len(lanes))):
            lane_frequencies = frequencies[offset : offset + len(lanes)]
            states = lanes[: len(lane_frequencies)]
            overflow_lanes = np.flatnonzero(
                states >> 63 - self._bits >= lane_frequencies
            )
            words.append(states[overflow_lanes].astype("<u4"))
            states[overflow_lanes] >>= 32
            quotient, remainder = np.divmod(states, lane_frequencies)
            states[:] = (
                (quotient << self._bits)
                + remainder
                + starts[offset : offset + len(lanes)]
            )
        return b"".join([lanes.astype("<i8"), *reversed(words)])

    def decode(self, encoded: bytes, n_symbols: int) -> np.ndarray:
        """Decode the symbols. Raise `ValueError` if words remain or a lane does not return to its initial state."""
        lanes = np.frombuffer(encoded, "<i8", _lane_count(n_symbols)).copy()
        words = np.frombuffer(encoded, "<u4", offset=lanes.nbytes)
        symbols = np.empty(n_symbols, "<u4")
        for offset in range(0, n_symbols, len(lanes)):
            states = lanes[: n_symbols - offset]
            slots = states & (1 << self._bits) - 1
            symbols[offset : offset + len(lanes)] = decoded = self._symbol_at[
                slots
            ].astype(np.int64)
            states[:] = (
                self.frequencies[decoded] * (states >> self._bits)
                + slots
                - self._starts[decoded]
            )
            underflow_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
            states[underflow_lanes] = (
                states[underflow_lanes] << 32 | words[: len(underflow_lanes)]
            )
            words = words[len(underflow_lanes) :]
        if len(words) or (lanes != STATE_LOWER_BOUND).any():
            raise ValueError("the encoding is damaged")
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        n_symbols = len(self.frequencies)
        return np.repeat(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_symbols)), self.frequencies
        )


def _lane_count(n_symbols: int) -> int:
    return n_symbols // SYMBOLS_PER_LANE + 1
