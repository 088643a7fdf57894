"""Minimal perfect hashing for a static set of byte strings, with vectorized batch lookups.

Keys are hashed into a bit array. Keys without a collision set their bit; the rest are rehashed into a smaller
array at the next level (Limasset et al., SEA 2017). A key's slot is the rank of its bit (the number of set bits
before it), so n keys map exactly to slots 0 to n - 1, using about five bits per key. A lookup compares one
stored key and needs no probing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.batches import to_byte_buffer

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def _hash_to_bit_index(fingerprints: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    mixed = fingerprints + np.uint64(level * _GOLDEN % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND_MIX)
    return ((mixed >> 32) * np.uint64(n_bits) >> 32).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash table over distinct, non-empty `keys`."""

    def __init__(self, keys: pa.Array):
        self._longest = pc.max(pc.binary_length(keys)).as_py()
        self._byte_values = np.random.default_rng(0).integers(
            2**64, size=self._longest * 256, dtype=np.uint64
        )
        fingerprints = pending = self._fingerprints(keys)
        levels = []
        while len(pending):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_bits = 64 * (1 + _BITS_PER_KEY * len(pending) // 64)
            bit_indices = _hash_to_bit_index(pending, len(levels), n_bits)
            levels.append(np.bincount(bit_indices, minlength=n_bits) == 1)
            pending = pending[~levels[-1][bit_indices]]
        self._level_bits = [len(level) for level in levels]
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._set_before = np.cumulative_sum(
            np.bitwise_count(self._words), dtype=np.int32, include_initial=True
        )
        self._key_of_slot = np.argsort(self._slots(fingerprints))
        self._stored = keys.take(self._key_of_slot)

    def _fingerprints(self, values: pa.Array) -> np.ndarray:
        """Compute a tabulation hash of each value by summing one random number per (position, byte) pair."""
        data, offsets = to_byte_buffer(values)
        positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        return np.diff(
            np.cumulative_sum(
                self._byte_values[positions * 256 + data], include_initial=True
            )[offsets]
        )

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = np.full(len(fingerprints), -1)
        pending = np.arange(len(fingerprints))
        bit_offset = 0
        for level, n_bits in enumerate(self._level_bits):
            word, bit = np.divmod(
                bit_offset + _hash_to_bit_index(fingerprints[pending], level, n_bits),
                64,
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits)
            )[is_set] - 1
            pending = pending[~is_set]
            bit_offset = bit_offset + n_bits
        return slots

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return each key's unique slot. A value that is not a key maps to an arbitrary key's slot or to -1."""
        slots = np.full(len(values), -1)
        within_max_length = pc.binary_length(values).to_numpy() <= self._longest
        slots[within_max_length] = self._slots(
            self._fingerprints(values.filter(within_max_length))
        )
        return slots

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in `keys`, or -1 if absent."""
        slots = np.maximum(self.slots(values), 0)
        is_key = pc.equal(self._stored.take(slots), values).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._key_of_slot[slots], -1)
