"""A log-frequency Bloom filter: a key whose count quantizes to level ``n`` is inserted ``n`` times.

A lookup probes successive levels until one misses. Stored counts are never underestimated, and each
level of overestimation requires another false positive.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from minutebook.llm.batches import mix64

# An entry sets five bits of one 64-bit word, so a probe is one memory access. Twelve bits per entry
# give a false positive rate of about 1%.
_NUM_HASHES = 5
_BITS_PER_ENTRY = 12


@cache
def level_floors(growth: float) -> np.ndarray:
    """Return each level's minimum count from level 0, e.g. 0, 1, 2, 3, 5, 8, 12, ... for 1.5."""
    floors = [0, 1]
    while floors[-1] < 1 << 56:
        floors.append(math.ceil(floors[-1] * growth))
    return np.array(floors)


def quantize_counts(counts: np.ndarray, growth: float) -> np.ndarray:
    return np.searchsorted(level_floors(growth), counts, side="right") - 1


def dequantize_levels(levels: np.ndarray, growth: float) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count."""
    floors = level_floors(growth).astype(float)
    return np.sqrt(floors[:-1] * (floors[1:] - 1)).take(levels, mode="clip")


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys are also sorted by shard."""
    return _scale_to_range(keys, np.uint64(num_shards))


def build_shard(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, sized by entry count to keep the false positive rate constant."""
    words = np.zeros(int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_and_mask(keys, level, np.uint64(len(words))))
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded filter stored as one array of 64-bit words and the offset of each shard."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shards = assign_shards(keys, len(self.offsets) - 1)
        starts = self.offsets[shards]
        sizes = (self.offsets[shards + 1] - starts).astype(np.uint64)
        levels = np.zeros(len(keys), np.int16)
        active = np.arange(len(keys))
        level = 1
        while len(active):
            word_indices, masks = _word_and_mask(keys[active], level, sizes[active])
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            levels[active], level = level, level + 1
        return levels


def _word_and_mask(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask at the given level."""
    hashes = mix64(keys + np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * bit) & np.uint64(63))
    return _scale_to_range(hashes, sizes), masks


def _scale_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Scale the upper 32 bits of each hash to the range ``[0, size)``."""
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64)
