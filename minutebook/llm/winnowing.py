"""Document fingerprints by winnowing: the smallest k-gram hash of every window, with its position.

Two texts that share a passage of ``gram + window - 1`` code points share a hash, and a shared hash
stands for ``gram`` equal code points at the two positions. About ``2 / (window + 1)`` of a text's
k-grams are kept. All functions give columns, so they need no shuffle and touch no other column.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    format_string,
    lit,
    size,
    try_divide,
    xxhash64,
)

from minutebook.llm.batches import lists, mix64, lengths_to_offsets

GRAM_SIZE = 16
WINDOW = 25

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def winnow(text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW) -> Column:
    """A text's fingerprint: its chosen ``hashes``, and their ``positions`` in code points from 0.

    Of equal hashes in a window the rightmost is chosen. A text shorter than a window has one hash,
    one shorter than a k-gram is hashed whole, and a null or empty text has none.
    """

    @arrow_udf("struct<hashes: array<long>, positions: array<int>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [np.empty(0, np.int64)]
        positions = [np.empty(0, np.int32)]
        for value in texts:
            every = gram_hashes(value.as_py() or "", gram)
            positions.append(window_minima(every, window))
            hashes.append(every[positions[-1]].view(np.int64))
        offsets = lengths_to_offsets([len(some) for some in hashes[1:]])
        fields = [
            lists(offsets, np.concatenate(parts)) for parts in (hashes, positions)
        ]
        return pa.StructArray.from_arrays(fields, ["hashes", "positions"])

    return fingerprints(text)


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have; 1 if neither has any."""
    shared = size(array_intersect(one["hashes"], other["hashes"]))
    either = size(array_union(one["hashes"], other["hashes"]))
    return coalesce(try_divide(shared, either), lit(1.0))


def digest(fingerprint: Column) -> Column:
    """A fingerprint as 32 hex digits: a hash of its hashes, then one that also covers positions."""
    return format_string(
        "%016x%016x", xxhash64(fingerprint["hashes"]), xxhash64(fingerprint)
    )


def gram_hashes(text: str, gram: int) -> np.ndarray:
    """A rolling polynomial hash of each k-gram, from differences of one running sum."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
    gram = max(min(gram, len(points)), 1)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * _powers(_BASE, len(points)), out=sums[1:])
    grams = sums[gram:] - sums[:-gram]
    return mix64(grams * _powers(_INVERSE_BASE, len(grams)))


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """The distinct positions of each window's smallest hash, judged by its upper half.

    The lower half is replaced by the position counted backwards, so that one plain minimum finds
    both the smallest value and its rightmost place. Windows grow by doubling.
    """
    best = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    window, covered = min(window, len(hashes)), 1
    while covered < window:
        step = min(covered, window - covered)
        best = np.minimum(best[:-step], best[step:])
        covered = covered + step
    changes = np.ones(len(best), bool)
    changes[1:] = best[1:] != best[:-1]
    return (~best[changes] & _LOW_32_MASK).astype(np.int32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
