"""A fuzzy join that finds every match within edit distance 2 without a cross join."""

from collections.abc import Iterable
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    left,
    levenshtein,
    lit,
    right,
    xxhash64,
)

from minutebook.session import get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
_NUM_BLOCKS = 12


def find_fuzzy_matches(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all ``(word, other, distance)`` within two insertions, deletions or substitutions.

    Both inputs have one column. When ``other`` is split into blocks, two edits leave all but two
    blocks intact, and each of those two changes length by at most one. Both sides are therefore
    keyed on the text that remains after masking two blocks, with ``word`` probing each length
    delta. Words that share a join key match in most characters, so a common suffix such as
    "accounting" causes no skew. Pairs are then filtered by the full words' Levenshtein distance.
    """
    zero_delta = lit(0)
    index_keys = _explode_block_pairs(candidates.toDF("other").distinct()).select(
        "other", _blocking_key(col("other"), zero_delta, zero_delta).alias("key")
    )
    length_deltas = _pairs(product((-1, 0, 1), repeat=2))
    probe_keys = (
        _explode_block_pairs(words.toDF("word").distinct())
        .withColumn("growth", explode(length_deltas))
        .select(
            "word",
            _blocking_key(col("word"), col("growth")[0], col("growth")[1]).alias("key"),
        )
    )
    # Prevent a broadcast join: Spark's size estimate ignores the many keys generated per word.
    return (
        probe_keys.join(index_keys.hint("merge"), "key")
        .select("word", "other")
        .distinct()
        .withColumn("distance", levenshtein("word", "other", MAX_EDIT_DISTANCE))
        .where(col("distance") >= 0)
    )


def _pairs(pairs: Iterable[tuple[int, int]]) -> Column:
    return expr(f"array({', '.join(f'array({a}, {b})' for a, b in pairs)})")


def _explode_block_pairs(words: DataFrame) -> DataFrame:
    """Emit one row per word and block pair, repartitioning first to distribute the fan-out."""
    repartitioned = words.repartition(
        get_shuffle_partitions(words.sparkSession), *words.columns
    )
    return repartitioned.withColumn(
        "blanks", explode(_pairs(combinations(range(_NUM_BLOCKS), 2)))
    )


def _blocking_key(word: Column, first_delta: Column, second_delta: Column) -> Column:
    """Hash the word, excluding two masked blocks whose lengths changed by the given deltas."""
    length = F.length(word) - first_delta - second_delta
    first_block = col("blanks")[0]
    second_block = col("blanks")[1]

    def get_offset(block: Column) -> Column:
        return floor(block * length / _NUM_BLOCKS).cast("int")

    prefix = left(word, get_offset(first_block))
    middle = word.substr(
        get_offset(first_block + 1) + first_delta + 1,
        get_offset(second_block) - get_offset(first_block + 1),
    )
    suffix = right(word, length - get_offset(second_block + 1))
    return xxhash64(length, first_block, second_block, prefix, middle, suffix)
