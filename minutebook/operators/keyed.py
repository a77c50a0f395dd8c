"""Skew-tolerant keyed operations: deduplication, upserts, joins and row numbering."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from minutebook.sinks.scratch import materialize

# Maximum size of the duplicate-key Bloom filter in 64-bit words, regardless of key cardinality.
_FILTER_WORDS = 2**20


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with any additional per-key ``aggregates``.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(max_by, rows, keys, order, aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``. See :func:`last_per_key`."""
    return _deduplicate_by_key(min_by, rows, keys, order, aggregates)


def _deduplicate_by_key(
    select_row: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys).agg(
        select_row(struct(*value_cols), struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.select(*keys, "_row.*", *aggregates)


def split_duplicate_candidates(
    rows: DataFrame, key: str, *others: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and possible duplicates.

    Keys are counted across both ``rows`` and ``others``. Only the possible duplicates need a
    shuffle to deduplicate. This function shuffles just the key hashes and broadcasts the repeated
    ones as a Bloom filter. False positives increase as the filter saturates, which costs time but
    does not affect correctness. ``rows`` is scanned three times.
    """
    hashed = xxhash64(col(key).cast(rows.schema[key].dataType))
    hashes = union_by_name(*(df.select(hashed.alias("hash")) for df in (rows, *others)))
    # Most keys are unique, so partial aggregation before the shuffle would save nothing.
    duplicates = (
        hashes.repartition("hash").groupBy("hash").count().where(col("count") > 1)
    )
    word_index, mask = _bloom_filter_position(col("hash"))
    bloom_filter = materialize(
        duplicates.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    word_index, mask = _bloom_filter_position(hashed)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        joined.where(~is_candidate)[rows.columns],
        joined.where(is_candidate)[rows.columns],
    )


def _bloom_filter_position(hashed: Column) -> tuple[Column, Column]:
    """Return a hash's Bloom filter word index and the mask for its two bits in that word."""
    bit_offsets = (shiftrightunsigned(hashed, shift) % 64 for shift in (52, 58))
    one = lit(1).cast("bigint")
    first_bit, second_bit = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    return pmod(hashed, lit(_FILTER_WORDS)), first_bit.bitwiseOR(second_bit)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    measures = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``, replacing matched rows and inserting new ones.

    The source must be deduplicated by key, e.g. with :func:`last_per_key`. Each side is read once.
    """
    combined = union_by_name(
        target.withColumn("_side", lit(0)), source.withColumn("_side", lit(1))
    )
    return last_per_key(combined, [key], ["_side"]).select(target.columns)


def join_skewed_to_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join rows with a potentially skewed key to a DataFrame aggregated on that key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle, and an aggregation on the join key would otherwise run in the same stage as the join.
    The rebalance hint adds a stage boundary and gives Spark the aggregated side's actual size. That
    side is broadcast if it is under the session's threshold; otherwise the skewed partition is split.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str,
    after: DataFrame | None = None,
    per_group: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Number each group's rows from 1 by ``order``, without sorting a whole group in one task.

    A global sort splits large groups into chunks, one per partition, and the rows are materialized
    to scratch space with their positions. A row's number is its position within its chunk plus the
    sizes of the group's preceding chunks. Nulls in ``group`` are treated as regular key values.

    ``after`` holds previously numbered rows; each group continues from its maximum number there.
    ``per_group`` may add columns that depend only on the group key. It is applied to the chunk
    offsets, so a lookup on a skewed key needs no extra shuffle of the rows.
    """
    position_cols = {
        "_task": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(*group, *order).withColumns(position_cols))
    chunk_keys = [*group, "_task"]
    chunks = sorted_rows.groupBy(*chunk_keys).agg(
        count("*").alias("_size"), F.min("_position").alias("_start")
    )
    if after is not None:
        previous_max = after.groupBy(*group).agg(
            lit(-1).alias("_task"), F.max(name).alias("_size")
        )
        chunks = union_by_name(chunks, previous_max)
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group).orderBy("_task")
    ) - col("_size")
    offsets = per_group(
        chunks.select(
            *chunk_keys, (preceding_count + 1 - col("_start")).alias("_shift")
        )
    )

    key_aliases = {key: f"_piece_{key}" for key in chunk_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return (
        sorted_rows.join(offsets.withColumnsRenamed(key_aliases), join_conditions)
        .withColumn(name, col("_position") + col("_shift"))
        .drop(*position_cols, *key_aliases.values(), "_shift")
    )
