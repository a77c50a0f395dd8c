"""Pack documents into fixed-length training sequences using minimum bin slack bin packing.

Chunks of equal length are interchangeable, so the packing plan is computed from a length histogram,
whose size is bounded by the sequence capacity regardless of corpus size. Spark then ranks the
chunks within each length and joins each rank to its slot. Sequences that cannot be filled well
with whole chunks can optionally be compacted by splitting chunks further.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    least,
    lit,
    rpad,
    struct,
    substring,
    transform,
    when,
)

from minutebook.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from minutebook.llm.bpe import ENCODED_BYTES, broadcast_vocabulary
from minutebook.operators.keyed import with_row_number
from minutebook.sinks.scratch import materialize

CAPACITY = 2048
MAX_PADDING = 0.01
ID_TYPE = np.dtype("<u4")

# Chunk counts by length for one sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[Counter, int]

_SLOT_COLUMNS = ("length", "first_rank", "end_rank", "copies", "first_token", "stride")


def cut(
    documents: DataFrame, vocabulary_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds the chunk's
    token ids as little-endian uint32. A null or empty text yields only ``eos_id``. Every row is
    processed, including duplicates and null ids. Only ``doc_id`` and ``text`` are read.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODED_BYTES):
            encoded = vocabulary.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                ID_TYPE
            )
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": to_binary_array(lengths_to_offsets(lengths), ids),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_and_chunk, schema)


def place(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Reads ``doc_id``, ``start`` and ``length``. Other columns pass through one shuffle, and existing
    ``sequence_id`` and ``offset`` columns are overwritten. Chunks of equal length are ordered by id
    and start, so the result does not depend on partitioning; duplicates each get their own slot.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Empty input
    produces no sequences.
    """
    materialized_df = materialize(_nest_as_struct(chunks))
    patterns = plan_packing(_length_counts(materialized_df, capacity), capacity)
    return _assign_slots(
        materialized_df, _build_slots(patterns, (), capacity), capacity
    )


def place_tightly(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    with_ids: bool = True,
) -> DataFrame:
    """Pack the output of :func:`cut` like :func:`place`, but with bounded padding.

    Planned sequences whose padding fraction would exceed ``max_padding`` are concatenated instead,
    and any chunk that then crosses a sequence boundary is split there. Only the last sequence can
    exceed the padding limit, and chunks in well-filled sequences are never split.

    Adds ``ids_crc32``. If ``with_ids`` is false, ``ids`` is dropped from the output and is shuffled
    only for chunks that might be split. Columns that :func:`cut` does not return are not read.
    """
    projected_df = chunks.select("doc_id", "start", "length", "doc_tokens", "ids")
    chunks_df = materialize(projected_df.withColumn("ids_crc32", crc32("ids")))
    filled, underfilled = [], []
    for pattern, repeats in plan_packing(_length_counts(chunks_df, capacity), capacity):
        is_underfilled = capacity - sum(pattern.elements()) > max_padding * capacity
        (underfilled if is_underfilled else filled).append((pattern, repeats))
    if not with_ids:
        may_be_split = col("length").isin(
            *{length for pattern, _ in underfilled for length in pattern}
        )
        chunks_df = chunks_df.withColumn("ids", when(may_be_split, col("ids")))
    assigned_df = _assign_slots(
        _nest_as_struct(chunks_df),
        _build_slots(filled, underfilled, capacity),
        capacity,
    )
    split_df = _split_at_sequence_boundaries(assigned_df, capacity)
    return split_df if with_ids else split_df.drop("ids")


def build_sequences(
    assigned_df: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``ids`` as in :func:`cut`, ``n_tokens`` and ordered ``pieces``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    chunks = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped_df = assigned_df.groupBy("sequence_id").agg(
        chunks.alias("parts"), F.sum("length").alias("n")
    )
    ids = aggregate("parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    num_bytes = (
        when(bit_count("n") == 1, col("n")).otherwise(capacity) * ID_TYPE.itemsize
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped_df.select(
        "sequence_id",
        rpad(ids, num_bytes.cast("int"), padding).alias("ids"),
        col("n").alias("n_tokens"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns (chunk counts by length), each with its number of sequences.

    Each pattern starts with the longest remaining chunk and adds the best fit from the rest. It is
    repeated while enough chunks remain, which at least halves the count of one length and leaves
    fewer of that length than one sequence holds. This yields at most a few patterns per length.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = find_best_fit(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]
        patterns.append((pattern, repeats))
    return patterns


def find_best_fit(counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the chunk counts by length with the largest total that fits in ``free_space``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable`` is set if the lengths seen
    so far can sum to ``s``. Lengths are tried in the order of ``counts``, and backtracking uses as
    few of the later ones as possible.
    """
    reachable = 1
    mask = (2 << free_space) - 1
    history = []
    for length, count in counts.items():
        if length > free_space:
            continue
        history.append((length, reachable))
        remaining = min(count, free_space // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> free_space:
            break
    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def _nest_as_struct(chunks: DataFrame) -> DataFrame:
    return chunks.select("length", "doc_id", "start", struct("*").alias("piece"))


def _length_counts(chunks: DataFrame, capacity: int) -> dict[int, int]:
    is_valid = col("length").between(1, capacity)
    counts = dict(chunks.groupBy(when(is_valid, col("length"))).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return counts


def _build_slots(
    padded: Sequence[PackingPattern],
    concatenated: Sequence[PackingPattern],
    capacity: int,
) -> pa.Table:
    """Build a lookup table of the chunk rank range and start position per pattern and length.

    Token positions are global across all sequences, and a pattern repeats every ``stride`` tokens.
    """
    strides = [capacity] * len(padded) + [
        sum(pattern.elements()) for pattern, _ in concatenated
    ]
    slots, next_rank, pattern_start = [], Counter(), 0
    for (pattern, repeats), stride in zip([*padded, *concatenated], strides):
        position = pattern_start
        for length, copies in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + copies * repeats
            slots.append(
                (length, next_rank[length], end_rank, copies, position, stride)
            )
            next_rank[length], position = end_rank, position + copies * length
        pattern_start += repeats * stride
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _assign_slots(nested_df: DataFrame, slots: pa.Table, capacity: int) -> DataFrame:
    """Add the ``sequence_id`` and ``offset`` of each chunk's first token."""
    rank = col("number") - 1
    joined_df = (
        with_row_number(nested_df, ["length"], ["doc_id", "start"], "number")
        .join(broadcast(nested_df.sparkSession.createDataFrame(slots)), "length")
        .where((rank >= col("first_rank")) & (rank < col("end_rank")))
    )
    slot_rank = rank - col("first_rank")
    copies = col("copies")
    repeat_idx = call_function("div", slot_rank, copies)
    position = (
        col("first_token")
        + repeat_idx * col("stride")
        + slot_rank % copies * col("length")
    )
    chunk = (
        col("piece")
        .withField("sequence_id", call_function("div", position, lit(capacity)))
        .withField("offset", position % capacity)
    )
    return joined_df.select(chunk.alias("piece")).select("piece.*")


def _split_at_sequence_boundaries(assigned_df: DataFrame, capacity: int) -> DataFrame:
    """Split chunks that overflow their sequence; the overflow starts the next sequence."""
    free_space = capacity - col("offset")
    is_overflow = col("is_rest")
    overflow_flags = when(col("length") > free_space, lit([False, True])).otherwise(
        lit([False])
    )
    chunk_offset = when(is_overflow, free_space).otherwise(0)
    length = when(is_overflow, col("length") - free_space).otherwise(
        least("length", free_space)
    )
    ids = substring(
        "ids", chunk_offset * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
    )
    checksum = when(length < col("length"), crc32(ids)).otherwise(col("ids_crc32"))
    return assigned_df.withColumn("is_rest", explode(overflow_flags)).select(
        "doc_id",
        (col("start") + chunk_offset).alias("start"),
        length.alias("length"),
        checksum.alias("ids_crc32"),
        "doc_tokens",
        (col("sequence_id") + is_overflow.cast("long")).alias("sequence_id"),
        when(is_overflow, 0).otherwise(col("offset")).alias("offset"),
        ids.alias("ids"),
    )
