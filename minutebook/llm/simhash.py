"""SimHash near-duplicate detection based on the Hamming distance between 64-bit fingerprints."""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from minutebook.llm.batches import slice_batches, encode_utf8
from minutebook.llm.joins import to_keyed_rows, to_keyed_texts, salted_join
from minutebook.operators.graphs import smallest_linked
from minutebook.operators.keyed import union_by_name
from minutebook.sinks.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15
# Number of blocks that similar fingerprints must share. At distance 2, bucket keys have at least
# 38 bits, so collisions between unrelated documents are rare below hundreds of billions of rows.
_MATCHING_BLOCKS = 3


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``row_key`` and the SimHash ``fingerprint`` (a signed long) for each row.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text shorter than a shingle is
    treated as one shingle. A null text or one without words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = [
                _fingerprint(text, shingle_words) for text in encode_utf8(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes)
            )

    schema = "doc_id long, text_hash long, fingerprint long"
    rows = to_keyed_texts(documents).mapInArrow(fingerprint_batches, schema)
    return rows.select(struct("doc_id", "text_hash").alias("row_key"), "fingerprint")


def find_connected_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's minimum id.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. There is one
    output row per input row, including duplicates, and extra columns are not read. Rows with null
    ids are clustered normally; a component's id is null only if all its document ids are null.
    """
    rows, representatives, roots = _cluster_fingerprints(
        documents, shingle_words, max_distance
    )
    labels = representatives.join(roots, "id", "left").select(
        "id.fingerprint", coalesce("smallest", "id")["doc_id"].alias("component_id")
    )
    labelled = salted_join(rows, labels, "fingerprint", spread_by="row_key")
    return labelled.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, preserving all columns."""
    _, representatives, roots = _cluster_fingerprints(
        documents, shingle_words, max_distance
    )
    # A materialized hash is nullable, and mismatched join key types would shuffle the texts again.
    key = struct("id.doc_id", zeroifnull("id.text_hash").alias("text_hash"))
    root_keys = representatives.join(roots, "id", "left_anti").select(
        key.alias("row_key")
    )
    deduplicated = (
        to_keyed_rows(documents)
        .dropDuplicates(["row_key"])
        .join(root_keys, "row_key", "left_semi")
    )
    return deduplicated.select("row.*")


def find_similar_pairs(
    representatives: DataFrame, max_distance: int, bucket_size: int = 256
) -> DataFrame:
    """Return pairs ``(a, b)`` of ``id`` structs with distinct but similar ``fingerprint`` fields.

    Fingerprints are split into bit blocks. Similar fingerprints differ in at most ``max_distance``
    blocks, so they share the bucket keyed by the remaining blocks. Buckets larger than
    ``bucket_size`` are recursively split on their unmasked bits before any pairwise comparison.
    Every matching pair is returned, possibly more than once.
    """
    bucket_size = max(bucket_size, 2**max_distance)
    bucket_keys = ["mask", "bits"]
    rows, masks, pair_dfs = (
        representatives.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{key}L' for key in _key_masks(mask, max_distance))})"
            for mask in masks
        )
        rows = rows.select(
            "id", explode(expr(f"map({mask_entries})[mask]")).alias("mask")
        )
        rows = rows.withColumn("bits", col("id.fingerprint").bitwiseAND(col("mask")))
        if pair_dfs:
            rows = materialize(rows.distinct())
        oversized_buckets, metrics = materialize_with_metrics(
            rows.groupBy(*bucket_keys).count().where(col("count") > bucket_size),
            masks=collect_set("mask"),
        )
        masks = metrics["masks"]
        candidates = (
            rows.join(oversized_buckets, bucket_keys, "left_anti") if masks else rows
        )
        a = col("a.fingerprint")
        b = col("b.fingerprint")
        pair_dfs.append(
            candidates.withColumnRenamed("id", "a")
            .join(candidates.withColumnRenamed("id", "b"), bucket_keys)
            .where((a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance))
            .select("a", "b")
        )
        rows = rows.join(oversized_buckets, bucket_keys, "left_semi")
    return union_by_name(*pair_dfs)


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, one representative ``id`` per fingerprint, and component roots.

    Fingerprints are deduplicated before the similarity search. Each ``id`` sorts by its first
    document, and a component's root is its minimum ``id``.
    """
    rows = materialize(compute_fingerprints(documents, shingle_words))
    is_null_id = col("row_key.doc_id").isNull().alias("unnamed")
    min_id = F.min(
        struct(is_null_id, "row_key.doc_id", "row_key.text_hash", "fingerprint")
    )
    representatives = materialize(
        rows.groupBy("fingerprint").agg(min_id.alias("id")).select("id")
    )
    return (
        rows,
        representatives,
        smallest_linked(find_similar_pairs(representatives, max_distance)),
    )


def _key_masks(fixed_mask: int, max_distance: int) -> list[int]:
    """Return every mask of ``fixed_mask`` plus all but ``max_distance`` blocks of the free bits."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_blocks = min(max_distance + _MATCHING_BLOCKS, len(free_bits))
    blocks = [sum(free_bits[start::num_blocks]) for start in range(num_blocks)]
    excluded = np.array(
        [sum(subset) for subset in combinations(blocks, max_distance)], np.uint64
    )
    return (~excluded).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()
