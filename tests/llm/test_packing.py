import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from minutebook.llm import packing, queries
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)

LENGTH_COUNTS_STRATEGY = st.dictionaries(
    st.integers(1, 30), st.integers(1, 5), max_size=5
)
CHUNKS_SCHEMA = "doc_id long, start long, length long"


def get_sequence_lengths(chunks):
    """Return the token count per sequence, asserting that its chunks are contiguous from offset 0."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@settings(deadline=None, database=None)
@given(LENGTH_COUNTS_STRATEGY, st.integers(0, 70))
def test_best_fit_matches_brute_force_optimum(length_counts, capacity):
    best_fit = packing.find_best_fit(length_counts, capacity)
    choices = product(*(range(count + 1) for count in length_counts.values()))
    totals = [
        sum(length * copies for length, copies in zip(length_counts, choice))
        for choice in choices
    ]
    assert sum(best_fit.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert best_fit <= Counter(length_counts)


def test_packing_plan_covers_billions_of_chunks_and_stays_compact():
    counts = {length: 10**9 // (length + 50) for length in range(1, 2049)}
    plan = packing.plan_packing(counts, 2048)
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 2048
        packed_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 3 * 2048
    total_tokens = sum(length * count for length, count in counts.items())
    assert total_tokens > 0.999 * 2048 * sum(repeats for _, repeats in plan)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer):
    chunks_df = packing.cut(
        make_documents_df(spark, make_edge_case_rows(), clashing=True),
        queries.get_vocabulary_path(),
        1,
        500,
    )
    actual = []
    for sequence in packing.build_sequences(
        packing.place(chunks_df, 500), pad_id=7, capacity=500
    ).collect():
        token_ids = np.frombuffer(sequence.ids, packing.ID_TYPE).tolist()
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 500
        )
        assert set(token_ids[sequence.n_tokens :]) <= {7}
        actual += [
            (chunk.doc_id, chunk.start, token_ids[chunk.offset :][: chunk.length])
            for chunk in sequence.pieces
        ]
    expected = []
    for doc_id, text in make_edge_case_rows():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, token_ids[start : start + 500])
            for start in range(0, len(token_ids), 500)
        ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_tight_packing_splits_chunks_to_fill_gaps_when_lengths_are_skewed(
    spark, tokenizer
):
    rows = [(n, prose("copy")) for n in range(40)] + [
        (None, None),
        (50, prose("long", 400)),
    ]
    expected_ids = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in rows
    }
    capacity = 2 * len(expected_ids[0]) - 7
    chunks_df = packing.cut(
        make_documents_df(spark, rows), queries.get_vocabulary_path(), 1, capacity
    )
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["ids_crc32", "offset", "is_rest"], lit("mine"))
    )
    packed_df = packing.place_tightly(chunks_df, capacity)

    actual_ids = {doc_id: [] for doc_id in expected_ids}
    for chunk in (
        packed_chunks := sorted(packed_df.collect(), key=lambda chunk: chunk.start)
    ):
        assert (chunk.start, chunk.doc_tokens) == (
            len(actual_ids[chunk.doc_id]),
            len(expected_ids[chunk.doc_id]),
        )
        assert (chunk.length, chunk.ids_crc32) == (
            len(chunk.ids) // 4,
            zlib.crc32(chunk.ids),
        )
        actual_ids[chunk.doc_id] += np.frombuffer(chunk.ids, packing.ID_TYPE).tolist()
    assert actual_ids == expected_ids

    lengths = get_sequence_lengths(packed_chunks)
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) == capacity
    )
    assert all(
        lengths[sequence_id] >= 0.99 * capacity
        for sequence_id in range(len(lengths) - 1)
    )
    manifest_df = packing.place_tightly(chunks_df, capacity, with_ids=False)
    assert to_sorted_tuples(manifest_df.collect()) == to_sorted_tuples(
        chunk[:-1] for chunk in packed_chunks
    )


def test_tight_packing_does_not_split_chunks_in_full_sequences(spark):
    rows = [
        (7, 0, length, length, bytes(4 * length)) for length in (7, 7, 6, 4, 3, 3, 2)
    ]
    chunks_df = spark.createDataFrame(
        rows, f"{CHUNKS_SCHEMA}, doc_tokens long, ids binary"
    )
    packed_chunks = packing.place_tightly(chunks_df, 10, with_ids=False).collect()
    assert len(packed_chunks) == len(rows) and get_sequence_lengths(packed_chunks) == {
        0: 10,
        1: 10,
        2: 10,
        3: 2,
    }


def test_packing_is_partition_independent_and_overwrites_only_output_columns(spark):
    rows = [(n, 0, 3 if n % 3 else 1 + n % 10, "old", "mine") for n in range(300)]
    chunks_df = spark.createDataFrame(
        rows, f"{CHUNKS_SCHEMA}, offset string, number string"
    )
    packed_chunks = packing.place(chunks_df, 10).collect()
    assert sorted(packed_chunks) == sorted(
        packing.place(chunks_df.repartition(5), 10).collect()
    )
    assert max(get_sequence_lengths(packed_chunks).values()) == 10
    assert {chunk.number for chunk in packed_chunks} == {"mine"} and len(
        packed_chunks
    ) == 300


def test_power_of_two_length_sequence_is_not_padded(spark):
    rows = [(1, 0, 4, bytes(16), 0, 0), (2, 0, 3, bytes(12), 1, 0)]
    packed_df = spark.createDataFrame(
        rows, f"{CHUNKS_SCHEMA}, ids binary, sequence_id long, offset long"
    )
    assert [
        len(row.ids) // 4
        for row in sorted(packing.build_sequences(packed_df).collect())
    ] == [4, 2048]


def test_empty_input_returns_no_chunks_and_invalid_lengths_raise(spark):
    assert queries.packing_manifest(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        packing.place(
            spark.createDataFrame([(1, 0, 0), (2, 0, None), (3, 0, 11)], CHUNKS_SCHEMA),
            10,
        )


def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, corpus_dir, tokenizer
):
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    documents = queries.table(spark, corpus_dir, "documents").collect()
    encodings = tokenizer.encode_batch(
        [row.text for row in documents], add_special_tokens=False
    )
    expected_ids = {
        row.doc_id: np.array([*e.ids, 1], "<u4") for row, e in zip(documents, encodings)
    }
    for chunk in chunks:
        assert chunk.doc_tokens == len(expected_ids[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(
            expected_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    lengths = get_sequence_lengths(chunks)
    assert (
        lengths.total()
        == sum(map(len, expected_ids.values()))
        > 0.99 * 2048 * len(lengths)
    )
    assert max(lengths.values()) == 2048
