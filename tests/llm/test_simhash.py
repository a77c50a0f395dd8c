import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from minutebook.llm import queries, simhash
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    tokenize_lowercase,
    make_edge_case_rows,
    prose,
)


def reference_fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        [rows[member][0] for member in component if rows[member][0] is not None]
        for component in components
    ]
    return [
        (row[0], fp, min(doc_ids, default=None))
        for row, fp, doc_ids in zip(rows, fingerprints, member_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus a chain of texts, each differing from the previous by one word."""
    words, chain = prose("chain", 900).split(), []
    for step in range(40):
        words[20 * step] = f"changed{step}"
        chain.append((200 - step, " ".join(words)))
    return make_edge_case_rows() + chain


def test_components_match_all_pairs_comparison(spark, rows):
    actual = simhash.find_connected_components(
        make_documents_df(spark, rows, clashing=True)
    ).collect()
    expected = reference_components(rows)
    assert to_sorted_tuples(
        (doc_id, fp % 2**64, component) for doc_id, fp, component in actual
    ) == to_sorted_tuples(expected)
    assert len({component for *_, component in expected}) + 5 < len(
        {fp for _, fp, _ in expected}
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark, rows):
    documents_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    canonical_ids = {(component,) for *_, component in reference_components(rows)}
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(canonical_ids)


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 3)))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [((fp,),) for fp in fingerprints], "id struct<fingerprint: long>"
    )
    actual = simhash.find_similar_pairs(fingerprints_df, 2, bucket_size=12).collect()
    expected = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    }
    assert {(a.fingerprint, b.fingerprint) for a, b in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_connected_components(make_documents_df(spark, [])).count() == 0


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    rows = [(n, prose(n, n)) for n in range(9)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.near_duplicate_components(spark, tmp_path).collect()
    assert sorted(actual) == [
        (doc_id, f"{fp:016x}", component)
        for doc_id, fp, component in reference_components(rows)
    ]
