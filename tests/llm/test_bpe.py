import hashlib
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm import bpe, queries
from minutebook.llm.merges import MergeTable
from tests.llm.corpus import make_documents_df, make_edge_case_rows

EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "é",
    "ΟΣ",
    "İ",
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(
        Path(queries.get_vocabulary_path()).read_text(encoding="utf-8")
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def reference_merge(word, merges):
    for left, right, merged in merges:
        i = 0
        while i < len(word) - 1:
            if word[i : i + 2] == [left, right]:
                word[i : i + 2] = [merged]
            i += 1
    return word


@pytest.mark.parametrize("seed", range(8))
def test_proposal_fails_validation_iff_it_differs_from_reference_merge(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 14:
        vocab_size = 2 + len(merges)
        merges.setdefault(
            (rng.randrange(min(vocab_size, 6)), rng.randrange(vocab_size)), vocab_size
        )
    merges = [(*pair, merged) for pair, merged in merges.items()]
    table = MergeTable(merges, 16)
    words = [
        list(word) for length in range(1, 10) for word in product((0, 1), repeat=length)
    ]
    words += [rng.choices((0, 1), k=300) for _ in range(5)]
    symbols = np.concatenate(words)
    lengths = np.array([len(word) for word in words])
    expected = [reference_merge(list(word), merges) for word in words]

    tokens, offsets = table.encode(symbols, lengths)
    assert [
        tokens[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected
    proposed, word_indices = table.propose(symbols, lengths)
    mismatches = {
        n
        for n, expected_tokens in enumerate(expected)
        if proposed[word_indices == n].tolist() != expected_tokens
    }
    assert set(table.failing_words(proposed, word_indices).tolist()) == mismatches


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_library_for_arbitrary_text(
    vocabulary, tokenizer, texts
):
    ids = vocabulary.encode(pa.array(texts))
    expected = encode_with_library(tokenizer, texts)
    assert ids.to_pylist() == expected
    decoded = tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert vocabulary.decode(ids).to_pylist() == decoded


def test_encode_matches_library_for_low_code_points_and_long_words(
    vocabulary, tokenizer
):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=30_000))
    texts = [
        f"A{chr(code_point)}b {chr(code_point) * 3}'s" for code_point in range(0x600)
    ]
    texts += [long_word, "a" * 5001, "!" * 777]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        tokenizer, texts
    )


def test_encode_and_decode_match_library_for_edge_case_rows(spark, tokenizer):
    encoded = bpe.encode(
        make_documents_df(spark, make_edge_case_rows(), clashing=True),
        queries.get_vocabulary_path(),
    )
    expected = encode_with_library(
        tokenizer, [text or "" for _, text in make_edge_case_rows()]
    )
    assert encoded.collect() == [
        (row[0], ids) for row, ids in zip(make_edge_case_rows(), expected)
    ]
    decoded = [
        row.decoded
        for row in bpe.decode(encoded, queries.get_vocabulary_path()).collect()
    ]
    assert decoded == tokenizer.decode_batch(expected, skip_special_tokens=False)
    assert (
        bpe.encode(make_documents_df(spark, []), queries.get_vocabulary_path()).count()
        == 0
    )


def test_decode_ignores_unknown_ids_and_nulls(vocabulary):
    ids = pa.array([None, [], [10**6, 0, None, -1, 1]], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "", '! "']


def test_rejects_unsupported_vocabulary():
    unsupported_path = Path(queries.get_vocabulary_path()).with_name(
        "byte_bpe_50k.json"
    )
    with pytest.raises(ValueError, match="drops white space"):
        bpe.Vocabulary(unsupported_path.read_text(encoding="utf-8"))


def test_round_trip_query_checksums_match_library(spark, corpus_dir, tokenizer):
    def checksum(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = queries.table(spark, corpus_dir, "documents").collect()
    encoded = encode_with_library(tokenizer, [row.text for row in documents])
    decoded = tokenizer.decode_batch(encoded, skip_special_tokens=False)
    assert queries.token_round_trip(spark, corpus_dir).collect() == [
        (row.doc_id, len(ids), checksum(" ".join(map(str, ids))), checksum(text))
        for row, ids, text in zip(documents, encoded, decoded)
    ]
