import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from minutebook.llm import winnowing
from minutebook.llm.winnowing import GRAM_SIZE, WINDOW, gram_hashes, window_minima
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def select_fingerprints(text):
    hashes = gram_hashes(text, GRAM_SIZE)
    return set(hashes[window_minima(hashes, WINDOW)].tolist())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 9))
def test_selects_rightmost_minimum_per_window(values, window_size):
    starts = range(max(len(values) - window_size + 1, 1))
    windows = [range(start, min(start + window_size, len(values))) for start in starts]
    expected = sorted(
        {min(window, key=lambda i: (values[i], -i)) for window in windows}
    )
    assert (
        window_minima(
            np.array(values, np.uint64) << np.uint64(32), window_size
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(st.text(min_size=5, max_size=40))
def test_rolling_hash_matches_hashing_each_ngram_separately(text):
    expected = [gram_hashes(text[i : i + 5], 5)[0] for i in range(len(text) - 4)]
    assert gram_hashes(text, 5).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.text(min_size=GRAM_SIZE + WINDOW - 1, max_size=GRAM_SIZE + WINDOW - 1),
    st.text(),
    st.text(),
)
def test_shared_passage_at_guarantee_threshold_yields_common_fingerprint(
    passage, prefix, suffix
):
    assert select_fingerprints(prefix + passage + prose(1)) & select_fingerprints(
        prose(2) + passage + suffix
    )


def test_edge_case_hashes_match_ngrams_at_reported_positions(spark):
    fingerprints_df = make_documents_df(
        spark, make_edge_case_rows(), clashing=True
    ).select(winnowing.winnow("text").alias("found"))
    actual = fingerprints_df.select(
        "found.*", winnowing.digest(fingerprints_df.found)
    ).collect()
    for (_, text), (hashes, positions, _) in zip(
        make_edge_case_rows(), actual, strict=True
    ):
        assert bool(hashes) == bool(text)
        assert hashes == [
            gram_hashes(text[i : i + GRAM_SIZE], GRAM_SIZE).view("i8")[0]
            for i in positions
        ]
        assert max(np.diff([0, *positions, len(text or "") - GRAM_SIZE])) <= WINDOW
    assert len({digest for *_, digest in actual}) == len(
        {text or "" for _, text in make_edge_case_rows()}
    )
    assert make_documents_df(spark, []).select(winnowing.winnow("text")).collect() == []


def test_jaccard_similarity_is_fraction_of_shared_fingerprints(spark):
    text_a, text_b = prose(1, 400), prose(2, 400)
    mixed = text_a[:1000] + text_b[1000:]
    pairs = [
        (text_a, text_a),
        (text_a, mixed),
        (text_a, text_b),
        (text_a, None),
        (None, ""),
    ]
    similarity = winnowing.jaccard_similarity(
        winnowing.winnow(col("a")), winnowing.winnow(col("b"))
    )
    actual = (
        spark.createDataFrame(pairs, "a string, b string").select(similarity).collect()
    )
    expected_jaccard = len(
        select_fingerprints(text_a) & select_fingerprints(mixed)
    ) / len(select_fingerprints(text_a) | select_fingerprints(mixed))
    assert [value for (value,) in actual] == [
        1,
        expected_jaccard,
        0,
        0,
        1,
    ] and 0.2 < expected_jaccard < 0.4
