import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from minutebook.llm import bloom, ngram_model, queries, unigram_baseline
from minutebook.llm.joins import to_keyed_texts
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    tokenize_lowercase,
    make_edge_case_rows,
    prose,
)

END_TOKEN = None


def tokens(text):
    return [*tokenize_lowercase(text), END_TOKEN]


def reference_baseline(counts, text):
    denominator = counts.total() + len(counts) + 1
    known_token_count = sum(counts[token] > 0 for token in tokens(text))
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens(text))
    return known_token_count, counts.total(), pytest.approx(score)


def reference_trigram_scores(training_texts, texts, smoothing):
    def iter_ngrams(text):
        padded_tokens = [END_TOKEN, *tokens(text)]
        for i in range(1, len(padded_tokens)):
            yield [
                tuple(padded_tokens[i - context_len : i + 1])
                for context_len in range(min(3, i + 1))
            ]

    exact_counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    approx_counts = bloom.dequantize_levels(
        bloom.quantize_counts(np.array(list(exact_counts.values())), 1.5), 1.5
    )
    counts = Counter(dict(zip(exact_counts, approx_counts)))
    denominator = (
        sum(count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1) + 1
    )
    for text in texts:
        score = 0
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            probability = (counts[unigram] + 1) / denominator
            for ngram in higher_order_ngrams:
                backoff_weight = (
                    smoothing.prior
                    * (counts[ngram[:-1]] + 1) ** smoothing.heaps_exponent
                )
                probability = (counts[ngram] + backoff_weight * probability) / (
                    counts[ngram[:-1]] + backoff_weight
                )
            score += math.log10(probability)
        yield score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    levels = bloom.quantize_counts(rng.zipf(2, len(keys)), 1.5)
    shard = bloom.build_shard(keys, levels)
    bloom_filter = bloom.LogFrequencyFilter(shard, np.array([0, len(shard)]))
    assert (bloom_filter.levels(keys) >= levels).all()
    assert (
        (bloom_filter.levels(keys) > levels).mean()
        < 0.02
        > (bloom_filter.levels(absent_keys) > 0).mean()
    )


def test_quantization_error_is_within_25_percent():
    counts = np.arange(100_000)
    assert np.allclose(
        bloom.dequantize_levels(bloom.quantize_counts(counts, 1.5), 1.5),
        counts,
        rtol=0.25,
    )


def test_scores_match_reference_and_favor_seen_word_order(spark):
    sentences = [prose(n, 9) for n in range(30)]
    training_texts = [
        " ".join(random.Random(n).sample(sentences, 6)) for n in range(60)
    ] + [""]
    fluent_text = " ".join(sentences[:8])
    texts = [
        fluent_text,
        " ".join(sorted(fluent_text.split())),
        prose("unseen"),
        training_texts[0],
        "",
    ]
    model = ngram_model.fit(
        make_documents_df(spark, enumerate(training_texts)), order=3, prior=0.5
    )
    scores = ngram_model.score(make_documents_df(spark, enumerate(texts)), model)
    actual = [row.score for row in scores.collect()]
    expected = reference_trigram_scores(training_texts, texts, model.smoothing)
    assert actual == pytest.approx(list(expected), rel=0.02)
    assert actual[0] > actual[1] / 3


def test_broadcast_and_sharded_scores_match_for_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "_TEXT_BYTES_PER_SHARD", 5)
    documents = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    model = ngram_model.fit(documents.where("doc_id < 7"))
    broadcast_rows = ngram_model.score(documents, model).collect()
    sharded_rows = ngram_model.score(documents, model, broadcast_bytes=0).collect()
    assert model.shards.count() < model.shard_count
    assert to_sorted_tuples(broadcast_rows) == to_sorted_tuples(sharded_rows)
    assert [row.n_tokens for row in broadcast_rows] == [
        len(tokens(text)) for _, text in make_edge_case_rows()
    ]
    assert all(-math.inf < row.score < 0 for row in broadcast_rows)


@pytest.mark.parametrize("frequent_tokens", [1, 3000])
def test_baseline_is_exact_regardless_of_broadcast_size(spark, frequent_tokens):
    documents = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    model = ngram_model.fit(documents.where("doc_id > 4"))
    scores = unigram_baseline.score(documents, model, frequent_tokens)
    counts = Counter(
        t
        for doc_id, text in make_edge_case_rows()
        if (doc_id or 0) > 4
        for t in tokens(text)
    )
    actual = to_keyed_texts(documents).join(scores, "text_hash").collect()
    assert len(actual) == len(make_edge_case_rows())
    assert [row[3:] for row in actual] == [
        reference_baseline(counts, row.text) for row in actual
    ]


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "some text")])
    model = ngram_model.fit(empty_df)
    assert ngram_model.score(single_doc_df, model).first().score == 0
    assert unigram_baseline.score(single_doc_df, model).first()[1:] == (0, 0, 0)
    assert ngram_model.score(empty_df, model).count() == 0
    assert unigram_baseline.score(empty_df, model).count() == 0


def test_model_is_no_worse_than_exact_baseline_on_held_out_texts(spark, corpus_dir):
    texts = dict(
        queries.table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    actual = (
        queries.language_model_scores(spark, corpus_dir).where("held_out").collect()
    )
    assert {row.doc_id for row in actual} == held_out_ids
    assert [row[3:6] for row in actual] == [
        reference_baseline(counts, texts[row[0]]) for row in actual
    ]
    assert sum(row.score for row in actual) >= sum(row.base_score for row in actual)
