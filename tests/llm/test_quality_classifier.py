import zlib

import numpy as np
import pyarrow as pa
import pytest

from minutebook.llm import quality_classifier as classifier
from minutebook.llm import queries
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

LABELS_SCHEMA = "doc_id long, label int"


def make_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(f"{word}###" for word in prose(seed).upper().split())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, prose(n) if n % 4 else make_corrupted_text(n)) for n in range(60)]
    documents_df = make_documents_df(spark, rows, clashing=True)
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return classifier.fit(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=40
    )


def test_model_respects_max_examples(model):
    assert len(model.examples) == len(model.labels) == 40
    assert np.allclose(np.linalg.norm(model.examples, axis=1), 1)


def test_scores_match_brute_force_weighted_knn(spark, model):
    texts = [
        prose(n)[: 10 * n] + " " + make_corrupted_text(n)[: 600 - 10 * n]
        for n in range(0, 60, 3)
    ] * 15
    actual = dict(
        classifier.score(
            make_documents_df(spark, enumerate(texts)), model, neighbours=13
        ).collect()
    )
    for doc_id, term_vector in enumerate(classifier.build_term_matrix(pa.array(texts))):
        embedding = term_vector @ model.projection
        similarities = [
            embedding @ example / np.linalg.norm(embedding)
            for example in model.examples
        ]
        votes = sorted(zip(map(classifier.vote_weight, similarities), model.labels))
        weights, labels = zip(*votes[-13:])
        expected = np.average(labels, weights=weights)
        assert actual[doc_id] == pytest.approx(expected, abs=1e-8)
    assert len(set(actual.values())) > 5


def test_score_includes_all_tied_neighbours():
    term_matrix = classifier.build_term_matrix(pa.array(["same text"]))
    tied_model = classifier.NeighbourModel(
        term_matrix.T, np.ones((4, 1)), np.array([1.0, 0, 0, 0])
    )
    assert tied_model.scores(term_matrix, neighbours=1) == [0.25]


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    actual = classifier.score(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), model
    ).collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 <= row.score <= 1 for row in actual)
    assert actual[0].score == actual[1].score == pytest.approx(model.labels.mean())
    assert actual[5].score == actual[6].score == actual[7].score


def test_empty_model_scores_one_half_and_empty_input_returns_no_rows(spark):
    empty_model = classifier.fit(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        classifier.score(make_documents_df(spark, [(1, "text")]), empty_model)
        .first()
        .score
        == 0.5
    )
    assert classifier.score(make_documents_df(spark, []), empty_model).count() == 0


def test_held_out_recall_meets_threshold_for_both_classes(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir)
    rows = scores_df.join(
        queries.table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.85
