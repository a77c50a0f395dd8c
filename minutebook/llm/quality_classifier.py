"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from minutebook.llm.batches import (
    select_id_and_text,
    lists,
    mix64,
    slice_batches,
    encode_utf8,
    hash_words,
)

_WORD_BUCKETS = 448
_GAP_BUCKETS = 12
# Byte classes. Every byte of a non-ASCII character counts as a lowercase letter, and unlisted
# bytes fall into one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
NUM_TERMS = _WORD_BUCKETS + _NUM_BYTE_CLASSES**3 + 2 * _GAP_BUCKETS

_BLOCK_ROWS = 128
_EPSILON = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent projection and the labelled examples as latent unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """Return each row's weighted vote, using exact cosine similarity to every example."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        similarities = _normalize_rows(terms @ self.projection) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        threshold = np.partition(similarities, kth, axis=1)[:, kth, None]
        row_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(threshold - _EPSILON, _EPSILON)
        )
        weights = vote_weight(similarities[row_idx, neighbour_idx])
        total_weight = np.bincount(row_idx, weights, len(terms))
        positive_weight = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(terms)
        )
        votes = np.full(len(terms), self.labels.mean())
        np.divide(positive_weight, total_weight, out=votes, where=total_weight > 0)
        return votes.round(9).clip(0, 1)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
) -> NeighbourModel:
    """Fit a model from ``labels``, which holds ``doc_id`` and a ``label`` of 0 or 1.

    Samples up to ``max_examples`` labelled documents, taking those with the smallest id hashes.
    Regardless of corpus size, this limits the data collected to the driver to
    ``max_examples * NUM_TERMS`` values and the model to ``(max_examples + NUM_TERMS) * dimensions``.

    Null labels, null ids and labels without a matching document are ignored. Multiple labels for an
    id are averaged, and an id with multiple texts uses the first in sort order.
    """
    texts_df = select_id_and_text(documents)
    sampled_labels_df = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            terms = lists(
                np.arange(len(block) + 1) * NUM_TERMS,
                build_term_matrix(block["text"]).ravel(),
            )
            yield block.drop_columns("text").append_column("terms", terms)

    sample = (
        texts_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .mapInArrow(vectorize_batches, "doc_id long, label double, terms array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    terms = sample["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    projection = _latent_projection(terms, dimensions)
    examples = np.vstack([block @ projection for block in np.array_split(terms, 16)])
    return NeighbourModel(
        projection, _normalize_rows(examples), sample["label"].to_numpy()
    )


def score(
    documents: DataFrame, model: NeighbourModel, neighbours: int = 15
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the similarity-weighted mean label of the nearest examples.

    Runs in one pass without a shuffle. The score depends only on the full text; no other column is
    read. Each input row yields one output row, including duplicates and null ids. All examples tied
    with the k-th neighbour are included. A null or empty text gets the mean of all labels, and a
    model without examples scores every text 0.5.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            scores = broadcast_model.value.scores(
                build_term_matrix(block["text"]), neighbours
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return select_id_and_text(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def vote_weight(cosine: np.ndarray) -> np.ndarray:
    """Weight votes steeply by similarity, so a few close examples outweigh many distant ones."""
    return (cosine / (1.01 - cosine)) ** 4


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row of ``NUM_TERMS`` weights per text."""
    return np.array([_term_vector(text) for text in encode_utf8(texts)], np.float32)


def _term_vector(text: bytes) -> np.ndarray:
    """Return square-root term frequencies of hashed words, byte-class trigrams and repeat gaps."""
    word_hashes = hash_words(text)
    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8).astype(np.int16)
    feature_groups = (
        ((word_hashes % np.uint64(_WORD_BUCKETS)).astype(np.int16), _WORD_BUCKETS),
        (
            (classes[:-2] * _NUM_BYTE_CLASSES + classes[1:-1]) * _NUM_BYTE_CLASSES
            + classes[2:],
            _NUM_BYTE_CLASSES**3,
        ),
        (_repeat_gaps(word_hashes), _GAP_BUCKETS),
        (_repeat_gaps(mix64(word_hashes[:-1]) + word_hashes[1:]), _GAP_BUCKETS),
    )
    freqs = [
        np.bincount(terms, minlength=size) / max(len(terms), 1)
        for terms, size in feature_groups
    ]
    return np.sqrt(np.concatenate(freqs))


def _repeat_gaps(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value's distance to its previous occurrence, or 0 if none."""
    order = np.argsort(values, kind="stable")
    gaps = np.zeros(len(values))
    gaps[1:] = np.diff(order) * (np.diff(values[order]) == 0)
    return np.minimum(np.frexp(gaps)[1], _GAP_BUCKETS - 1)


def _latent_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Combine IDF weighting and the leading right singular vectors into one projection matrix."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    gram = np.zeros((NUM_TERMS, NUM_TERMS))
    for block in np.array_split(terms, 16):
        tfidf = _normalize_rows(block * idf)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return idf[:, None] * eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > _EPSILON, norms, np.inf)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)
