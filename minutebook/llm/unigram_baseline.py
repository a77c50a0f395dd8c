"""Exact unigram model with add-one smoothing, a baseline for the approximate n-gram model."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10

from minutebook.llm.batches import lists, lengths_to_offsets, slice_batches
from minutebook.llm.joins import to_keyed_texts
from minutebook.llm.ngram_model import NgramModel, tokenize
from minutebook.sinks.scratch import materialize


def score(
    documents: DataFrame, model: NgramModel, max_broadcast_tokens: int = 1 << 22
) -> DataFrame:
    """Score documents with the model's exact token counts, returning one row per ``text_hash``.

    ``n_known`` counts the tokens seen in training, ``train_tokens`` is the training token count,
    and ``base_score`` is the sum of ``log10((count + 1) / (train_tokens + vocabulary size + 1))``.
    Tokens are identified by a 63-bit hash. A null or empty text contains only the end token.

    Tokens with a relative frequency above ``1 / max_broadcast_tokens`` are broadcast; at most
    ``max_broadcast_tokens`` can qualify. This removes hot keys from the join for the other tokens.
    """
    counts = model.token_counts
    train_tokens = model.smoothing.tokens
    is_frequent = col("count") > train_tokens // max_broadcast_tokens
    partial_scores = _score_frequent_tokens(
        to_keyed_texts(documents), counts.where(is_frequent)
    )
    partial_scores = materialize(partial_scores.dropDuplicates(["text_hash"]))
    rare_scores = (
        partial_scores.select("text_hash", explode("rare").alias("token"))
        .join(counts.where(~is_frequent), "token")
        .groupBy("text_hash")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    log_numerator = col("logs") + coalesce("rare_logs", lit(0.0))
    log_denominator = col("n_tokens") * math.log10(
        train_tokens + model.smoothing.vocabulary + 1
    )
    return partial_scores.join(rare_scores, "text_hash", "left").select(
        "text_hash",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - log_denominator).alias("base_score"),
    )


def _score_frequent_tokens(texts: DataFrame, frequent_counts: DataFrame) -> DataFrame:
    """Compute each text's partial sums over frequent tokens and list its ``rare`` tokens."""
    table = frequent_counts.toArrow()
    # Missing tokens get index -1, which selects the appended zero count.
    lookup = pd.Index(table["token"].to_numpy()), np.append(
        table["count"].to_numpy(), 0
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_index, token_counts = broadcast_lookup.value
        for batch in slice_batches(batches):
            unique_tokens, indices, offsets = tokenize(batch["text"])
            unique_tokens = unique_tokens.view(np.int64)
            counts = token_counts[token_index.get_indexer(unique_tokens)][indices]
            rare_offsets = lengths_to_offsets(counts == 0)[offsets]
            yield pa.record_batch(
                {
                    "text_hash": batch["text_hash"],
                    "n_tokens": np.diff(offsets),
                    "n_frequent": np.diff(offsets - rare_offsets),
                    "logs": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
                    "rare": lists(rare_offsets, unique_tokens[indices[counts == 0]]),
                }
            )

    schema = (
        "text_hash long, n_tokens long, n_frequent long, logs double, rare array<long>"
    )
    return texts.mapInArrow(score_batches, schema)
