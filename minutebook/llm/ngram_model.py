"""An n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, lower-cased (A-Z only) and terminated with an end token. Every
training n-gram is counted exactly before quantisation, with no pruning. A filter that is small
enough is broadcast. A larger one stays sharded and lookups are shuffled to the shards, which gives
the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)
from xxhash import xxh3_64_intdigest

from minutebook.llm import bloom
from minutebook.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lists,
    mix64,
    lengths_to_offsets,
    slice_batches,
    encode_utf8,
)
from minutebook.llm.joins import to_keyed_texts
from minutebook.operators.keyed import union_by_name
from minutebook.session import get_shuffle_partitions
from minutebook.sinks.scratch import materialize, materialize_with_metrics

_COUNTED_BYTES = 8 << 20
_TEXT_BYTES_PER_SHARD = 2 << 20
# A key's lowest bit is 0 for unigrams and 1 for higher-order n-grams.
_LONGER = np.uint64(1)
_SCORES = "doc_id long, text_hash long, n_tokens long, score double"


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``distinct`` holds the token hashes, ``places`` each token's index into ``distinct``, and
    ``offsets`` the start of each text.
    """

    distinct: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """Parameters for converting n-gram counts into smoothed probabilities.

    The unigram probability is ``(count + 1) / (tokens + vocabulary + 1)``. Each higher order uses
    ``(count + backoff_weight * lower_order_prob) / (context_count + backoff_weight)``. The context
    of a text's first token is an end token.

    As in Witten-Bell smoothing, ``backoff_weight`` is the number of distinct tokens that follow the
    context, here scaled by ``prior``. That number is estimated from the context count by Heaps' law.
    """

    order: int
    growth: float
    prior: float
    tokens: int
    vocabulary: int

    @property
    def heaps_exponent(self) -> float:
        """The Heaps' law exponent relating corpus length to vocabulary size."""
        return math.log(self.vocabulary + 2, self.tokens + 2)

    def scored(
        self, batch: pa.RecordBatch, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        tokens = tokenize(batch["text"])
        offsets = tokens.offsets
        counts = bloom.dequantize_levels(lookup_levels(tokens.distinct), self.growth)[
            tokens.places
        ]
        probs = (counts + 1) / (self.tokens + self.vocabulary + 1)
        for keys, in_bounds in _hash_ngrams(tokens, self.order)[1:]:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            context_counts = np.roll(counts, 1)
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its count
            # corrects many Bloom filter false positives.
            max_counts = np.minimum(context_counts, counts)
            counts = bloom.dequantize_levels(lookup_levels(unique_keys), self.growth)[
                inverse
            ]
            counts = np.minimum(counts, max_counts)
            backoff_weight = self.prior * (context_counts + 1) ** self.heaps_exponent
            interpolated = (counts + backoff_weight * probs) / (
                context_counts + backoff_weight
            )
            probs = np.where(in_bounds, interpolated, probs)
        scores = np.add.reduceat(np.log10(probs), offsets[:-1])
        names = ["doc_id", "text_hash", "n_tokens", "score"]
        return pa.record_batch(
            [batch["doc_id"], batch["text_hash"], np.diff(offsets), scores], names
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the sharded Bloom filter, its size and the smoothing parameters.

    ``shards`` is a materialised table of ``shard`` and ``words``. ``token_counts`` holds the exact
    ``count`` of each unigram ``token`` and is not used for scoring.
    """

    shards: DataFrame
    token_counts: DataFrame
    shard_count: int
    filter_bytes: int
    smoothing: Smoothing


def fit(
    documents_df: DataFrame, order: int = 2, growth: float = 1.5, prior: float = 2.0
) -> NgramModel:
    """Count all n-grams up to ``order`` and quantise them into levels that widen by ``growth``.

    Counts are pre-aggregated map-side into one block per shard, so even the most frequent n-gram is
    shuffled only once per few megabytes of text. A larger corpus gets more shards, not larger ones.
    Null texts are treated as empty, duplicate rows count each time, and only ``text`` is used.
    """
    if order < 1 or growth <= 1 or prior <= 0:
        raise ValueError("order must be at least 1, growth above 1 and prior above 0")
    texts_df = select_id_and_text(documents_df).select("text")
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = 1 + text_bytes // _TEXT_BYTES_PER_SHARD

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COUNTED_BYTES):
            # Tokenise in chunks that fit the CPU cache, then count across the whole batch.
            ngrams_by_chunk = [
                _hash_ngrams(tokenize(chunk["text"]), order)
                for chunk in slice_batches([batch])
            ]
            for chunks in zip(*ngrams_by_chunk):
                ngram_keys = np.concatenate(
                    [keys[in_bounds] for keys, in_bounds in chunks]
                )
                keys, counts = np.unique(ngram_keys, return_counts=True)
                yield _group_by_shard(
                    shard_count, keys=keys, counts=counts.astype(np.uint32)
                )

    def build_shard(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.uint64), np.empty(0)
        for batch in batches:
            decoded = _decode_array(batch["keys"], np.uint64), _decode_array(
                batch["counts"], np.uint32
            )
            keys, inverse = np.unique(np.append(keys, decoded[0]), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, decoded[1]))
        counts = counts.astype(np.int64)
        is_unigram = keys & _LONGER == 0
        shard = {
            "shard": [group_key[0].as_py()],
            "words": [
                bloom.build_shard(keys, bloom.quantize_counts(counts, growth)).tobytes()
            ],
            "token": [keys[is_unigram].view(np.int64)],
            "count": [counts[is_unigram]],
        }
        yield pa.record_batch(shard)

    shards_df, metrics = materialize_with_metrics(
        texts_df.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, words binary, token array<long>, count array<long>",
        ),
        size=F.sum(length("words")),
        tokens=F.sum(aggregate("count", lit(0).cast("long"), lambda acc, x: acc + x)),
        vocabulary=F.sum(size("count")),
    )
    return NgramModel(
        shards_df.select("shard", "words"),
        shards_df.select(inline(arrays_zip("token", "count"))),
        shard_count,
        metrics["size"] or 0,
        Smoothing(
            order, growth, prior, metrics["tokens"] or 0, metrics["vocabulary"] or 0
        ),
    )


def score(
    documents_df: DataFrame, model: NgramModel, broadcast_bytes: int = 192 << 20
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens`` and ``score``, the text's log10 probability.

    The filter is broadcast only if its size is at most ``broadcast_bytes``. A null or empty text is
    scored as a single end token. Every input row produces one output row, including duplicates and
    null ids, and only ``doc_id`` and ``text`` are read. A model fitted on an empty corpus has only
    the unknown token, so it scores every text 0.
    """
    texts_df = to_keyed_texts(documents_df)
    smoothing = model.smoothing
    if model.filter_bytes > broadcast_bytes:
        return _score_at_shards(texts_df, model)
    broadcast_filter = documents_df.sparkSession.sparkContext.broadcast(
        _collect_filter(model)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield smoothing.scored(batch, broadcast_filter.value.levels)

    return texts_df.mapInArrow(score_batches, _SCORES)


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenise texts, lower-casing and hashing each distinct word once. The end token's key is 0."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    encoded = words.dictionary_encode()
    hashes = map(xxh3_64_intdigest, encode_utf8(pc.ascii_lower(encoded.dictionary)))
    distinct_keys = np.append(np.fromiter(hashes, np.uint64) & ~_LONGER, np.uint64(0))
    indices = np.insert(
        encoded.indices.to_numpy()[is_word], offsets[1:], len(distinct_keys) - 1
    )
    return Tokens(distinct_keys, indices, offsets + np.arange(len(offsets)))


def _hash_ngrams(tokens: Tokens, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-gram ending at each token, for every n up to ``order``.

    Each order yields its keys and a mask of the n-grams that fit within their text. The token
    stream finishes with an end token, so ``np.roll`` also places one before the first text.
    """
    keys = unigram_keys = tokens.distinct[tokens.places]
    in_bounds = np.ones(len(keys), bool)
    ngrams = [(keys, in_bounds)]
    for _ in range(1, order):
        keys = mix64(mix64(np.roll(keys, 1) + _LONGER) + unigram_keys) | _LONGER
        ngrams.append((keys, in_bounds))
        in_bounds = np.roll(in_bounds, 1)
        in_bounds[tokens.offsets[:-1]] = False
    return ngrams


def _collect_filter(model: NgramModel) -> bloom.LogFrequencyFilter:
    """Collect the full filter to the driver, one partition at a time.

    A shard with no keys is represented by a single zeroed 64-bit word.
    """
    shard_sizes = np.ones(model.shard_count, np.int64)
    for shard_id, num_bytes in model.shards.select("shard", length("words")).collect():
        shard_sizes[shard_id] = num_bytes // 8
    offsets = lengths_to_offsets(shard_sizes)
    words = np.zeros(offsets[-1], np.uint64)
    for shard_id, shard_bytes in model.shards.toLocalIterator():
        words[offsets[shard_id] : offsets[shard_id + 1]] = np.frombuffer(
            shard_bytes, np.uint64
        )
    return bloom.LogFrequencyFilter(words, offsets)


def _score_at_shards(texts_df: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts without broadcasting the filter.

    Texts are packed into bundles. Each bundle's distinct keys are shuffled to their shards for
    lookup, and the results are joined back to the bundle for scoring.
    """
    smoothing = model.smoothing
    shard_count = model.shard_count

    def bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"rows": lists(np.array([0, len(batch)]), batch.to_struct_array())}
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_id, rows in _rows(batches):
            for keys, _ in _hash_ngrams(
                tokenize(rows.values.field("text")), smoothing.order
            ):
                blocks = _group_by_shard(shard_count, keys=np.unique(keys))
                yield blocks.append_column("bundle", pa.repeat(bundle_id, len(blocks)))

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the requested keys. Each shard's filter row must directly precede its requests."""
        for batch in batches:
            levels = []
            for keys, words in zip(
                encode_utf8(batch["keys"]), encode_utf8(batch["words"])
            ):
                if keys is None:
                    words = np.frombuffer(words, np.uint64)
                    shard_filter = bloom.LogFrequencyFilter(
                        words, lengths_to_offsets([len(words)])
                    )
                else:
                    levels.append(
                        shard_filter.levels(np.frombuffer(keys, np.uint64)).tobytes()
                    )
            requests = batch.drop_columns("words").drop_null()
            yield requests.append_column("levels", pa.array(levels, pa.binary()))

    def score_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, responses in _rows(batches):
            keys = _decode_array(responses.values.field("keys"), np.uint64)
            sort_order = np.argsort(keys)
            keys, levels = (
                keys[sort_order],
                _decode_array(responses.values.field("levels"), np.int16)[sort_order],
            )
            batch = pa.RecordBatch.from_struct_array(rows.values)
            yield smoothing.scored(
                batch, lambda query_keys: levels[np.searchsorted(keys, query_keys)]
            )

    bundles_df = texts_df.mapInArrow(
        bundle_rows, f"rows array<{texts_df.schema.simpleString()}>"
    )
    bundles_df = materialize(
        bundles_df.select(monotonically_increasing_id().alias("bundle"), "rows")
    )
    all_shards_df = (
        texts_df.sparkSession.range(shard_count)
        .toDF("shard")
        .join(model.shards, "shard", "left")
        .withColumn("words", coalesce("words", lit(bytes(8))))
    )
    responses_df = (
        union_by_name(
            all_shards_df,
            bundles_df.mapInArrow(
                build_requests, "shard long, keys binary, bundle long"
            ),
        )
        .repartition(get_shuffle_partitions(texts_df.sparkSession), "shard")
        .sortWithinPartitions("shard", col("bundle").asc_nulls_first())
        .select("bundle", "keys", "words")
        .mapInArrow(probe_shards, "bundle long, keys binary, levels binary")
        .groupBy("bundle")
        .agg(collect_list(struct("keys", "levels")).alias("answers"))
    )
    return (
        bundles_df.join(responses_df, "bundle")
        .select("rows", "answers")
        .mapInArrow(score_bundles, _SCORES)
    )


def _group_by_shard(
    shard_count: int, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack already sorted ``keys`` and their aligned ``values`` into one binary row per shard."""
    shard_ids = bloom.assign_shards(keys, shard_count)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    blocks = {
        name: to_binary_array(offsets, arr)
        for name, arr in ({"keys": keys} | values).items()
    }
    return pa.record_batch({"shard": shard_ids[starts]} | blocks)


def _decode_array(blocks: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(encode_utf8(blocks)), kind)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)
