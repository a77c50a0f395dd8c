"""Encode text to token ids and back using a BPE vocabulary with end-of-word suffixes.

The ids match those of the ``tokenizers`` library with special token insertion, truncation and
padding disabled. BPE merges are applied by :mod:`minutebook.llm.merges`.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers, pre_tokenizers

from minutebook.llm.batches import (
    to_binary_array,
    select_id_and_text,
    lists,
    lengths_to_offsets,
    slice_batches,
    encode_utf8,
)
from minutebook.llm.merges import MergeTable

ENCODED_BYTES = 2 << 20

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 32
_DECODE_BATCH_ROWS = 256
# Printable Latin characters, which are already normalized and stable across Unicode versions.
_LATIN_ONLY = r"^[!-~\x{a1}-\x{24f}]*$"
# Bytes that a byte-level vocabulary maps to themselves; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


class WordSplitter:
    """Pre-tokenizes chunks with no ASCII whitespace into lowercase words and added tokens."""

    def __init__(self, pattern: str, added_tokens: list[str]):
        self._latin_words = regex.compile(f"\n|{pattern}")
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._any_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._added = sorted(added_tokens, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, self._added)) or '(?!)'})"
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Latin-only chunks are joined and split in one regex pass."""
        is_latin = pc.match_substring_regex(chunks, _LATIN_ONLY)
        for token in self._added:
            is_latin = pc.and_not(is_latin, pc.match_substring(chunks, token))
        joined = "\n".join(
            [*chunks.filter(is_latin).to_numpy(zero_copy_only=False), ""]
        )
        matches = pa.array(self._latin_words.findall(joined.lower()), pa.string())
        is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        latin_words = lists(
            np.append(0, np.cumsum(is_word)[~is_word]), matches.filter(is_word)
        )

        fallback_chunks = chunks.filter(pc.invert(is_latin)).to_pylist()
        words = pa.concat_arrays(
            [latin_words, pa.array(map(self._words, fallback_chunks), latin_words.type)]
        )
        permutation = np.argsort(
            ~is_latin.to_numpy(zero_copy_only=False), kind="stable"
        )
        return words.take(np.argsort(permutation)) if fallback_chunks else words

    def _words(self, chunk: str) -> list[str]:
        """Split a chunk on the fallback path, using the Unicode tables built into ``tokenizers``."""
        words = []
        for part in self._around_added.split(chunk):
            if part in self._added:
                words.append(part)
            else:
                pre_tokens = self._any_words.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in pre_tokens]
        return words


class Vocabulary:
    """A lower-casing, byte-level ``tokenizer.json`` that drops white space, ready for tasks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = WordSplitter(_word_pattern(config), list(added_tokens))
        self._added = pa.array(list(added_tokens), pa.string())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        self._names = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], max(id_to_token) + 1
        )

        extra_code_points = iter(range(256, 512))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        self._inner = np.array([vocab[char] for char in byte_chars])
        self._final = np.array([vocab[char + suffix] for char in byte_chars])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        Each distinct whitespace-delimited chunk is encoded once. Short chunks are cached across
        calls until the cache is full; those seen first tend to be the most frequent.
        """
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = chunks.flatten().dictionary_encode()
        packed = self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = (
            lengths_to_offsets(pc.binary_length(packed).to_numpy())[
                chunks.offsets.to_numpy()
            ]
            // 4
        )
        return lists(offsets, np.frombuffer(packed.buffers()[2], np.int32, offsets[-1]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated tokens, skipping out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._names))
        tokens = self._names.take(pa.array(flat_ids, mask=is_unknown))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(lists(offsets, tokens.drop_null()), " ")

    def _packed_ids(self, unique_chunks: pa.Array) -> pa.BinaryArray:
        """Return each chunk's token ids as packed int32 bytes, using the cache where possible."""
        packed = pa.array(
            list(map(self._known.get, encode_utf8(unique_chunks))), pa.binary()
        )
        cache_misses = unique_chunks.filter(packed.is_null())
        ids = self._encode_stretches(cache_misses)
        new_packed = to_binary_array(ids.offsets.to_numpy(), ids.values.to_numpy())
        if len(self._known) < _MAX_CACHE_ENTRIES:
            is_short = pc.less_equal(pc.binary_length(cache_misses), _MAX_CACHED_LENGTH)
            self._known.update(
                zip(
                    encode_utf8(cache_misses.filter(is_short)),
                    encode_utf8(new_packed.filter(is_short)),
                )
            )
        return pc.replace_with_mask(packed, packed.is_null(), new_packed)

    def _encode_stretches(self, chunks: pa.Array) -> pa.ListArray:
        words = self._splitter.split(chunks)
        dict_encoded = pa.concat_arrays(
            [self._added, words.flatten()]
        ).dictionary_encode()
        unique_words = dict_encoded.dictionary[len(self._added) :]
        lengths = pc.binary_length(unique_words).to_numpy()
        buffer = pc.binary_join(
            lists(np.array([0, len(unique_words)]), unique_words), ""
        )[0].as_buffer()
        word_bytes = np.frombuffer(buffer, np.uint8)
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self._inner[word_bytes]
        symbols[last_indices] = self._final[word_bytes[last_indices]]
        tokens, offsets = self._merges.encode(symbols, lengths)
        ids = pa.concat_arrays(
            [self._added_ids, lists(offsets, tokens.astype(np.int32))]
        )
        return _concat_lists(
            ids.take(dict_encoded.indices[len(self._added) :]), words.offsets.to_numpy()
        )


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Load a vocabulary file on the driver and broadcast it (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(
        Vocabulary(Path(path).read_text(encoding="utf-8"))
    )


def encode(
    documents: DataFrame, vocabulary_path: str, decoded: bool = False
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, plus the decoded text if ``decoded``.

    Runs in one pass without a shuffle, reading only ``doc_id`` and ``text``. Each input row yields
    one output row, even with a duplicate or null id. Null or whitespace-only text yields no tokens.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODED_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": vocabulary.value.encode(batch["text"]),
            }
            if decoded:
                columns["decoded"] = vocabulary.value.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``ids``, treating null as empty."""
    vocabulary = broadcast_vocabulary(encoded.sparkSession, vocabulary_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                batch_slice = batch.slice(start, _DECODE_BATCH_ROWS)
                decoded = vocabulary.value.decode(batch_slice["ids"])
                yield pa.record_batch(
                    {"doc_id": batch_slice["doc_id"], "decoded": decoded}
                )

    ids_df = encoded.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return lists(ids.offsets.to_numpy()[offsets], ids.values)


def _word_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex, or raise ``ValueError`` if the config is unsupported."""
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "normalized")
    is_supported = not any(map(model.get, unsupported_options)) and not any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    )
    match config:
        case {
            "model": {"type": "BPE"},
            "decoder": None,
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if is_supported and regex.findall(pattern, " a \n b ") == ["a", "b"]:
            return pattern
    raise ValueError(
        "not a lower-casing byte-level BPE that drops white space and has no decoder"
    )
