"""Text quality rules. Metrics are computed once per document, and failures stored as a bitmask.

Policies and ablation reports use only the bitmask in this ledger and never rescan the text.
Everything here uses built-in Spark functions, and computing the metrics requires no shuffle.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import IntFlag
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from minutebook.functions.text import replace_each
from minutebook.llm.batches import text_or_empty


class Rule(IntFlag):
    """Bit flags for the rules. Stored ledgers depend on them, so a new rule must use a new bit."""

    FEW_WORDS = 1 << 0
    REPEATED_WORDS = 1 << 1
    SYMBOLS = 1 << 2
    REPEATED_LINES = 1 << 3
    WORD_LENGTH = 1 << 4
    CAPITALS = 1 << 5
    FEW_LETTERS = 1 << 6
    INSULTS = 1 << 7


# SQL predicates over the metric columns; each is true when its rule fails.
FAILURE_CONDITIONS = {
    Rule.FEW_WORDS: "n_words < 50",
    Rule.REPEATED_WORDS: "100 * n_repeat_words > 50 * n_words",
    Rule.SYMBOLS: "100 * n_symbols > 10 * n_words",
    Rule.REPEATED_LINES: "100 * n_dup_lines > 50 * n_lines",
    Rule.WORD_LENGTH: "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    Rule.CAPITALS: "100 * n_capitals > 40 * word_chars",
    Rule.FEW_LETTERS: "100 * n_letters < 60 * word_chars",
    Rule.INSULTS: "n_insults > 0",
}

# Common English insults, in lower case.
INSULTS = (
    "clown",
    "disgusting",
    "dumb",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any of the ``enforced`` rules."""

    enforced: Rule

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(int(self.enforced)) == 0


BASE_RULES = Rule.FEW_WORDS | Rule.REPEATED_WORDS
_JUNK_RULES = (
    BASE_RULES | Rule.SYMBOLS | Rule.WORD_LENGTH | Rule.CAPITALS | Rule.FEW_LETTERS
)

# Published versions are immutable. Version 2 checks text structure; version 3 also checks insults.
POLICIES = {
    1: Policy(BASE_RULES),
    2: Policy(_JUNK_RULES | Rule.REPEATED_LINES),
    3: Policy(_JUNK_RULES | Rule.REPEATED_LINES | Rule.INSULTS),
}
CURRENT_VERSION = 2


def evaluate_rules(
    documents: DataFrame, insults: tuple[str, ...] = INSULTS
) -> DataFrame:
    """Return each document as a ``row`` struct, with its quality metrics and ``failure_bits``.

    Null or empty text has all-zero metrics and fails only ``FEW_WORDS``. Each input row produces
    one output row, including duplicates and rows with a null id. Input columns stay nested in
    ``row``, so their names cannot collide with the metrics.
    """
    text = text_or_empty("row.text")
    nested_df = documents.select(struct("*").alias("row"))
    normalized_text = replace_each(text, dict.fromkeys("\t\n\x0b\x0c\r", " "))
    tokenized_df = _with_columns_no_inline(
        nested_df,
        words=array_remove(split(normalized_text, " "), ""),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        rest=_strip_lowercase_and_spaces(normalized_text),
    )
    tokenized_df = _with_columns_no_inline(
        tokenized_df, hashed=_hash_trigrams(col("words"))
    )
    tokenized_df = _with_columns_no_inline(
        tokenized_df,
        suspects=_candidate_duplicate_trigrams(col("words"), col("hashed")),
    )
    word_chars = length(array_join("words", ""))
    insult_pattern = "|".join(map(re.escape, insults)) or "(?!)"
    metrics = {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": regexp_count("rest", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("suspects")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("rest", lit(r"\p{Lu}")),
        "n_letters": word_chars - regexp_count("rest", lit(r"[^\p{L}\p{M}]")),
        "n_insults": regexp_count(text, lit(rf"(?i)\b(?:{insult_pattern})\b")),
    }
    metrics_df = _with_columns_no_inline(
        tokenized_df, **{name: m.cast("long") for name, m in metrics.items()}
    )
    failure_bits = sum(
        when(expr(condition), int(rule)).otherwise(0)
        for rule, condition in FAILURE_CONDITIONS.items()
    )
    return metrics_df.select(
        "row", *metrics, failure_bits.cast("long").alias("failure_bits")
    )


def ledger(documents: DataFrame, insults: tuple[str, ...] = INSULTS) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failure_bits``, to be stored for policy evaluation."""
    evaluated_df = evaluate_rules(documents.select("doc_id", "text"), insults)
    return evaluated_df.select("row.doc_id", *evaluated_df.columns[1:])


def filter_by_policy(
    documents: DataFrame, policy: Policy = POLICIES[CURRENT_VERSION]
) -> DataFrame:
    """Return the documents that pass the policy, with all their columns."""
    return (
        evaluate_rules(documents)
        .where(policy.keeps(col("failure_bits")))
        .select("row.*")
    )


def compute_ablations(
    ledger_df: DataFrame, policies: Mapping[int, Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy version from a ledger.

    ``failed`` counts the documents that fail the rule, ``rescued`` those rejected only because of
    it, and ``kept`` those that pass the full policy. ``always_with`` and ``ever_with`` are the
    bitwise AND and OR of the failed documents' bitmasks. The ledger is pre-aggregated to a count
    per bitmask. An empty ledger produces no rows.
    """
    failure_bits = col("failure_bits")
    ablations = [
        struct(
            lit(version).alias("version"),
            lit(rule.name.lower()).alias("rule"),
            (failure_bits.bitwiseAND(int(rule)) != 0).alias("fails"),
            policy.keeps(failure_bits).alias("with_rule"),
            policy.keeps(failure_bits.bitwiseAND(~int(rule))).alias("without_rule"),
        )
        for version, policy in policies.items()
        for rule in Rule
    ]

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        ledger_df.groupBy(failure_bits)
        .count()
        .select(failure_bits, "count", inline(array(*ablations)))
        .groupBy("version", "rule")
        .agg(
            count_documents(col("fails")).alias("failed"),
            count_documents(col("without_rule") & ~col("with_rule")).alias("rescued"),
            count_documents(col("with_rule")).alias("kept"),
            bit_and(when(col("fails"), failure_bits)).alias("always_with"),
            bit_or(when(col("fails"), failure_bits)).alias("ever_with"),
        )
    )


def _with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer does not inline them downstream.

    An array expression inlined into a lambda would be recomputed for each of its elements.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(columns_struct)))


def _strip_lowercase_and_spaces(text: Column) -> Column:
    """Remove spaces and a-z, the bulk of most text, so later regex counts have less to scan."""
    # Listing the letters explicitly gives one table lookup per character, unlike an a-z range.
    return regexp_replace(text, f"[ {ascii_lowercase}]+", "")


def _trigram_at(words: Column, position: Column) -> list[Column]:
    return [get(words, position + offset) for offset in range(3)]


def _hash_trigrams(words: Column) -> Column:
    """Pack each word trigram into a long (hash in the high bits, position in the low) and sort."""

    def encode_trigram(_: Column, position: Column) -> Column:
        return shiftleft(xxhash64(*_trigram_at(words, position)), 32).bitwiseOR(
            position
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(start_words, encode_trigram))


def _candidate_duplicate_trigrams(words: Column, hashed_trigrams: Column) -> Column:
    """Return the text and position of trigrams that share a hash, sorted for exact comparison."""

    def decode_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(words, position)).alias("text"),
            position.alias("at"),
        )

    candidates = _filter_adjacent_duplicates(
        hashed_trigrams, lambda packed: shiftright(packed, 32)
    )
    return sort_array(transform(candidates, decode_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    duplicate_starts = _filter_adjacent_duplicates(
        trigrams, lambda trigram: trigram["text"]
    )["at"]
    word_positions = transform(
        duplicate_starts, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their key with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_element = get(sorted_array, index - 1)
        next_element = get(sorted_array, index + 1)
        return (key(element) == key(prev_element)) | (key(element) == key(next_element))

    return F.filter(sorted_array, is_duplicate)
