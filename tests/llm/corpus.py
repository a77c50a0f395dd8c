"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
_SYLLABLES = "an er in ko lu ma ne or pi ra su ti vé wa".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row row_key _salt id a b count fingerprint component_id score label words lines windows gone "
    "changed failure_bits n_words length start ids text_hash host others piece spans odd.name"
).split()


def prose(seed, words=80):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenize_lowercase(text):
    return WORD_PATTERN.findall((text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two Words   İΣ 😀\x00\x1f"),
        (6, prose("tie")),
        (7, prose("tie")),
        (7, prose("tie")),
        (7, prose("same id")),
        (None, prose("no id")),
        (-(2**63), prose("least id")),
        (2**63 - 1, prose("long", 40_000)),
    ]


def make_documents_df(spark, rows, clashing=False):
    documents = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        3
    )
    return with_conflicting_columns(documents) if clashing else documents


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
