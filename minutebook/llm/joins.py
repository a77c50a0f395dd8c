"""Join helpers that handle key skew and avoid name collisions with the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from minutebook.llm.batches import select_id_and_text, text_or_empty
from minutebook.session import get_shuffle_partitions


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    Rows are salted by a hash of ``spread_by``. Each lookup row is replicated only for the salts
    that occur with its key, so a rare key costs one row while a hot key is spread across all tasks.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], how).drop("_salt")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash.

    The key distinguishes documents with null or duplicate ids. Identical rows get the same key.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def to_keyed_rows(documents_df: DataFrame) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct, nesting all columns to avoid name collisions."""
    return documents_df.select(row_key().alias("row_key"), struct("*").alias("row"))


def to_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text_hash`` (the fields of :func:`row_key`) along with ``text``."""
    return select_id_and_text(documents_df).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
