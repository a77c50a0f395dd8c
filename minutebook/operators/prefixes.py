"""Prefix matching implemented as an equi-join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, left, length


def with_prefixes(
    rows: DataFrame, name_col: str, keys: DataFrame, key_col: str
) -> DataFrame:
    """Explode each row by distinct key length, storing that prefix of ``name_col`` in ``key_col``.

    A name starts with a key if and only if one of its prefixes equals the key, so joining on
    ``key_col`` finds all matches without a cross join. Only the set of distinct key lengths is
    sent to every task, and its size is bounded by the length of the longest key.
    """
    key_lengths = keys.select(collect_set(length(key_col))).scalar()
    return (
        rows.withColumn("_lengths", key_lengths)
        .withColumn("_length", explode("_lengths"))
        .where(length(name_col) >= col("_length"))
        .withColumn(key_col, left(name_col, "_length"))
        .drop("_lengths", "_length")
    )
