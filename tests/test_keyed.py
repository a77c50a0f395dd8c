"""Tests for deduplication, upserts and row numbering by key."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import count

from minutebook.operators import keyed
from minutebook.operators.keyed import (
    first_per_key,
    last_per_key,
    with_row_number,
    upsert,
)
from tests.support.compare import collect_by_key, rows
from tests.support.files import make_df


def test_deduplication_preserves_whole_row_including_nulls(spark):
    df = make_df(
        spark, "id string, at int, name string", [("a", 1, "old"), ("a", 2, None)]
    )
    assert rows(last_per_key(df, ["id"], ["at"], seen=count("*"))) == [
        ("a", 2, None, 2)
    ]
    assert rows(first_per_key(df, ["id"], ["at"])) == [("a", 1, "old")]


def test_upsert_is_idempotent(spark):
    target_df = make_df(spark, "id int, name string", [(1, "kept"), (2, "old")])
    source_df = make_df(spark, "name string, id int", [(None, 2), ("new", 3)])
    merged_df = upsert(target_df, source_df, "id")
    assert (
        rows(merged_df)
        == rows(upsert(merged_df, source_df, "id"))
        == [(1, "kept"), (2, None), (3, "new")]
    )


def test_row_numbers_are_consecutive_when_a_group_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = Random(0).choices(
        ["large", None, "", "a", "z"], weights=[20, 8, 1, 1, 1], k=600
    )
    items_df = make_df(spark, "item int, team string", enumerate(groups))
    existing_df = make_df(
        spark, "team string, n bigint", [(None, 7), (None, 3), ("z", 2), ("gone", 9)]
    )

    counters = Counter({None: 7, "z": 2})
    expected = {}
    for item, group in enumerate(groups):
        counters[group] += 1
        expected[item] = counters[group]
    assert (
        collect_by_key(
            with_row_number(items_df, ["team"], ["item"], "n", after=existing_df),
            "item",
            "n",
        )
        == expected
    )


@pytest.mark.parametrize(("words", "least_set_apart"), [(2**20, 990), (8, 0)])
def test_duplicate_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, least_set_apart
):
    monkeypatch.setattr(keyed, "_FILTER_WORDS", words)
    keys_df = make_df(
        spark, "id bigint", [(key,) for key in (None, None, *range(1200), *range(100))]
    )
    unique_df, candidates_df = keyed.split_duplicate_candidates(
        keys_df, "id", spark.range(100, 200)
    )
    unique_keys = {key for (key,) in rows(unique_df)}
    assert unique_keys <= set(range(200, 1200)) and len(unique_keys) >= least_set_apart
    assert rows(unique_df.union(candidates_df)) == rows(keys_df)
