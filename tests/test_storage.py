"""Tests for table storage and scratch space."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from minutebook.folders import Folder
from minutebook.session import run_concurrently
from minutebook.sinks.scratch import (
    SCRATCH_DIR_CONFIG_KEY,
    materialize,
    new_scratch_path,
)
from minutebook.sinks.store import Store
from tests.support.compare import rows, values
from tests.support.files import make_df


def test_failed_write_leaves_previous_version_readable(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(3))
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(100).select(fail_on_last_row.alias("id")))
    assert values(table.read(), "id") == [0, 1, 2]


def test_overwriting_table_from_itself_keeps_previous_snapshot_readable(spark, store):
    original_df = store.save("numbers", spark.range(2))
    updated_df = store.save("numbers", original_df.withColumn("id", col("id") + 10))
    assert (values(original_df, "id"), values(updated_df, "id")) == ([0, 1], [10, 11])


def test_period_partitions_are_overwritten_emptied_or_dropped_independently(
    spark, store
):
    for period in ("2024-01", "2024-02", "2024-03", "2024-04"):
        store.save_period("numbers", spark.range(1), period)
    store.save_period("numbers", spark.range(5, 6), "2024-02")
    store.save_period("numbers", spark.range(0), "2024-03")
    store.table("numbers").withdraw_partition("2024-04")

    assert rows(store.read("numbers")) == [(0, "2024-01"), (5, "2024-02")]
    assert store.table("numbers").partitions() == ["2024-01", "2024-02", "2024-03"]
    assert store.read_period("numbers", "2024-03").columns == ["id"]


def test_read_merges_schemas_across_periods(spark, store):
    store.save_period(
        "report", make_df(spark, "december int, january int", [(1, 2)]), "2024-01"
    )
    store.save_period(
        "report", make_df(spark, "january int, february int", [(2, 3)]), "2024-02"
    )
    merged_rows = rows(
        store.read("report"), "period", "december", "january", "february"
    )
    assert merged_rows == [("2024-01", 1, 2, None), ("2024-02", None, 2, 3)]


def test_append_uses_table_column_order_and_skips_replayed_batch(spark, store):
    table = store.table("pairs")
    table.append(make_df(spark, "a int, b int", [(1, 2)]), batch_id=0)
    for _ in range(2):
        table.append(make_df(spark, "b int, a int", [(4, 3)]), batch_id=1)
    assert rows(table.read()) == [(1, 2), (3, 4)]
    assert rows(table.last_written()) == [(3, 4)]


def test_append_rejects_stale_batch_id_after_checkpoint_loss(spark, store):
    store.table("numbers").append(spark.range(1), batch_id=7)
    with pytest.raises(ValueError, match="already holds batch 7"):
        store.table("numbers").append(spark.range(1), batch_id=0)


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("note", "first ✓")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first ✓"


@pytest.mark.parametrize("client_folders", [False, True])
def test_read_client_filters_by_client_and_preserves_leading_zeros(
    spark, tmp_path, client_folders
):
    table = Store(spark, tmp_path, client_folders).client_table("notes")
    notes_df = make_df(
        spark, "client_number string, note string", [("007", "a"), ("7", "b")]
    )
    table.write(notes_df, "2024-01", order=["note"])
    assert rows(table.read_client("007", "2024-01")) == [("a",)]
    assert rows(table.read_client("8", "2024-01"), "note") == []
    assert bool(list(tmp_path.rglob("client_number=007"))) == client_folders


@pytest.mark.parametrize("client_folders", [False, True])
def test_written_rows_are_clustered_by_client_and_sorted(
    spark, tmp_path, client_folders
):
    records = [
        (client, position, f"{client}{position:03}")
        for client in "abc"
        for position in range(300)
    ]
    shuffled = Random(0).sample(records, len(records))
    notes_df = make_df(
        spark, "client_number string, place int, note string", shuffled
    ).repartition(4)
    table = Store(spark, tmp_path, client_folders).client_table("notes")
    table.write(notes_df, "2024-01", order=["place"], hide=["place"])
    arrow_tables = (
        pq.ParquetFile(file).read() for file in sorted(tmp_path.rglob("part-*"))
    )
    stored_notes = [
        note for arrow_table in arrow_tables for note in arrow_table["note"].to_pylist()
    ]
    assert stored_notes == [note for *_, note in records]


def test_materialize_writes_to_shared_scratch_dir(spark):
    scratch_uri = Path(spark.conf.get(SCRATCH_DIR_CONFIG_KEY)).as_uri()
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert file.startswith(scratch_uri)


def test_scratch_path_raises_on_cluster_without_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SCRATCH_DIR_CONFIG_KEY):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
