"""Tests for query plan properties that matter at scale: scans, shuffles and broadcasts."""

import re

import pytest
from pyspark.sql.functions import col, when

from minutebook.operators import runs, sending
from minutebook.operators.keyed import join_skewed_to_aggregate
from minutebook.plans import accounts, billing, usage
from minutebook.plans.example import BILLING, RUN_DATE
from minutebook.sources import pages
from minutebook.sources.tables import Tables
from tests.support.compare import get_physical_plan, rows, values
from tests.support.files import write_rows
from tests.support.records import make_assistant_run, make_response, run, step

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def small(sample_dir):
    return str(sample_dir / "sf0.001")


def get_table_scan(df, table):
    """Return the physical plan section for the first scan of ``table``."""
    return next(
        section
        for section in get_physical_plan(df).split("\n\n")
        if f"/{table}.parquet" in section
    )


def test_metering_prunes_step_runs_scan_to_four_columns(spark, small):
    scan = get_table_scan(usage.lifetime_usage(spark, small), "step_runs")
    assert (
        "struct<id:bigint,process_run_id:string,duration:double,fetched_at:timestamp>"
        in scan
    )


def test_invoice_attachments_does_not_scan_step_runs(spark, small):
    assert "step_runs" not in get_physical_plan(
        billing.invoice_attachments(spark, small)
    )


def test_date_endpoint_and_usage_file_filters_are_pushed_down(spark, small):
    tables = Tables(spark, small)
    responses_df = sending.get_latest_send_responses(tables.api_responses)
    statuses_df = sending.get_daily_statuses(
        tables.invoices, responses_df, RUN_DATE, ()
    )
    assert "EqualTo(txn_date,2024-02-01)" in get_table_scan(statuses_df, "invoices")
    assert "EqualTo(endpoint,invoice-send)" in get_table_scan(
        statuses_df, "api_responses"
    )
    usage_scan = get_table_scan(billing.billed_minutes(spark, small), "usage_exports")
    assert "EqualTo(file_name,account-usage-2024-0.csv)" in usage_scan


def test_monthly_metering_skips_older_row_groups(spark, tmp_path):
    table_dir = tmp_path / "assistant_runs.parquet"
    old_runs = [make_assistant_run("old", 1.0, "2020-01-01", fetched="2020-01-02")]
    write_rows(table_dir / "old.parquet", "assistant_runs", old_runs)
    write_rows(
        table_dir / "new.parquet", "assistant_runs", [make_assistant_run("new", 1.0)]
    )
    # Deliberately corrupt the file, leaving only the footer with its min/max statistics readable.
    content = (table_dir / "old.parquet").read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    (table_dir / "old.parquet").write_bytes(footer.rjust(len(content), b"\xff"))

    latest_df = runs.get_latest_records(
        Tables(spark, tmp_path).assistant_runs, BILLING.period.prior
    )
    assert rows(latest_df, "id") == [("new",)]


def test_report_meters_only_steps_of_reported_runs_regardless_of_step_start(
    make_tables,
):
    tables = make_tables(
        process_runs=[run("reported"), run("old", "2020-01-01")],
        step_runs=[
            step(1, "reported", 60.0, "2020-01-01", fetched="2020-01-02"),
            step(2, "reported", 600.0, fetched="2024-01-11"),
            step(2, "old", 600.0),
            step(3, "old", 6000.0, fetched="2024-01-11"),
            step(3, "reported", 120.0),
            *(step(step_id, "old", 1.0) for step_id in range(4, 50)),
        ],
    )
    reported_df = tables.process_runs.where("id = 'reported'")
    assert values(runs.get_steps_for_runs(reported_df, tables.step_runs), "id") == [
        1,
        2,
        2,
        3,
        3,
    ]
    date_range = BILLING.period.reported
    metered_df = runs.meter_process_runs(
        tables.process_runs, tables.step_runs, date_range
    )
    assert rows(metered_df, "run_id", "minutes") == [("reported", 3)]
    assert "LeftSemi" in get_physical_plan(metered_df)


def test_partial_deduplication_and_top_n_limit_run_before_shuffle(spark, small):
    plan = get_physical_plan(usage.top_processes(spark, small))
    assert "partial_max_by(duration" in plan
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_get_latest_listings_uses_a_single_shuffle(make_tables):
    responses = [
        make_response("step-runs", "r", {"has_more": scan == 2}, scan)
        for scan in (1, 2)
    ]
    latest_df = pages.get_latest_listings(
        make_tables(run_responses=responses).run_responses, "step-runs"
    )
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(latest_df))) == 1
    assert rows(latest_df) == [("r", False)]


def test_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn("key", join_key)
    joined_df = join_skewed_to_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "query", [billing.invoice_lines, accounts.master_data_gaps, usage.unbilled_usage]
)
def test_tables_that_scale_with_clients_do_not_require_broadcast(
    spark, small, configure, query
):
    expected = rows(query(spark, small))
    configure(NO_BROADCAST)
    result_df = query(spark, small)
    assert rows(result_df) == expected
    assert "Broadcast" not in get_physical_plan(result_df)
