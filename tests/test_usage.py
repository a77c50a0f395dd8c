"""Tests for exact and approximate usage metrics over the full run history."""

from datetime import datetime, timedelta
from math import ceil
from random import Random

import pytest

from minutebook.operators import load
from minutebook.plans import usage, usage_sql
from minutebook.sources.tables import Tables
from tests.support.compare import collect_by_key, rows, run_sql, values
from tests.support.records import make_assistant_run, client, run, step


def test_peak_concurrency_matches_brute_force_count(make_tables):
    rng, midnight = Random(0), datetime(2024, 2, 1)
    durations = [None, -5.0, 0.0, 0.2, 599.5, 600.0, 3600.0, 30_000.0]
    steps = [
        (
            f"w{rng.randrange(9)}",
            midnight + rng.randint(-30, 30) * timedelta(minutes=10),
            duration,
        )
        for duration in rng.choices(durations, k=300)
    ]

    def compute_expected_peak(workspace):
        intervals = [
            (start, start + timedelta(seconds=ceil(duration)))
            for step_workspace, start, duration in steps
            if step_workspace == workspace and (duration or 0) > 0
        ]
        concurrency = {
            ts: sum(start <= ts < end for start, end in intervals)
            for ts, _ in sorted(intervals)
        }
        return (
            len(intervals),
            max(concurrency.values()),
            max(concurrency, key=concurrency.get),
        )

    tables = make_tables(
        step_runs=[
            step(i, "r", duration, str(start), workspace=workspace)
            for i, (workspace, start, duration) in enumerate(steps)
        ]
    )
    peaks_df = load.peak_concurrency(tables.step_runs)
    assert collect_by_key(peaks_df, *peaks_df.columns) == {
        f"w{n}": compute_expected_peak(f"w{n}") for n in range(9)
    }


def test_spike_baseline_uses_calendar_days_and_requires_enough_history(
    spark, make_tables
):
    minutes_by_day = {
        "01-01": 28,
        "01-28": 532,
        "01-29": 100,
        "01-30": 113,
        "04-01": 59,
        "05-01": 60,
    }
    tables = make_tables(
        assistant_runs=[
            make_assistant_run(day, 60.0 * n, f"2024-{day}")
            for day, n in minutes_by_day.items()
        ]
    )
    spikes = rows(usage.usage_spikes(spark, tables.data_dir), "day", "prior_minutes")
    assert [(f"{day:%m-%d}", prior) for day, prior in spikes] == [
        ("01-30", 632),
        ("05-01", 0),
    ]


def test_share_denominator_includes_processes_outside_top_n(spark, make_tables):
    minutes_by_process = {"b": 4, "a": 4, "c": 2, "negative": -9}
    tables = make_tables(
        client_orgs=[client("10001")],
        assistant_runs=[
            make_assistant_run(p, 60.0 * n, assistant=p)
            for p, n in minutes_by_process.items()
        ],
    )
    top_processes_df = usage.top_processes(spark, tables.data_dir, places=2)
    assert rows(top_processes_df, "usage_rank", "process_id", "share") == [
        (1, "a", 0.4),
        (2, "b", 0.4),
    ]


def test_per_run_rounding_sums_exact_decimals(spark, make_tables):
    tables = make_tables(
        process_runs=[run("r")], step_runs=[step(n, "r", 0.1) for n in range(600)]
    )
    uplift_df = usage.rounding_uplift(spark, tables.data_dir)
    assert rows(uplift_df, "seconds", "step_minutes", "run_minutes") == [(60, 600, 1)]


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, exact_rows = run_sql(data_dir, usage_sql.SORTED_STEP_DURATIONS)
    approx_rows = rows(usage.step_duration_quantiles(spark, data_dir))
    for (*group_key, durations), row in zip(
        sorted(exact_rows), approx_rows, strict=True
    ):
        workspace, month, step_count, *quantiles, max_duration = row
        assert [workspace, month, step_count, max_duration] == [
            *group_key,
            len(durations),
            durations[-1],
        ]
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(durations, 1)
                if duration == quantile
            ]
            assert (
                min(abs(rank - probability * step_count) for rank in ranks)
                <= 0.005 * step_count + 1
            )


def test_active_counts_are_within_five_percent_and_ignore_duplicates(spark, data_dir):
    _, exact_rows = run_sql(data_dir, usage_sql.EXACT_ACTIVE_COUNTS)
    counts_df = usage.active_counts(spark, data_dir)
    for exact_row, approx_row in zip(sorted(exact_rows), rows(counts_df), strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(approx - exact) <= max(0.05 * exact, 2)
            for approx, exact in zip(approx_row[3:], exact_row[3:])
        )

    tables = Tables(spark, data_dir)
    duplicated_runs_df = tables.process_runs.union(tables.process_runs)
    counts_with_duplicates_df = load.active_counts(
        duplicated_runs_df, tables.assistant_runs
    )
    assert rows(counts_with_duplicates_df.drop("row_count")) == rows(
        counts_df.drop("row_count")
    )


def test_high_cardinality_estimate_is_independent_of_partitioning(make_tables):
    tables = make_tables(process_runs=[run(str(i)) for i in range(20_000)])
    counts_df = load.active_counts(tables.process_runs, tables.assistant_runs)
    repartitioned_counts_df = load.active_counts(
        tables.process_runs.repartition(5), tables.assistant_runs
    )
    assert rows(counts_df) == rows(repartitioned_counts_df)
    assert values(counts_df, "runs") == pytest.approx([20_000] * 3, rel=0.05)
