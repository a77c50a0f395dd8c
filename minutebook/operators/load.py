"""Workspace load metrics: concurrency, step durations and volumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    min_by,
    percentile_approx,
    stack,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
)

from minutebook.functions.dates import month_key, utc_date
from minutebook.functions.numbers import sum_or_zero
from minutebook.operators import runs
from minutebook.operators.keyed import union_by_name

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
# Cap durations so end times fit in 64 bits. A capped step still ends after every valid date,
# so overlaps are unaffected.
_MAX_DURATION_SECONDS = 1e12
# 2**14 registers give a standard error of 0.8 percent in at most 16 KiB per sketch.
_SKETCH_BITS = 14


def peak_concurrency(step_runs: DataFrame) -> DataFrame:
    """Return each workspace's peak number of concurrent steps and when it was first reached.

    Uses a sweep line over start (+1) and end (-1) events, in two stages so that no task sorts a
    whole workspace. Each hour's running sum starts at zero, and its peak is then offset by the
    number of steps already running at the start of that hour.
    """
    steps = runs.filter_started(runs.get_latest_records(step_runs)).where(
        col("duration") > 0
    )
    start = unix_micros("started_at")
    end = (
        start + ceil(least("duration", lit(_MAX_DURATION_SECONDS))) * _MICROS_PER_SECOND
    )
    events = (
        steps.select("workspace_id", stack(lit(2), start, lit(1), end, lit(-1)))
        .toDF("workspace_id", "at", "change")
        .groupBy("workspace_id", "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("steps")
        )
        .withColumn("hour", floor(col("at") / _MICROS_PER_HOUR))
    )
    first_peak_at = min_by("at", struct(-col("busy"), "at"))
    hour_window = Window.partitionBy("workspace_id", "hour").orderBy("at")
    hourly_peaks = (
        events.withColumn("busy", F.sum("change").over(hour_window))
        .groupBy("workspace_id", "hour")
        .agg(
            F.sum("steps").alias("steps"),
            F.sum("change").alias("change"),
            F.max("busy").alias("busy"),
            first_peak_at.alias("at"),
        )
    )
    workspace_window = Window.partitionBy("workspace_id").orderBy("hour")
    active_at_hour_start = F.sum("change").over(workspace_window) - col("change")
    return (
        hourly_peaks.withColumn("busy", col("busy") + active_at_hour_start)
        .groupBy("workspace_id")
        .agg(
            F.sum("steps").alias("steps"),
            F.max("busy").alias("peak"),
            timestamp_micros(first_peak_at).alias("peak_at"),
        )
    )


def step_duration_quantiles(step_runs: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate duration percentiles per workspace and month, within ``1 / accuracy`` rank error."""
    steps = runs.with_month(runs.get_latest_records(step_runs)).where(
        col("duration") >= 0
    )
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx("duration", list(probabilities.values()), accuracy)
    return steps.groupBy("workspace_id", "month").agg(
        count("*").alias("steps"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        F.max("duration").alias("longest"),
    )


def active_counts(process_runs: DataFrame, assistant_runs: DataFrame) -> DataFrame:
    """Estimate distinct workspaces, processes and runs per day, per month and overall.

    The rows are read once into daily HyperLogLog sketches, which are merged for the monthly and
    overall counts.
    """
    id_cols = {"workspaces": "workspace_id", "processes": "process_id", "runs": "id"}
    all_runs = union_by_name(
        runs.flatten_process(process_runs),
        runs.flatten_process(assistant_runs, "assistant"),
    )
    daily_sketches = (
        runs.filter_started(all_runs)
        .groupBy(utc_date("started_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in id_cols.items()
            ),
        )
    )
    aggregates = [
        sum_or_zero("row_count").alias("row_count"),
        *(_estimate_cardinality(hll_union_agg(name)).alias(name) for name in id_cols),
    ]
    periods = create_map(
        lit("day"), col("day").cast("string"), lit("month"), month_key("day")
    )
    by_period = daily_sketches.select("*", explode(periods).alias("level", "period"))
    overall = daily_sketches.select(lit("all"), lit(""), *aggregates)
    return by_period.groupBy("level", "period").agg(*aggregates).union(overall)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count, using a self-union to make it independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def heavy_workspaces(step_runs: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return workspaces that account for at least ``min_share`` of a month's fetched step rows.

    With partial aggregation, exact counts need only one pass and one small shuffle.
    """
    counts = step_runs.groupBy(
        trunc(utc_date("fetched_at"), "month").alias("month"), "workspace_id"
    ).agg(count("*").alias("estimated_rows"))
    # Safe to broadcast: one row per calendar month, regardless of table size.
    monthly_totals = counts.groupBy("month").agg(
        F.sum("estimated_rows").alias("month_rows")
    )
    return (
        counts.join(broadcast(monthly_totals), "month")
        .where(col("estimated_rows") >= col("month_rows") * min_share)
        .select(
            month_key("month").alias("month"),
            "workspace_id",
            "month_rows",
            "estimated_rows",
        )
    )
