"""Forecast each workspace's monthly minutes from its usage history.

Run frequency drifts slowly, while run duration has rare extreme outliers. The forecast is therefore
an exponentially smoothed run count times the median of the monthly minutes per run. The decay
factor is selected by backtesting on the last known month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from minutebook.functions.dates import month_index, utc_date
from minutebook.operators import runs
from minutebook.sinks.scratch import materialize_with_metrics
from minutebook.sinks.store import Store

# Candidate weights of a month relative to the next. The first is used if backtests are inconclusive.
DECAYS = (0.5, 0.2, 0.35, 0.65, 0.8)


def _build_histories(metered: DataFrame, month: date) -> DataFrame:
    """Return each workspace's monthly history and exact totals for the previous and target months.

    ``past`` is ordered newest first, where ``age`` 1 is the previous month.
    """
    age = month_index(lit(month)) - month_index(utc_date("started_at"))
    past_month = when(col("age") >= 1, struct("age", "runs", "minutes"))
    return (
        runs.filter_started(metered)
        .groupBy("workspace_id", age.alias("age"))
        .agg(count("*").alias("runs"), F.sum("minutes").alias("minutes"))
        .groupBy("workspace_id")
        .agg(
            # The array is bounded to one element per calendar month.
            sort_array(collect_list(past_month)).alias("past"),
            runs.sum_minutes_where(col("age") == 1).alias("last_minutes"),
            runs.sum_minutes_where(col("age") == 0).alias("actual_minutes"),
        )
        .where(size("past") > 0)
    )


def _forecast(decay: float, age: int) -> Column:
    """Forecast minutes for the month at ``age`` from earlier months only; null if none exist."""
    history = F.filter("past", lambda month: month["age"] > age)

    def add_weighted_runs(acc: Column, month: Column) -> Column:
        return acc + month["runs"] * F.pow(decay, month["age"] - age - 1)

    # Months without runs count as zero, starting from the workspace's first month.
    total_weight = (1 - F.pow(decay, array_max(history["age"]) - age)) / (1 - decay)
    expected_runs = aggregate(history, lit(0.0), add_weighted_runs) / total_weight
    durations = sort_array(
        transform(
            history, lambda month: greatest(month["minutes"], lit(0)) / month["runs"]
        )
    )
    midpoint = (size(durations) - 1) / 2
    lower, upper = (
        get(durations, round_fn(midpoint).cast("int")) for round_fn in (floor, ceil)
    )
    return expected_runs * (lower + upper) / 2


def _total_error(forecast: Column, actual_col: str) -> Column:
    """Sum the absolute errors, using decimals so the result is independent of row order."""
    return F.sum(F.abs(forecast - col(actual_col)).cast("decimal(28,4)"))


def forecast_minutes(metered: DataFrame, month: date) -> DataFrame:
    """Return forecast, previous-month and actual minutes for each previously active workspace."""
    backtests = {
        str(decay): _total_error(_forecast(decay, age=1), "last_minutes")
        for decay in DECAYS
    }
    histories, errors = materialize_with_metrics(
        _build_histories(metered, month), **backtests
    )
    best_decay = min(DECAYS, key=lambda decay: errors[str(decay)] or 0)
    return histories.withColumn("forecast_minutes", _forecast(best_decay, age=0)).drop(
        "past"
    )


def forecast_usage(metered: DataFrame, month: date, store: Store) -> DataFrame:
    """Save and return the forecasts; also save their error and a naive last-month baseline's."""
    period = f"{month:%Y-%m}"
    forecasts = store.save_period(
        "usage_forecasts", forecast_minutes(metered, month), period
    )
    errors = forecasts.agg(
        count("*").alias("workspaces"),
        _total_error(col("forecast_minutes"), "actual_minutes").alias("forecast_error"),
        _total_error(col("last_minutes"), "actual_minutes").alias("repeat_error"),
    )
    store.save_period("usage_forecast_errors", errors, period)
    return forecasts
