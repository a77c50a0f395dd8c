"""Tests for the ML models, evaluated on held-out data."""

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from minutebook.models import app_classifier
from minutebook.models.usage_forecast import forecast_minutes
from minutebook.operators import runs
from minutebook.periods import start_of_day_utc
from minutebook.plans import usage_sql
from minutebook.plans.digest import pull_request_app_classifier
from minutebook.plans.usage import usage_forecast
from minutebook.sources.tables import Tables
from tests.support.compare import assert_matches_sql, collect_by_key, rows, values
from tests.support.records import make_assistant_run, make_pull_request, parse_utc

FEBRUARY = date(2024, 2, 1)


def get_metered_runs(tables):
    return runs.meter_all_runs(
        tables.process_runs, tables.step_runs, tables.assistant_runs
    )


@pytest.mark.parametrize(
    ("size", "least_accuracy"), [("sf0.01", 0.65), ("sf0.1", 0.85)]
)
def test_saved_classifier_meets_accuracy_threshold_on_test_split(
    spark, sample_dir, store, size, least_accuracy
):
    tables = Tables(spark, sample_dir / size)
    predictions_df = pull_request_app_classifier(spark, tables.data_dir, store.root)
    test_df = predictions_df.where("split = 'test'").join(
        tables.pull_requests, "number"
    )
    correct = [
        predicted == label
        for predicted, label in rows(test_df, "predicted_app", "app_label")
    ]

    ((test_count, accuracy, model_path),) = rows(store.read("app_accuracy"))
    assert (test_count, accuracy) == (
        len(correct),
        pytest.approx(sum(correct) / len(correct)),
    )
    assert accuracy >= least_accuracy
    rescored_df = app_classifier.predict(
        PipelineModel.load(model_path), tables.pull_requests
    )
    assert rows(rescored_df, "number", "predicted_app") == rows(
        predictions_df.drop("split")
    )


def test_classifier_learns_minority_class_from_end_of_long_text(spark, make_tables):
    def make_long_pr(number, app, suffix, created="2023-12-01"):
        body = "Tidy the code. " * 2_000 + suffix
        return make_pull_request(
            number, app=app, title=None, body=body, created_at=parse_utc(created)
        )

    tables = make_tables(
        pull_requests=[
            *(make_long_pr(number, "Ledger", "journal") for number in range(9)),
            make_long_pr(9, "Büro", "Größe"),
            make_long_pr(10, None, "größe", "2024-01-05"),
            make_long_pr(11, None, "JOURNAL", "2024-01-05"),
        ]
    )
    unlabelled_df = pull_request_app_classifier(spark, tables.data_dir).where(
        "split = 'unlabelled'"
    )
    assert collect_by_key(unlabelled_df, "number", "predicted_app") == {
        10: "Büro",
        11: "Ledger",
    }


@pytest.mark.parametrize("only_app", ["Ledger", "", None])
def test_classifier_predicts_only_training_labels(spark, make_tables, only_app):
    tables = make_tables(
        pull_requests=[
            make_pull_request(1, app=only_app, title=None),
            make_pull_request(2, app="Later app", created_at=parse_utc("2024-01-01")),
            make_pull_request(3, app=None),
        ]
    )
    assert rows(pull_request_app_classifier(spark, tables.data_dir)) == [
        (1, "unlabelled" if only_app is None else "train", only_app),
        (2, "test", only_app),
        (3, "unlabelled", only_app),
    ]


def test_forecast_outperforms_last_month_baseline(spark, sample_dir, store):
    forecast_df = usage_forecast(spark, str(sample_dir / "sf0.1"), store.root)
    _, baseline, actuals, forecasts = zip(*rows(forecast_df))

    def sum_abs_errors(predictions):
        return sum(
            abs(predicted - actual) for predicted, actual in zip(predictions, actuals)
        )

    assert sum_abs_errors(forecasts) <= 0.98 * sum_abs_errors(baseline)
    assert sum(forecasts) == pytest.approx(sum(actuals), rel=0.2)
    (stored_errors,) = rows(
        store.read("usage_forecast_errors"), "forecast_error", "repeat_error"
    )
    assert list(map(float, stored_errors)) == pytest.approx(
        [sum_abs_errors(forecasts), sum_abs_errors(baseline)]
    )


def test_forecast_reports_exact_actuals_without_leaking_future_data(spark, data_dir):
    history_df = get_metered_runs(Tables(spark, data_dir))
    forecast_df = forecast_minutes(history_df, FEBRUARY)
    assert_matches_sql(
        forecast_df.drop("forecast_minutes"), data_dir, usage_sql.FORECAST_ACTUALS
    )
    assert all(
        0 <= minutes < float("inf")
        for minutes in values(forecast_df, "forecast_minutes")
    )

    cutoff_forecast_df = forecast_minutes(
        history_df.where(col("started_at") < start_of_day_utc(FEBRUARY)), FEBRUARY
    )
    assert rows(cutoff_forecast_df.drop("actual_minutes")) == rows(
        forecast_df.drop("actual_minutes")
    )


def test_forecast_is_robust_to_a_single_outlier_run(make_tables):
    minutes = {"2023-11-01": 10, "2023-12-01": 10, "2024-01-01": 9000}
    tables = make_tables(
        assistant_runs=[make_assistant_run(d, 60.0 * n, d) for d, n in minutes.items()]
    )
    forecast_df = forecast_minutes(get_metered_runs(tables), FEBRUARY)
    assert collect_by_key(forecast_df, "workspace_id", "forecast_minutes") == {"w": 10}
