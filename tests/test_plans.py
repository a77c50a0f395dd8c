"""Tests comparing each built-in query with its reference SQL."""

from importlib import import_module

import pytest

from minutebook.plans import billing, billing_sql
from minutebook.query import discover_queries
from tests.support.compare import assert_matches_sql, get_physical_plan

# Approximations, model outputs and generated files. Other test modules check their properties.
QUERIES_WITHOUT_SQL = {
    "active_counts",
    "invoice_documents",
    "pull_request_app_classifier",
    "report_workbooks",
    "step_duration_quantiles",
    "usage_forecast",
}


def discover_queries_and_sql():
    """Yield each query with the matching constant from its sibling ``_sql`` module, or None."""
    for name, query in discover_queries().items():
        yield query, getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )


SQL_QUERY_CASES = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in discover_queries_and_sql()
    if sql
]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


def test_only_known_queries_lack_reference_sql():
    assert {
        query.__name__ for query, sql in discover_queries_and_sql() if not sql
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_sql_without_cartesian_joins(
    spark, data_dir, written_plans, query, sql
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    for plan in [get_physical_plan(result_df), *written_plans]:
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_invoice_document_members_match_reference_sql(spark, data_dir):
    documents_df = billing.invoice_documents(spark, data_dir)
    assert_matches_sql(
        documents_df.drop("document"), data_dir, billing_sql.INVOICE_DOCUMENT_MEMBERS
    )
