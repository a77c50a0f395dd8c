"""Tests for posted invoices and recurring invoice templates."""

from datetime import date

from minutebook.operators import books, recurring
from minutebook.plans.invoices import recurring_schedule
from tests.support.compare import collect_by_key, rows
from tests.support.records import make_customer, invoice, line, template


def test_audit_reports_first_failed_check_per_invoice(make_tables):
    subtotal = line("5", kind="SubTotalLineDetail")
    tables = make_tables(
        invoices=[
            invoice("no_total", None),
            invoice("no_lines", "5", lines=[subtotal, None]),
            invoice("total_differs", "5", lines=[line("4", qty=1, price="1")]),
            invoice("mispriced", "0.37", lines=[line("0.37", qty=3, price="0.125")]),
            invoice(
                "ok", "-0.38", lines=[line("-0.38", qty=-3, price="0.125"), line(None)]
            ),
        ]
    )
    audit_rows = rows(books.audit_line_items(tables.invoices), "id", "verdict")
    assert [invoice_id for invoice_id, _ in audit_rows] == [
        verdict for _, verdict in audit_rows
    ]
    assert len(audit_rows) == 5


def test_duplicate_invoices_require_same_lines_in_same_order(make_tables):
    lines = [line("1"), line("2")]
    tables = make_tables(
        invoices=[
            invoice("1", lines=lines, created="2024-02-02"),
            invoice("9", lines=lines),
            invoice("10", lines=lines),
            invoice("reversed", lines=lines[::-1]),
            invoice("no list", lines=None),
            invoice("empty list", lines=[]),
            invoice("null line", lines=[None]),
            invoice("line of nulls", lines=[{}]),
        ]
    )
    duplicates = rows(
        books.find_duplicate_invoices(tables.invoices), "id", "original_id", "copies"
    )
    assert duplicates == [("1", "10", 3), ("9", "10", 3)]


def test_counts_distinct_invoices_and_customers_at_each_rollup_level(make_tables):
    tables = make_tables(
        invoices=[
            invoice(
                "a", lines=[line("1", "x", qty=2), line("2", "x"), line("4", None)]
            ),
            invoice("b", lines=[line("8", "x")], dated="2024-03-01"),
            invoice("c", lines=[line(None, "x")], dated="2024-03-01", customer_id=None),
            invoice("undated", lines=[line("16")], dated=None),
        ]
    )
    assert rows(books.revenue_by_item(tables.invoices)) == [
        ("all", "", "", 5, 3, 1, 2, 15),
        ("item", "2024-02", "", 1, 1, 1, 0, 4),
        ("item", "2024-02", "x", 2, 1, 1, 2, 3),
        ("item", "2024-03", "x", 2, 2, 1, 0, 8),
        ("month", "2024-02", "", 3, 1, 1, 2, 7),
        ("month", "2024-03", "", 2, 2, 1, 0, 8),
    ]
    assert rows(books.revenue_by_item(make_tables().invoices)) == [
        ("all", "", "", 0, 0, 0, 0, 0)
    ]


def test_revenue_rolls_up_to_root_customer_and_excludes_cycles(make_tables):
    parent_by_id = {
        "top": "unknown",
        "child": "top",
        "grandchild": "child",
        "loop": "loop",
    }
    tables = make_tables(
        accounting_customers=[
            make_customer(key, parent=parent) for key, parent in parent_by_id.items()
        ],
        invoices=[
            invoice(key, "10", customer_id=key) for key in ("top", "grandchild", "loop")
        ],
    )
    revenue_df = books.customer_tree_revenue(
        tables.accounting_customers, tables.invoices
    )
    assert rows(revenue_df) == [("top", 3, 2, 2, 10, 20)]


def test_short_month_does_not_shift_later_billing_dates(spark, make_tables, store):
    tables = make_tables(
        invoices=[
            template("month end", "Monthly", "2023-10-31"),
            template("not before start", "Monthly", "2024-03-20", day_of_month=5),
            template("every 5 weeks", "Weekly", "2024-01-25", every=5),
            template("leap day", "Yearly", "2020-02-29"),
            template("inactive", "Daily", "2024-01-01", active=False),
            template("hourly", "Hourly", "2024-01-01"),
            template("never", "Daily", "2024-01-01", every=0),
            template("undated", "Daily", None),
        ]
    )
    schedule_df = recurring_schedule(
        spark, tables.data_dir, store.root, date(2024, 2, 1), months=3
    )
    assert [
        (name, f"{bill_date:%m-%d}") for name, bill_date, *_ in rows(schedule_df)
    ] == [
        ("every 5 weeks", "02-29"),
        ("every 5 weeks", "04-04"),
        ("leap day", "02-29"),
        ("month end", "02-29"),
        ("month end", "03-31"),
        ("month end", "04-30"),
        ("not before start", "04-05"),
    ]
    assert collect_by_key(store.read("recurring_rejects"), "template_id", "reason") == {
        "hourly": "unknown_interval_type",
        "never": "bad_interval_count",
        "undated": "no_start_date",
    }


def test_explode_keeps_one_row_for_template_without_lines(make_tables):
    tables = make_tables(
        invoices=[
            template("empty", "Daily", None, lines=[]),
            template("two", "Daily", None, lines=[None, line("3")]),
        ]
    )
    exploded_rows = rows(
        recurring.explode_template_lines(tables.invoices),
        "template_id",
        "line_no",
        "amount",
    )
    assert exploded_rows == [("empty", 0, None), ("two", 1, None), ("two", 2, 3)]
