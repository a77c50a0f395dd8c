"""Tests for the usage report, its Excel workbooks and the monthly exports."""

import csv
from dataclasses import replace
from datetime import date
from decimal import Decimal
from io import BytesIO
from pathlib import Path
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest

from minutebook.jobs.client_files import (
    REPORT_TABLES,
    ClientFiles,
    build_workbooks,
    write_exports,
)
from minutebook.periods import BillingPeriod
from minutebook.plans import reports
from minutebook.plans.example import BILLING
from minutebook.sinks.workbooks import ROWS_PER_FILE, Sheet, workbooks
from minutebook.sources.usage_files import HEADERS
from tests.support.compare import collect_by_key, rows, values
from tests.support.files import make_df
from tests.support.records import (
    make_assistant_run,
    client,
    contract,
    run,
    step,
    make_usage_line,
)


@pytest.fixture
def tables(make_tables):
    """Set up a client with runs of 1, 2, 4, 8 and 16 minutes, so each subset has a unique sum."""
    return make_tables(
        client_orgs=[
            client("10001"),
            client("10002", workspace="idle", organization="other"),
        ],
        crm_accounts=[contract("10001", included="1", price="0.125")],
        usage_exports=[
            make_usage_line("5", name='Acme, "Ltd"'),
            make_usage_line("9", organization="nobody"),
        ],
        process_runs=[
            run("a", "2023-12-10", process="Total"),
            run("b", "2024-01-10", process={"id": "nameless"}),
            run("c", "2024-01-11", process=None),
        ],
        step_runs=[step(1, "a", 60.0), step(2, "b", 120.0), step(3, "c", 240.0)],
        assistant_runs=[
            make_assistant_run("d", 480.0),
            make_assistant_run("e", 960.0, "2024-01-10"),
        ],
    )


def read_sheets(content):
    """Parse XLSX bytes into rows of cell text, keyed by sheet name."""
    with ZipFile(BytesIO(content)) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    return {
        sheet.get("name"): [
            ["".join(cell.itertext()) for cell in row]
            for row in parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"].find(
                "{*}sheetData"
            )
        ]
        for sheet in parts["xl/workbook.xml"].find("{*}sheets")
    }


def test_runtime_report_writes_four_tables_for_clients_with_runs(spark, tables, store):
    pivot_df = reports.runtime_report(spark, tables.data_dir, store.root)
    assert rows(
        pivot_df, "row_no", "process", "is_total", "minutes_2023_12", "minutes_2024_01"
    ) == [
        (1, "", False, 0, 2),
        (2, "Helper", False, 8, 0),
        (3, "Total", False, 1, 0),
        (4, "Total", True, 9, 2),
    ]
    daily_df = store.client_table("daily_compare").read_client("10001", "2024-01")
    assert rows(daily_df) == [(10, 9, 2), (11, 0, 4)]
    overage = collect_by_key(store.read("overage_sheet"), "line_no", "value")
    assert overage == {1: 2, 2: 1, 3: 1, 4: Decimal("0.125"), 5: Decimal("0.125")}
    assert values(store.read("run_data"), "client_number") == ["10001"] * 4


@pytest.mark.parametrize(
    ("settings", "totals"),
    [
        (replace(BILLING, name_assistants=False), (1, 2)),
        (replace(BILLING, period=replace(BILLING.period, aligned=True)), (9, 18)),
    ],
    ids=["without assistants", "with assistants of both months"],
)
def test_usage_pivot_filters_assistant_runs_by_settings(tables, settings, totals):
    total_df = ClientFiles(tables, settings).usage_pivot().where("is_total")
    assert rows(total_df, "minutes_2023_12", "minutes_2024_01") == [totals]


def test_each_report_period_keeps_its_own_month_columns(tables, store):
    february_settings = replace(BILLING, period=BillingPeriod(date(2024, 2, 1)))
    for settings in (BILLING, february_settings):
        ClientFiles(tables, settings).write(store, ["daily_compare"])
    january_df = store.read_period("daily_compare", "2024-01")
    assert collect_by_key(january_df, "day_of_month", "minutes_2023_12") == {
        10: 9,
        11: 0,
    }
    february_df = store.read_period("daily_compare", "2024-02")
    assert february_df.columns[-2:] == ["minutes_2024_01", "minutes_2024_02"]


def test_empty_export_appears_in_manifest_and_preserves_schema(tables, store):
    manifest_df = write_exports(ClientFiles(tables, BILLING), store)
    assert collect_by_key(manifest_df, "export_name", "row_count") == {
        "10001_assistant_processes_2024-01": 1,
        "10001_unattended_processes_2024-01": 1,
        "10001_runtime_report_2024-01": 4,
        "10002_assistant_processes_2024-01": 0,
        "10002_unattended_processes_2024-01": 0,
    }
    empty_df = store.client_table("unattended_processes").read_client(
        "10002", "2024-01"
    )
    assert (empty_df.columns, empty_df.count()) == (["row_id", *HEADERS], 0)


def test_csv_export_contains_only_the_clients_own_usage(spark, tables, store):
    reports.unattended_export(spark, tables.data_dir, store.root)
    (csv_path,) = Path(store.root).rglob("part-*.csv")
    assert csv_path.parts[-3:-1] == ("period=2024-01", "client_number=10001")
    expected = ["o", 'Acme, "Ltd"', "Payroll", "Payroll", "5", "0"]
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        [*HEADERS.values()],
        expected,
    ]
    assert rows(store.read("unattended_csv")) == [
        ("10001", *expected[:4], 5, 0, "2024-01")
    ]


def test_client_workbooks_have_expected_names_and_one_sheet_per_table(
    spark, tables, store
):
    manifest_df = reports.report_workbooks(spark, tables.data_dir, store.root)
    assert values(manifest_df, "file_name") == [
        "10001/Run Data 1.xlsx",
        "10001/Runtime Detail.xlsx",
    ]
    paths = values(store.read("report_workbooks"), "path")
    runs_xlsx, summary_xlsx = (Path(path).read_bytes() for path in paths)
    sheets = read_sheets(summary_xlsx) | read_sheets(runs_xlsx)
    assert len(sheets) == len(REPORT_TABLES)
    assert sheets["Usage Pivot"][::4] == [
        ["Process", "2023-12", "2024-01"],
        ["Total", "9", "2"],
    ]
    assert sheets["Run Data"][-1] == ["", "2024-01-11", "4"]
    assert sheets["Overage Calculation"][-1] == ["Total Overage Cost", "0.1250"]


def test_large_usage_pivot_rolls_over_to_numbered_workbook(spark, tables, store):
    ClientFiles(tables, BILLING).write(store, REPORT_TABLES)
    pivot_df = spark.range(1, ROWS_PER_FILE + 3).selectExpr(
        "'10001' AS client_number",
        "string(id) AS process",
        "id AS row_no",
        "0 AS minutes_2023_12",
        "1 AS minutes_2024_01",
    )
    store.client_table("usage_pivot").write(pivot_df, BILLING.period.key, ["row_no"])
    files = collect_by_key(
        build_workbooks(store, BILLING.period), "file_name", "content"
    )
    assert files.keys() == {
        "Run Data 1.xlsx",
        "Runtime Detail.xlsx",
        "Runtime Detail 2.xlsx",
    }
    first_workbook = read_sheets(files["Runtime Detail.xlsx"])
    header, *data_rows = first_workbook["Usage Pivot"]
    expected = [[str(n), "0", "1"] for n in range(1, ROWS_PER_FILE + 3)]
    assert len(first_workbook) == 3 and data_rows == expected[:-2]
    assert read_sheets(files["Runtime Detail 2.xlsx"]) == {
        "Usage Pivot": [header, *expected[-2:]]
    }


def test_large_sheet_is_split_across_files_and_preserves_text(spark):
    texts = ["=1+1", " <a>&amp; ", "cr\r\nlf", "😀", "bell\x07"]
    records = [(7, *entry) for entry in enumerate(texts, 1)]
    notes_df = make_df(spark, "owner int, n int, note string", records)
    files_df = workbooks(
        [Sheet("Notes", notes_df, {"note": "Note"}, "n")], "owner", rows_per_file=2
    )
    assert [
        read_sheets(content)["Notes"]
        for _, content in rows(files_df, "part", "content")
    ] == [
        [["Note"], ["=1+1"], [" <a>&amp; "]],
        [["Note"], ["cr\r\nlf"], ["😀"]],
        [["Note"], ["bell\ufffd"]],
    ]
