"""Build XLSX (Office Open XML) workbooks with Spark.

Cells, rows and sheets are rendered with string expressions; Python only zips the finished sheets.
Groups over the per-file row limit are split across files, so no task collects an unbounded group.
"""

import io
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    format_string,
    least,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType

from minutebook.functions import markup
from minutebook.functions.text import display_width, concat_ordered, coalesce_text
from minutebook.operators.keyed import union_by_name

ROWS_PER_FILE = 50_000
# Limit imposed by the XLSX format.
_MAX_COLUMN_WIDTH = 255

# XLSX namespaces and content types (ECMA-376).
_SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"


@dataclass(frozen=True)
class Sheet:
    """A worksheet definition: the ``rows`` for all groups and a header for each output column.

    ``line`` names the column that orders each group's rows, using distinct integers from 1 up.
    """

    name: str
    rows: DataFrame
    headers: dict[str, str]
    line: str


def workbooks(
    sheets: Sequence[Sheet], group_key: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Return one row per group and ``part``, with the workbook's ``content`` and ``row_count``.

    Part 1 holds the first ``rows_per_file`` lines of every sheet, part 2 the next, and so on. A
    sheet is omitted from any part in which it has no rows.
    """
    sheet_dfs = (
        _render_sheet(sheet, group_key, rows_per_file).withColumn(
            "sheet_no", lit(sheet_no)
        )
        for sheet_no, sheet in enumerate(sheets)
    )
    files_df = (
        union_by_name(*sheet_dfs)
        .groupBy(group_key, "part")
        .agg(
            F.sum("row_count").alias("row_count"),
            sort_array(collect_list(struct("sheet_no", "name", "xml"))).alias("sheets"),
        )
    )

    @pandas_udf("binary")
    def zip_sheets(names: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series(map(_zip_workbook, names, texts), dtype=object)

    return files_df.withColumn("content", zip_sheets("sheets.name", "sheets.xml")).drop(
        "sheets"
    )


def _render_sheet(sheet: Sheet, group_key: str, rows_per_file: int) -> DataFrame:
    def render_cell(name: str) -> Column:
        value = col(name).cast("string")
        if isinstance(sheet.rows.schema[name].dataType, NumericType):
            return concat(lit("<c><v>"), value, lit("</v></c>"))
        return _render_text_cell(value)

    def render_column_width(index: int, name: str) -> Column:
        return format_string(
            f'<col min="{index}" max="{index}" width="%d" customWidth="1"/>',
            least(display_width(name, sheet.headers[name]), lit(_MAX_COLUMN_WIDTH)),
        )

    xml = concat(
        lit(f'<worksheet xmlns="{_SPREADSHEETML_NS}"><cols>'),
        *(
            render_column_width(index, name)
            for index, name in enumerate(sheet.headers, 1)
        ),
        lit("</cols><sheetData>"),
        _row([_render_text_cell(lit(header)) for header in sheet.headers.values()]),
        concat_ordered(
            _row([render_cell(name) for name in sheet.headers]), sheet.line, ""
        ),
        lit("</sheetData></worksheet>"),
    )
    part = ceil(col(sheet.line) / rows_per_file).cast("int").alias("part")
    return sheet.rows.groupBy(group_key, part).agg(
        lit(sheet.name).alias("name"), xml.alias("xml"), count("*").alias("row_count")
    )


def _render_text_cell(text: Column) -> Column:
    """Render an inline string (never evaluated as a formula), replacing invalid XML characters."""
    sanitized = regexp_replace(
        text, r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "\ufffd"
    )
    escaped = replace(markup.escape_markup(sanitized), lit("\r"), lit("&#13;"))
    start = '<c t="inlineStr"><is><t xml:space="preserve">'
    end = "</t></is></c>"
    return concat(lit(start), escaped, lit(end))


def _row(cells: Sequence[Column]) -> Column:
    return concat(
        lit("<row>"), *(coalesce_text(cell, "<c/>") for cell in cells), lit("</row>")
    )


def _render_relationships(rel_type: str, targets: Sequence[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


def _zip_workbook(names: Sequence[str], texts: Sequence[str]) -> bytes:
    """Zip sheets into a workbook. Entries use a fixed timestamp, so the output is deterministic."""
    sheets = {
        f"worksheets/sheet{index}.xml": text for index, text in enumerate(texts, 1)
    }
    content_types = {"workbook.xml": "sheet.main"} | dict.fromkeys(sheets, "worksheet")
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}.{content_type}+xml"/>'
        for path, content_type in content_types.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{index}" r:id="rId{index}"/>'
        for index, name in enumerate(names, 1)
    )
    entries = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
            f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f"{overrides_xml}</Types>"
        ),
        "_rels/.rels": _render_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEETML_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _render_relationships("worksheet", list(sheets)),
        **{f"xl/{path}": text for path, text in sheets.items()},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in entries.items():
            archive.writestr(zipfile.ZipInfo(path), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
