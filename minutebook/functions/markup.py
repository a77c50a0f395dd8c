"""Helpers for rendering HTML and Markdown tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit

from minutebook.functions.text import replace_each


@dataclass(frozen=True)
class TableStyle:
    """Markup for a titled table. ``head`` is a format string taking the title and header row."""

    head: str
    header_cell: str
    row_start: str
    between: str
    row_end: str
    bottom: str

    def top(self, title: Column, headers: Sequence[str]) -> Column:
        """Render the title and header that precede the first data row."""
        header = "".join(map(self.header_cell.format, headers))
        template = self.head.format(rule="---|" * len(headers))
        return format_string(template, title, lit(header))


MARKDOWN = TableStyle(
    "## %s\n\n|%s\n|{rule}\n", " {} |", "| ", " | ", " |\n", "\n---\n\n"
)
HTML = TableStyle(
    head="<h2>%s</h2>\n<table>\n<tr>%s</tr>\n",
    header_cell="<th>{}</th>",
    row_start="<tr><td>",
    between="</td><td>",
    row_end="</td></tr>\n",
    bottom="</table>\n",
)


def escape_markup(text: Column) -> Column:
    """Escape text for use as HTML or XML element content."""
    return replace_each(text, {"&": "&amp;", "<": "&lt;", ">": "&gt;"})


def in_one_cell(text: Column) -> Column:
    """Escape pipes and replace line breaks, which would end a Markdown cell or row."""
    return replace_each(text, {"|": "&#124;", "\r": " ", "\n": " "})


def cell(text: Column) -> Column:
    """Escape text for use in an HTML or Markdown table cell."""
    return in_one_cell(escape_markup(text))
