"""Templates with ``[[key]]`` placeholders. Data is an ordered array of ``(key, value)`` structs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from minutebook.functions.text import coalesce_text

NULL_VALUE_TEXT = "None"

# Match from "[[" through the next "]]", or to the end of the line. Consuming unclosed placeholders
# avoids rescanning the rest of the line for every subsequent "[[".
_PLACEHOLDER_PATTERN = r"\[\[([^\n]*?\]\]|[^\n]*)"


def entries(**values: Column) -> Column:
    """Build template data from named columns, preserving argument order."""
    return array(
        *(
            struct(lit(key).alias("key"), value.cast("string").alias("value"))
            for key, value in values.items()
        )
    )


def render_template(template: Column, data: Column) -> Column:
    """Substitute entries in order. Placeholders inside a value are filled only by later entries."""

    def substitute(text: Column, entry: Column) -> Column:
        return replace(
            text,
            _placeholder(entry["key"]),
            coalesce_text(entry["value"], NULL_VALUE_TEXT),
        )

    return when(data.isNull(), template).otherwise(
        aggregate(data, template, substitute)
    )


def unfilled_tokens(text: Column | str) -> Column:
    """Return the sorted, distinct keys of unresolved placeholders, which cannot span lines."""
    matches = array_distinct(regexp_extract_all(text, lit(_PLACEHOLDER_PATTERN)))
    closed = F.filter(matches, lambda match: match.endswith("]]"))
    return sort_array(transform(closed, lambda match: left(match, length(match) - 2)))


def unused_keys(template: Column, data: Column) -> Column:
    """Return the sorted data keys that have no placeholder in the unrendered template."""
    return sort_array(
        F.filter(data["key"], lambda key: ~template.contains(_placeholder(key)))
    )


def _placeholder(key: Column) -> Column:
    return concat(lit("[["), key, lit("]]"))
