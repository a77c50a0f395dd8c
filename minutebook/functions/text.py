"""Helpers for cleaning and splitting free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    greatest,
    length,
    lit,
    named_struct,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    translate,
)

# Characters with the Unicode White_Space property. Spark's trim removes only spaces by default.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
FENCE = "```"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def coalesce_text(text: Column | str, default: str = "") -> Column:
    """Replace null text with ``default``."""
    return coalesce(text, lit(default))


def stripped(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters never map to a-z."""
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and remove everything except ASCII letters."""
    return regexp_replace(ascii_lower(text), "[^a-z]+", "")


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def comma_list(text: Column) -> Column:
    """Split comma-separated text into trimmed, non-empty items, preserving order."""
    return array_remove(transform(split(text, ","), stripped), "")


def parse_comma_list(text: str, strip: bool = True) -> tuple[str, ...]:
    """Parse a config value like :func:`comma_list`; ``strip=False`` preserves whitespace."""
    items = (item.strip(WHITE_SPACE) if strip else item for item in text.split(","))
    return tuple(item for item in items if item)


def has_code_fence(reply: Column) -> Column:
    """Return whether an LLM response starts or ends with a code fence."""
    text = stripped(reply)
    return text.startswith(FENCE) | text.endswith(FENCE)


def without_fence(reply: Column) -> Column:
    """Strip the opening code fence line and the closing fence, preserving inner fences."""
    body = regexp_replace(stripped(reply), rf"\A{FENCE}[^\n]*\n", "")
    return stripped(regexp_replace(body, rf"{FENCE}\z", ""))


def concat_ordered(
    text: Column | str, sort_key: Column | str, separator: str
) -> Column:
    """Concatenate a group's non-null strings in ``sort_key`` order; return '' if there are none."""
    pairs = collect_list(named_struct(lit("order"), sort_key, lit("text"), text))
    return array_join(sort_array(pairs)["text"], separator)


def display_width(column: str, header: str, padding: int = 2) -> Column:
    """Aggregate the maximum length of a column's values and header in code points, plus padding."""
    max_length = F.max(length(col(column).cast("string")))
    return greatest(max_length, lit(len(header))) + padding
