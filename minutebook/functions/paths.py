"""Helpers for file names, document paths and URLs."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    url_encode,
    when,
)

from minutebook.functions.text import replace_each, coalesce_text

# Optional scheme, optional host and port, then the first non-empty path segment (RFC 3986).
_FIRST_PATH_SEGMENT = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?/*([^/?#]*)"


def tenant_slug(url: Column | str) -> Column:
    """Extract a URL's first non-empty path segment without decoding it, or '' if there is none."""
    return regexp_extract(coalesce_text(url), _FIRST_PATH_SEGMENT, 1)


def dated_name(name: Column, timestamp: datetime, with_time: bool = False) -> Column:
    """Insert the date, and optionally the time, before a file name's last extension."""
    suffix = timestamp.strftime("_%Y-%m-%d_%H-%M-%S" if with_time else "_%Y-%m-%d")
    extension = regexp_extract(name, r"\.[^.]*+\z", 0)
    return concat(
        left(name, F.length(name) - F.length(extension)), lit(suffix), extension
    )


def percent_encoded(path: Column) -> Column:
    """Percent-encode a URL path, preserving ASCII letters, digits, ``_ . - ~`` and ``/``."""
    form_to_path = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}
    return replace_each(url_encode(path), form_to_path)


def export_name(
    client_number: Column | str, kind: Column | str, period: Column | str
) -> Column:
    """``10001_runtime_report_2024-01``."""
    return concat_ws("_", client_number, kind, period)


def split_path(path: Column | str) -> Column:
    """Split a path into segments, including empty ones."""
    return split(path, "/")


def path_parts(path: Column | str) -> Column:
    """Parse ``site/drive/folders/file`` into a struct; null if it has fewer than three segments."""
    segments = split_path(path)
    path_struct = struct(
        get(segments, 0).alias("site_name"),
        get(segments, 1).alias("drive_name"),
        _join_relative_segments(segments, leave_last=1).alias("folder_path"),
        element_at(segments, -1).alias("file_name"),
    )
    return when(size(segments) >= 3, path_struct)


def on_same_drive(path: Column | str, other_path: Column | str) -> Column:
    """Return whether two paths share the same site and drive prefix."""
    prefix = F.slice(split_path(path), 1, 2)
    other_prefix = F.slice(split_path(other_path), 1, 2)
    return (size(prefix) == 2) & (prefix == other_prefix)


def drive_relative_path(path: Column | str) -> Column:
    """Strip the site and drive prefix from a path."""
    return _join_relative_segments(split_path(path), leave_last=0)


def _join_relative_segments(segments: Column, leave_last: int) -> Column:
    length = greatest(size(segments) - 2 - leave_last, lit(0))
    return array_join(F.slice(segments, 3, length), "/")
