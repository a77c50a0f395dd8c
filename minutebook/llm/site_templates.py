"""Extract the main text of web pages by removing site templates.

Each element's subtree is hashed, the hashes are counted per host and per section (any directory in
the URL path), and recurring subtrees are removed. Frequency counts miss boilerplate that varies by
page, such as ads and reader comments, and the templates of single-page hosts. Elements that the
markup identifies as boilerplate are therefore also removed before the article element is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
)

from minutebook.llm.articles import Page
from minutebook.llm.batches import slice_batches, text_or_empty
from minutebook.llm.joins import salted_join
from minutebook.sinks.scratch import materialize, materialize_with_metrics

# Sentinel hash added to every page, so its count is the total page count of the host or section.
_ANY_PAGE = -1


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and fraction of a scope's distinct pages that must contain a subtree."""

    pages: int
    share: float


# Articles quote one another, so content inside an article needs a much higher template threshold.
AROUND_ARTICLE = RecurrenceThreshold(pages=3, share=0.02)
INSIDE_ARTICLE = RecurrenceThreshold(pages=3, share=0.8)
# A small directory may contain only a few revisions of one article, so sections need more pages.
IN_SECTION = RecurrenceThreshold(pages=5, share=0.8)


def extract_main_text(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE,
    inside: RecurrenceThreshold = INSIDE_ARTICLE,
    broadcast_bytes: int = 32 << 20,
    in_section: RecurrenceThreshold = IN_SECTION,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_templates`` (number removed).

    Text blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed. Host and section templates are each broadcast if they fit within
    ``broadcast_bytes``; otherwise a salted join distributes each key's pages across all tasks.

    Null or empty pages produce empty text. Pages without a parsable host have no template. There is
    one output row per input row, but duplicate pages are counted once. Extra columns are not read.
    """
    keyed_pages = _with_host(pages)
    all_templates = materialize(templates(pages, around, inside, in_section))
    host_templates = all_templates.where(_is_host()).withColumnRenamed("scope", "host")
    joined = _join_template_hashes(keyed_pages, host_templates, "host", broadcast_bytes)
    joined = _join_template_hashes(
        joined,
        _get_section_templates(keyed_pages, all_templates),
        "section",
        broadcast_bytes,
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts, counts, hashes_by_section = [], [], {}
            for row, (section, html) in enumerate(
                zip(batch["section"].to_pylist(), batch["text"])
            ):
                if section not in hashes_by_section:
                    section_hashes = _hash_set(batch["in_section"][row])
                    hashes_by_section[section] = [
                        _hash_set(batch[name][row]) | section_hashes
                        for name in ("around", "inside")
                    ]
                page = Page(html.as_py())
                counts.append(page.delete_templates(*hashes_by_section[section]))
                texts.append(page.main_text())
            ids = {"page_id": batch["page_id"], "url": batch["url"]}
            yield pa.record_batch(ids | {"text": texts, "n_templates": counts})

    texts = joined.mapInArrow(
        extract_batches, "page_id long, url string, text string, n_templates long"
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_templates")


def templates(
    pages: DataFrame,
    around: RecurrenceThreshold = AROUND_ARTICLE,
    inside: RecurrenceThreshold = INSIDE_ARTICLE,
    in_section: RecurrenceThreshold = IN_SECTION,
) -> DataFrame:
    """Return the subtree hashes to remove ``around`` and ``inside`` articles for each ``scope``.

    A scope is a host or a section such as ``host/en/news``. Sections use ``in_section`` for both
    lists. List length is bounded by the average subtree count per page divided by the threshold
    share.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            content_hashes, subtree_hashes = [], []
            for html in batch["text"].to_pylist():
                page = Page(html)
                content_hashes.append(page.content_hash())
                subtree_hashes.append([_ANY_PAGE, *page.subtree_hashes()])
            yield pa.record_batch(
                {
                    "section": batch["section"],
                    "content": content_hashes,
                    "subtrees": subtree_hashes,
                }
            )

    counts = materialize(
        _with_host(pages)
        .where(col("host").isNotNull())
        .select("section", "text")
        .mapInArrow(hash_batches, "section string, content long, subtrees array<long>")
        .withColumn("scope", _explode_scopes())
        .select("scope", "content", explode("subtrees").alias("subtree"))
        .groupBy("scope", "subtree")
        .agg(count_distinct("content").alias("pages"))
        .where(col("pages") >= min(around.pages, inside.pages, in_section.pages))
    )
    is_total = col("subtree") == _ANY_PAGE
    totals = counts.where(is_total).select("scope", col("pages").alias("all_pages"))

    def get_min_pages(threshold: RecurrenceThreshold) -> Column:
        return greatest(lit(threshold.pages), col("all_pages") * threshold.share)

    def collect_recurring(host_threshold: RecurrenceThreshold) -> Column:
        min_pages = when(_is_host(), get_min_pages(host_threshold)).otherwise(
            get_min_pages(in_section)
        )
        return collect_list(when(col("pages") >= min_pages, col("subtree")))

    return (
        salted_join(counts.where(~is_total), totals, "scope", spread_by="subtree")
        .groupBy("scope")
        .agg(
            collect_recurring(around).alias("around"),
            collect_recurring(inside).alias("inside"),
        )
    )


def _get_section_templates(
    keyed_pages: DataFrame, all_templates: DataFrame
) -> DataFrame:
    """Return template hashes for each ``section`` and its ancestors, excluding the host's."""

    def collect_hashes(condition: Column) -> Column:
        return flatten(collect_list(when(condition, col("inside"))))

    scopes = (
        keyed_pages.select("section").distinct().withColumn("scope", _explode_scopes())
    )
    return (
        salted_join(scopes, all_templates.drop("around"), "scope", spread_by="section")
        .groupBy("section")
        .agg(
            array_except(collect_hashes(~_is_host()), collect_hashes(_is_host())).alias(
                "in_section"
            )
        )
        .where(size("in_section") > 0)
    )


def _join_template_hashes(
    keyed_pages: DataFrame, hashes: DataFrame, key: str, broadcast_bytes: int
) -> DataFrame:
    row_bytes = octet_length(key) + 8 * sum(map(size, hashes.drop(key).columns))
    hashes, metrics = materialize_with_metrics(hashes, size=F.sum(row_bytes))
    if (metrics["size"] or 0) <= broadcast_bytes:
        return keyed_pages.join(broadcast(hashes), key, "left")
    return salted_join(keyed_pages, hashes, key, spread_by="page_id", how="left")


def _explode_scopes() -> Column:
    """Explode ``section`` into one row per path prefix, from the host to the section itself."""
    section = col("section")
    depths = sequence(lit(1), array_size(split(section, "/")))
    return explode(
        transform(
            depths, lambda n: call_function("substring_index", section, lit("/"), n)
        )
    )


def _is_host() -> Column:
    return ~col("scope").contains("/")


def _with_host(pages: DataFrame) -> DataFrame:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    host = nullif(lower(host), lit(""))
    # The last path segment identifies the page itself, with or without a trailing slash.
    parent_path = regexp_extract("url", r"^[^/]*//[^/?#]*+([^?#]*)/[^/?#]", 1)
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        host.alias("host"),
        concat(host, parent_path).alias("section"),
        text_or_empty("html").alias("text"),
    )


def _hash_set(hashes: pa.ListScalar) -> set[int]:
    return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()
