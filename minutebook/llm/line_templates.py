"""Drop lines that recur across documents, including lines that differ only in variable fields.

Templates are mined with a fixed-depth parse tree, as in log parsing: the first level is a line's
token count and the following levels are its leading tokens. Within a leaf, a position where few
lines share a token is a variable field. The tree is implicit: a line's path is its grouping key and
templates are derived from aggregated counts, so no leaf has to fit in a single task and the result
is independent of line order.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_size,
    array_sort,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from minutebook.llm.batches import slice_batches, encode_utf8
from minutebook.llm.joins import to_keyed_rows, to_keyed_texts, salted_join
from minutebook.sinks.scratch import materialize, materialize_with_metrics

WILDCARD = "<*>"

# Tokens containing a digit, an email address or a URL are variable fields at any position.
_VARIABLE_FIELD_PATTERN = re.compile(rb"[0-9@]|://")
_VARIABLE_FIELD_CHARS = b"0123456789@/"
_PREFILTER_WORDS = 1 << 20
_PARSED_LINE_TYPE = pa.struct(
    {
        "row": pa.int32(),
        "line_no": pa.int32(),
        "leaf": pa.int64(),
        "is_long": pa.bool_(),
        "shape": pa.string(),
    }
)


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parse tree settings and frequency thresholds for recurring templates.

    ``leading_tokens``: number of tree levels below the token count.
    ``min_texts``: minimum distinct texts for a template to be recurring. Duplicates count once.
    ``constant_share``: fraction of a leaf's lines that must share a token at a position for it to
    count as constant.
    ``similarity``: fraction of a line's tokens that must be constant to wildcard the rest.
    ``short_tokens``: maximum token count of a short line, which may repeat by chance.
    ``min_texts_if_long``: number of distinct texts that is sufficient for longer lines.
    """

    leading_tokens: int = 2
    min_texts: int = 5
    constant_share: float = 0.2
    similarity: float = 0.6
    short_tokens: int = 50
    min_texts_if_long: int = 2


def drop_recurring_lines(
    documents_df: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching a recurring template from ``text`` and add ``n_dropped_lines``.

    With ``keep_first``, each template is retained in the text with the smallest id that contains
    it, so no passage is removed from the corpus entirely. Identical texts always stay identical.

    Lines are split on line feeds. Blank lines are preserved, a null text stays null, and a text
    with all its lines dropped becomes empty. Every row is returned, including duplicates and rows
    with a null id. Other columns pass through, but an existing ``n_dropped_lines`` is overwritten.
    """
    recurring_df = find_recurring_lines(documents_df, tree)
    dropped_lines_df = (
        (recurring_df.where(~col("in_first_text")) if keep_first else recurring_df)
        .groupBy("row_key")
        .agg(sort_array(collect_set("line_no")).alias("gone"))
    )
    # Rebuild the text from the slices between dropped lines.
    cleaned_text = expr(r"""
        transform(array(split(row.text, '\n')), lines -> array_join(flatten(zip_with(
            concat(array(-1), gone),
            concat(gone, array(size(lines))),
            (previous, following) -> slice(lines, previous + 2, following - previous - 1)
        )), '\n'))[0]
    """)
    updated_row = (
        col("row")
        .withField(
            "text", when(col("gone").isNull(), col("row.text")).otherwise(cleaned_text)
        )
        .withField("n_dropped_lines", coalesce(array_size("gone"), lit(0)))
    )
    joined_df = to_keyed_rows(documents_df).join(dropped_lines_df, "row_key", "left")
    return joined_df.select(updated_row.alias("row")).select("row.*")


def find_recurring_lines(
    documents_df: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return one row per line that matches a recurring template.

    The columns are ``row_key``, a zero-based ``line_no``, ``template_id`` and ``in_first_text``,
    which is true if the text equals that of the smallest id containing the template.
    """
    texts_df = to_keyed_texts(documents_df)
    leaves_df = materialize(
        _parse_lines(texts_df, tree)
        .groupBy("leaf")
        .agg(
            count_distinct("text_hash").alias("texts"),
            bool_or("is_long").alias("is_long"),
        )
        .where(_meets_min_frequency(col("texts"), col("is_long"), tree))
    )
    lines_df = materialize(_parse_lines(texts_df, tree, _build_prefilter(leaves_df)))
    shapes_df = lines_df.groupBy("leaf", "shape").agg(
        count_distinct("text_hash").alias("texts")
    )
    templates_df = _assign_templates(materialize(shapes_df), leaves_df, tree).select(
        xxhash64("shape").alias("shape_id"),
        xxhash64("template").alias("template_id"),
        (col("template") != col("shape")).alias("generalised"),
    )
    occurrences_df = lines_df.select(
        "doc_id", "text_hash", "line_no", "is_long", xxhash64("shape").alias("shape_id")
    )
    matches_df = materialize(
        salted_join(occurrences_df, templates_df, "shape_id", spread_by="doc_id")
    )

    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash")
    # Only recurring tokens can be constant, so a rare variant of a frequent line is recurring too.
    is_recurring = _meets_min_frequency(count("*"), bool_or("is_long"), tree) | bool_or(
        "generalised"
    )
    recurring_df = (
        matches_df.groupBy("template_id", "is_long", "text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"), bool_or("generalised").alias("generalised")
        )
        .groupBy("template_id")
        .agg(
            is_recurring.alias("recurs"),
            F.min(sort_key)["text_hash"].alias("first_text"),
        )
        .where("recurs")
    )
    return salted_join(
        matches_df, recurring_df, "template_id", spread_by="doc_id"
    ).select(
        struct("doc_id", "text_hash").alias("row_key"),
        "line_no",
        "template_id",
        (col("text_hash") == col("first_text")).alias("in_first_text"),
    )


def _meets_min_frequency(
    text_count: Column, is_long: Column, tree: TemplateTreeConfig
) -> Column:
    return (text_count >= tree.min_texts) | (
        is_long & (text_count >= tree.min_texts_if_long)
    )


def _parse_lines(
    texts_df: DataFrame, tree: TemplateTreeConfig, prefilter: np.ndarray | None = None
) -> DataFrame:
    """Compute ``leaf`` and ``is_long`` for each non-blank line.

    With a ``prefilter``, return only the lines that pass it and also populate ``shape``, the line
    with its variable fields masked.
    """
    broadcast_prefilter = texts_df.sparkSession.sparkContext.broadcast(prefilter)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = broadcast_prefilter.value
        for batch in slice_batches(batches):
            records = []
            for row_index, text in enumerate(encode_utf8(batch["text"])):
                for line_no, line in enumerate(text.split(b"\n")):
                    if tokens := _tokenize_line(line):
                        prefix = b" ".join(tokens[: tree.leading_tokens])
                        leaf = xxh3_64_intdigest(prefix, seed=len(tokens)) >> 1
                        is_long = len(tokens) > tree.short_tokens
                        if bitmap is None:
                            records.append((row_index, line_no, leaf, is_long, None))
                        elif (
                            bitmap.item((leaf >> 6) % _PREFILTER_WORDS) >> leaf % 64 & 1
                        ):
                            records.append(
                                (row_index, line_no, leaf, is_long, b" ".join(tokens))
                            )
            row_indices, *line_cols = pa.array(records, _PARSED_LINE_TYPE).flatten()
            key_cols = [
                batch["doc_id"].take(row_indices),
                batch["text_hash"].take(row_indices),
            ]
            yield pa.record_batch(
                [*key_cols, *line_cols],
                ["doc_id", "text_hash", *_PARSED_LINE_TYPE.names[1:]],
            )

    schema = "doc_id long, text_hash long, line_no int, leaf long, is_long boolean, shape string"
    return texts_df.mapInArrow(parse_batches, schema)


def _tokenize_line(line: bytes) -> list[bytes]:
    """Split a line into tokens and mask obvious variable fields.

    Data rows, where more than two thirds of the tokens would be masked, are left unmasked.
    """
    tokens = line.split()
    if len(line.translate(None, _VARIABLE_FIELD_CHARS)) == len(line):
        return tokens
    masked = [
        WILDCARD.encode() if _VARIABLE_FIELD_PATTERN.search(token) else token
        for token in tokens
    ]
    return masked if 3 * masked.count(WILDCARD.encode()) <= 2 * len(tokens) else tokens


def _assign_templates(
    shapes_df: DataFrame, leaves_df: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Assign each shape a ``template``: its constant tokens if there are enough, else the shape.

    Unrelated lines in a leaf can push a template below ``constant_share``, so unmatched shapes are
    recounted on their own. Each iteration shrinks or splits every unresolved leaf.
    """
    shapes_df = shapes_df.withColumn("depth", lit(tree.leading_tokens))
    resolved_dfs = []
    is_unresolved = col("template").isNull() & col("branch").isNotNull()
    while True:
        results_df, metrics = materialize_with_metrics(
            _match_templates(shapes_df, leaves_df, tree), open=count_if(is_unresolved)
        )
        template = coalesce("template", "shape").alias("template")
        resolved_dfs.append(results_df.where(~is_unresolved).select("shape", template))
        if not metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        shapes_df = materialize(
            _regroup_unmatched(results_df.where(is_unresolved), results_df, tree)
        )
        leaves_df = shapes_df.groupBy("leaf").agg(F.sum("texts").alias("texts"))


def _match_templates(
    shapes_df: DataFrame, leaves_df: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Count tokens per position and add a nullable ``template`` and ``branch`` to each shape.

    ``depth`` tokens match by construction, so at least two more must be constant. ``branch``
    identifies the shape's token at the split position, where most but not all of the leaf's lines
    share a token. It is null if ``constant_share`` excludes no recurring token, or if too few
    tokens recur to form a template.
    """
    min_support = greatest(col("texts") * tree.constant_share, lit(tree.min_texts))
    thresholds_df = leaves_df.where(col("texts") >= tree.min_texts).select(
        "leaf", min_support.alias("needed")
    )
    tokens = split("shape", " ")
    is_recurring = col("texts") >= tree.min_texts
    is_constant = col("texts") >= col("needed")
    tokens_by_position = array_sort(collect_list(struct("place", "tokens")))
    is_split_candidate = is_recurring & (col("choices") > 1)
    constants_df = (
        salted_join(shapes_df, thresholds_df, "leaf", spread_by="shape")
        .select("leaf", "needed", "texts", posexplode(tokens).alias("place", "token"))
        .groupBy("leaf", "place", "token")
        .agg(F.sum("texts").alias("texts"), F.max("needed").alias("needed"))
        .groupBy("leaf", "place")
        .agg(
            collect_list(when(is_constant, col("token"))).alias("tokens"),
            bool_or(is_recurring & ~is_constant).alias("hides"),
            count("*").alias("choices"),
            F.max("texts").alias("texts"),
        )
        .groupBy("leaf")
        .agg(
            tokens_by_position["tokens"].alias("constants"),
            bool_or("hides").alias("hides"),
            count_if(is_recurring).alias("recurring"),
            F.max(when(is_split_candidate, struct("texts", "place")))["place"].alias(
                "fork"
            ),
        )
    )
    constant_tokens = zip_with(
        tokens,
        "constants",
        lambda token, constants: when(array_contains(constants, token), token),
    )
    min_constants = greatest(size("kept") * tree.similarity, col("depth") + 2)
    generalised_shape = array_join("kept", " ", WILDCARD)
    template = when(size(array_compact("kept")) >= min_constants, generalised_shape)
    needs_recount = col("hides") & (col("recurring") >= min_constants)
    branch = when(needs_recount, xxhash64("leaf", "fork", get(tokens, "fork")))
    return (
        salted_join(shapes_df, constants_df, "leaf", spread_by="shape", how="left")
        .withColumn("kept", constant_tokens)
        .select(*shapes_df.columns, template.alias("template"), branch.alias("branch"))
    )


def _regroup_unmatched(
    unmatched_df: DataFrame, results_df: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Regroup shapes for the next iteration, splitting leaves with no template by branch.

    Infrequent branches stay in the original leaf, since their token may be a variable field.
    """
    matched_leaves_df = (
        results_df.dropna(subset=["template", "branch"]).select("leaf").distinct()
    )
    branches_df = (
        unmatched_df.groupBy("leaf", "branch")
        .agg((F.sum("texts") >= tree.min_texts).alias("splits"))
        .where("splits")
        .join(matched_leaves_df, "leaf", "left_anti")
        .drop("leaf")
    )
    should_split = col("splits").isNotNull()
    return salted_join(
        unmatched_df, branches_df, "branch", spread_by="shape", how="left"
    ).select(
        when(should_split, col("branch")).otherwise(col("leaf")).alias("leaf"),
        "shape",
        "texts",
        (col("depth") + should_split.cast("int")).alias("depth"),
    )


def _build_prefilter(leaves_df: DataFrame) -> np.ndarray:
    """Build an 8 MB bitmap of the given leaves, with no false negatives and few false positives.

    This is only an optimisation that filters out most lines before the shuffle. Lines that pass
    are still checked exactly.
    """
    bit_mask = expr("shiftleft(1L, int(leaf % 64))")
    leaves_by_word = leaves_df.groupBy(
        (shiftright("leaf", 6) % _PREFILTER_WORDS).alias("word")
    )
    nonzero_words = leaves_by_word.agg(bit_or(bit_mask).alias("bits")).toArrow()
    bitmap = np.zeros(_PREFILTER_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap
