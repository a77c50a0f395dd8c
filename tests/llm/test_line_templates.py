from itertools import product

from minutebook.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
)

NAMES = "Ada Bo Cy Di Ed Flo Gus Hal".split()


def clean_texts(spark, texts, **options):
    rows = drop_recurring_lines(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return [row.text for row in sorted(rows)]


def test_removes_only_template_lines_regardless_of_field_values(spark):
    bodies = [
        f"{prose(n)}\r\n\n{n} {7 * n} {n + 3}\nIt is {prose(n, 5)}" for n in range(8)
    ]
    texts = [
        f"Page {n} of 12\nPosted by {name} in the news section\n{text}\n{prose('shared', 60)}"
        for n, (name, text) in enumerate(zip(NAMES, bodies))
    ]
    assert clean_texts(spark, texts) == bodies


def test_removes_two_templates_in_same_leaf_and_keeps_dissimilar_line(spark):
    texts = [f"Log entry user {name} has signed in" for name in NAMES]
    texts += [f"Log entry disk is full on {name}" for name in NAMES]
    assert clean_texts(spark, [*texts, "Log entry writing is a fine art"]) == [
        *[""] * 16,
        "Log entry writing is a fine art",
    ]


def test_detects_infrequent_template_in_same_leaf_as_frequent_line(spark):
    lines = ["Log entry user admin has signed in"] * 200 + [
        "Log entry a job was run again"
    ] * 40
    lines += [f"Log entry disk is full on {name}" for name in NAMES]
    texts = [f"{line}\n{prose(n)}" for n, line in enumerate(lines)]
    dissimilar_line = "Log entry writing is a fine art"
    assert clean_texts(spark, [*texts, dissimilar_line]) == [
        *map(prose, range(len(lines))),
        dissimilar_line,
    ]


def test_detects_templates_when_none_in_leaf_reaches_share_threshold(spark):
    stems = ["".join(letters) for letters in product("abc", "defg")]
    texts = [
        f"Log entry {stem}s {stem}ed {stem}ly {stem}ing {name}{stem}"
        for stem in stems
        for name in NAMES
    ]
    dissimilar_lines = [f"Log entry {prose(n, 5)}" for n in range(60)]
    assert (
        clean_texts(spark, texts + dissimilar_lines)
        == [""] * len(texts) + dissimilar_lines
    )


def test_removes_rare_variant_of_recurring_line(spark):
    names = ["admin"] * 9 + ["Ada"]
    texts = [
        f"Posted by {name} in the news\n{prose(n)}" for n, name in enumerate(names)
    ]
    assert clean_texts(spark, texts) == [prose(n) for n in range(10)]


def test_recurrence_threshold_counts_only_distinct_texts(spark):
    texts = [f"{prose(n)}\nseen in three" for n in range(3)]
    texts += [f"{prose(n)}\nseen in two\nseen in two" for n in (3, 4)] + [
        prose("copy")
    ] * 9
    expected = [prose(n) for n in range(3)] + texts[3:]
    assert clean_texts(spark, texts, tree=TemplateTreeConfig(min_texts=3)) == expected


def test_removes_lines_over_fifty_words_shared_by_two_distinct_texts(spark):
    shared_lines = (
        [prose("two", 51)] * 2 + [prose("four", 80)] * 4 + [prose("short", 50)] * 4
    )
    texts = [f"{prose(n)}\n{line}" for n, line in enumerate(shared_lines)] + [
        prose("copy")
    ] * 3
    texts += [f"Same start {prose(n, 60)}" for n in range(2)]
    expected = [*map(prose, range(6)), *texts[6:]]
    assert clean_texts(spark, texts) == expected
    expected[0], expected[2] = texts[0], texts[2]
    assert clean_texts(spark, texts, keep_first=True) == expected


def test_keep_first_preserves_template_in_first_text_and_its_duplicates(spark):
    texts = [f"All rights reserved.\n{prose(n % 6)}" for n in range(7)]
    expected = [texts[0], *map(prose, range(1, 6)), texts[0]]
    assert clean_texts(spark, texts, keep_first=True) == expected


def test_preserves_columns_and_removes_only_recurring_lines_for_edge_case_rows(spark):
    input_rows = [
        (doc_id, text and f"Sign up\n{text}\nSign up")
        for doc_id, text in make_edge_case_rows()
    ]
    documents = make_documents_df(spark, input_rows, clashing=True)
    result = drop_recurring_lines(documents)
    assert result.columns == [*documents.columns, "n_dropped_lines"]
    expected = [
        (doc_id, text, "mine", 2 if text else 0)
        for doc_id, text in make_edge_case_rows()
    ]
    actual = result.select("doc_id", "text", "gone", "n_dropped_lines").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert clean_texts(spark, []) == []
