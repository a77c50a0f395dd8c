import re
from html import unescape

import pytest

from minutebook.llm import queries
from minutebook.llm.articles import Page
from minutebook.llm.site_templates import extract_main_text
from tests.llm.corpus import to_sorted_tuples, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ONE = prose(1, 40)
TWO = prose(2, 40)
OTHER = prose(3, 25)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"


def make_unmarked_page(text):
    """Build a page whose markup does not distinguish a long boilerplate notice from the article."""
    return f"<div><p>{prose('notice', 200)}</p></div><div><p>{text}</p><p>Share this</p></div>"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>Home</nav><article>{BODY}</article><footer>c</footer>",
        f"<main>{BODY}<aside>{OTHER}</aside><form>Mail <input></form><p hidden>x</p></main>",
        f'<article>{BODY}<section id="comments"><article><p>{OTHER}</p></article></section>',
        f'<form><div class="with-sidebar"><div>{BODY}</div><div class=sidebar>{OTHER}</div></form>',
        f"<div><a href=/a>Home</a></div><div>{BODY}</div><div><div><p>{OTHER}</p></div></div>",
        f"<div><h1>Title</h1></div><div><p>{ONE}<p>{TWO}</div><div>{OTHER}</div>",
        f"<table><tr><td><a href=/>Home</a><td><h1>Title</h1>{ONE}<br>{TWO}<tr><td>{OTHER}</table>",
        f"<article><header><h1>Title</h1></header><div>{ONE}</div><div>{TWO}</div>"
        "<div><a href=/1>Previous</a> <a href=/3>Next</a></div></article>",
        f"<body class=has-menu><ul><li><a href=/>Home</a></ul>{BODY}<div class=cookieNotice>OK",
        f"<div><header><h1>Title</h1></header><p>{ONE}<p>{TWO}</div>",
        "<div>" * 5000 + BODY,
    ],
    ids=range(11),
)
def test_extracts_article_across_layouts(html):
    assert Page(html).main_text() == f"Title\n{ONE}\n{TWO}"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a&amp;b &lt;i&gt;&#233;\n\t&nbsp;c<B>d</B> </p>", "a&b <i>é cd"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<p><b>open<br><p>next</i></span></div>", "open\nnext"),
        ('<p>1 < 2 <span class="ad">buy</span>holds<script>cut off', "1 < 2 holds"),
        (
            '<h2 id="related-work">A</h2><pre><span class="comment"># b</span></pre>',
            "A\n# b",
        ),
        ("<title>only a title</title>", ""),
        ("text" + '<a href="' * 50_000, "text"),
    ],
    ids=range(7),
)
def test_parses_html_leniently(html, text):
    assert Page(html).main_text() == text


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_subtrees_only_when_repeated_within_a_host(spark, broadcast_bytes):
    rows = [
        (n, f"https://A.example:8/{n}", make_unmarked_page(prose(n, 20)))
        for n in range(6)
    ]
    rows += [
        (n, "http://b.example/", make_unmarked_page("copied")) for n in range(6, 12)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    actual = sorted(
        extract_main_text(pages_df, broadcast_bytes=broadcast_bytes).collect()
    )
    assert [row.text for row in actual[:6]] == [prose(n, 20) for n in range(6)]
    assert [row.n_templates for row in actual] == [2] * 6 + [0] * 6
    assert all(prose("notice", 200) in row.text for row in actual[6:])


def test_keeps_paragraph_shared_by_only_some_articles(spark):
    texts = [[prose(n), *["Quoted often."] * (n % 2)] for n in range(12)]
    html_pages = ["<article><p>" + "<p>".join(lines) for lines in texts]
    pages_df = spark.createDataFrame(
        [(n, "//a.example", page) for n, page in enumerate(html_pages)], PAGES_SCHEMA
    )
    assert [
        row.text.split("\n") for row in sorted(extract_main_text(pages_df).collect())
    ] == texts


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_removes_section_boilerplate_only_within_that_section(spark, broadcast_bytes):
    notice_pages = [(f"en/{n}/story", "A notice.") for n in range(7)]
    notice_pages += [(f"fr/sport/{n}/?from=/a/b", "Un avis.") for n in range(5)]
    other_pages = [(f"fr/arts/{n}", prose(-n, 9)) for n in range(1, 7)] + [
        ("en/plain", OTHER)
    ]
    other_pages += [
        ("fr/arts/quote", "A notice."),
        *((f"edits/{n}", ONE) for n in range(3)),
    ]
    rows = [
        (n, f"https://a.example/{path}", f"<article><p>{prose(n)}<p>{last_paragraph}")
        for n, (path, last_paragraph) in enumerate(notice_pages + other_pages)
    ]
    actual_df = extract_main_text(
        spark.createDataFrame(rows, PAGES_SCHEMA), broadcast_bytes=broadcast_bytes
    )
    expected = [prose(n) for n in range(len(notice_pages))]
    expected += [
        f"{prose(n)}\n{last_paragraph}"
        for n, (_, last_paragraph) in enumerate(other_pages, len(notice_pages))
    ]
    assert [row.text for row in sorted(actual_df.collect())] == expected


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_text = prose("long", 40_000)
    rows = [
        (1, None, "<p>😀</p>"),
        (2, "no url", None),
        (None, "", ""),
        *[(3, "//x", long_text)] * 2,
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    ).drop("n_templates")
    texts = ["😀", "", "", long_text, long_text]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, corpus_dir):
    actual_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    for page in queries.table(spark, corpus_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        expected = [
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        ]
        assert actual_by_page_id[page.page_id].text == "\n".join(expected)
    assert any(row.n_templates for row in actual_by_page_id.values())
