import html
import re

import pytest

from tests.llm import support
from tillmark.errors import TillmarkError
from tillmark.llm import queries
from tillmark.llm.extraction import extract_main_text, fit_block_tree
from tillmark.llm.markup import parse_page
from tillmark.llm.page_examples import generate_example_pages

# A synthetic article and the boilerplate that surrounds it in the page layouts below.
LINES = [
    "Tides & moons",
    *(support.text_of(support.random_words(n, n)) for n in (60, 35)),
    "Yes.",
    "A last, short thought.",
]
ARTICLE = f"<h1>{html.escape(LINES[0])}</h1>" + "".join(
    f"<p>{line}</p>" for line in LINES[1:]
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/b'>Latest news</a></ul>"
COMMENT_HTML = f"<p>{support.text_of(support.random_words('remark', 45))}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE}</article><aside>{COMMENT_HTML}</aside></main>",
    f"<div class='cookieBanner'>{COMMENT_HTML}</div><div id='post'>{ARTICLE}</div><div id='comments'>{COMMENT_HTML * 30}</div>",
    f"<div>{LINKS}</div><div>Buy one today</div><div>{ARTICLE}</div><div><div>{COMMENT_HTML}</div></div><div>© Site</div>",
    f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table><p>All rights reserved",
    f"<body class='sidebar'><form><nav>{LINKS}</nav><div class='has-sidebar'><main>{ARTICLE}</main></div></form>",
    f"<article>{ARTICLE}<div class='ad'>{COMMENT_HTML}</div><section class='comments'><article>{COMMENT_HTML}</article></section>",
    f"<article>{ARTICLE}<form>{COMMENT_HTML}<button>Send</button></form></article><div>{COMMENT_HTML}</div><footer>{COMMENT_HTML}",
    f"<div>{LINKS}</div><div>{ARTICLE.replace('<p>', '<div><p>').replace('</p>', '</p></div>')}</div><div>© Site</div>",
    f"<div>{LINKS}</div><div>{ARTICLE.replace('</h1>', '</h1><div>')}</div></div><div>{LINKS}© Site</div>",
    f"<div>{LINKS}</div><div>{ARTICLE.replace('<p>', '').replace('</p>', '<br><br>')}</div><div>Buy one today</div>",
    ARTICLE,
]


def pages(spark, sources):
    return support.make_documents(spark, sources).toDF("page_id", "html")


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b>\n c&nbsp;&amp;lt;&#233;<P>next", ["ab c &lt;é", "next"]),
        (
            "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><svg/>yes",
            ["yes"],
        ),
        ("<p title='a>b'>1 < 2<br>still<br> <br>new</div></p>", ["1 < 2 still", "new"]),
        (
            "<div hidden><p>no</p></div><p style='display: none'>no<p>yes<script>cut short",
            ["yes"],
        ),
        ("text<a href='cut short", ["text"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(6),
)
def test_parse_page_splits_html_into_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


def test_extracts_article_from_handwritten_layouts(spark):
    rows = support.collect_by_id(extract_main_text(pages(spark, LAYOUTS)))
    assert {
        page_id: row.text.split("\n") for page_id, row in rows.items()
    } == dict.fromkeys(range(len(LAYOUTS)), LINES)


def test_accuracy_on_unseen_example_pages(spark):
    rows = extract_main_text(
        generate_example_pages(spark, 300, seed=1).withColumnRenamed("text", "truth")
    ).collect()
    pairs = [(set(row.text.split()), set(row.truth.split())) for row in rows]
    assert sum(len(pred & truth) for pred, truth in pairs) > 0.97 * sum(
        len(pred | truth) for pred, truth in pairs
    )


def test_long_and_deeply_nested_pages_are_not_truncated(spark):
    sources = [
        f"<article>{ARTICLE}{COMMENT_HTML * 5000}",
        "<div>" * 50_000 + ARTICLE + "</span></td>" * 50_000,
    ]
    rows = support.collect_by_id(extract_main_text(pages(spark, sources)))
    assert [len(rows[page_id].text.split("\n")) for page_id in (0, 1)] == [5005, 5]


def test_handles_edge_case_pages_duplicate_rows_and_conflicting_columns(spark):
    sources = [None, "", f"<nav>{LINKS}</nav>", (None, ARTICLE), (None, ARTICLE)]
    df = pages(spark, sources).selectExpr("*", "1 AS text")
    extracted_df = extract_main_text(support.with_conflicting_columns(df))
    assert (
        sorted(row.text for row in extracted_df.collect())
        == [""] * 3 + ["\n".join(LINES)] * 2
    )
    assert support.preserves_conflicting_columns(extracted_df)
    assert extract_main_text(df.limit(0)).isEmpty()
    with pytest.raises(TillmarkError, match="no text"):
        fit_block_tree(generate_example_pages(spark, 0))


def test_extracts_articles_from_crawl_without_shuffle(spark, folder):
    extracted_df = queries.main_texts(spark, folder)
    rows = support.collect_by_id(extracted_df)
    for page_id, url, source in queries.read_table(spark, folder, "pages").collect():
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", source, re.S)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert rows[page_id] == (page_id, url, text, len(text))
    assert "Exchange" not in support.get_physical_plan(extracted_df)
