"""Extract the main text of web pages by classifying a flat list of text blocks with a decision tree.

The method is from Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (WSDM 2010): a block is
classified by its word count and link density and those of its neighbours. A few markup features are added because
length alone cannot distinguish a short paragraph from an advert, or a reader's comment from the article. Python only
parses pages into blocks and their features; the tree is evaluated per row in the JVM, so there is no shuffle.
"""

from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from tillmark.errors import TillmarkError
from tillmark.llm.batches import batch_udf
from tillmark.llm.columns import nest_row, unnest_row, sanitize_utf8
from tillmark.llm.markup import (
    CONTENT_TAGS,
    BOILERPLATE_TAGS,
    Element,
    Page,
    parse_page,
)
from tillmark.llm.page_examples import generate_example_pages
from tillmark.llm.trees import sample_training_rows, tree_to_sql
from tillmark.operators.frames import persisted

MAX_TRAINING_PAGES = 5000

# A form or an element with a misleading class name is treated as a wrapper if it has at least this fraction of all words.
MIN_WRAPPER_FRACTION = 0.9

_SHALLOW_FEATURES = ("words", "link_density")
_MARKUP_FEATURES = (
    "is_title",
    "in_furniture",
    "in_content",
    "in_densest",
    "under_title",
    "has_content",
    "is_flat",
)
_BLOCKS_SCHEMA = f"array<struct<text: string, words: int, link_density: double, {': int, '.join(_MARKUP_FEATURES)}: int>>"

# SQL expressions for the features of ``block``, element ``i`` of ``blocks``. Missing neighbours' features default to 0.
FEATURES = (
    *(f"block.{name}" for name in _SHALLOW_FEATURES + _MARKUP_FEATURES),
    *(
        f"coalesce(get(blocks, i {sign} 1).{name}, 0)"
        for sign in "-+"
        for name in (*_SHALLOW_FEATURES, "in_densest")
    ),
)


def fit_block_tree(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES, max_depth: int = 8
) -> str:
    """Fit a decision tree on at most ``max_pages`` rows of ``html`` and its main ``text``, and return it as SQL.

    A block is labelled as main text if it equals a line of ``text``; if ``text`` is null, all blocks are negative.
    Raises ``TillmarkError`` if the pages contain no blocks.
    """
    pages = sample_training_rows(
        labelled_df.select("html", "text"), max_pages
    ).withColumn("blocks", _extract_text_blocks("html"))
    label_expr = (
        "double(array_contains(split(coalesce(text, ''), '\\n'), block.text)) AS label"
    )
    example_expr = f"struct(array({', '.join(FEATURES)}) AS x, {label_expr})"
    training_df = pages.selectExpr(
        f"inline(transform(blocks, (block, i) -> {example_expr}))"
    )
    with persisted(training_df):
        if not training_df.count():
            raise TillmarkError("the labelled pages have no text to learn from")
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=10, seed=0
        )
        return tree_to_sql(
            classifier.fit(training_df.withColumn("features", array_to_vector("x"))),
            FEATURES,
        )


@cache
def default_block_tree(spark: SparkSession) -> str:
    """Return the default tree, fitted on the built-in example pages and cached per session."""
    return fit_block_tree(generate_example_pages(spark))


def extract_main_text(
    pages: DataFrame, html: str = "html", tree: str | None = None
) -> DataFrame:
    """Add a ``text`` column with all blocks that the tree classifies as main text, one per line in page order.

    A page that is null, empty or has no main text yields an empty string. Each page is processed independently, so
    duplicate rows get identical results.
    """
    tree = tree or default_block_tree(pages.sparkSession)
    main_blocks = expr(f"filter(blocks, (block, i) -> {tree} > 0)")
    return unnest_row(
        nest_row(pages, blocks=_extract_text_blocks(html)),
        text=array_join(main_blocks["text"], "\n"),
    )


def _extract_text_blocks(html: str) -> Column:
    return batch_udf(_extract_block_features_batch, _BLOCKS_SCHEMA)(sanitize_utf8(html))


def _extract_block_features_batch(pages: pa.Array) -> list[list[tuple]]:
    return [
        _extract_block_features(parse_page(html or "")) for html in pages.to_pylist()
    ]


def _extract_block_features(page: Page) -> list[tuple]:
    wrappers = _find_wrappers(page)
    boilerplate = _with_descendants(
        page, {elem for elem in page.elements if elem.mark == "furniture"} - wrappers
    )
    content = _with_descendants(
        page, {elem for elem in page.elements if elem.mark == "content"} - boilerplate
    )
    densest = _find_densest_element(page, boilerplate, content)
    blocks_under_title = _find_blocks_under_title(page, densest)
    has_menu = any(
        2 * block.link_words > block.words
        for block in page.blocks
        if block.element not in boilerplate
    )
    is_flat = len(densest.blocks) == len(page.blocks) and has_menu and not content
    return [
        (
            block.text,
            block.words,
            block.link_words / block.words,
            int(block.element.tag == "h1"),
            int(block.element in boilerplate),
            int(block.element in content),
            int(idx in densest.blocks),
            int(idx in blocks_under_title),
            int(bool(content)),
            int(is_flat),
        )
        for idx, block in enumerate(page.blocks)
    ]


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _find_wrappers(page: Page) -> set[Element]:
    """Find elements that may look like boilerplate but wrap nearly the whole page, its ``main`` or a titled article."""
    cum_words = [0, *accumulate(block.words for block in page.blocks)]
    cum_titles = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    candidates = set()
    for element in reversed(page.elements):
        start = element.first_block
        end = element.end_block
        is_article = element.tag == "main" or (
            element.tag in CONTENT_TAGS and cum_titles[end] > cum_titles[start]
        )
        wraps_page = (
            end - start > 1
            and cum_words[end] - cum_words[start]
            >= MIN_WRAPPER_FRACTION * cum_words[-1]
            and not cum_titles[start]
        )
        if element in candidates or is_article or wraps_page:
            candidates |= {element, element.parent}
    return {
        element
        for element in candidates - {None}
        if element.tag == "form" or element.tag not in BOILERPLATE_TAGS
    }


def _find_densest_element(
    page: Page, boilerplate: set[Element], content: set[Element]
) -> Element:
    """Return the element whose own paragraphs have the most non-link words, or its enclosing ``article`` if any.

    Words are weighted 4x in elements marked as content and 2x in a container with a title. Ties go to the first element.
    """
    scores, titled_containers = Counter(), set()
    for block in page.blocks:
        if (container := block.element) not in boilerplate:
            while (
                len(container.blocks) == 1
                and container.parent
                and container.mark != "content"
            ):
                container = container.parent
            scores[container] += (block.words - block.link_words) * (
                4 if block.element in content else 1
            )
            titled_containers |= {container} if block.element.tag == "h1" else set()
    densest = max(
        scores,
        key=lambda container: scores[container]
        * (1 + (container in titled_containers)),
        default=page.elements[0],
    )
    ancestor = densest
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or densest


def _find_blocks_under_title(page: Page, densest: Element) -> range:
    """Return the block range from the densest element's title to the end of their common ancestor (empty if no title)."""
    title_indices = [
        idx for idx in range(densest.end_block) if page.blocks[idx].element.tag == "h1"
    ]
    if not title_indices:
        return range(0)
    title_idx = next(
        (idx for idx in title_indices if idx in densest.blocks), title_indices[-1]
    )
    ancestor = densest
    while title_idx not in ancestor.blocks:
        ancestor = ancestor.parent
    return range(title_idx, ancestor.end_block)
