"""Single-pass HTML parser that extracts the title, links, and visible text as a flat list of blocks.

Like a browser, it tolerates malformed markup such as unclosed and unmatched tags. It runs in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Block-level elements, which delimit text blocks. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not rendered as text.
NON_RENDERED_TAGS = (
    "iframe noscript script select style svg template textarea title".split()
)

# Tags, and keywords in class, id or role attributes, that identify boilerplate and main content.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {"p": BLOCK_TAGS - {"button"}, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in NON_RENDERED_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes such as has-sidebar or category-social don't describe the element's own role.
_MODIFIER_CLASS_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first_block`` to ``end_block`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first_block: int
    mark: str | None = None
    hidden: bool = False
    end_block: int = 0

    @property
    def blocks(self) -> range:
        return range(self.first_block, self.end_block)


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    words: int
    link_words: int
    element: Element


@dataclass
class Page:
    title: str | None = None
    links: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into a page, in document order. A single ``<br>`` is whitespace; two in a row end a block."""
    return _PageParser().read(html)


class _PageParser:
    def __init__(self):
        self._current = Element("", None, 0)
        self._page = Page(elements=[self._current])
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_words = 0
        self._link_holder: Element | None = None
        self._after_break = False

    def read(self, html: str) -> Page:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            closing, tag, attributes = match.groups("")
            tag, position = tag.lower(), match.end()
            if closing:
                self._end(tag)
            elif tag in _END_TAGS and not attributes.endswith("/"):
                end_match = _END_TAGS[tag].search(html, position)
                if tag == "title" and self._page.title is None:
                    self._page.title = " ".join(
                        _unescape_html(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            else:
                self._start(tag, attributes)
        self._text(html[position:])
        self._finish_block()
        while self._current:
            self._close()
        return self._page

    def _text(self, raw: str) -> None:
        self._parts.append(text := _unescape_html(raw))
        self._after_break = self._after_break and text.isspace()
        if self._link_holder:
            self._link_words += len(text.split())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._close()
            if tag != "hr":
                label, hidden = _classify_element(tag, attributes)
                hidden = hidden or self._current.hidden
                self._current = Element(
                    tag, self._current, len(self._page.blocks), label, hidden
                )
                self._page.elements.append(self._current)
                self._open_tags[tag] += 1
        elif tag == "a":
            href = _parse_attributes(attributes).get("href")
            self._link_holder = None if href is None else self._current
            if href:
                self._page.links.append(_unescape_html(href))
        elif tag == "br":
            if self._after_break:
                self._finish_block()
            self._parts.append(" ")
            self._after_break = True

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        elif tag in BLOCK_TAGS:
            self._finish_block()
            target_depth = self._open_tags[tag] - 1
            while 0 <= target_depth < self._open_tags[tag]:
                self._close()

    def _close(self) -> None:
        if self._link_holder is self._current:
            self._link_holder = None
        self._current.end_block = len(self._page.blocks)
        self._open_tags[self._current.tag] -= 1
        self._current = self._current.parent

    def _finish_block(self) -> None:
        if self._parts:
            if (words := "".join(self._parts).split()) and not self._current.hidden:
                block = Block(
                    " ".join(words),
                    len(words),
                    min(self._link_words, len(words)),
                    self._current,
                )
                self._page.blocks.append(block)
            self._parts, self._link_words = [], 0


def _unescape_html(raw: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


@lru_cache(maxsize=4096)
def _classify_element(tag: str, source: str) -> tuple[str | None, bool]:
    """Return the element's label (``furniture`` for boilerplate, ``content``, or None) and whether it is hidden."""
    attributes = _parse_attributes(source)
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    if tag in ("html", "body"):
        return None, False
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS_NAME.sub("", names))
    }
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return "furniture", hidden
    return "content" if tag in CONTENT_TAGS or words & CONTENT_WORDS else None, hidden
