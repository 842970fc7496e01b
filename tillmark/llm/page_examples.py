"""A small synthetic dataset for training the block decision tree when no annotated web pages are available.

Each page surrounds an article with typical boilerplate, in one of four markup styles: semantic tags, descriptive class
names, bare ``div`` elements, or no grouping at all. The words are placeholders, since the tree sees only word counts.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.frames import from_records

_STYLES = {"semantic": 3, "classes": 3, "bare": 3, "flat": 1}


def generate_example_pages(
    spark: SparkSession, count: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages, each with its ``html`` and its main content as ``text``."""
    rng = random.Random(seed)
    return from_records(
        spark,
        (_PageGenerator(rng).page() for _ in range(count)),
        "html string, text string",
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(list(_STYLES), list(_STYLES.values()))[0]
        self._is_marked = self._style in ("semantic", "classes")
        self._clutter = rng.choice((0, 0.3, 0.6, 0.6, 0.9))
        self._main_text: list[str] = []
        self._words_used = 0

    def page(self) -> dict[str, str]:
        header = self._some(self._notice, self._masthead, self._menu, self._advert)
        aside_builders = (
            ()
            if self._style == "flat"
            else (self._comments, self._sidebar, self._advert)
        )
        body = self._article() + self._some(*aside_builders, self._form)
        if self._style == "flat":
            header += self._menu()
        elif self._chance.random() < 0.3:
            body = self._region("main", "main", body)
        html = f"<html><body>{header}{body}{self._some(self._footer, self._notice)}</body></html>"
        return {"html": html, "text": "\n".join(self._main_text)}

    def _article(self) -> str:
        parts = [self._main("h1", 1, 14)] if self._chance.random() < 0.9 else []
        if parts and self._chance.random() < 0.3:
            parts = [self._region("header", "entry-header", parts[0])]
        sections = [self._section() for _ in range(self._chance.choice((1, 1, 2, 3)))]
        if self._chance.random() < 0.3:
            sections = [
                self._region("section", "part", section) for section in sections
            ]
        parts += sections
        if self._chance.random() < 0.2:
            parts.append(self._region("div", "share", self._links(1, 2)))
        return self._region("article", "post", "".join(parts), always_marked=True)

    def _section(self) -> str:
        builder_weights = {
            lambda: self._main("p", 15, 150): 10,
            lambda: self._main("p", 1, 14): 4,
            lambda: self._main("h2", 1, 8): 2,
            lambda: f"<ul>{''.join(self._main('li', 1, 20) for _ in range(3))}</ul>": 1,
            lambda: f"<blockquote>{self._main('p', 5, 60)}</blockquote>": 1,
            lambda: self._region("div", "related", self._links(3, 9)): 0.3,
            self._advert: 0.5 * self._is_marked,
        }
        builders = self._chance.choices(
            list(builder_weights),
            list(builder_weights.values()),
            k=self._chance.randint(0, 7),
        )
        return self._main("p", 1, 120) + "".join(build() for build in builders)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a main-content block and record its text. Up to half of its words may be link text."""
        words = self._words(min_words, max_words).split()
        self._main_text.append(" ".join(words))
        n_link_words = (
            self._chance.randint(0, min(len(words) // 2, 8))
            if self._chance.random() < 0.25
            else 0
        )
        return f"<{tag}><a href='/'>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}</{tag}>"

    def _masthead(self) -> str:
        tag = self._chance.choice(("h1", "div", "div"))
        return self._region(
            "header",
            "masthead",
            f"<{tag}>{self._words(1, 4)}</{tag}><p>{self._words(2, 9)}</p>",
        )

    def _menu(self) -> str:
        return self._region("nav", "menu", self._links(1, 3))

    def _notice(self) -> str:
        return self._region(
            "div",
            "cookie-notice",
            f"<p>{self._words(8, 45)} <a href='/'>{self._words(1, 3)}</a></p>",
        )

    def _advert(self) -> str:
        link = self._chance.choice(("", f" <a href='/'>{self._words(1, 8)}</a>"))
        return self._region("div", "ad", self._words(1, 25) + link)

    def _sidebar(self) -> str:
        blurb = self._chance.choice(("", f"<p>{self._words(10, 50)}</p>"))
        return self._region(
            "aside",
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{blurb}{self._links(2, 10)}",
        )

    def _comments(self) -> str:
        comments = (
            f"<div><p><a href='/'>{self._words(1, 2)}</a> {self._words(1, 4)}</p><p>{self._words(3, 70)}</p></div>"
            for _ in range(self._chance.randint(1, 5))
        )
        return self._region(
            "section", "comments", f"<h3>{self._words(1, 3)}</h3>{''.join(comments)}"
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 25)}</p><input><button>{self._words(1, 2)}</button></form>"

    def _footer(self) -> str:
        return self._region(
            "footer",
            "footer",
            self._chance.choice(("", self._links(1, 2))) + self._words(3, 40),
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._words(min_words, max_words)}</a>"
            for _ in range(self._chance.randint(2, 7))
        ]
        return self._chance.choice(
            (
                f"<ul><li>{'</li><li>'.join(links)}</li></ul>",
                f"<p>{' | '.join(links)}</p>",
            )
        )

    def _region(
        self, tag: str, class_name: str, inner_html: str, always_marked: bool = False
    ) -> str:
        """Wrap a region in the page's markup style. Even well-structured pages use a bare ``div`` for a few regions."""
        if self._style == "flat":
            return f"<hr>{inner_html}<hr>"
        if self._style == "bare" or (
            not always_marked and self._chance.random() < 0.15
        ):
            return f"<div>{inner_html}</div>"
        tag = tag if self._style == "semantic" else "div"
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _some(self, *builders) -> str:
        return "".join(
            build() for build in builders if self._chance.random() < self._clutter
        )

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._words_used
        self._words_used += self._chance.randint(min_words, max_words)
        return " ".join(f"w{i}" for i in range(start, self._words_used))
