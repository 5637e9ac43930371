"""Build training data for the block labeller without manual annotation.

Pages that wrap their article in ``<article>`` or ``<main>`` are labelled from that markup. These cover only some
layouts, so their text is also reused in synthetic pages built from landmarks, named ``<div>`` elements or unnamed
ones, with adverts, forms and comments around and inside the article.
"""

import random
import string
from html import escape
from typing import NamedTuple

from tillhouse.llm.html_blocks import (
    CONTENT_NAMES,
    REGION_NAMES,
    Block,
    page_blocks,
    encode_path_bitmask,
)

_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_ARTICLE, _MAIN, _HEADLINE = (
    encode_path_bitmask([tag]) for tag in ("<article>", "<main>", "<h1>")
)
_HEADER_MASK = encode_path_bitmask(["<header>", "header"])
_BOILERPLATE_MASK = encode_path_bitmask(
    [*(f"<{tag}>" for tag in _LANDMARK_TAGS.values()), *sum(REGION_NAMES.values(), [])]
)

# Synthetic examples of typical boilerplate text, by region type.
_BOILERPLATE_PHRASES = {
    "header": ["Sign in", "Skip to content", "News you can trust"],
    "footer": [
        "© 2020 All rights reserved.",
        "Privacy policy | Terms of use | Contact",
        "Powered by our platform",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
        "Accept all cookies",
    ],
    "advert": ["Advertisement", "Sponsored content", "Buy now and save 50%!"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search this site"],
}

_REGIONS_BEFORE_ARTICLE = [
    "notice",
    "header",
    "menu",
    "advert",
    "form",
    "sidebar",
    "links",
]
_REGIONS_WITHIN_ARTICLE = ["advert", "advert", "links", "sidebar", "form", "notice"]
_REGIONS_AFTER_ARTICLE = [
    "links",
    "comments",
    "advert",
    "sidebar",
    "form",
    "menu",
    "notice",
]


class LabelledPage(NamedTuple):
    """A page's blocks in document order, each labelled as main text or boilerplate."""

    blocks: list[Block]
    is_main: list[bool]


def label_by_landmarks(blocks: list[Block]) -> LabelledPage | None:
    """Label blocks from the page's landmark tags, or return ``None`` if they identify no article."""
    for landmark in (_ARTICLE, _MAIN):
        paths = (
            block.path & ~_HEADER_MASK if block.path & _HEADLINE else block.path
            for block in blocks
        )
        is_main = [
            bool(path & landmark) and not path & _BOILERPLATE_MASK for path in paths
        ]
        if any(is_main):
            return LabelledPage(blocks, is_main)
    return None


class SyntheticPageGenerator:
    """Generates labelled pages from sample text. Main text is tagged with a sentinel that is stripped after parsing."""

    _MARK = "\ue000"

    def __init__(self, texts: list[str], seed: int):
        self._prose = [
            words for text in texts if (words := text.replace(self._MARK, "").split())
        ] or [["text"]]
        self._random = random.Random(seed)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _words(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choice(self._prose)[
                    : self._random.randint(min_words, max_words)
                ]
            )
        )

    def _element(self, tag: str, inner_html: str, class_name: str = "") -> str:
        random_class = (
            "".join(self._random.choices(string.ascii_lowercase, k=5))
            if self._chance(0.3)
            else ""
        )
        return (
            f'<{tag} class="{class_name} {random_class}">{inner_html}</{tag}>'
            if class_name or random_class
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _links(self, max_words: int) -> str:
        links = [f"<a>{self._words(1, max_words)}</a>" for _ in self._times(1, 6)]
        if self._chance(0.6):
            return f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._random.choice([" ", " | ", "<br>"]).join(links)

    def _comment(self) -> str:
        author = self._element(
            self._random.choice(["div", "h4", "b"]), self._words(1, 3)
        ) * self._chance(0.6)
        paragraph_tag = self._random.choice(["p", "p", "div"])
        body = "".join(
            self._element(paragraph_tag, self._words(4, 90)) for _ in self._times(1, 2)
        )
        tag = self._random.choice(["div", "div", "li", "article"])
        return self._element(tag, author + body, "comment" * self._chance(0.6))

    def _filling(self, kind: str, evident: bool) -> str:
        heading = self._element(
            self._random.choice(["h2", "h3", "h4"]), self._words(1, 4)
        ) * self._chance(0.5)
        if kind == "menu":
            return self._links(2)
        if kind == "comments":
            return heading + "".join(self._comment() for _ in self._times(1, 5))
        if kind in ("links", "sidebar"):
            snippets = (
                ""
                if evident
                else "".join(f"<p>{self._words(4, 70)}</p>" for _ in self._times(0, 2))
            )
            return (
                heading
                + snippets
                + (self._links(9) if not snippets or self._chance(0.5) else "")
            )
        line = (
            escape(self._random.choice(_BOILERPLATE_PHRASES[kind]))
            if evident or self._chance(0.3)
            else self._words(2, 50)
        )
        line = self._element(
            self._random.choice(
                ["p", "span", "div", "a", "h1" if kind == "header" else "p"]
            ),
            line,
        )
        if kind in ("form", "notice"):
            controls = [
                f"<{tag}>{self._words(1, 3)}</{tag}>"
                for tag in ("label", "button")
                if self._chance(0.5)
            ]
            return line + "".join(controls)
        return line + self._links(2) * self._chance(0.3)

    def _region(self, kind: str, style: str) -> str:
        """Generate a boilerplate region. If no tag or class identifies it, use recognisable boilerplate content."""
        if style == "nameless" and kind != "comments":
            return self._element("div", self._filling(kind, evident=True))
        class_name = self._random.choice(REGION_NAMES[kind])
        inner_html = self._filling(kind, evident=False)
        if style == "landmarks" and kind in _LANDMARK_TAGS:
            return self._element(
                _LANDMARK_TAGS[kind], inner_html, class_name * self._chance(0.3)
            )
        return self._element(
            self._random.choice(["div", "div", "section"]), inner_html, class_name
        )

    def _passage(self, paragraph_tag: str) -> str:
        def sample_text(min_words: int, max_words: int) -> str:
            return self._MARK + self._words(min_words, max_words)

        tag = self._random.choice(
            [
                "h2",
                "h3",
                "h4",
                "ul",
                "ol",
                "dl",
                "table",
                "blockquote",
                "pre",
                *[""] * 22,
            ]
        )
        if tag in ("ul", "ol"):
            return self._element(
                tag, "".join(f"<li>{sample_text(1, 25)}" for _ in self._times(2, 5))
            )
        if tag == "dl":
            return self._element(
                tag, f"<dt>{sample_text(1, 4)}<dd>{sample_text(3, 30)}"
            )
        if tag == "table":
            return self._element(
                tag,
                "".join(
                    f"<tr><{cell_tag}>{sample_text(1, 4)}<td>{sample_text(1, 9)}"
                    for cell_tag in ("th", "td")
                ),
            )
        if tag:
            return self._element(
                tag,
                (
                    sample_text(1, 9)
                    if tag.startswith("h")
                    else "<p>" * self._chance(0.4) + sample_text(3, 60)
                ),
            )
        link_html = f" <a>{self._words(1, 5)}</a> {self._words(2, 60)}" * self._chance(
            0.25
        )
        paragraph = sample_text(1, 6 if self._chance(0.25) else 300) + link_html
        return (
            f"{paragraph}<br>"
            if paragraph_tag == "br"
            else self._element(paragraph_tag, paragraph)
        )

    def _article(self, style: str) -> str:
        headline = f"<h1>{self._MARK}{self._words(1, 12)}</h1>" * self._chance(0.85)
        if style != "nameless" and self._chance(0.15):
            class_name = "entry-header" * (style == "named" or self._chance(0.5))
            headline = self._element(
                "header" if style == "landmarks" else "div", headline, class_name
            )
        parts = [headline]
        paragraph_tag = (
            "p" if self._chance(0.75) else self._random.choice(["div", "br"])
        )
        for _ in self._times(1, self._random.choice([2, 6, 14])):
            parts.append(self._passage(paragraph_tag))
            if self._chance(0.12):
                parts.append(
                    self._region(self._random.choice(_REGIONS_WITHIN_ARTICLE), style)
                )
        if self._chance(0.3):
            class_name = self._random.choice(CONTENT_NAMES) * (
                style != "nameless" and self._chance(0.6)
            )
            parts[1:] = [
                self._element(
                    self._random.choice(["div", "section"]),
                    "".join(parts[1:]),
                    class_name,
                )
            ]
        parts += [
            self._region(kind, style)
            for kind in ("footer", "comments")
            if self._chance(0.15)
        ]
        if style == "landmarks":
            return self._element(
                self._random.choice(["article", "article", "main"]), "".join(parts)
            )
        tag = self._random.choice(["div", "div", "div", "section", "td"])
        return self._element(
            tag, "".join(parts), self._random.choice(CONTENT_NAMES) * (style == "named")
        )

    def _regions(self, kinds: list[str], style: str, max_regions: int) -> str:
        return "".join(
            self._region(kind, style)
            for kind in self._random.sample(kinds, len(self._times(0, max_regions)))
        )

    def page(self) -> LabelledPage:
        """Generate a random labelled page."""
        style = self._random.choice(
            ["landmarks", "landmarks", "named", "named", "nameless"]
        )
        article_style = (
            style
            if self._chance(0.75)
            else self._random.choice(["landmarks", "named", "nameless"])
        )
        content = (
            self._regions(_REGIONS_WITHIN_ARTICLE, style, 1)
            + self._article(article_style)
            + self._regions(_REGIONS_AFTER_ARTICLE, style, 2)
        )
        if self._chance(0.5):
            tag = self._random.choice(["main", "div", "div", "table"])
            content = self._element(
                tag, content, self._random.choice(CONTENT_NAMES) * self._chance(0.4)
            )
        footer = self._region("footer", style) * self._chance(0.8)
        blocks = page_blocks(
            self._regions(_REGIONS_BEFORE_ARTICLE, style, 3)
            + content
            + self._regions(_REGIONS_AFTER_ARTICLE, style, 2)
            + footer
        )
        clean_blocks = [
            block._replace(text=block.text.replace(self._MARK, "")) for block in blocks
        ]
        return LabelledPage(
            clean_blocks, [self._MARK in block.text for block in blocks]
        )
