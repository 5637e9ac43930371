"""Parse a web page into leaf blocks: the text segments between block-level tags, with their tag paths."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

# Elements grouped by their role in the HTML standard: inline, void, non-rendered, and breaks or page structure.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style template title noscript iframe svg canvas object video audio select textarea".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())

# Start tags that implicitly close an open element. Any block-level start tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Common class, id and role names for each page region.
REGION_NAMES = {
    "menu": "nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager toolbar".split(),
    "header": "header masthead banner logo branding".split(),
    "footer": "footer foot contentinfo copyright legal colophon".split(),
    "sidebar": "sidebar side aside complementary widget rail".split(),
    "links": "related recommended popular trending share social tags links teaser".split(),
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay disclaimer hidden".split(),
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo".split(),
    "form": "newsletter subscribe signup login search".split(),
    "comments": "comment comments reply replies responses discussion".split(),
}
CONTENT_NAMES = "article main content post entry story text body".split()

_PATH_TAGS = (
    "article main section div nav aside header footer form dialog fieldset label button address figure figcaption "
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table th td blockquote pre"
).split()
_KNOWN_NAMES = [
    name for names in (*REGION_NAMES.values(), CONTENT_NAMES) for name in names
]
_KNOWN_BITS = {
    token: bit
    for bit, token in enumerate([*(f"<{tag}>" for tag in _PATH_TAGS), *_KNOWN_NAMES])
}
_HASHED_BITS = 32
PATH_BITS = len(_KNOWN_BITS) + _HASHED_BITS

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" describe the layout rather than the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
_UNTERMINATED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!?].*", re.DOTALL)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


def encode_path_bitmask(tokens: Iterable[str]) -> int:
    """Encode tags (in angle brackets) and attribute tokens as a bitmask. Unknown tokens hash to a few shared bits."""
    bitmask = 0
    for token in tokens:
        bit = _KNOWN_BITS.get(token)
        bitmask |= 1 << (
            len(_KNOWN_BITS) + zlib.crc32(token.encode()) % _HASHED_BITS
            if bit is None
            else bit
        )
    return bitmask


class Block(NamedTuple):
    """A leaf text block. ``closed`` and ``opened`` count the elements closed and opened since the previous block."""

    text: str
    path: int
    link_share: float
    closed: int
    opened: int


def _extract_attribute_tokens(
    attributes: list[tuple[str, str | None]],
) -> Iterable[str]:
    for attribute, value in attributes:
        if attribute in ("class", "id", "role"):
            yield from map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", value or "")),
            )
        elif (
            attribute == "hidden"
            or attribute == "style"
            and _DISPLAY_NONE_PATTERN.search(value or "")
        ):
            yield "hidden"


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._inline_paths = [0]
        self._unseen_from = self._link_from = 0
        self._last_depth = self._least_depth = 1
        self._begin_block()

    def _begin_block(self) -> None:
        self._parts, self._linked, self._inline_path = [], 0, -1

    def _end_block(self) -> None:
        if not self._parts or self._unseen_from:
            return
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            depth = len(self._open)
            path = self._open[-1][1] | self._inline_path
            n_closed = self._last_depth - self._least_depth
            n_opened = depth - self._least_depth
            self.blocks.append(
                Block(text, path, self._linked / len(raw_text), n_closed, n_opened)
            )
            self._last_depth = self._least_depth = depth
            self._inline_paths = [0]
        self._begin_block()

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        depth = len(self._open)
        self._least_depth = min(self._least_depth, depth)
        if depth < self._unseen_from:
            self._unseen_from = 0
        if depth < self._link_from:
            self._link_from = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE_TAGS:
            self._inline_paths.append(
                self._inline_paths[-1]
                | encode_path_bitmask(_extract_attribute_tokens(attrs))
            )
            if tag == "a":
                self._link_from = len(self._open)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _VOID_TAGS:
            if tag in _IGNORED_TAGS:
                self._unseen_from = self._unseen_from or len(self._open) + 1
            else:
                self._end_block()
                while self._open[-1][0] == "p" or self._open[-1][
                    0
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._close_last()
            self._open.append(
                (
                    tag,
                    self._open[-1][1]
                    | encode_path_bitmask(
                        [f"<{tag}>", *_extract_attribute_tokens(attrs)]
                    ),
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            del self._inline_paths[max(len(self._inline_paths) - 1, 1) :]
            if tag == "a":
                self._link_from = 0
        elif tag not in _VOID_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close_last() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_from:
            self._parts.append(data)
            self._linked += len(data) if self._link_from else 0
            if data.strip():
                self._inline_path &= self._inline_paths[-1]

    def close(self) -> None:
        super().close()
        self._unseen_from = 0
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise on unknown keywords."""
        return self.parse_bogus_comment(i)


def page_blocks(html: str) -> list[Block]:
    """Extract visible blocks in page order, decoding entities and collapsing whitespace. Tolerates malformed HTML."""
    head, bracket, tail = _OVERLONG_CHARREF_PATTERN.sub(
        "\ufffd", html.removeprefix("\ufeff")
    ).rpartition(">")
    parser = _BlockParser()
    parser.feed(head + bracket + _UNTERMINATED_TAG_PATTERN.sub("", tail))
    parser.close()
    return parser.blocks
