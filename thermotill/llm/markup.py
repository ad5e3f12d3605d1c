"""Parse an HTML page into block elements, text blocks and a token sequence.

A token represents a block element's start tag, its end tag, or a block of text. Tokens are hashed
together with their ancestor path, so the same words in a menu and in an article produce different
tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh64_intdigest

# Tags that start a new text block. Containers are those that can hold a whole article.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure".split(),
    "footer header hgroup hr li menu nav ol p pre summary tfoot th thead ul".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)

MARKUP_REGEX = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        (?:[^<]++|<(?!/\1[\s/>]))*+ [^>]*+>?
      | (/?)([a-z][^\s/>]*+) ((?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_REGEX = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_REGEX = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" describe an element's context or topic, not its role.
MODIFIER_CLASS_REGEX = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `n_chars` is its subtree's text length, excluding links and boilerplate."""

    tag: str
    token: int
    parent: Element | None
    is_furniture: bool = False
    n_chars: int = 0


@dataclass(slots=True, eq=False)
class Block:
    element: Element
    token: int
    text: str
    n_unlinked: int


@dataclass
class Page:
    """A parsed page, with elements and blocks in document order. The first element is the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0, None)])
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse HTML into a `Page` without raising on malformed markup.

    Unmatched end tags are ignored, and unclosed elements are closed at the end of the page. A single
    `<br>` is treated as whitespace; two in a row end the block.
    """
    parser = _PageParser()
    leading_text, *parts = MARKUP_REGEX.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self.current = self.page.elements[0]
        self.n_open: Counter[str] = Counter()
        self.runs: list[str] = []
        self.n_unlinked = 0
        self.in_link = False
        self.after_break = False
        self.muted_by: str | None = None

    def text(self, raw: str) -> None:
        if not self.muted_by:
            self.runs.append(unescape(raw))
            self.after_break &= raw.isspace()
            self.n_unlinked += 0 if self.in_link else len(raw.strip())

    def start(self, tag: str, attributes: str) -> None:
        label, is_boilerplate, is_header = _describe(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if tag not in VOID_TAGS:
                in_content = self.n_open["article"] or self.n_open["main"]
                self._enter(
                    tag, label, is_boilerplate or (is_header and not in_content)
                )
        elif tag == "br" and self.after_break:
            self._end_block()
        elif tag == "br":
            self.runs.append(" ")
            self.after_break = True
        elif is_boilerplate and tag not in VOID_TAGS and not self.n_open["pre"]:
            self.muted_by = self.muted_by or (None if attributes.endswith("/") else tag)
        elif tag == "a":
            self.in_link = True

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            target_depth = self.n_open[tag] - 1
            while self.n_open[tag] > target_depth >= 0:
                self._leave()
        elif tag == self.muted_by:
            self.muted_by = None
        elif tag == "a":
            self.in_link = False

    def finish(self) -> Page:
        self._end_block()
        while self.current.parent:
            self._leave()
        descendants = self.page.elements[1:]
        # Some sites wrap the whole page in a form or a layout-named element. Don't flag those.
        main_ancestors, title_ancestors = set(), set()
        for element in reversed(descendants):
            if element.tag == "main" or element in main_ancestors:
                element.is_furniture = False
                main_ancestors.add(element.parent)
            if element.tag == "h1" or element in title_ancestors:
                element.is_furniture &= element.tag not in ("form", "article")
                title_ancestors.add(element.parent)
        for element in descendants:
            element.is_furniture |= element.parent.is_furniture
        for block in self.page.blocks:
            block.element.n_chars += (
                0 if block.element.is_furniture else block.n_unlinked
            )
        for element in reversed(descendants):
            element.parent.n_chars += element.n_chars
        return self.page

    def _enter(self, tag: str, label: str, is_boilerplate: bool) -> None:
        self.current = Element(
            tag, _hash_token(label, self.current), self.current, is_boilerplate
        )
        self.n_open[tag] += 1
        self.page.elements.append(self.current)
        self.page.tokens.append(self.current.token)

    def _leave(self) -> None:
        self.page.tokens.append(~self.current.token)
        self.n_open[self.current.tag] -= 1
        self.current = self.current.parent

    def _end_block(self) -> None:
        self.muted_by = None
        if self.runs:
            if text := " ".join("".join(self.runs).split()):
                token = _hash_token(text, self.current)
                self.page.blocks.append(
                    Block(self.current, token, text, self.n_unlinked)
                )
                self.page.tokens.append(token)
            self.runs, self.n_unlinked = [], 0


def _hash_token(content: str, parent: Element) -> int:
    """Return a 63-bit hash. An end tag's token is the bitwise complement of its start tag's."""
    return xxh64_intdigest(content.encode(), parent.token) >> 1


@lru_cache(maxsize=1024)
def _describe(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's path label, whether it is boilerplate, and whether it is a header.

    The label includes the first class or the id, with digits stripped as they vary between pages.
    """
    if tag in ("html", "head", "body"):
        return tag, False, False
    attrs = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_REGEX.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or (
        "style" in attrs and HIDDEN_STYLE_REGEX.search(attrs["style"])
    )
    label, words = tag, []
    if names := " ".join(
        attrs.get(name, "") for name in ("class", "id", "role")
    ).strip():
        label += "." + re.sub(r"\d+", "", names.split()[0])
        words = re.findall("[a-z]+", MODIFIER_CLASS_REGEX.sub("", names))
    # Skip headings: their ids are usually slugs of their text and may contain any keyword.
    has_keyword = tag not in HEADING_TAGS and not BOILERPLATE_KEYWORDS.isdisjoint(words)
    is_boilerplate = tag in BOILERPLATE_TAGS or has_keyword or bool(is_hidden)
    return f"\0{label}", is_boilerplate, "header" in (tag, *words)
