"""Parse HTML into trees of block-level elements, stored as parallel arrays in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum, IntFlag, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np


class NodeKind(IntEnum):
    """Node category derived from its tag. ``TEXT`` is bare text between block elements."""

    TEXT = 0
    PARAGRAPH = auto()
    TOP_HEADING = auto()
    HEADING = auto()
    LIST = auto()
    ITEM = auto()
    TABLE = auto()
    CELL = auto()
    SET_OFF = auto()
    SECTION = auto()
    BOX = auto()


class SemanticHint(IntFlag):
    """Likely role of a node, inferred from its tag and attribute tokens."""

    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    MENU = auto()
    FOOTER = auto()
    SIDEBAR = auto()
    NOTICE = auto()
    ADVERT = auto()
    FORM = auto()
    COMMENTS = auto()


BOILERPLATE_HINTS = (
    SemanticHint.MENU
    | SemanticHint.FOOTER
    | SemanticHint.SIDEBAR
    | SemanticHint.NOTICE
    | SemanticHint.ADVERT
    | SemanticHint.FORM
    | SemanticHint.COMMENTS
)

# Block-level HTML tags.
_TAGS_BY_KIND = {
    NodeKind.PARAGRAPH: "p",
    NodeKind.TOP_HEADING: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6 summary legend",
    NodeKind.LIST: "ul ol dl menu",
    NodeKind.ITEM: "li dt dd",
    NodeKind.TABLE: "table thead tbody tfoot tr",
    NodeKind.CELL: "td th caption",
    NodeKind.SET_OFF: "blockquote pre figure figcaption",
    NodeKind.SECTION: "html body main article section",
    NodeKind.BOX: "div nav header footer aside form fieldset address center details dialog hgroup",
}
# Keywords that sites commonly use in tags, classes, ids and roles.
_KEYWORDS_BY_HINT = {
    SemanticHint.CONTENT: "article articlebody body content entry main post prose story text",
    SemanticHint.HEADER: "header masthead logo brand branding topbar",
    SemanticHint.MENU: "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar skip",
    SemanticHint.FOOTER: "footer foot contentinfo copyright legal colophon byline meta tag share social",
    SemanticHint.SIDEBAR: "aside sidebar side complementary widget rail related recommended popular teaser",
    SemanticHint.NOTICE: "notice cookie consent gdpr banner alert modal popup overlay dialog disclaimer",
    SemanticHint.ADVERT: "ad adv advert advertisement advertising sponsor sponsored promo promotion",
    SemanticHint.FORM: "form newsletter subscribe subscription signup login search",
    SemanticHint.COMMENTS: "comment commentlist reply replies respond response discussion feedback thread",
}
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_KEYWORD = {
    word: int(hint)
    for hint, words in _KEYWORDS_BY_HINT.items()
    for word in words.split()
}
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on these two. Browsers parse them as a replacement character and a comment.
_ENDLESS_REFERENCE, _MARKED_SECTION = re.compile(r"&#[0-9]{1000,};?"), "<!["
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class DomForest:
    """DOM trees for a batch of pages, in preorder: a node's descendants follow it up to ``end``.

    Only leaves have ``text``, and empty elements are pruned. Each page has a root, which is its
    own ``parent``. ``style`` is a hash of the tokens in a node's tag and hint attributes.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[_Node] = []
        titles = [_TreeBuilder(nodes).read(html) for html in pages]
        self.text = [node.text for node in nodes]
        rows = [
            (n.parent, n.end, n.depth, n.kind, n.cues, n.style, n.link_chars, n.tags)
            for n in nodes
        ]
        columns = np.array(rows, np.int64).reshape(-1, 8).T.copy()
        self.parent, self.end, self.depth, self.kind, self.cues, self.style = columns[
            :6
        ]
        self.link_chars, self.tags = columns[6:]
        self.chars = np.fromiter(map(len, self.text), np.int64, len(nodes))
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1
        is_title_prefix = (
            titles[page].startswith(text)
            for page, text in zip(self.page.tolist(), self.text)
        )
        self.opens_title = np.fromiter(is_title_prefix, bool, len(nodes)) & (
            self.chars > 0
        )

    def __len__(self) -> int:
        return len(self.text)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes on the path from the root to each node, inclusive."""
        return np.cumsum(
            flags - np.bincount(self.end[flags], minlength=len(self) + 1)[:-1]
        )

    def has(self, hints: SemanticHint) -> np.ndarray:
        return (self.cues & int(hints)) > 0


class _Node:
    __slots__ = (
        "parent",
        "end",
        "depth",
        "kind",
        "cues",
        "style",
        "link_chars",
        "tags",
        "text",
    )

    def __init__(
        self, parent: int, depth: int, kind: int, hints: int = 0, style: int = 0
    ):
        self.parent = parent
        self.depth = depth
        self.kind = kind
        self.cues = hints
        self.style = style
        self.end = 0
        self.link_chars = 0
        self.tags = 1
        self.text = ""


class _OpenElement(NamedTuple):
    tag: str
    # None inside a hidden or non-content element.
    node: int | None


class _TreeBuilder(HTMLParser):
    """Parser that appends one page's nodes to a list, tolerating missing and unmatched end tags."""

    def __init__(self, nodes: list[_Node]):
        super().__init__()
        self.nodes = nodes
        self.stack = [_OpenElement("", len(nodes))]
        self.open_tags = Counter()
        nodes.append(_Node(len(nodes), 0, NodeKind.SECTION))
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_depth = 0
        self.after_break = False
        self.title = ""

    def read(self, html: str) -> str:
        """Parse the page and return its title."""
        self.feed(_ENDLESS_REFERENCE.sub("\ufffd", html).replace(_MARKED_SECTION, "<!"))
        self.close()
        while self.stack:
            self._close_innermost()
        return " ".join(self.title.split())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.open_tags["title"]:
            self.handle_endtag("title")
        is_block = tag in _KIND_BY_TAG or "-" in tag
        while is_block and self.stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close_innermost()
        parent = self.stack[-1].node
        attributes = dict(attrs)
        if (
            parent is None
            or tag in _NON_CONTENT_TAGS
            or (attributes and _is_hidden(attributes))
        ):
            if tag not in _VOID_TAGS:
                self._open(tag, None)
        elif is_block:
            self._end_text()
            names = (
                " ".join(attributes.get(name) or "" for name in _HINT_ATTRIBUTES)
                if attributes
                else ""
            )
            self.nodes.append(
                _Node(parent, len(self.stack), *_classify_element(tag, names))
            )
            self._open(tag, len(self.nodes) - 1)
        else:
            self.nodes[parent].tags += 1
            if tag == "a" and "href" in attributes:
                self.link_depth = len(self.stack)
            elif tag == "hr" or (tag == "br" and self.after_break):
                self._end_text()
            elif tag == "br":
                self.pieces.append(" ")
                self.after_break = True

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0

    def handle_data(self, data: str) -> None:
        if self.stack[-1].node is not None:
            self.pieces.append(data)
            self.after_break &= data.isspace()
            self.link_chars += len(data.strip()) if self.link_depth else 0
        elif self.stack[-1].tag == "title":
            self.title = self.title or data

    def _open(self, tag: str, node_idx: int | None) -> None:
        self.stack.append(_OpenElement(tag, node_idx))
        self.open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag, node_idx = self.stack[-1]
        if node_idx is not None:
            self._end_text()
            node = self.nodes[node_idx]
            n_descendants = len(self.nodes) - node_idx - 1
            if n_descendants == 1 and self.nodes[-1].kind == NodeKind.TEXT:
                text_node = self.nodes.pop()
                node.text, node.link_chars = text_node.text, text_node.link_chars
            elif n_descendants == 0 and node.depth:
                self.nodes.pop()
            node.end = len(self.nodes)
        self.stack.pop()
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.stack):
            self.link_depth = 0
        return tag

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            leaf = _Node(self.stack[-1].node, len(self.stack), NodeKind.TEXT)
            leaf.text, leaf.link_chars = text, min(self.link_chars, len(text))
            self.nodes.append(leaf)
            leaf.end = len(self.nodes)
        self.pieces, self.link_chars, self.after_break = [], 0, False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> tuple[int, int, int]:
    """Return an element's kind, semantic hints and style hash."""
    tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(f"{tag} {names}")]
    hints = int(SemanticHint.ARTICLE) if tag == "article" else 0
    # Skip html and body: their classes describe the page layout rather than its content.
    for token in [] if tag in ("html", "body") else tokens:
        hints |= _HINT_BY_KEYWORD.get(token, 0) | _HINT_BY_KEYWORD.get(
            token.removesuffix("s"), 0
        )
    return (
        _KIND_BY_TAG.get(tag, int(NodeKind.BOX)),
        hints,
        crc32(" ".join(tokens).encode()),
    )
