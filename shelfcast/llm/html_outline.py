"""Parse HTML, even if malformed, into an outline: a tree of block elements and a list of text blocks."""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import zstandard
from xxhash import xxh3_64_intdigest

# Standard HTML tag names, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary th tr".split()
)
PROSE_TAGS = PARAGRAPH_TAGS | frozenset(
    "dl figure ol table tbody td tfoot thead ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("article center details div fieldset form header hgroup main section".split())
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_IGNORED_START_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {*_CELL_TAGS, "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {*_CELL_TAGS, "tr", "thead", "tbody"}),
    **dict.fromkeys((*HEADING_TAGS, "p"), HEADING_TAGS),
}

# ARIA roles and class/id keywords that sites use to mark page sections.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu navigation search".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article blog content entry post story".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr login nav navbar navigation newsletter pager pagination replies reply sidebar signup
    sponsor sponsored subscribe
    """.split())
# These keywords suggest boilerplate but also appear within article content.
_AMBIGUOUS_WORDS = frozenset("""
    banner copyright disclaimer discussion menu modal notice popup promo recommended related share sharing social
    toolbar widget
    """.split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to avoid Python's int conversion limit. Eight significant digits already exceed the maximum code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_STATE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S*|\w+-(?:closed|enabled|open)\b"
)


class Hint(Enum):
    """An element's role as inferred from its markup. ``FURNITURE`` means boilerplate."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    DOUBTFUL = auto()
    LIKELY_FURNITURE = auto()
    FURNITURE = auto()


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a group of sibling paragraphs with the same label and hint.

    Attributes:
        key: Hash of the path from the root. The same path has the same key across a site's pages.
        label: The tag name, followed by any words from its class and id.
    """

    key: int
    parent: Node | None
    tag: str
    label: str
    hint: Hint
    children: list[Node] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    def lineage(self) -> list[Node]:
        """Return this node followed by its ancestors up to the root."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class Outline(NamedTuple):
    """A page's nodes (parents before children) and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[tuple[Node, str]]

    def to_bytes(self) -> bytes:
        """Serialize to compressed JSON, which is much faster to load than reparsing the HTML."""
        node_ids = {node: idx for idx, node in enumerate(self.nodes)}
        nodes = [
            (
                n.key,
                node_ids.get(n.parent),
                n.tag,
                n.label,
                n.hint.name,
                n.chars,
                n.link_chars,
            )
            for n in self.nodes
        ]
        blocks = [(node_ids[node], text) for node, text in self.blocks]
        return zstandard.compress(
            json.dumps([nodes, blocks], ensure_ascii=False).encode(), 1
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Outline:
        """Deserialize an outline produced by ``to_bytes``."""
        (node_records, blocks), nodes = json.loads(zstandard.decompress(data)), []
        for key, parent, tag, label, hint, *char_counts in node_records:
            nodes.append(
                Node(
                    key,
                    None if parent is None else nodes[parent],
                    tag,
                    label,
                    Hint[hint],
                    [],
                    *char_counts,
                )
            )
            if parent is not None:
                nodes[parent].children.append(nodes[-1])
        return cls(nodes, [(nodes[idx], text) for idx, text in blocks])


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    unread: bool
    linked: bool


@lru_cache(maxsize=4096)
def _classify_element(tag: str, markup: str, class_words: bool) -> tuple[str, Hint]:
    """Return an element's label and hint, given its tag and raw attribute string."""
    attrs = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(markup)
    }
    # Ignore heading ids: they are anchors generated from the heading text and do not indicate a role.
    names = _STATE_CLASS.sub(
        "",
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}",
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", names)
    }
    role = attrs.get("role")
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    hint_words = words if class_words else set()
    if hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        hint = Hint.FURNITURE
    elif "main" in (tag, role):
        hint = Hint.MAIN
    elif tag == "form" or hint_words & _BOILERPLATE_WORDS:
        hint = Hint.LIKELY_FURNITURE
    elif "article" in (tag, role):
        hint = Hint.ARTICLE
    elif (
        tag == "header"
        or role == "banner"
        or hint_words & _HEADER_WORDS
        and tag not in PARAGRAPH_TAGS
    ):
        hint = Hint.NONE if hint_words & _ARTICLE_WORDS else Hint.HEADER
    else:
        hint = Hint.DOUBTFUL if hint_words & _AMBIGUOUS_WORDS else Hint.NONE
    return " ".join([tag, *sorted(words)]), hint


class _OutlineBuilder:
    def __init__(self, class_words: bool):
        self._class_words = class_words
        self.outline = Outline([Node(0, None, "body", "body", Hint.NONE)], [])
        self._open = [_OpenElement("", self.outline.nodes[0], False, False)]
        self._open_tags = Counter()
        self._siblings = {}
        self._parts = []

    def text(self, raw_text: str) -> None:
        top = self._open[-1]
        if not top.unread:
            self._parts.append(
                unescape(
                    _DECIMAL_REFERENCE.sub(r"&#\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            if top.linked:
                top.node.link_chars += len(" ".join(self._parts[-1].split()))

    def end_block(self) -> None:
        if self._parts:
            node = self._open[-1].node
            text = " ".join("".join(self._parts).split())
            self._parts.clear()
            if text:
                node.chars += len(text)
                self.outline.blocks.append((node, text))

    def _child(self, parent: Node, tag: str, attributes: str) -> Node:
        label, hint = _classify_element(tag, attributes, self._class_words)
        siblings = self._siblings.setdefault((parent, label, hint), [])
        if not (siblings and tag in PARAGRAPH_TAGS):
            key = (
                xxh3_64_intdigest(
                    f"{label} {hint.name} {len(siblings)}".encode(), parent.key
                )
                >> 1
            )
            siblings.append(Node(key, parent, tag, label, hint))
            parent.children.append(siblings[-1])
            self.outline.nodes.append(siblings[-1])
        return siblings[-1]

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
            while (
                current_tag := self._open[-1].node.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(current_tag)
            top = self._open[-1]
            self._push(
                _OpenElement(
                    tag, self._child(top.node, tag, attributes), False, top.linked
                )
            )
        elif tag in ("br", "hr"):
            self._parts.append(" ")
        elif tag not in _IGNORED_START_TAGS and (
            tag == "a" or not attributes.endswith("/")
        ):
            if tag == "a":
                self.end("a")
            top, (_, hint) = self._open[-1], _classify_element(tag, attributes, False)
            skip_text = top.unread or tag in _SKIPPED_TAGS or hint is Hint.FURNITURE
            if skip_text or tag == "a":
                self._push(
                    _OpenElement(
                        tag,
                        top.node,
                        skip_text,
                        top.linked or "href" in attributes.lower(),
                    )
                )

    def end(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].node is not self._open[-2].node:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1


def parse_outline(html: str, class_words: bool = True) -> Outline:
    """Parse a page into an outline, decoding character references and collapsing whitespace within each block.

    If ``class_words`` is false, classes and ids still distinguish nodes but are not used to infer hints.
    """
    builder = _OutlineBuilder(class_words)
    position = 1 if html.startswith("\ufeff") else 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.outline
