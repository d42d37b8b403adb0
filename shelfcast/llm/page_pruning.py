"""Extract a page's main content by pruning subtrees with low importance in the site style tree.

Entropy cannot detect boilerplate that varies between pages, such as ads and comments, and gives no signal for a
single-page site. A subtree is therefore also pruned if its markup indicates boilerplate or it is mostly links. Keywords
in classes and ids are the weakest signal: they never remove the subtree containing the body text, and an ambiguous
keyword is overridden by paragraphs with high measured importance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from shelfcast.llm.html_outline import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    Hint,
    Node,
    Outline,
)

# Controls how quickly weight shifts from the children's importance to a node's own style entropy as it gains styles.
_ATTENUATION = 0.9
_MAX_LINK_DENSITY = 0.7
_MIN_WEIGHT = 0.05
# Per-character weight of a subtree with each hint, used when locating the body text.
_PRIORS = {Hint.DOUBTFUL: 0.25, Hint.LIKELY_FURNITURE: 0.02}


class NodeStats(NamedTuple):
    """Statistics for one node, aggregated over a site's pages.

    Attributes:
        n_styles: Number of distinct child sequences (styles).
        presentation: Entropy of those styles, from 0 (always the same) to 1 (never repeated).
        content: 1 minus the entropy of the distribution of the node's own blocks over pages, weighted by length.
        fixed_blocks: The ``block_key`` of each text that appears in the node on many pages, and on nearly all pages
            that contain the node.
    """

    n_styles: int = 1
    presentation: float = 1.0
    content: float = 1.0
    fixed_blocks: Sequence[int] = ()


def block_key(node: Node, text: str) -> int:
    """Hash a block's text. Digits are ignored outside paragraphs, so dates and counters do not change the key."""
    return (
        xxh3_64_intdigest(
            text.encode().translate(
                None, b"" if node.tag in PARAGRAPH_TAGS else b"0123456789"
            )
        )
        >> 1
    )


def _subtree_totals(nodes: list[Node], node_values: Mapping[Node, int]) -> Counter:
    totals = Counter(node_values)
    for node in nodes[:0:-1]:
        totals[node.parent] += totals[node]
    return totals


def _nearest_ancestor(node: Node | None, hint: Hint) -> Node | None:
    return (
        next((ancestor for ancestor in node.lineage() if ancestor.hint is hint), None)
        if node
        else None
    )


class _Page:
    def __init__(
        self,
        outline: Outline,
        style_tree: Mapping[int, NodeStats],
        min_importance: float,
    ):
        self.nodes = outline.nodes
        self.style_tree = style_tree
        self.min_importance = min_importance
        default_stats = NodeStats()
        self.measured = {
            node: style_tree.get(node.key, default_stats) for node in self.nodes
        }
        self.chars = _subtree_totals(
            self.nodes, {node: node.chars for node in self.nodes}
        )
        self.link_chars = _subtree_totals(
            self.nodes, {node: node.link_chars for node in self.nodes}
        )
        self.content = self._below(Hint.ARTICLE, Hint.MAIN)
        self.page_header = self._below(Hint.HEADER) - self.content
        self.priors = self._priors()
        self.body = self._body()
        self.furniture = self._furniture()

    def _below(self, *hints: Hint) -> set[Node]:
        """Return all nodes in subtrees whose root has one of the given hints."""
        matched = set()
        for node in self.nodes:
            if node.hint in hints or node.parent in matched:
                matched.add(node)
        return matched

    def _priors(self) -> dict[Node, float]:
        """Estimate from the markup how likely each node is to be part of the article."""
        title_counts = _subtree_totals(
            self.nodes, {node: 1 for node in self.nodes if node.tag == "h1"}
        )
        landmarks = (
            node
            for node in self.nodes
            if node.hint is Hint.MAIN or node.tag == "article" and title_counts[node]
        )
        landmark_counts = _subtree_totals(self.nodes, dict.fromkeys(landmarks, 1))
        paragraphs = (
            node for node in self.nodes if node.tag == "p" and self._varies(node)
        )
        prose_scores = _subtree_totals(
            self.nodes, {node: node.chars - 2 * node.link_chars for node in paragraphs}
        )
        root = self.nodes[0]
        priors = {None: 1}
        article_nodes = self._below(Hint.ARTICLE)
        for node in self.nodes:
            has_most_text = 2 * self.chars[node] > self.chars[root]
            wraps_article = (
                landmark_counts[node]
                or has_most_text
                and (
                    title_counts[node] or node.tag == "form" and not title_counts[root]
                )
            )
            can_override_hint = node.hint is Hint.DOUBTFUL and (
                node.key in self.style_tree or node in article_nodes
            )
            node_prior = (
                1
                if wraps_article or can_override_hint and prose_scores[node] > 0
                else _PRIORS.get(node.hint, 1)
            )
            priors[node] = (
                0
                if node.hint is Hint.FURNITURE
                else min(node_prior, priors[node.parent])
            )
        return priors

    def _furniture(self) -> set[Node]:
        """Return the nodes in boilerplate subtrees, ignoring weak hints on labels found on the path to the body."""
        body_path_labels = {node.label for node in self.body.lineage()}
        boilerplate = set()
        for node in self.nodes:
            is_flagged = (
                node.hint in _PRIORS
                and self.priors[node] <= _PRIORS[node.hint]
                and node.label not in body_path_labels
            )
            if is_flagged or node.hint is Hint.FURNITURE or node.parent in boilerplate:
                boilerplate.add(node)
        return boilerplate

    def _varies(self, node: Node) -> bool:
        return node.chars > 0 and self.measured[node].content >= self.min_importance

    def _title(self) -> Node | None:
        """Find the article heading. One in the page header qualifies only if it is known to vary between pages."""
        titles = [
            node
            for node in self.nodes
            if node.tag == "h1" and self._varies(node) and node not in self.furniture
        ]
        titles = [
            node
            for node in titles
            if node not in self.page_header or node.key in self.style_tree
        ]
        return min(
            titles,
            key=lambda node: (
                not _nearest_ancestor(node, Hint.ARTICLE),
                node in self.page_header,
            ),
            default=None,
        )

    def _body(self) -> Node:
        """Find the element that directly contains the highest-weighted body text.

        Nodes flagged as ads or comments qualify only if the page's article or main section has no unflagged body
        text, and must be inside that section if it exists.
        """
        weights = Counter({self.nodes[0]: 0})
        boilerplate_prior = _PRIORS[Hint.LIKELY_FURNITURE]
        has_text = any(
            node.chars
            and node.tag not in HEADING_TAGS
            and self.priors[node] > boilerplate_prior
            for node in self.content
        )
        for node in self.nodes:
            if self.priors[node] <= boilerplate_prior and (
                has_text or self.content and node not in self.content
            ):
                continue
            if node.tag != "h1" and node not in self.page_header:
                container = node.parent if node.tag in PARAGRAPH_TAGS else node
                char_weight = self.priors[node] * (
                    self.measured[node].content + _MIN_WEIGHT
                )
                weights[container] += (node.chars - node.link_chars) * char_weight
        return max(weights, key=weights.get)

    def _scope(self, title: Node | None, body: Node) -> Node:
        """Find the root of the subtree that contains the whole article."""
        if article := _nearest_ancestor(title, Hint.ARTICLE) or _nearest_ancestor(
            body, Hint.ARTICLE
        ):
            return article
        if title is None or title in self.page_header:
            return _nearest_ancestor(body, Hint.MAIN) or self.nodes[0]
        title_ancestors = set(title.lineage())
        return next(
            node
            for node in body.lineage()
            if node.hint is Hint.MAIN
            or node in title_ancestors
            and node.tag != "section"
        )

    def _importance(self) -> dict[Node, float]:
        """Compute each subtree's composite importance: a weighted mean of its style entropy and content importance."""
        importance = {}
        for node in reversed(self.nodes):
            stats = self.measured[node]
            weighted_sum = node.chars * stats.content + sum(
                self.chars[child] * importance[child] for child in node.children
            )
            content_weight = _ATTENUATION**stats.n_styles if node.children else 1
            importance[node] = (
                1 - content_weight
            ) * stats.presentation + content_weight * weighted_sum / max(
                self.chars[node], 1
            )
        return importance

    def kept_nodes(self) -> set[Node]:
        """Return the nodes that remain after pruning."""
        title = self._title()
        body = self.body
        importance = self._importance()
        scope = self._scope(title, body)
        protected = {*body.lineage(), *(title.lineage() if title else ())}
        retained, prose = {scope}, set()
        # Paragraphs and plain headings, lists and tables within the body text count as content even if they never vary.
        text_containers = {body} | {
            node.parent for node in self.nodes if node.tag == "p" and self._varies(node)
        }
        for node in self.nodes:
            if (
                node.parent not in retained
                or node in self.furniture
                or node in self.page_header
            ):
                continue
            if (node.label in PROSE_TAGS or node.tag == "p") and (
                node.parent in text_containers or node.parent in prose
            ):
                prose.add(node)
            may_be_menu = node.tag in ("ul", "ol") or node not in prose
            is_menu = (
                may_be_menu
                and self.link_chars[node] > _MAX_LINK_DENSITY * self.chars[node]
            )
            is_template = (
                importance[node] < self.min_importance
                and node not in prose
                and node not in text_containers
            )
            if node in protected or not (is_menu or is_template):
                retained.add(node)
        return retained | {title} if title else retained

    def is_own_article(self) -> bool:
        """Return whether the body text varies between pages. If not, the pages are versions of the same article."""
        return any(
            self._varies(node) and node.tag not in HEADING_TAGS
            for node in (self.body, *self.body.children)
        )


def extract_main_blocks(
    outline: Outline, style_tree: Mapping[int, NodeStats], min_importance: float
) -> list[str]:
    """Return the text blocks of a page's article in document order.

    If the site's articles differ from each other, paragraphs listed in their node's ``fixed_blocks`` are also dropped.
    """
    page = _Page(outline, style_tree, min_importance)
    retained = page.kept_nodes()
    is_distinct_article = page.is_own_article()

    def is_fixed_block(node: Node, text: str) -> bool:
        fixed_keys = page.measured[node].fixed_blocks
        return (
            bool(fixed_keys)
            and (node.tag == "p" or node.tag not in PROSE_TAGS)
            and block_key(node, text) in fixed_keys
        )

    return [
        text
        for node, text in outline.blocks
        if node in retained and not (is_distinct_article and is_fixed_block(node, text))
    ]
