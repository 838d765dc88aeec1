"""Extract the main article from a web page using composite text density.

Each node's density is its characters per tag, scaled down by its share of link text. The node
whose children have the highest density sum is the main content node. The minimum density on its
path to the body is the threshold for including additional content. See Sun et al., "DOM Based
Content Extraction via Text Density" (SIGIR 2011).

Density alone cannot distinguish a long comment from an article, so markup is used in two ways.
First, it weights the density sums when selecting the main content node. Second, text marked as
boilerplate is treated as link text, so the threshold removes it. Name-based heuristics never remove
the main content node or its ancestors.
"""

import math
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8

from shelfprice.llm import markup
from shelfprice.llm.documents import text_or_empty
from shelfprice.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_RUN,
    Node,
    collect_with_ancestors,
    parse_blocks,
    iter_path_to_root,
    iter_subtree,
)
from shelfprice.llm.tasks import make_batch_udf

_PROSE_TAGS = {TEXT_RUN, "p", "blockquote", "pre"} | HEADING_TAGS
_ARTICLE_TAGS = _PROSE_TAGS | {"ul", "ol", "dl", "table", "figure", "hgroup"}
# Shorter text may be just a notice or tagline.
_MIN_ARTICLE_CHARS = 200
# Fraction of the main content node's density sum that another node needs to count as article text.
_COMPETING_SHARE_THRESHOLD = 0.3
# Density sum weights for a headline with multiple blocks, a headline with one block, and a short
# text or layout wrapper.
STORY, LEAD, SCRAP = 20, 2, 0.02
# Extra multipliers for each element on a node's path with a possible or clear boilerplate name.
DOUBTED, SUSPECTED = 0.5, 0.02


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return the node's characters per tag, weighted to penalize link-heavy content."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    link_weight = node.chars * (node.link_chars / non_link_chars + page_link_ratio)
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    log_base = math.log(max(link_weight, 1) + math.e)
    return node.chars / n_tags * math.log(max(inverse_link_density, 1), log_base)


def _is_link_list(node: Node) -> bool:
    return (
        node.tag not in _PROSE_TAGS
        and node.links > 1
        and node.link_chars > 0.7 * node.chars
    )


def _is_link_heavy(node: Node) -> bool:
    is_container = node.tag in ("div", "section")
    return (
        is_container and node.link_chars > _COMPETING_SHARE_THRESHOLD * node.chars
    ) or _is_link_list(node)


def _unwrap_node(node: Node) -> Node:
    while len(node.children) == 1 and node.children[0].tag not in _ARTICLE_TAGS:
        node = node.children[0]
    return node


class Page:
    """A parsed page with node ``densities``, density ``sums`` and a main content node ``heart``."""

    def __init__(self, html: str) -> None:
        self.nodes = parse_blocks(html)
        self._body = self.nodes[0]
        self._measure(as_links=set())
        self._hold_article = collect_with_ancestors(
            filter(markup.is_article, self.nodes)
        )
        self._declared, self._titles = markup.find_semantic_boilerplate(self.nodes)
        content_nodes = iter_subtree(self._body, lambda node: node in self._declared)
        headings = [node for node in content_nodes if node.tag in HEADING_TAGS]
        headline_tag = min(
            (heading.tag for heading in headings if heading.chars), default=None
        )
        self._hold_headline = collect_with_ancestors(
            heading for heading in headings if heading.tag == headline_tag
        )
        markup_weights = {node: self._doubt(node) for node in self.nodes}
        self._furniture = {
            node for node, weight in markup_weights.items() if weight < 1
        }
        for node in self.nodes[1:]:
            markup_weights[node] *= markup_weights[node.parent]
        self.heart = max(
            self.nodes, key=lambda node: self._score(node, markup_weights[node])
        )

    def _measure(self, as_links: set[Node]) -> None:
        for node in reversed(self.nodes):
            if node.tag != TEXT_RUN:
                node.chars = node.link_chars = node.tags = node.links = 0
                for child in node.children:
                    node.chars += child.chars
                    node.link_chars += child.link_chars
                    node.links += child.links
                    node.tags += child.tags + (child.tag != TEXT_RUN)
            if node in as_links:
                node.link_chars, node.links = node.chars, node.tags
        link_ratio = self._body.link_chars / max(self._body.chars, 1)
        self.densities = {
            node: composite_density(node, link_ratio) for node in self.nodes
        }
        self.sums = {
            node: sum(map(self.densities.get, node.children)) for node in self.nodes
        }

    def _doubt(self, node: Node) -> float:
        if node in self._declared:
            return 0
        if node in self._titles or not markup.has_boilerplate_name(node):
            return 1
        non_link_chars, page_non_link_chars = (
            n.chars - n.link_chars for n in (node, self._body)
        )
        is_likely_article = (
            node in self._hold_headline and 2 * non_link_chars > page_non_link_chars
        )
        return (
            DOUBTED if is_likely_article or markup.has_article_name(node) else SUSPECTED
        )

    def _blocks(self, node: Node) -> int:
        """Count non-heading text blocks in an article's subtree or any other node's children."""
        if not markup.is_article(node):
            return sum(c.tag not in HEADING_TAGS for c in self._prose(node))
        subtree = iter_subtree(
            node,
            lambda n: n.tag in HEADING_TAGS or (n in self._furniture and n != node),
        )
        return sum(bool(descendant.text) for descendant in subtree)

    def _prose(self, node: Node) -> list[Node]:
        prose = (c for c in node.children if c.tag in _PROSE_TAGS or c.tag == "section")
        return [
            child for child in prose if child.chars and child not in self._furniture
        ]

    def _is_running_text(self, node: Node) -> bool:
        """Check for mostly direct-child prose, unlike user comments, which each have a wrapper."""
        prose_chars = sum(child.chars for child in self._prose(node))
        other_chars = (
            sum(child.chars for child in node.children if child not in self._furniture)
            - prose_chars
        )
        return prose_chars >= max(_MIN_ARTICLE_CHARS, other_chars)

    def _score(self, node: Node, markup_weight: float) -> float:
        if not (markup_weight and self.sums[node]):
            return 0.0
        content_children = [
            child for child in node.children if child not in self._furniture
        ]
        headline_children = [
            child for child in content_children if child in self._hold_headline
        ]
        has_headline = any(
            child.tag in _ARTICLE_TAGS or child in self._titles
            for child in headline_children
        )
        if (has_headline or markup.is_article(node)) and (
            n_blocks := self._blocks(node)
        ):
            weight = STORY if n_blocks > 1 else LEAD
        elif self._is_running_text(node):
            weight = 1
        else:
            is_layout = (
                headline_children
                or len(content_children) < len(node.children)
                or any(map(_is_link_list, content_children))
            )
            weight = (
                SCRAP
                if is_layout or node.chars - node.link_chars < _MIN_ARTICLE_CHARS
                else 1
            )
        if markup_weight <= SUSPECTED and weight == SCRAP:
            return 0.0
        return markup_weight * weight * sum(map(self.densities.get, content_children))

    def _continues(
        self, sibling: Node, path_node: Node, is_after: bool, threshold: float
    ) -> bool:
        """Check if a sibling of the main content node or of an ancestor belongs to the article."""
        is_top_level = path_node.parent is self._body
        is_dense = self.densities[sibling] >= threshold
        is_substantial = (
            is_dense
            and self.sums[_unwrap_node(sibling)]
            >= _COMPETING_SHARE_THRESHOLD * self.sums[self.heart]
        )
        if article := self._article:
            if not (is_after and is_substantial) or sibling in self._hold_article:
                return False
            is_continuation = self._is_running_text(
                _unwrap_node(sibling)
            ) and markup.may_continue_article(sibling, path_node)
            return is_continuation or (
                self._blocks(article) <= 1 and sibling.chars >= _MIN_ARTICLE_CHARS
            )
        if sibling.tag in _ARTICLE_TAGS:
            return (
                not is_top_level
                or sibling.tag == "h1"
                or path_node.tag in _ARTICLE_TAGS
            )
        if (
            sibling in self._hold_headline
            and path_node not in self._hold_headline
            and not is_after
        ):
            has_article_markup = (
                sibling in self._hold_article or sibling in self._titles
            )
            return has_article_markup or (
                not is_top_level and (is_dense or not sibling.links)
            )
        if (
            markup.have_similar_markup(sibling, path_node)
            and path_node not in self._hold_headline
        ):
            return is_dense or not (is_top_level or sibling.links)
        has_only_content = all(
            c.tag in _ARTICLE_TAGS and not _is_link_list(c) for c in sibling.children
        )
        is_prose = has_only_content and any(
            child.tag == "p" for child in sibling.children
        )
        return (
            is_substantial
            and is_prose
            and not is_top_level
            and markup.may_continue_article(sibling, path_node)
        )

    @cached_property
    def _article(self) -> Node | None:
        """The nearest article element containing the main content node, if any."""
        return next(filter(markup.is_article, iter_path_to_root(self.heart)), None)

    def text(self) -> str:
        """Return the text of the main content and its continuations, minus sparse boilerplate."""
        self._furniture -= set(iter_path_to_root(self.heart))
        prune_candidates = self._furniture.union(filter(_is_link_heavy, self.nodes))
        self._measure(as_links=self._furniture)
        threshold = min(self.densities[node] for node in iter_path_to_root(self.heart))

        def should_prune(node: Node) -> bool:
            density = self.densities[node]
            return node in prune_candidates and (density < threshold or not density)

        content_roots = [self._article or self.heart]
        for path_node in iter_path_to_root(content_roots[0]):
            if path_node.parent is None or markup.is_main(path_node):
                break
            siblings, in_article = path_node.parent.children, markup.is_article(
                path_node.parent
            )
            index = siblings.index(path_node)
            before, after = (
                [
                    node
                    for node in candidates
                    if in_article
                    or self._continues(node, path_node, is_after, threshold)
                ]
                for is_after, candidates in enumerate(
                    (siblings[:index], siblings[index + 1 :])
                )
            )
            content_roots = before + content_roots + after
        content_nodes = (
            node for root in content_roots for node in iter_subtree(root, should_prune)
        )
        return " ".join(node.text for node in content_nodes if node.text)


def main_text(html: str) -> str:
    """Return the article text of one page, with blocks joined by single spaces."""
    return Page(html).text()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract articles from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded and whitespace is collapsed to single spaces. No shuffle is
    required. Null, empty or boilerplate-only HTML produces an empty text. Pages are parsed in full
    at any length or depth, and density ties go to the first, outermost subtree. Null IDs, null URLs
    and duplicate rows are preserved, other columns are ignored, and empty input returns an empty
    DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    html = make_valid_utf8(text_or_empty("html"))
    text = make_batch_udf(pages.sparkSession, extract_batch, "string")(html)
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )
