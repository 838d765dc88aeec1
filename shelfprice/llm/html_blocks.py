"""Parse possibly malformed HTML into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_RUN = "#text"

# Tag names, grouped by how the HTML standard treats them.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr
    """.split()
)
IGNORED_TAGS = set(
    """audio button canvas datalist iframe map noembed noframes noscript object script select
    style svg template textarea title video""".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_TAGS = {"html", "head", "body"}
# Each rule maps a start tag to (open tags it implicitly closes, tags that bound the search).
_CELL_TAGS = {"td", "th"}
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects int conversion for thousands of digits, and such values are not valid code points.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a run of text and inline elements. Counts cover the whole subtree."""

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def iter_path_to_root(node: Node | None) -> Iterator[Node]:
    """Yield a node and its ancestors, up to the body."""
    while node:
        yield node
        node = node.parent


def iter_subtree(root: Node, should_skip: Callable[[Node], bool]) -> Iterator[Node]:
    """Yield a subtree's nodes in document order, pruning branches that match ``should_skip``."""
    stack = [root]
    while stack:
        if not should_skip(node := stack.pop()):
            yield node
            stack += reversed(node.children)


def collect_with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether the attributes hide an element visually or from screen readers."""
    visually_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(visually_hidden) or attributes.get("aria-hidden") == "true"


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        # Stack of open elements: (tag, block that owns its text, whether its text is extracted).
        self._open: list[tuple[str, Node, bool]] = [("body", self.nodes[0], True)]
        self._depths: Counter[str] = Counter()
        self._run, self._pieces = Node(TEXT_RUN), []

    def _end_run(self) -> None:
        run = self._run
        run.text = " ".join("".join(self._pieces).split())
        if run.text or run.tags:
            run.chars = len(run.text)
            self._attach(run)
            self._run = Node(TEXT_RUN)
        self._pieces = []

    def _attach(self, node: Node) -> None:
        node.parent = self._open[-1][1]
        node.parent.children.append(node)
        self.nodes.append(node)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed elements inside it."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_run()
            self._depths[self._open.pop()[0]] -= 1

    def _close_implied(self, tag: str) -> None:
        self._close("p")
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._depths[name] for name in tags_to_close):
            nearest = next(
                n
                for n, _, _ in reversed(self._open)
                if n in tags_to_close or n in scope_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag == "a":
            self._close("a")
        attributes = {name: value or "" for name, value in attrs}
        _, block, keep_text = self._open[-1]
        if not keep_text or tag in IGNORED_TAGS:
            keep_text = False
        elif tag == "br":
            self._run.tags += 1
            self._end_run()
        elif tag in INLINE_TAGS or (tag in VOID_TAGS and tag != "hr"):
            keep_text = not (attributes and is_hidden(attributes))
            self._run.tags += 1
            if tag == "a" and "href" not in attributes and keep_text:
                return
            self._run.links += tag == "a"
        else:
            self._close_implied(tag)
            self._end_run()
            self._attach(block := Node(tag, attributes=attributes))
        if tag not in VOID_TAGS:
            self._open.append((tag, block, keep_text))
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if self._depths["a"]:
                self._run.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class may reject unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_run()


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Only text runs have counts populated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.nodes
