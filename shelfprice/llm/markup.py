"""Markup heuristics for classifying HTML elements as main content or boilerplate."""

import re
from functools import lru_cache

from shelfprice.llm.html_blocks import (
    HEADING_TAGS,
    Node,
    collect_with_ancestors,
    is_hidden,
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer discussion disqus footer gdpr header legal
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Headings of boilerplate sections in English, German, French and Spanish.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader )?comments?|responses|leave a (comment|reply)|advertisement"
    r"|related (articles|posts|stories)|kommentare|anzeige|commentaires|publicité"
    r"|comentarios|publicidad)[\W\d]*",
    re.IGNORECASE,
)
# Class/id keywords that indicate article content.
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-cookies" describe the layout or topic, not the element's role.
_MODIFIER_PATTERN = re.compile(r"(?:category|has|no|tag|with|without)[-_]")


@lru_cache(maxsize=4096)
def _split_names(names: str) -> list[set[str]]:
    non_modifiers = (
        name for name in names.split() if not _MODIFIER_PATTERN.match(name)
    )
    return [
        set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) for name in non_modifiers
    ]


def _get_class_and_id_words(node: Node) -> list[set[str]]:
    """Return a set of words for each of the element's class names and its id."""
    if not node.attributes:
        return []
    return _split_names(
        f"{node.attributes.get('class', '')} {node.attributes.get('id', '')}"
    )


def _role(node: Node) -> str:
    return node.attributes.get("role", "").lower()


def is_main(node: Node) -> bool:
    """Return whether the element's tag or ARIA role is ``main``."""
    return "main" in (node.tag, _role(node))


def is_article(node: Node) -> bool:
    """Return whether the element is marked up as an article or article body."""
    return node.tag == "article" or node.attributes.get("itemprop") == "articleBody"


def has_article_name(node: Node) -> bool:
    """Return whether the element's semantic markup, class or id indicates article content."""
    return (
        is_article(node)
        or is_main(node)
        or any(name & ARTICLE_WORDS for name in _get_class_and_id_words(node))
    )


def has_boilerplate_name(node: Node) -> bool:
    """Return whether the element is a form or has a boilerplate keyword in its class or id.

    An article name such as "article-body" overrides multi-word boilerplate names, but not
    single-word ones.
    """
    if not (names := _get_class_and_id_words(node)) or node.tag in HEADING_TAGS:
        return node.tag == "form"
    boilerplate_names = [name for name in names if name & BOILERPLATE_WORDS]
    has_article_hint = any(
        name & ARTICLE_WORDS and name not in boilerplate_names for name in names
    )
    return node.tag == "form" or any(
        len(name) == 1 or not has_article_hint for name in boilerplate_names
    )


def have_similar_markup(left: Node, right: Node) -> bool:
    """Return whether two elements have the same tag and class.

    The class must be non-empty, except for ``section`` and ``li`` elements.
    """
    css_class = left.attributes.get("class")
    same_tag_and_class = (left.tag, css_class) == (
        right.tag,
        right.attributes.get("class"),
    )
    return same_tag_and_class and bool(css_class or left.tag in ("section", "li"))


def may_continue_article(block: Node, article: Node) -> bool:
    """Return whether the block's markup is consistent with continuing the adjacent article."""
    return (
        not _get_class_and_id_words(block)
        or has_article_name(block)
        or have_similar_markup(block, article)
    )


def _has_boilerplate_heading(node: Node) -> bool:
    heading = node.children[0] if node.children else node
    return (
        heading.tag in HEADING_TAGS
        and heading.chars < 40
        and bool(
            BOILERPLATE_HEADING_PATTERN.fullmatch(
                "".join(child.text for child in heading.children)
            )
        )
    )


def find_semantic_boilerplate(nodes: list[Node]) -> tuple[set[Node], set[Node]]:
    """Return the boilerplate elements and article headers identified by HTML semantics.

    Within an article header, only the headings count as article text. Nested articles are treated
    as comments. Ancestors of the main content are never boilerplate, since an unclosed tag can
    wrap the content by accident.
    """
    h1_containers = collect_with_ancestors(node for node in nodes if node.tag == "h1")
    content_containers = collect_with_ancestors(
        n for n in nodes if is_main(n) or (is_article(n) and n in h1_containers)
    )
    boilerplate = set()
    article_headers = set()
    in_content = set()
    in_article = set()
    for node in nodes:
        if node.parent in in_content or is_main(node) or is_article(node):
            in_content.add(node)
        if node.parent in in_article or (is_article(node) and node in h1_containers):
            in_article.add(node)
        if node in content_containers or not node.children:
            continue
        is_header = node.tag == "header" or any(
            "header" in name for name in _get_class_and_id_words(node)
        )
        if is_header and (node.parent in in_content or has_article_name(node)):
            article_headers.add(node)
            boilerplate.update(
                c
                for c in node.children
                if c.tag not in HEADING_TAGS and c not in h1_containers
            )
        elif node.tag in BOILERPLATE_TAGS or _role(node) in BOILERPLATE_ROLES:
            boilerplate.add(node)
        elif node.attributes and is_hidden(node.attributes):
            boilerplate.add(node)
        elif node not in h1_containers:
            if _has_boilerplate_heading(node) or (
                node.tag == "article" and node.parent in in_article
            ):
                boilerplate.add(node)
    return boilerplate - {nodes[0]}, article_headers
