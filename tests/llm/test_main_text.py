"""Test article extraction on synthetic HTML pages."""

import html as markup
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfprice.llm.html_blocks import TEXT_RUN, Node
from shelfprice.llm.main_text import (
    Page,
    composite_density,
    extract_main_text,
    main_text,
)
from shelfprice.llm.queries import page_articles
from tests.chains import create_df
from tests.llm.corpora import TextGenerator
from tests.support import assert_same_rows, open_duckdb_session

ONE, TWO, OTHER, RANT = (
    TextGenerator(seed).prose(size) for seed, size in enumerate([60, 45, 12, 300])
)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Elsewhere on the site</a></li>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{RANT}</p></article></section></main>
        <aside><p>{RANT}</p></aside><footer>{OTHER}</footer>""",
    "nameless blocks": f"""<div>{LINKS_HTML}</div><div><p>{OTHER}</p></div>
        <div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>{OTHER}</p></div></div><div>{OTHER}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{OTHER}</table>",
    "line breaks": f"<div>{LINKS_HTML}</div><div>Title<br>{ONE}<br><br>Yes.<br/>{TWO}</div><p>{OTHER}",
    "sections": f"""<div>{LINKS_HTML}</div><div><h1>Title</h1><section><p>{ONE}<p>Yes.</section>
        <div class=promo>{OTHER}</div><section><p>{TWO}</section></div>""",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By someone</header><p>{ONE}
        <div class="inlineAd">{OTHER}</div><p>Yes.<span hidden>No.</span></p>{LINKS_HTML}
        <form><label>Mail</label><button>Go</button></form><p>{TWO}
        <div>Offer: <a href=/buy>Buy now</a></div></article>""",
    "page in a form": f"""<form><div class=has-sidebar><nav>{LINKS_HTML}</nav>
        <div>{ARTICLE_HTML}</div></div></form>""",
    "teaser": f"<div><article><p>{OTHER}</article></div><div>{ARTICLE_HTML}</div>",
    "nameless comments": f"<article>{ARTICLE_HTML}</article><div>"
    + f"<div><p>{RANT}</div>" * 2,
    "nameless story": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>Kim</b><p>{RANT}</div>" * 3,
    "announced comments": f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><p>{RANT}</div></div>",
    "nested comments": f"<article class='post has-comments'>{ARTICLE_HTML}<article><p>{RANT}</article>",
    "equal boxes": f"<div><div class=box>{ARTICLE_HTML}</div><div class=box><p>{ONE}{LINKS_HTML}</div></div>",
    "named headers": f"""<div id=header><h1>Site</h1><p>{OTHER}</div><div><div class=entry-header>
        <h1>Title</h1><p>Today</div><div><p>{ONE}<p>Yes.<p>{TWO}</div></div>""",
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>T</title><script>w('</p><p>')</script><style>p{}</style>"
    assert (
        main_text(f"{head}<body><!-- c -->{LAYOUTS[layout]}")
        == f"Title {ONE} Yes. {TWO}"
    )


@pytest.mark.parametrize("wrapper", ["{}", "<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "body",
    [
        "<div><p>{}<p>{}</div>",
        "<div><div><p>{}<p>{}</div></div>",
        "<div><div><p>{}</div><div><p>{}</div></div>",
        "<p>{}<p>{}</p>",
    ],
)
def test_keeps_sibling_body_when_article_element_has_only_headline_and_lead(
    wrapper, body
):
    article = f"<article><h1>Title</h1><p>{TWO}</article>{body.format(RANT, RANT)}"
    assert (
        main_text(f"<div>{LINKS_HTML}</div>{wrapper.format(article)}")
        == f"Title {TWO} {RANT} {RANT}"
    )


def test_article_extends_to_lower_density_sibling_that_meets_threshold():
    html = f"<div>{LINKS_HTML}</div><article>{ARTICLE_HTML}</article><div><p>{ONE}</div><div><p>{OTHER}</div>"
    assert main_text(html) == f"Title {ONE} Yes. {TWO} {ONE}"


def test_extracts_short_article_among_unlabelled_boilerplate():
    boilerplate = f"<div>{LINKS_HTML}</div>" + f"<div><p>{OTHER}</p></div>" * 3
    html = f"{boilerplate}<div><h1>Title</h1><p>All is well.</p></div>{boilerplate}"
    assert main_text(html) == "Title All is well."


@pytest.mark.parametrize("rank", "12")
@pytest.mark.parametrize(
    "wrapping",
    [
        '<article class="post tag-cookies">{}{}</article>',
        '<article class="post category-social">{}{}</article>',
        '<article class="social">{}{}</article>',
        '<div class="content-sidebar-wrap"><div>{}{}</div></div>',
        '<div class="sidebar-layout"><article>{}{}</article></div>',
        "<form><article>{}{}</article></form>",
        "<form><div>{}{}</div></form>",
        '<article>{}<div class="article-body js-share-selection">{}</div></article>',
        '<article>{}<div class="share-selection">{}</div></article>',
    ],
)
def test_boilerplate_tags_and_classes_do_not_remove_densest_node_or_ancestors(
    wrapping, rank
):
    article = wrapping.format(f"<h{rank}>Title</h{rank}>", f"<p>{ONE}</p><p>{TWO}</p>")
    assert (
        main_text(f"<div>{LINKS_HTML}</div>{article}<div>{OTHER}</div>")
        == f"Title {ONE} {TWO}"
    )


def test_keeps_inline_elements_regardless_of_class():
    inline = (
        '<a class="related-link" href=/>see</a> <span class="hljs-comment">this</span>'
    )
    assert main_text(f"<article><p>{ONE} {inline}</article>") == f"{ONE} see this"


@pytest.mark.parametrize("name", ["legal", "discussion", "smallprint"])
@pytest.mark.parametrize(
    "page", ["<article>{}</article>{}", "<div><div>{}</div>{}</div>"]
)
def test_excludes_long_block_with_different_class_after_complete_article(page, name):
    html = page.format(ARTICLE_HTML, f"<div class={name}><p>{RANT}<p>{RANT}</div>")
    assert main_text(html) == f"Title {ONE} Yes. {TWO}"


def test_empty_article_with_boilerplate_returns_empty_text():
    assert (
        main_text(
            f"<div class=ad>{OTHER}</div><article></article><footer>{RANT}</footer>"
        )
        == ""
    )


def test_extraction_relies_on_density_without_semantic_tags(monkeypatch):
    teasers = f"<p>{OTHER} <a href=/>More</a></p>" * 5
    html = f"<div>{teasers}</div><div><p>{ONE}<p>{RANT}</div><div>{teasers}</div>"
    assert main_text(html) == f"{ONE} {RANT}"
    monkeypatch.setattr("shelfprice.llm.main_text.composite_density", lambda *_: 1.0)
    assert main_text(html) != f"{ONE} {RANT}"


def test_density_tie_selects_first_subtree():
    subtrees = (
        f"<div><div><div><p>{text}</div></div></div>" for text in (ONE, ONE.upper())
    )
    assert main_text("".join(subtrees)) == ONE


def generate_dom_tree(rng: random.Random, depth: int) -> list | tuple:
    """Generate a <div> as a list of children, or a <p> as (plain text length, link lengths)."""
    if not depth or rng.random() < 0.4:
        return rng.randint(200, 900), [
            rng.randint(1, 40) for _ in range(rng.randrange(4))
        ]
    return [generate_dom_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]


def spelled(tree: list | tuple) -> str:
    if isinstance(tree, list):
        return f"<div>{''.join(map(spelled, tree))}</div>"
    return (
        f"<p>{'x' * tree[0]}"
        + "".join(f"<a href=/>{'y' * n}</a>" for n in tree[1])
        + "</p>"
    )


def plain_counts(tree: list | tuple) -> tuple:
    """Return the tree's character, link character, tag and link counts."""
    if isinstance(tree, tuple):
        return tree[0] + sum(tree[1]), sum(tree[1]), len(tree[1]), len(tree[1])
    chars, link_chars, tags, links = map(sum, zip(*map(plain_counts, tree)))
    return chars, link_chars, tags + len(tree), links


def reference_density_sums(tree: list | tuple, link_ratio: float) -> list[float]:
    """Return the density sum of each element, in document order."""

    def compute_density(subtree: list | tuple) -> float:
        chars, link_chars, tags, links = plain_counts(subtree)
        base = math.log(
            max(chars * link_chars / (chars - link_chars) + link_ratio * chars, 1)
            + math.e
        )
        tags = tags or 1
        return (
            chars
            / tags
            * math.log(chars / (link_chars or 1) * tags / (links or 1), base)
        )

    if isinstance(tree, tuple):
        return [compute_density(tree)]
    return [
        sum(map(compute_density, tree)),
        *(
            value
            for child in tree
            for value in reference_density_sums(child, link_ratio)
        ),
    ]


def test_density_sums_and_densest_node_match_reference():
    for rng in map(random.Random, range(200)):
        body = [generate_dom_tree(rng, 3) for _ in range(3)]
        chars, link_chars, _, _ = plain_counts(body)
        page, expected = Page("".join(map(spelled, body))), reference_density_sums(
            body, link_chars / chars
        )
        elements = [node for node in page.nodes if node.tag != TEXT_RUN]
        assert [page.sums[node] for node in elements] == pytest.approx(expected)
        assert expected[elements.index(page.heart)] == pytest.approx(max(expected))


def test_html_entities_are_decoded_once_and_inline_markup_adds_no_space():
    html = "<article><p>a<b>b</b> &amp;lt; &#233;&#x1F34E;\n\t <a href=/>c</a></p>d<hr>e</article>"
    assert main_text(html) == "ab &lt; é\U0001f34e c d e"


def test_density_follows_the_published_formula():
    node = Node("div", chars=200, link_chars=40, tags=5, links=2)
    base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert composite_density(node, 0.25) == pytest.approx(40 * math.log(5 * 2.5, base))


HTML_FRAGMENTS = """<p> </p> <div> </div> <a </a> href=x> <li> <td> <table> <nav> <article> <h1> <svg/> <!--
    <![x <script> </body> <br> <header> < > & &# word""".split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "&#" + "9" * 5000])))
def test_malformed_html_returns_text_with_normalised_whitespace(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_page(spark):
    schema = {"page_id": "bigint", "url": "string", "html": "string", "text": "string"}
    long_text = " ".join([ONE] * 5000)
    cases = [(1, "u", "<p>\U0001f34e", "\U0001f34e")] * 2 + [
        (None, None, None, ""),
        (2, "u", "", ""),
    ]
    cases += [
        (3, "u", f"<nav>{LINKS_HTML}</nav>", ""),
        (4, "u", f"<p>{ONE}</p>" * 5000, long_text),
    ]
    pages = create_df(spark, schema, [(*case[:3], "mine") for case in cases])
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text, len(text)) for page_id, url, _, text in cases],
    )
    assert extract_main_text(create_df(spark, schema, [])).collect() == []


def test_sample_text_matches_article_elements(spark, folders):
    pages = (
        open_duckdb_session(folders["sample"])
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    )
    articles = {
        page_id: re.search("(?s)<article>.*</article>", html)[0]
        for page_id, html in pages
    }
    texts = {
        page_id: markup.unescape(re.sub("<[^>]*>", " ", html))
        for page_id, html in articles.items()
    }
    actual = page_articles(spark, folders["sample"]).select("page_id", "text")
    assert_same_rows(
        actual, [(page_id, " ".join(text.split())) for page_id, text in texts.items()]
    )
