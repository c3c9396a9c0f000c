"""Test article extraction on synthetic pages with various layouts and malformed HTML."""

import re
from html import unescape
from math import prod

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import plans
from ledgerloom.llm.corpus import read_table
from ledgerloom.llm.html_text import (
    extract_main_text,
    extract_article,
    score,
    parse_and_score_page,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows

LINES = [
    f"Paragraph {n}, which runs on, as prose does, for quite a few words."
    for n in range(4)
]
P = [f"<p>{line}</p>" for line in LINES]
BODY = "".join(P)
BOILERPLATE_HTML = (
    "<p>Other words, with commas, and more commas, that belong elsewhere, truly.</p>"
)
LINKS = "".join(
    f'<li><a href="/{n}">Another story, worth a read, {n}</a>' for n in range(30)
)
FRAGMENTS = "<p> </p> <div> </div> <li> <main> <form> <a <![ <!-- &# > x, \0".split()

LAYOUTS = {
    "semantic": f"""<header>{BOILERPLATE_HTML}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id=comments>{BOILERPLATE_HTML * 20}</section></main><aside>{BOILERPLATE_HTML}</aside><footer>{BOILERPLATE_HTML}""",
    "classes": f"""<body class="menu-open"><div class="cookieBanner">{BOILERPLATE_HTML}</div>
        <div class="page has-sidebar"><div class="entry-content">{BODY}</div>
        <div class="sidebar">{BOILERPLATE_HTML * 9}</div></div><div role=contentinfo>{BOILERPLATE_HTML}</div>""",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>All rights</div>",
    "tables": f"<table><tr><td><ul>{LINKS}</ul><td>{'<br>'.join(LINES)}<tr><td>Imprint</table>",
    "split": f"""<div class=k7>{P[0]}{P[1]}</div><div class=ad-slot>{BOILERPLATE_HTML}</div>
        <div class=k7>{P[2]}</div>{P[3]}""",
    "flat": f"<ul>{LINKS}</ul>{BODY}<div><a href=a>Imprint</a> <a href=b>Privacy</a></div>",
    "misleading class": f"""<div class=content-sidebar-wrap><article>{BODY}</article>
        <div class=sidebar>{BOILERPLATE_HTML * 9}</div></div><div>All rights</div>""",
    "teasers aside": f"<aside><article>{BOILERPLATE_HTML * 9}</article></aside><div>{BODY}</div>",
    "interrupted": f"""<article>{P[0]}<div class="advert">{BOILERPLATE_HTML}</div><section>{P[1]}{P[2]}
        <form>{BOILERPLATE_HTML}</form><script>a = "</p>"</script></section><p hidden>x<!-- y -->{P[3]}""",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><div id=content>{BODY}</div></form>",
    "a block each": "<div>"
    + "".join(f"<div>{line}</div>" for line in LINES)
    + "</div>",
    "comments allowed": f'<article class="post comments-open">{BODY}</article><div>Imprint</div>',
    "an opinion piece": f'<article class="post comment">{BODY}</article><div>Imprint</div>',
    "room for a sidebar": f"""<div class="site sidebar-right"><div class="entry-content">{BODY}
        </div><div class=sidebar>{BOILERPLATE_HTML * 9}</div></div><div>All rights reserved</div>""",
    "only a misleading name": f"<div class=sidebar-left>{BODY}</div><div>All rights reserved</div>",
    "one large form": f'<form id="form1"><div id="body">{BODY}</div></form>',
    "many comments": f"""<div>{BODY}</div><div id=comments-area>{BOILERPLATE_HTML * 300}</div>
        {f"<article class=comment><div class=content>{BOILERPLATE_HTML * 9}</div></article>" * 30}""",
    "furniture inside": f"""<article>{P[0]}<div class=social-row-3>Share this</div>{P[1]}
        <div id=more-related-reads><ul>{LINKS}</ul>{BOILERPLATE_HTML}</div><span class=ad>Buy now</span>{P[2]}
        <x-box class=promo>{BOILERPLATE_HTML}</x-box>{P[3]}<section id=comments><h2>Comments</h2>{BOILERPLATE_HTML * 99}
        </section><table><tr><td><a href=a>Back</a><td><a href=b>Next</a></table></article>""",
}

# Article fragments whose names or links resemble boilerplate, mapped to their expected lines.
EXTRACTION_CASES = {
    f'<section id="related-work">{P[0]}</section>': [LINES[0]],
    "<section id=cookies><h2>Cookies</h2><p>We bake.</section>": [
        "Cookies",
        "We bake.",
    ],
    '<h2 id="binary-search">Binary search</h2>': ["Binary search"],
    "<header><h1 class=header>Title</h1><p>Posted on Monday</header>": ["Title"],
    '<p>Kim joined the <a id="social-democrats" href="/x">Social Democrats</a> in 1990.': [
        "Kim joined the Social Democrats in 1990."
    ],
    "<pre>x = 1 <span class=comment># one</span></pre>": ["x = 1 # one"],
    '<table><tr class=header><th>City<th>People<tr><td><a href="/p">Paris</a><td>2m</table>': [
        *"City People Paris 2m".split()
    ],
    '<table><tr><td><div><a href="/p">Paris</a></div></table>': ["Paris"],
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_article(f"<title>Site, name</title>{LAYOUTS[layout]}") == "\n".join(
        LINES
    )


@pytest.mark.parametrize("part", EXTRACTION_CASES)
def test_keeps_article_content_that_resembles_boilerplate(part):
    assert extract_article(f"<article>{part}{BODY}</article>") == "\n".join(
        [*EXTRACTION_CASES[part], *LINES]
    )


def test_boilerplate_only_page_returns_empty_text():
    html = f"<div class=cookie-bar>{BOILERPLATE_HTML}</div><form>Log in</form><div id=comments>{BOILERPLATE_HTML * 9}"
    assert extract_article(html) == ""


PARAGRAPH = st.tuples(
    st.sampled_from(["x", "one, two", LINES[0], LINES[1] * 3]), st.booleans()
)
CLASS = st.sampled_from(["", "", "", "content", "search-trees", "sidebar", "comments"])
TREES = st.recursive(
    PARAGRAPH, lambda children: st.tuples(CLASS, st.lists(children, max_size=4))
)


def reference_scores(tree):
    """Yield each div's score in a tree of (class, children) divs and (text, is_link) paragraphs."""

    def walk(node, ancestors=()):
        yield node, ancestors
        for child in node[1] if isinstance(node[1], list) else ():
            yield from walk(child, (*ancestors, node))

    def iter_paragraphs(node, skip_boilerplate=False):
        for (text, is_link), ancestors in walk(node):
            in_boilerplate = any(
                name in ("sidebar", "comments") for name, _ in ancestors[1:]
            )
            if isinstance(is_link, bool) and not (skip_boilerplate and in_boilerplate):
                yield text, is_link, ancestors

    def score_text(text):
        return min(len(text) / 25, 1) + text.count(",") + len(text) / 100

    def score_subtree(node, skip_boilerplate=False):
        return sum(
            score_text(text) for text, *_ in iter_paragraphs(node, skip_boilerplate)
        )

    def get_weight(node):
        if node[0] != "sidebar":
            return {"search-trees": 0.5, "comments": 0}.get(node[0], 1)
        if any(
            descendant[0] == "content" and score_subtree(descendant)
            for descendant, _ in walk(node)
        ):
            return 0.25
        candidates = (
            n
            for n, ancestors in walk(tree)
            if {"sidebar", "comments"}.isdisjoint(dict(ancestors))
        )
        has_main_content = any(
            n[0] == "content" and score_subtree(n, skip_boilerplate=True) >= 2
            for n in candidates
        )
        return 0 if score_subtree(node) < 8 else 0.05 if has_main_content else 0.25

    for node, ancestors in walk(tree):
        if isinstance(node[1], list):
            depth_weights = dict(enumerate([1, 1 / 2, 1 / 6, 1 / 9, 1 / 12], 1))
            content_score = sum(
                score_text(text)
                * depth_weights.get(len(path), 0)
                * prod(map(get_weight, ancestors + path))
                for text, _, path in iter_paragraphs(node)
            )
            lengths = [
                (len(text), is_link)
                for text, is_link, _ in iter_paragraphs(node, skip_boilerplate=True)
            ]
            link_density = sum(n for n, is_link in lengths if is_link) / (
                sum(n for n, _ in lengths) or 1
            )
            yield content_score * (1 - link_density) * (
                2 if node[0] == "content" else 1
            )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TREES, max_size=4))
def test_scores_match_reference_on_random_trees(children):
    def render_html(node):
        text, content = node
        if isinstance(content, list):
            return f'<div class="{text}">{"".join(map(render_html, content))}</div>'
        return f"<p><a href=x>{text}</a></p>" if content else f"<p>{text}</p>"

    tree = ("", children)
    actual = [
        score(element)
        for element in parse_and_score_page(render_html(tree)).elements
        if element.tag == "div"
    ]
    assert actual == pytest.approx(list(reference_scores(tree)))


def test_preserves_block_order_and_short_lines():
    html = """<article><h1>A &amp; B</h1><p>one\n\t <b>t<i>w</b>o <a href=x>three</a>&#33;
        <ul><li>first<li>second</ul>loose &lt;text&gt;<p>&nbsp;<h2>End</article>"""
    assert (
        extract_article(html)
        == "A & B\none two three!\nfirst\nsecond\nloose <text>\nEnd"
    )


def test_merges_only_siblings_similar_to_top_container():
    html = f"""<h1>Title</h1><div class=k7>{BODY * 3}</div><div class=k7>{BODY}</div>{P[0]}
        <div class=z2>{BOILERPLATE_HTML * 2}</div><h3>More</h3><p>Imprint"""
    assert extract_article(html) == "\n".join(["Title", *LINES * 4, LINES[0]])


def test_score_tie_selects_first_container():
    template = "<div>x<div><div><div><p>{}</div></div></div></div>"
    assert (
        extract_article(template.format("a" * 900) + template.format("b" * 900))
        == "a" * 900
    )


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    assert all(
        line == line.strip() for line in extract_article("".join(fragments)).split("\n")
    )


def test_handles_very_long_numeric_character_references():
    html = f"<p title='&#{'1' * 5000};'>a&#{'0' * 5000}98;c&#{'9' * 5000};"
    assert extract_article(html) == "abc\ufffd"


def test_edge_case_rows(spark):
    long_text = "word, " * 400_000 + "📄"
    rows = [
        (1, "u"),
        (2, None, ""),
        (3, "u", f"<nav>{BOILERPLATE_HTML}"),
        (4, "u", "<div>" * 5000 + long_text),
    ]
    pages_df = table(
        spark, "page_id long, url string, html string", rows + [(None, "u", "é")] * 2
    )
    expected = [
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "", 0),
        (4, "u", long_text, len(long_text)),
    ]
    expected += [(None, "u", "é", 1)] * 2
    assert_rows(extract_main_text(with_conflicting_columns(pages_df)), expected)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracted_text_matches_article_elements_in_dataset(spark, small_dir):
    def get_article_text(html):
        parts = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        lines = (" ".join(unescape(part.replace("<b>", "")).split()) for part in parts)
        return "\n".join(filter(None, lines))

    expected = {
        p.page_id: get_article_text(p.html)
        for p in read_table(spark, small_dir, "pages").collect()
    }
    assert {
        p.page_id: p.text
        for p in plans.plan_article_extraction(spark, small_dir).collect()
    } == expected
