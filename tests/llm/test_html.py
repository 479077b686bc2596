"""Tests for main-text extraction on synthetic sites and the sample pages."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.llm import queries
from keelson.llm.html.extraction import extract_main_text
from keelson.llm.html.kinds import KindCache
from keelson.llm.html.page import Page
from keelson.llm.html.voting import find_consensus_paths
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, get_executed_plan, generate_text
from tests.support import make_df, collect_by_key, collect_rows, read_raw_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = generate_text(99, 60)

# Synthetic layouts as (page template, section template). `{teaser}` is unlabeled boilerplate that varies per page.
LAYOUTS = {
    "blog": (
        '<div id="page"><div class="logo">Site name</div><div class="k1 by-{author} in-{topic}" id="p{number}">'
        '<h1>{title}</h1>{sections}<div class="share-buttons">Share</div></div><div class="k2">{teaser}</div></div>',
        '<div class="part"><h2>{heading}</h2><p>{text}</p></div>',
    ),
    "journal": (
        '<header>Site name</header><div class="k2"><p>{teaser}</div><article class="by-{author} comments-open">'
        '<header><div><h1>{title}</h1></div><time>May</time></header>{sections}<ol class="comment-list">'
        "<li><p>{teaser}</ol></article><footer>Imprint</footer>",
        '<section id="{slug}"><h2>{heading}</h2><p>{text}</section>',
    ),
    "portal": (
        '<form id="all"><table><tr><td class="k3"><a href=/>Home</a> <a href=/a>About</a><td class="k4 in-{topic}">'
        '<h1>{title}</h1>{sections}<td class="k5"><p>{teaser}</table></form>',
        "<h2>{heading}</h2><p>{text}",
    ),
}


def extract_article_text(markup: str) -> str:
    page = Page(markup, KindCache())
    return page.text_of(article) if (article := page.own_article()) else ""


def make_non_semantic_page(page_id: int, article: str) -> str:
    """Build a page with no semantic tags or descriptive class names."""
    paragraphs = "".join(f"<p>{line}" for line in article.split("\n"))
    boilerplate = f'<div><div class="c3">{BOILERPLATE_TEXT}</div></div>'
    return f'<div class="c1"><div class="c2 item-{page_id}">{paragraphs}</div></div>{boilerplate}'


def generate_page(layout: str, page_id: int, rng: random.Random) -> tuple[str, str]:
    """Return (HTML, article text). Section lengths vary widely, and every seventh page has a much longer teaser."""
    page_template, section_template = LAYOUTS[layout]

    def make_text(n_words: int) -> str:
        return " ".join(generate_text(rng.randrange(10**9), n_words).split())

    lengths = [200, *rng.choices([2, 8, 40], k=rng.randrange(4))]
    title = make_text(4)
    parts = [
        (make_text(2), make_text(length))
        for length in rng.sample(lengths, len(lengths))
    ]
    slugs = rng.sample(
        ["intro", "related-work", "ad-hoc-tests", "social-costs"], len(parts)
    )
    sections = "".join(
        section_template.format(slug=slug, heading=a, text=b)
        for slug, (a, b) in zip(slugs, parts)
    )
    metadata = {
        "author": rng.choice(["ann", "bob", "cy"]),
        "topic": rng.choice("xyz"),
        "number": page_id,
    }
    markup = page_template.format(
        title=title,
        sections=sections,
        teaser=make_text(20 if page_id % 7 else 900),
        **metadata,
    )
    return markup, "\n".join([title, *(line for part in parts for line in part)])


def reference_path_vote(markups: list[str]) -> list[str]:
    """Compute the consensus DOM paths for one host's pages in pure Python."""
    paths_by_text = {}
    for page in (Page(markup, KindCache()) for markup in markups):
        article = page.own_article()
        paths_by_text[page.text_of(article)] = page.kinds_above(article.root)
    min_votes = max(2, len(paths_by_text) / 5)
    counts = Counter(
        (depth, name)
        for path in paths_by_text.values()
        for depth, kind in enumerate(path)
        for name in kind.names
    )
    votes = Counter()
    for path in paths_by_text.values():
        steps = []
        for depth, kind in enumerate(path):
            threshold = max([min_votes, *(counts[depth, name] for name in kind.names)])
            frequent_names = sorted(
                name for name in kind.names if counts[depth, name] >= threshold
            )
            steps.append(
                kind.tag
                + "".join(frequent_names)
                + "*" * (len(frequent_names) < len(kind.names))
            )
        votes[" ".join(steps)] += 1
    return sorted(
        (path for path in votes if votes[path] >= min_votes),
        key=lambda path: (-votes[path], path),
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "plain &lt;text&gt; &amp;amp; 1 < 2 &#x1F600;&eacute",
            "plain <text> &amp; 1 < 2 😀é",
        ),
        (
            "<P>one <B>t</B>wo\n\t three&nbsp; <p><b>four<br>five<p> </p>six",
            "one two three\nfour\nfive\nsix",
        ),
        (
            '<script>a="</p><p>x"</SCRIPT ><style>p{}</style><!-- <p>y --><p title="a>b">z</p></i>',
            "z",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<article><header><h1>Title</h1><time>today</time></header><p>Body</article>",
            "Title\nBody",
        ),
        (
            "<form><nav>menu</nav><div><p>all inside one form</div></form>",
            "all inside one form",
        ),
        (
            '<p>seen<p hidden>not<div style="display: none">not</div><p>cut <a href="off',
            "seen\ncut",
        ),
        (
            '<p>intro<h2 id="related-work">Related work</h2><p><a href=1>a link</a> <a href=2>too</a>',
            "intro\nRelated work\na link too",
        ),
        (
            '<nav>only a menu</nav><div class="ad">and an advert</div><article></article>',
            "",
        ),
        (
            '<div class="has-sidebar tag-ads">a <svg/>text<p class="cookieBanner">no<p ID=FOOTER>no</div>',
            "a text",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("kept" + "<a " * 50_000, "kept"),
        (
            f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;&#{'0' * 5_000}c&#x{'F' * 5_000};",
            "a\ufffdbA\ufffdc\ufffd",
        ),
        (
            "<article><header><div><h1>Title</h1>by Ann</div></header><p>Body</article>",
            "Title\nBody",
        ),
        ("<header><h1>Site name</h1></header><p>Body", "Body"),
        ("<form><input name=state><p>One.<p>Two.</form>", "One.\nTwo."),
        (
            '<article><p>Body<section id="related-work"><p>Others tried.</section></article>',
            "Body\nOthers tried.",
        ),
        (
            '<p>x = 1 <span class="hljs-comment"># one</span> <span class="ad">Buy</span>',
            "x = 1 # one",
        ),
        ('<pre>x = 1 <span class="token comment"># one</span></pre>', "x = 1 # one"),
        ('<table><tr class="header"><th>Year<tr><td>2020</table>', "Year\n2020"),
        (
            '<div class="cookie-notice"><p>We use cookies.</div><footer><div><p>Imprint</div></footer>',
            "",
        ),
        ("<h1>" * 5_000 + "nested", "nested"),
    ],
    ids=range(22),
)
def test_extracts_text_from_markup(markup, text):
    assert extract_article_text(markup) == text


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "classes",
    [
        "post comments-open",
        "ad-free",
        "share-enabled",
        "sidebar-right",
        "post sidebar-right",
        "sponsored",
    ],
)
def test_boilerplate_like_class_does_not_drop_article(tag, classes):
    body = " ".join(generate_text(1, 60).split())
    page = f'<div class="logo">Site name</div><{tag} class="{classes}"><h1>Title</h1><p>{body}</{tag}>'
    assert extract_article_text(page) == f"Title\n{body}"


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Title</h1><section><p>{}</section><section><p>End.</section></article>",
        "<div class=k1><h1>Title</h1><div class=k2><p>{}</div><div class=k3><p>End.</div></div>",
        "<div class=k1><div class=k2><h1>Title</h1></div><div class=k3><div><p>{}</div><p>End.</div></div>",
        "<div class=k1>Title</div><div class=k1><p>{}</div><div class=k1>End.</div>",
        "<main><div class=k1>Title</div><div class=k2><div><div><p>{}</div></div></div><div>End.</div></main>",
        "<div class=k1><h2>Title</h2><table><tr><td class=k2>{}<td class=k3>End.</table></div>",
    ],
    ids=range(6),
)
def test_keeps_short_sections_next_to_long_section(layout):
    body = " ".join(generate_text(1, 2_000).split())
    page = f"<div class=logo>Site name</div>{layout.format(body)}<div class=k9><p>{BOILERPLATE_TEXT}</div>"
    assert extract_article_text(page) == f"Title\n{body}\nEnd."


def test_removes_boilerplate_inside_and_outside_article():
    filler = generate_text(1, 500)
    boilerplate = (
        f'<nav>{filler}</nav><aside><div>{filler}</div></aside><div class="cookie-notice">{filler}</div><form>{filler}</form>'
        f'<section id="comments"><div><p>{filler}</div></section><div role="banner">{filler}</div><footer>{filler}</footer>'
        '<ul><li><a href="/a">Home</a><li><a href="/b">About</a></ul>'
    )
    sections = "<section><p>First part of it.</section><section><p>Second part of it.</section>"
    article = f"<h1>Title</h1>{boilerplate}{sections}"
    page = f"<header>{filler}</header>{boilerplate}<main><article>{article}</article></main>"
    assert extract_article_text(page) == "Title\nFirst part of it.\nSecond part of it."


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_host_consensus_overrides_misleading_page(spark, max_broadcast_bytes):
    articles = [generate_text(n, 200) for n in range(4)] + ["Too short to win."]
    rows = [
        (n, f"https://www.Site.example/{n}", make_non_semantic_page(n, text))
        for n, text in enumerate(articles)
    ]
    rows += [rows[4]] * 30 + [
        (5 + n, "http://site.example:80", f"<main>Other layout {n}</main>")
        for n in range(2)
    ]
    rows += [
        (7, "//site.example", "<section>A third layout</section>"),
        (8, None, rows[4][2]),
        (None, "junk", None),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).select(
        "*",
        *[F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "text"]],
    )
    assert collect_rows(find_consensus_paths(pages_df)) == [
        {"host": "site.example", "paths": ["body div.c1 div.c2*", "body main"]}
    ]

    extracted_df = extract_main_text(pages_df, max_broadcast_bytes=max_broadcast_bytes)
    assert ("_salts" in get_executed_plan(extracted_df)) == (max_broadcast_bytes == 0)
    expected_texts = [
        *articles,
        "Other layout 0",
        "Other layout 1",
        "A third layout",
        " ".join(BOILERPLATE_TEXT.split()),
    ]
    actual = collect_rows(extracted_df)
    assert len(actual) == len(rows)
    for row in actual:
        text = "" if row["page_id"] is None else expected_texts[row["page_id"]]
        assert (row["text"], row["n_chars"], row["by_consensus"]) == (
            text,
            len(text),
            row["page_id"] in range(7),
        )
        assert row["host"] == row["paths"] == row["page"] == "mine"


def test_host_consensus_overrides_boilerplate_class(spark):
    def make_page(page_id: int, classes: str) -> str:
        return f'<div class="k1">Site name</div><div class="{classes}"><p>Article number {page_id} says this.</div>'

    rows = [
        (n, "//site.example", make_page(n, "k2 promo" if n == 4 else "k2"))
        for n in range(5)
    ]
    assert extract_article_text(rows[4][2]) == "Site name"
    actual = collect_by_key(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    assert [actual[n]["text"] for n in range(5)] == [
        f"Article number {n} says this." for n in range(5)
    ]


def test_generated_sites_match_reference_paths_and_expected_articles(
    spark, many_partitions
):
    rng = random.Random(3)
    rows = []
    articles = []
    markups_by_host = defaultdict(list)
    sites = {f"{name}.example": [name] for name in LAYOUTS} | {
        "mixed.example": ["blog", "portal"]
    }
    for host, layouts in sites.items():
        for page_index in range(42):
            markup, article = generate_page(
                layouts[page_index % len(layouts)], len(rows), rng
            )
            rows.append((len(rows), f"https://{host}/{page_index}", markup))
            articles.append(article)
            markups_by_host[host].append(markup)
    assert (
        sum(
            extract_article_text(row[2]) != article
            for row, article in zip(rows, articles)
        )
        == len(rows) / 7
    )

    pages_df = make_df(spark, PAGE_SCHEMA, rows).repartition(5)
    paths_by_host = {
        host: row["paths"]
        for host, row in collect_by_key(find_consensus_paths(pages_df), "host").items()
    }
    assert paths_by_host == {
        host: reference_path_vote(markups) for host, markups in markups_by_host.items()
    }
    assert (
        paths_by_host["blog.example"] == ["body div#page div.k1*"]
        and len(paths_by_host["mixed.example"]) == 2
    )
    actual = collect_by_key(extract_main_text(pages_df), "page_id")
    assert [
        (actual[n]["text"], actual[n]["by_consensus"]) for n in range(len(rows))
    ] == [(a, True) for a in articles]


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    extracted = collect_by_key(queries.page_texts(spark, sample_dir), "page_id")
    for page in read_raw_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        assert extracted[page["page_id"]]["text"] == "\n".join(filter(None, blocks))
