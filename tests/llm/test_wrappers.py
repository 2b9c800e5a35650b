"""Tests for main text extraction. All sites, articles and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventatlas.llm.wrappers import extract_cohort, extract_main_text, main_text
from tests.llm.support import sorted_rows, prose, with_conflicting_columns
from tests.support.rows import read_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def article(n):
    return [prose(f"title {n}", 5), *(prose(f"{n} {i}", 30) for i in range(2 + n % 4))]


def make_non_semantic_page(n):
    """Build a page with no semantic tags, classes or IDs to identify the main content."""
    title, *paragraphs = article(n)
    menu = "".join(f"<a href='/{n}'>{prose(n + item, 2)}</a> " for item in range(4))
    return f"""<body><div>The Daily Example</div>{"<div><i>Sale today</i></div>" * (n % 2)}
        <div>{menu}</div>
        <div><div><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Please subscribe.</div>
             <div>{prose(f"advert {n % 2}", 20)}</div></div>
        <div>{prose(f"weather {n}", 6)}</div><div>{prose("terms of use", 400)}</div>"""


def extract_single_page(page):
    return extract_cohort([page])[0][0]


def test_infers_template_without_semantic_markup():
    results = extract_cohort([make_non_semantic_page(n) for n in range(8)])
    assert [text for text, _ in results] == ["\n".join(article(n)) for n in range(8)]
    assert all(
        template_chars > len(prose("terms of use", 400))
        for _, template_chars in results
    )
    assert prose("terms of use", 400) in extract_single_page(make_non_semantic_page(0))


def test_article_repeated_on_most_pages_is_not_classified_as_template():
    texts = [prose("syndicated")] * 5 + [prose("own")]
    pages = [
        f"<!-- {n} --><div>Site</div><article>{text}" for n, text in enumerate(texts)
    ]
    assert [text for text, _ in extract_cohort(pages)] == texts
    assert [text for text, _ in extract_cohort(pages[:2])] == texts[:2]


def make_multi_container_page(n, ad_seed, items=(), suffix=""):
    """Return the HTML and expected text of a page whose article spans multiple containers."""
    title, *paragraphs = article(n)
    items_html = "".join(f"<li>{item}" for item in items)
    page = f"""<div>{prose(ad_seed, 5)}</div><article><h1 class=title>{title}</h1>
        <div><p>{"<p>".join(paragraphs)}{suffix}</div><ul>{items_html}</ul></article>"""
    return page, "\n".join([title, *paragraphs[:-1], paragraphs[-1] + suffix, *items])


@pytest.mark.parametrize("others", [0, 1, 10])
@pytest.mark.parametrize("copies", [2, 6])
def test_article_duplicated_across_urls_keeps_title_and_lists(copies, others):
    site = [
        make_multi_container_page(0, ad_seed, ["salt", "pepper"])
        for ad_seed in range(copies)
    ]
    pages, texts = zip(
        *site,
        *(make_multi_container_page(n + 1, n) for n in range(others)),
        strict=True,
    )
    assert tuple(text for text, _ in extract_cohort(pages)) == texts


def test_list_shared_by_two_article_versions_is_not_classified_as_template():
    site = [
        make_multi_container_page(0, 0, ["salt", "pepper"], suffix)
        for suffix in ("", " Updated.")
    ]
    pages, texts = zip(
        *site, *(make_multi_container_page(n + 1, n) for n in range(10)), strict=True
    )
    assert tuple(text for text, _ in extract_cohort(pages)) == texts


def make_plain_page(blocks, tag="article"):
    """Return the HTML and expected text of a page whose article is in a single container."""
    title, *paragraphs = blocks
    body = f"<{tag}><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</{tag}>"
    return f"<div>The Daily Example</div>{body}", "\n".join(blocks)


def make_long_article(n_paragraphs):
    return ["A long read", *(prose(f"long {i}", 90) for i in range(n_paragraphs))]


def assert_extracted(site):
    pages, texts = zip(*site, strict=True)
    assert tuple(text for text, _ in extract_cohort(pages)) == texts


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize(
    ("versions", "paragraphs", "others"),
    [(3, 4, 0), (5, 100, 40), (42, 4, 84), (60, 4, 2)],
)
def test_preserves_text_of_near_duplicates_and_other_cohort_pages(
    versions, paragraphs, others, box
):
    texts = [[*make_long_article(paragraphs), f"Update {n}."] for n in range(versions)]
    assert_extracted(
        make_plain_page(blocks, box)
        for blocks in [*texts, *map(article, range(others))]
    )


def test_preserves_headline_when_versions_differ_in_every_paragraph():
    title, *paragraphs = make_long_article(4)
    assert_extracted(
        make_plain_page([title, *(f"{p} v{n}" for p in paragraphs)]) for n in range(12)
    )


def test_preserves_body_when_versions_differ_only_in_separate_container():
    blocks = make_long_article(2)
    page = f"<article><div><p>{'<p>'.join(blocks)}</div><div>"
    timestamps = [f"Updated {n} minutes ago." for n in range(50)]
    assert_extracted(
        (page + timestamp, "\n".join([*blocks, timestamp])) for timestamp in timestamps
    )


def test_preserves_page_specific_text_in_template_slot():
    def make_page(n, note):
        return f"<article><div><p>{'<p>'.join(article(n))}</div><div>{note}</div></article>"

    site = [
        (make_page(n, prose("appeal", 20)), "\n".join(article(n))) for n in range(9)
    ]
    assert_extracted(
        [
            *site,
            (make_page(9, "A correction."), "\n".join([*article(9), "A correction."])),
        ]
    )


def test_preserves_excerpt_and_returns_empty_text_for_template_only_page():
    site = [make_plain_page(make_long_article(n_paragraphs)) for n_paragraphs in (1, 9)]
    assert_extracted(site)
    site = [make_plain_page(article(n)) for n in range(5)]
    assert_extracted([*site, ("<div>The Daily Example</div><article></article>", "")])


def test_link_heavy_page_does_not_mark_other_articles_as_navigation():
    links = [f"<a href=/{n}>{prose(n, 8)}</a>" for n in range(500)]
    pages, texts = zip(*(make_plain_page(article(n)) for n in range(5)), strict=True)
    results = extract_cohort([*pages, make_plain_page(["Archive", *links])[0]])
    assert tuple(text for text, _ in results[:-1]) == texts


def test_removes_unmarked_comments_even_when_longer_than_article():
    def make_page(n):
        title, *paragraphs = article(n)
        comments = "".join(
            f"<div><div>reader{n}{i}</div><p>{prose(f'comment {n} {i}', 40)}</div>"
            for i in range(n)
        )
        return f"<main><div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div><div>{comments}</div>"

    results = extract_cohort([make_page(n) for n in range(8)])
    assert [text for text, _ in results] == ["\n".join(article(n)) for n in range(8)]
    assert extract_single_page(make_page(7)) == "\n".join(article(7))


STEPS_HTML = "<div><div><p>Step 1<p>Mix</div><div><p>Step 2<p>Bake</div></div>"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<main>body<div class=commentList>no</div><div id=topnav>no</div>", "body"),
        (
            "<article><header><h1><a href=/t>T</a></h1></header>body</article>",
            "T\nbody",
        ),
        ("<div><h1>Site</h1></div><article><h1>T</h1>body</article>", "T\nbody"),
        (
            "<div><h1>Site</h1></div><div><h1>T</h1></div><article>body</article>",
            "T\nbody",
        ),
        (
            "<article class=tag-social><h1>T</h1>body</article><footer>a longer footer",
            "T\nbody",
        ),
        ("<main><p>body<section><h2>2 Comments</h2><p>a much longer reply", "body"),
        (
            "<main><p>body<div><h3 class=x>Related articles</h3><p>a teaser</div>end",
            "body\nend",
        ),
        (
            "<main><p>body<h2>Comments</h2><p>begin with #",
            "body\nComments\nbegin with #",
        ),
        (
            "<article><h1>T</h1>body<article>a much longer reply</article></article>",
            "T\nbody",
        ),
        (
            f"<article><div>A short recipe</div>{STEPS_HTML}",
            "A short recipe\nStep 1\nMix\nStep 2\nBake",
        ),
    ],
    ids=range(10),
)
def test_preserves_headlines_and_removes_trailing_boilerplate(page, expected):
    assert extract_single_page(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;\n b&nbsp;<b>c</b>d &#233;&lt;<br>e<p>1 < 2",
            "a & b cd é<\ne\n1 < 2",
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->text",
            "text",
        ),
        (
            "<p title='a > b'>shown<p hidden>no<p>too <button>no</button><svg/>yes",
            "shown\ntoo yes",
        ),
        (
            "<header>no</header><main><header><h1>T</h1></header>body<form>no</form>",
            "T\nbody",
        ),
        (
            "<article>a<ul><li>b<li>c</ul><p class=ad-box>no<p>d</article>later",
            "a\nb\nc\nd",
        ),
        (
            "<article>short</article><div id=comments><article>much longer reply",
            "short",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1>all inside<aside>no</aside>",
            "T\nall inside",
        ),
        (
            "<section>the longer first one</section><section>two",
            "the longer first one\ntwo",
        ),
        ("</div></b><p>cut off <a href='x", "cut off"),
        ("<nav>only</nav><footer>furniture</footer>", ""),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page_markup(page, expected):
    assert extract_single_page(page) == expected


def test_deeply_nested_and_wide_pages_are_not_truncated():
    assert extract_single_page("<div>" * 5000 + "deep") == "deep"
    pages = [
        "<main>" + "".join(f"<div>{prefix}{n}</div>" for n in range(4000))
        for prefix in "ab"
    ]
    assert [len(text.split("\n")) for text, _ in extract_cohort(pages)] == [4000, 4000]


HTML_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <!-- --> ' \" = &# p div a li td svg script main hidden".split(),
]


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_malformed_html_does_not_raise(pages):
    assert len(extract_cohort(pages)) == len(pages)


def test_splits_large_host_into_cohorts_and_preserves_edge_case_rows(spark, any_size):
    rows = [
        (n, f"https://News.example:80/{n}", make_non_semantic_page(n))
        for n in range(200)
    ]
    expected = [(n, url, "\n".join(article(n))) for n, url, _ in rows]
    edge_cases = [
        (None, None, "one"),
        (1, "no host", "two"),
        (2, "//a/b", ""),
        *[(3, "//c", "x")] * 150,
    ]
    rows += [*edge_cases, (4, "//a/b", None)]
    expected += [*edge_cases, (4, "//a/b", "")]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "text", "cohort"
    )
    actual = extract_main_text(df, cohort_pages=30).collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(expected)
    assert extract_main_text(df.limit(0)).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_expected_text(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = [
        (r["page_id"], r["url"], extract_expected_text(r["html"]))
        for r in read_rows(sample_dir, "pages")
    ]
    actual = main_text(spark, sample_dir).drop("template_chars").collect()
    assert sorted_rows(actual) == sorted_rows((*page, len(page[2])) for page in pages)
