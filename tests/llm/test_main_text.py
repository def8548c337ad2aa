"""Tests for wrapper induction and main text extraction. All sites and pages are synthetic."""

import re
import time
from collections import Counter
from functools import reduce
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storetally.llm.main_text import (
    TEXT,
    TextSegment,
    align,
    extract_article_text,
    decode,
    encode,
    extract_main_text,
    infer_wrappers,
    page_main_texts,
    page_wrapper,
    parse_page,
    score_wrapper,
)
from tests.llm.texts import LONG_TEXT, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id: bigint, url: string, html: string"

MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World news", "Contact us")
    )
    + "</ul>"
)
SITE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><div role="alert">We use cookies</div>
        <main><article><h1>{title}</h1>{first}<div class="adSlot">{other}</div>{rest}<footer>{other}</footer></article>
        <section id="comments">{comments}</section></main><aside><p>{other}</aside><form><label>Mail</label></form>""",
    "named": """<form><div class="page sidebar-left"><div id="topNav">{menu}</div><div class="post-title">
        <h1>{title}</h1></div><div class="entry has-ads">{first}{rest}</div><div class="sidebar"><p>{other}</div>""",
    "obscure": """<div class="x">{menu}</div><div class="y">{other}</div><div class="z"><h1>{title}</h1>{first}
        <div class="q">Sign up for our letter</div>{rest}<p>Tell your friends!</p>{menu}</div>
        <div class="w"><h3>Readers say</h3>{comments}</div><div class="v">All rights reserved</div>""",
    "nested comments": """<article><h1>{title}</h1>{first}{rest}<div class="w"><h3>Readers say</h3>{comments}</div>""",
    "unnamed": """<div><p>{other}</div><div><h1>{title}</h1></div><div>{first}{rest}</div><div><p>{other}</div>""",
    "shared frame": """<div class="f"><h1>{title}</h1><div class="t">{first}{rest}</div>
        <div class="s"><h3>About us</h3><p>{other}</div>{comments}</div>""",
    "subheaded": """<div class="x"><h1>The Site</h1>{other}</div><div class="z"><h2>{title}</h2>{first}
        <div class="t">{rest}</div></div><div class="y"><p>{other}<p>{other}</div><div class="w">{comments}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{other}</table>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page from the given layout and return its HTML and expected main text."""
    rng = Random(seed)

    def make_text(n_words: int) -> str:
        return " ".join(prose(rng.random(), n_words).split())

    block_templates = rng.choices(
        ["<p>{}</p>", "<p><b>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>"],
        k=rng.randrange(8),
    )
    blocks = [
        ("<p>{}", make_text(60)),
        *(
            (template, make_text(40 if template.startswith("<p") else 6))
            for template in block_templates
        ),
    ]
    comments = (
        f'<div class="c"><div class="u">{make_text(2)}</div><p>{make_text(50)}</p></div>'
        for _ in range(seed % 5)
    )
    title, (first, *rest) = make_text(5), (
        template.format(text) for template, text in blocks
    )
    fields = {
        "menu": MENU_HTML,
        "title": title,
        "first": first,
        "rest": "".join(rest),
        "comments": "".join(comments),
    }
    return layout.format(other=make_text(12), **fields), "\n".join(
        [title, *(text for _, text in blocks)]
    )


def alone(html: str) -> str:
    return extract_article_text(page_wrapper(html), score_wrapper(page_wrapper(html)))


def tokens(item) -> str:
    return (
        TEXT
        if isinstance(item, TextSegment)
        else f"<{item.tag}>{''.join(map(tokens, item.children))}</{item.tag}>"
    )


def test_mismatches_become_optional_and_repeated_groups():
    pages = ["<h1>a</h1><ul><li>b</ul>", "<h1>c</h1><p>d</p><ul><li>e<li>f</ul>"]
    wrapper = reduce(align, map(page_wrapper, pages))
    assert (
        str(wrapper)
        == "<html><h1>#text</h1>(<p>#text</p>)?<ul>(<li>#text</li>)+</ul></html>"
    )
    assert str(decode(encode(wrapper))) == str(wrapper)


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<p>",
    "<h2>x</h2>",
    "<ul>",
    "<li>",
    "</ul>",
    "x",
    "<pre></pre>",
]
HTML_FRAGMENTS_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=9)


@settings(deadline=None, max_examples=300)
@given(st.lists(HTML_FRAGMENTS_STRATEGY.map("".join), min_size=2, max_size=5))
def test_inferred_wrapper_matches_all_source_pages(pages):
    wrapper = align(
        *(reduce(align, map(page_wrapper, half)) for half in (pages[0::2], pages[1::2]))
    )
    assert "|" not in str(wrapper) and wrapper.pages == len(pages)
    assert all(
        re.fullmatch(str(wrapper), tokens(parse_page(html)[0])) for html in pages
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<title>t</title><p>a &amp;amp; <i>b</i>c&#233;&nbsp;\n d<br>e",
            "a &amp; bcé d\ne",
        ),
        (
            '<script>"</p>"</script><!-- <p>x --><style>p{}</style><P title="a>b">1 < 2</P></div>',
            "1 < 2",
        ),
        (
            '<p>a <span class="ad">buy</span>b</p><p hidden>c</p><p><a href="/">link</a></p><p class="cut',
            "a b\nlink",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Bye</footer><script>never closed", ""),
        ("<div>" * 3000 + "deep", "deep"),
        ("only text", "only text"),
        (
            "<div><p>a<table><tr><td>b<td>much longer<tr><td>c<td>cells</table></div>",
            "a\nb\nmuch longer\nc\ncells",
        ),
    ],
    ids=range(7),
)
def test_handles_malformed_and_unusual_html(html, text):
    assert alone(html) == text


@pytest.mark.parametrize(
    "inside, text",
    [
        ("<p>a <span class=ad>buy <span>now</span> cheap</span> b", "a b"),
        ("<p>a <i class='icon-share'/> b <button>copy</button> c", "a b c"),
        ("<p>a <span class=ad>never closed<p>b <span>c</span>", "a\nb c"),
        ("<p>a <span class=ad><i class=share>buy</span> b</i> c", "a b c"),
        (
            "<p>a</p><ins class=adsbygoogle><div>buy</div></ins><x-box id=comments><p>nice</p></x-box><p>b",
            "a\nb",
        ),
        ("<x-page class=header-fixed><h1>a</h1><p>b</p></x-page>", "a\nb"),
        ("<p>a</p><iframe src='/film'/><p>b", "a\nb"),
        (
            "<h2 id=related-work>Related work</h2><p><code><span class=comment># a</span></code>",
            "Related work\n# a",
        ),
        (f"<p>&#{'0' * 5000}65; &#{'1' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(9),
)
def test_removes_inline_boilerplate_and_preserves_article_text(inside, text):
    assert alone(f"<article>{inside}</article>") == text


def test_parses_very_long_tag_within_time_limit():
    start_time = time.process_time()
    assert alone(f'<p title="{" hidden" * 100_000} ">a') == "a"
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("name", ["semantic", "named", "unnamed", "table"])
def test_extracts_article_with_single_page_wrapper(name):
    for html, text in (make_page(SITE_TEMPLATES[name], seed) for seed in range(10)):
        assert alone(html) == text


@pytest.mark.parametrize("name", SITE_TEMPLATES)
def test_site_wrapper_extracts_articles_regardless_of_page_order(name):
    pages, texts = zip(*(make_page(SITE_TEMPLATES[name], seed) for seed in range(40)))
    wrappers = list(map(page_wrapper, pages))
    for ordered_wrappers in (wrappers, wrappers[::-1]):
        site_scores = score_wrapper(reduce(align, ordered_wrappers))
        assert (
            tuple(extract_article_text(wrapper, site_scores) for wrapper in wrappers)
            == texts
        )


LINKS_TEMPLATE = '<ul><li><a href="/1">{4}</a><li><a href="/2">{5}</a></ul>'
BOILERPLATE_PAGE_TEMPLATE = '<nav>{menu}</nav><article><h1>{0}</h1><p>{1}<div class="ad">{8}</div></article><div id="comments"><p>{9}'


@pytest.mark.parametrize("pages", [1, 3, 4, 12])
@pytest.mark.parametrize(
    "layout, text",
    [
        (
            "<header>{9}</header><article><header><h1>{0}</h1><p>{1}</p></header><p>{2}</article>",
            "{0}|{1}|{2}",
        ),
        (
            '<div class="site-header">{9}</div><div class="entry-header"><h1>{0}</h1></div><div><p>{1}',
            "{0}|{1}",
        ),
        (
            '<h1>{0}</h1><div class="article-body js-share-text"><p>{1}</div><div class="top-ad-slot">{9}',
            "{0}|{1}",
        ),
        (
            '<article><h1>{0}</h1><p>{1}<section id="server-side-rendering"><h2>{2}</h2><p>{3}',
            "{0}|{1}|{2}|{3}",
        ),
        (
            f"{{menu}}<article><h1>{{0}}</h1><p>{{1}}{LINKS_TEMPLATE}</article>",
            "{0}|{1}|{4}|{5}",
        ),
        (
            f"<div>{{menu}}<h1>{{0}}</h1><p>{{1}}{LINKS_TEMPLATE}<p>{{2}}{{menu}}</div>",
            "{0}|{1}|{4}|{5}|{2}",
        ),
        (
            "<article><h1>{0}</h1><div><h2>Parts</h2><p>{1}</div><h3>Method</h3><p>{2}",
            "{0}|Parts|{1}|Method|{2}",
        ),
        (
            '<div class="page sidebar-left"><h1>{0}</h1><p>{1}</p></div><footer>{9}</footer>',
            "{0}|{1}",
        ),
        *(
            (
                "<div><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>" + "<div>{9}</div>" * n,
                "{0}|{1}|{2}|{3}",
            )
            for n in (5, 6, 9)
        ),
        *(
            ("<div>" * depth + BOILERPLATE_PAGE_TEMPLATE, "{0}|{1}")
            for depth in (60, 70, 1_500)
        ),
        ('<div class="a"><p>{1}</div><div class="b"><p>{1}</div>', "{1}|{1}"),
    ],
    ids=range(15),
)
def test_extraction_is_independent_of_dom_depth_width_and_page_count(
    layout, text, pages
):
    page_texts = [
        [f"text {position} of page {page_id}" for position in range(10)]
        for page_id in range(pages)
    ]
    wrappers = [
        page_wrapper(layout.format(*texts, menu=MENU_HTML)) for texts in page_texts
    ]
    site_scores = score_wrapper(decode(encode(reduce(align, wrappers))))
    expected = [text.format(*texts).replace("|", "\n") for texts in page_texts]
    assert [
        extract_article_text(wrapper, site_scores) for wrapper in wrappers
    ] == expected


def test_extracts_deeply_nested_pages_when_host_exceeds_node_limit(rows):
    cases = [
        make_page("<div>" * 100 + SITE_TEMPLATES["obscure"], page_id)
        for page_id in range(12)
    ]
    pages_df = rows(
        PAGES_SCHEMA,
        *((page_id, "//deep.example", html) for page_id, (html, _) in enumerate(cases)),
    )
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_nodes=10))
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (page_id, text) for page_id, (_, text) in enumerate(cases)
    ]


def test_handles_all_layouts_and_edge_cases(rows, as_if_large):
    cases = [
        (
            f"https://{'USER@' * (i % 2)}site{site_id}.example:80/{i}",
            *make_page(layout, i),
        )
        for site_id, layout in enumerate(SITE_TEMPLATES.values())
        for i in range(12)
    ]
    cases += [("http://copies.example/", *make_page(SITE_TEMPLATES["semantic"], 1))] * 6
    cases += [
        (None, "<p>no host", "no host"),
        ("site0.example", None, ""),
        ("", "", ""),
    ]
    cases += [("//long.example", LONG_TEXT.replace("\n", "<p>"), LONG_TEXT)]
    cases = [(i, *case) for i, case in enumerate(cases)]
    cases += [cases[0], (None, *cases[1][1:])]
    result_df = extract_main_text(
        with_conflicting_columns(rows(PAGES_SCHEMA, *cases)).repartition(5)
    )
    assert Counter(collect_sorted_tuples(result_df)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_wrapper_pruning_preserves_text(rows):
    class_names = ["".join(Random(seed).choices("ghjk", k=12)) for seed in range(80)]
    pages_df = rows(
        PAGES_SCHEMA,
        *(
            (n, "http://a.example", f'<article><p class="{name}">{n}')
            for n, name in enumerate(class_names)
        ),
    )
    wrappers_df = infer_wrappers(pages_df.coalesce(2), max_nodes=10)
    wrapper = decode(wrappers_df.first().wrapper)
    assert wrapper.pages == 80 and len(list(wrapper.descendants())) <= 10
    assert collect_sorted_tuples(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == [(n, str(n)) for n in range(80)]


@pytest.mark.parametrize("max_nodes", [5, 30])
def test_extraction_is_independent_of_node_limit(rows, as_if_large, max_nodes):
    cases = [
        (f"https://site{site_id}.example/{i}", *make_page(layout, i))
        for site_id, layout in enumerate(SITE_TEMPLATES.values())
        for i in range(40)
    ]
    cases += [
        cases[0],
        (None, "<p>no host", "no host"),
        ("http://small.example", "<p>few nodes", "few nodes"),
    ]
    pages_df = rows(
        PAGES_SCHEMA, *((None, url, html) for url, html, _ in cases)
    ).repartition(2)
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df, max_nodes))
    assert Counter(collect_sorted_tuples(result_df, "url", "text")) == Counter(
        (url, text) for url, _, text in cases
    )


def test_handles_empty_input(rows):
    assert extract_main_text(rows(PAGES_SCHEMA)).isEmpty()


def test_extracts_headline_and_full_document_from_sample_pages(spark, sample_dir):
    documents = {
        " ".join(row.text.split())
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    extracted_rows = collect_sorted_tuples(
        page_main_texts(spark, sample_dir), "text", "n_chars"
    )
    assert (
        len(extracted_rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert all(
        " ".join(text.partition("\n")[2].split()) in documents and n_chars == len(text)
        for text, n_chars in extracted_rows
    )


def test_sample_pages_match_regex_extraction_of_article_elements(spark, sample_dir):
    def extract_with_regex(html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html"
    )
    assert collect_sorted_tuples(
        page_main_texts(spark, sample_dir), "page_id", "text"
    ) == [(page_id, extract_with_regex(html)) for page_id, html in pages]
