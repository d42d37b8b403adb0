"""Tests for HTML parsing, site style tree statistics and article extraction. All pages are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.html_outline import parse_outline
from shelfcast.llm.page_pruning import NodeStats, block_key, extract_main_blocks
from shelfcast.llm.queries import page_articles, read_table
from shelfcast.llm.style_tree import build_style_trees, extract_main_text
from tests.llm.corpus import sort_rows, make_documents_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
BODY = generate_text("body", 40)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a &amp;lt; b&#33;&nbsp; &copy;\n c</p>", ["a &lt; b! © c"]),
        (
            "<P>un<b>bro</B>ken<br>line<p>next<ul><li>1<li>2</ul>tail",
            ["unbroken line", "next", "1", "2", "tail"],
        ),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><p title="a > b">1 < 2<style>p {}</style>',
            ["1 < 2"],
        ),
        ("<table><tr><td>a<td>b<tr><th>c</table></div></span>d", ["a", "b", "c", "d"]),
        (
            "<p>seen<span hidden>no</span><svg><title/><text>no</text></svg><button>no</button> too",
            ["seen too"],
        ),
        ('<p>cut off<a href="x', ["cut off"]),
        (
            '<h2 id="related">Related</h2><pre>x <i class="comment"># why</i></pre>',
            ["Related", "x # why"],
        ),
        ('<div><div class="widget">' * 10_000 + "deep", ["deep"]),
    ],
    ids=[
        "references",
        "implied ends",
        "raw text",
        "table",
        "unread",
        "truncated",
        "false hints",
        "deep",
    ],
)
def test_extracts_blocks_from_malformed_html(markup, blocks):
    assert extract_main_blocks(parse_outline(markup), {}, 0.5) == blocks


@pytest.mark.parametrize(
    "markup",
    [
        "<header><h1>Site</h1></header><article><header>{h1}</header>{p}<footer>tags</footer></article><p>below",
        '<div class="page has-sidebar">{h1}<div class="shareButtons">share</div>{p}</div><aside>{long}</aside>',
        '<main>{h1}{p}<section id="comments"><article><p>{long}</p></article></section></main>',
        '<form id="all"><div><a href="/">Home</a> | <a href="/news">News</a></div><div>{h1}{p}</div></form>',
        '<div role="dialog">We use cookies</div>{h1}{p}<form><p>Join<input></form>',
        '<div id="header">Site</div><div><div class="post-header">{h1}</div><div>{p}</div></div>',
        '<table><tr><td class="header">Site<tr><td><a href="/">Home</a><td>{h1}{p}<tr><td>Imprint</table>',
        '<article class="post comments-open"><h2>Title</h2>{p}</article><div class="comments"><p>{long}</div>',
        '<header><h1>Site</h1></header><div class="widget Blog"><h2>Title</h2>{p}</div><div class="widget">Tags</div>',
        '<article>{h1}<div class="builder-widget-container">{p}</div><div class="ad"><p>{long}</div></article>',
        '<div class="content-sidebar-wrap"><h2>Title</h2>{p}<div class="sidebar">Archive</div></div>',
        '<div class="ad">{long}</div><main>{h1}<div class="post comments">{p}</div></main>',
    ],
)
def test_single_page_falls_back_to_markup_heuristics(markup):
    page = markup.format(
        h1="<h1>Title</h1>", p=f"<p>{BODY}</p>", long=generate_text("other", 200)
    )
    assert extract_main_blocks(parse_outline(page), {}, 0.5) == ["Title", BODY]


def test_class_hints_do_not_remove_article_sections_or_inline_text():
    sentence = 'It closed at <span class="share-price ad">41 dollars</span> today'
    page = f'<article><p>{BODY}</p><section id="discussion"><h2>Discussion</h2><p>{sentence}</p></section></article>'
    assert extract_main_blocks(parse_outline(page), {}, 0.5) == [
        BODY,
        "Discussion",
        "It closed at 41 dollars today",
    ]
    title_only_page = f'<div class="ad">{BODY}</div><article><h1>Title</h1></article>'
    assert extract_main_blocks(parse_outline(title_only_page), {}, 0.5) == ["Title"]


def test_keeps_shared_lead_paragraphs_and_sentences_differing_only_in_numbers(spark):
    articles = {("versions", n): [BODY, generate_text(n, 90)] for n in range(3)}
    articles |= {
        ("figures", n): [
            generate_text(n, 60),
            f"Revenue was {n + 3} million in {2000 + n}.",
        ]
        for n in range(12)
    }
    rows = [
        (n, f"{host}.example/{n}", "<p>".join(["", *blocks]))
        for (host, n), blocks in articles.items()
    ]
    result_df = extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA))
    assert sort_rows(result_df) == sort_rows(
        (*row[:2], blocks) for row, blocks in zip(rows, articles.values())
    )


def reference_style_tree(outlines):
    """Compute node statistics for one host's distinct pages directly from the entropy definitions."""
    style_counts, block_page_counts, block_chars = (
        defaultdict(Counter) for _ in range(3)
    )
    for nodes, blocks in outlines:
        for node in nodes:
            style_counts[node.key][tuple(child.key for child in node.children)] += 1
        for (key, block), size in {
            (node.key, block_key(node, text)): len(text) for node, text in blocks
        }.items():
            block_page_counts[key][block] += 1
            block_chars[key][block] += size
    tree = {}
    for key, counts in style_counts.items():
        if (n_pages := counts.total()) >= 3:
            presentation = -sum(
                n / n_pages * math.log(n / n_pages, n_pages) for n in counts.values()
            )
            weighted_entropy = sum(
                size * math.log(block_page_counts[key][block], n_pages)
                for block, size in block_chars[key].items()
            )
            template_blocks = [
                block
                for block, n in block_page_counts[key].items()
                if n >= max(10, 0.8 * n_pages)
            ]
            tree[key] = NodeStats(
                len(counts),
                presentation,
                1 - weighted_entropy / max(block_chars[key].total(), 1),
                template_blocks,
            )
    return tree


def test_style_tree_without_class_hints_matches_reference_across_layouts(spark):
    layouts = {
        "news": '<div class="cookie">{a}</div><div><h1>{t}</h1><p>{p}<div class="share">{b}</div></div>',
        "blog": '<div class="masthead">{b}</div><div><h2>{t}</h2><p>{p}</div><div class="footer"><p>{a}</div>',
        "shop": '<table><tr><td class="sidebar">{a}<td><h2>{t}</h2><p>{p}</table><div class="ad">{b} {n}</div>',
        "wiki": '<article><h1>{t}</h1><div class="newsletter"><p>{a}</p><ul><li>{b}</ul></div><p>{p}</article>',
    }
    rows, expected = [], []
    for host, layout in layouts.items():
        articles = [
            [generate_text(f"{host} {n}", 4), generate_text(f"{n} {host}", 30)]
            for n in range(6)
        ]
        pages = [
            layout.format(a=BODY, b=generate_text(host, 8), t=t, p=p, n=n)
            for n, (t, p) in enumerate(articles)
        ]
        outlines = [parse_outline(page, class_words=False) for page in pages]
        assert [
            extract_main_blocks(outline, reference_style_tree(outlines), 0.5)
            for outline in outlines
        ] == articles
        assert extract_main_blocks(outlines[0], {}, 0.5) != articles[0]
        rows += [(n, f"{host}.example", page) for n, page in enumerate(pages)]
        expected += [
            (n, f"{host}.example", article) for n, article in enumerate(articles)
        ]
    assert sort_rows(
        extract_main_text(
            make_documents_df(spark, rows, PAGE_SCHEMA), class_words=False
        )
    ) == sort_rows(expected)


def make_page_without_template_hints(page_id):
    """Return (markup, article blocks) for a page whose boilerplate is detectable only from other pages of its site."""
    article = [
        generate_text(f"title {page_id}", 4),
        "Background",
        generate_text(page_id, 30),
        generate_text(-page_id - 1, 25),
    ]
    markup = (
        f"<div>Welcome to the site, visitor {page_id}</div><div><h1>{article[0]}</h1><h2>{article[1]}</h2>"
        f"<p>{article[2]}</p><div>{generate_text(f'advert {page_id % 2}', 20)}</div><p>{article[3]}</p>"
        f"<p>Thank you for reading.</p></div><div><p>{generate_text('small print', 150)}</p></div>"
    )
    return markup, article


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    rows = [
        (n, f"https://Site.example:8080/{n}", make_page_without_template_hints(n)[0])
        for n in range(12)
    ]
    assert sort_rows(
        extract_main_text(make_documents_df(spark, rows, PAGE_SCHEMA))
    ) == sort_rows(
        (n, url, make_page_without_template_hints(n)[1]) for n, url, _ in rows
    )
    assert (
        extract_main_blocks(parse_outline(rows[0][2]), {}, 0.5)
        != make_page_without_template_hints(0)[1]
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    cases = [make_page_without_template_hints(n) for n in range(12)]
    for n in range(3):
        title = generate_text(f"headline {n}", 4)
        text = generate_text(f"story {n}", 30)
        cases.append(
            (
                f"<header><h1>{title}</h1></header><section><p>{text}</p></section>",
                [title, text],
            )
        )
    cases += [
        (f"<main><p>{generate_text(n, 20)}</p></main>", [generate_text(n, 20)])
        for n in range(100, 1400)
    ]
    rows = [
        (n, f"https://site.example/{n}", markup) for n, (markup, _) in enumerate(cases)
    ]
    pages_df = make_documents_df(spark, rows, PAGE_SCHEMA)
    expected = {n: article for n, (_, article) in enumerate(cases)}
    assert dict(extract_main_text(pages_df).drop("url").collect()) == expected
    single_page_df = extract_main_text(
        pages_df.filter("page_id = 0"), style_trees=build_style_trees(pages_df)
    )
    assert single_page_df.first().blocks == expected[0]


def test_importance_is_entropy_with_page_count_as_log_base(spark):
    pages = [
        f"<h1>{word}</h1><div>{'xy'[n % 2]}</div><pre>z</pre>{'<ul>' * (n < 1)}"
        for n, word in enumerate("abcd")
    ]
    pages_df = make_documents_df(
        spark, [(n, "site.example/", page) for n, page in enumerate(pages)], PAGE_SCHEMA
    )
    stats_by_node = {row.node: row for row in build_style_trees(pages_df).collect()}
    root, *children = (
        stats_by_node[node.key] for node in parse_outline(pages[1]).nodes
    )
    assert [child.content for child in children] == pytest.approx([1, 0.5, 0])
    assert (root.n_styles, root.presentation) == (
        2,
        pytest.approx(0.25 - 0.75 * math.log(0.75, 4), abs=1e-6),
    )


def test_preserves_articles_in_edge_case_and_duplicate_pages(spark):
    page = f"<nav>menu</nav><div><h1>Title</h1><p>{BODY}</p></div>"
    long_article = [generate_text(n, 50) for n in range(4000)]
    cases = [
        *((1, "http://copies.example/", page, ["Title", BODY]) for _ in range(4)),
        *(
            (n, "http://counted.example/", f"<p>{BODY} {n}</p>", [f"{BODY} {n}"])
            for n in range(4)
        ),
        (None, None, page, ["Title", BODY]),
        (2, "not a url", None, []),
        (3, "http://copies.example/empty", "", []),
        (4, "http://long.example/", "<p>".join(["", *long_article]), long_article),
    ]
    result_df = extract_main_text(
        make_documents_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    assert sort_rows(result_df) == sort_rows(
        (page_id, url, blocks) for page_id, url, _, blocks in cases
    )


def test_decodes_numeric_character_references_of_any_length():
    page = f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#x{'f' * 5000}; &#0; &#128578;1 &#233</p>"
    assert [text for _, text in parse_outline(page).blocks] == [
        "A \ufffd \ufffd \ufffd 🙂1 é"
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_article_elements_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(page_articles(spark, sample_dir)) == sort_rows(expected)
