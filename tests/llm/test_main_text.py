"""Test main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.llm import main_text, queries
from fleetlake.llm.html_blocks import Page
from fleetlake.llm.main_text import BoilerplateRules, extract_main_text
from fleetlake.llm.tables import TABLES, load_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    generate_random_text,
    with_conflicting_columns,
)
from tests.rows import count_row_occurrences, frame

PAGES_SCHEMA = TABLES["pages"]
SAMPLE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head>
<body class="has-sidebar"><script>let a = "</p><p>code";</script>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieBanner">We use cookies.</div><div>Words outside the article</div>
<main><article><header><h1>The   headline</h1></header>
<p>Fish &amp; <b>chi</b>ps &lt;3<br>cost &#163;5.<!-- <p>note</p> -->
<p title="a > b">Second <a href="/x">linked</a> one<span hidden>secret</span>.
<div class="ad-slot">Buy now</div><ul><li>one<li>two</ul>
<form><label>Your email</label></form>
<section class="comments"><article><p>First! What a long and fine comment.</p></article></section>
</article><aside>More stories</aside></main><footer>&copy; Site"""


def extract_page_texts(spark, rows):
    rows_by_id = collect_by_id(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows).repartition(3)), "page_id"
    )
    return {page_id: row["text"] for page_id, row in rows_by_id.items()}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a < b <3 <P>c</DIV>d", ["a < b <3", "c", "d"]),
        ("<p>a<script>never closed", ["a"]),
        ("<p>a<!-- never closed", ["a"]),
        ('<p>a<a href="never closed', ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("a<svg/>b<svg><text>c</text></svg>&amp;lt;", ["ab&lt;"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="long references"
        ),
    ],
)
def test_parses_malformed_markup(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "<", "<a ", '<a b="', "</p>", "<b></i>", "&", "<!"]
)
def test_parses_repetitive_input_in_linear_time(unit):
    assert Page("<p>text</p>" + unit * 100_000).blocks[0].text == "text"


def test_extracts_single_page_using_markup_only(spark):
    expected = "The headline\nFish & chips <3 cost £5.\nSecond linked one.\none\ntwo"
    assert extract_page_texts(spark, [(1, "http://a.test/", SAMPLE_HTML)]) == {
        1: expected
    }


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>Intro</div><div><h1>Title</h1><div>{}</div></div><div><p>A reader's word</div>",
        "<form><nav>Menu</nav><h1>Title</h1>{}<div class=comments><p>A reader's word</div></form>",
        "<div class=content-sidebar-wrap><article><h1>Title</h1>{}</article></div><p>Imprint",
        "<article><div class=entry-header><h1>Title</h1><p>Share</div>{}</article>",
        "<h1>Title</h1>{}<article><p>A teaser</article>",
        "<table><tr><td><a href=/>Home</a><td><h1>Title</h1>{}<td>Offers</table>",
    ],
)
def test_extracts_article_from_alternative_layouts(layout):
    paragraphs = [generate_random_text(random.Random(seed), 20) for seed in range(2)]
    page = Page(layout.format("".join(f"<p>{text}</p>" for text in paragraphs)))
    text, _ = main_text._select_main_text(
        page, [1] * len(page.blocks), 1, BoilerplateRules()
    )
    assert text.split("\n") == ["Title", *paragraphs]


def test_boilerplate_without_markup_hints_is_removed_per_host(spark):
    rng = random.Random(0)
    menu = ["Home", "World news", "Sport", "Weather"]
    footer = [generate_random_text(rng, 40), "Imprint"]
    ads = [generate_random_text(rng, 10) for _ in range(4)]
    articles = [
        [generate_random_text(rng, 30), "Yes.", generate_random_text(rng, 20)]
        for _ in range(12)
    ]
    articles[1] = articles[0]

    def get_sections(page_id):
        return [*menu, ads[page_id % 4]], articles[page_id], footer

    def render_page(page_id):
        parts = zip(("div", "p", "div"), get_sections(page_id))
        return "".join(
            f"<{tag}>{text}</{tag}>" for tag, texts in parts for text in texts
        )

    rows = [
        (page_id, f"http://a.test/{page_id}", render_page(page_id))
        for page_id in range(12)
    ]
    texts_by_id = extract_page_texts(
        spark, [*rows, (12, "http://b.test/", render_page(0))]
    )
    assert [texts_by_id[page_id] for page_id in range(12)] == [
        "\n".join(article) for article in articles
    ]
    assert texts_by_id[12] == "\n".join(
        text for texts in get_sections(0) for text in texts
    )


def test_removes_only_template_blocks_inside_article(spark):
    rng = random.Random(1)
    quote = generate_random_text(rng, 20)
    boilerplate = generate_random_text(rng, 20)
    unique_texts = [generate_random_text(rng, 20) for _ in range(10)]
    bodies = [
        [text, quote] if page_id < 5 else [text]
        for page_id, text in enumerate(unique_texts)
    ]
    rows = [
        (page_id, "http://a.test/", "<article><p>" + "<p>".join([boilerplate, *body]))
        for page_id, body in enumerate(bodies)
    ]
    assert extract_page_texts(spark, rows) == dict(enumerate(map("\n".join, bodies)))


def test_repeated_blocks_match_brute_force_when_host_spans_partitions(spark):
    rng = random.Random(2)
    texts = ["a", "bbbbb", "c" * 9, "d" * 15, "e" * 30]
    pages = [
        (rng.choice("xxy"), rng.choices(texts, k=rng.randrange(9))) for _ in range(80)
    ]
    page_ids_by_sequence = defaultdict(set)
    spans_by_page = defaultdict(list)
    for page_id, (host, blocks) in enumerate(pages):
        for start in range(len(blocks)):
            for end in range(start + 1, len(blocks) + 1):
                if sum(len(text) + 1 for text in blocks[start:end]) >= 24:
                    page_ids_by_sequence[host, *blocks[start:end]].add(page_id)
                    spans_by_page[page_id].append(
                        (start, end, page_ids_by_sequence[host, *blocks[start:end]])
                    )
    expected = Counter()
    for page_id, spans in spans_by_page.items():
        for start, end, page_ids in spans:
            expected |= {
                (page_id, position): len(page_ids)
                for position in range(start, end)
                if len(page_ids) > 1
            }

    rows = [
        (n, f"x://{host}/", "<p>".join(["", *page]))
        for n, (host, page) in enumerate(pages)
    ]
    page_counts = Counter()
    pages_df = frame(spark, PAGES_SCHEMA, rows).repartition(7)
    for page in main_text._find_repeats(pages_df, BoilerplateRules()).collect():
        for first_block, blocks, page_count in page.repeats:
            page_counts |= {
                (page.row_id, first_block + offset): page_count
                for offset in range(blocks)
            }
    assert page_counts.keys() == expected.keys()
    assert page_counts <= expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_random_text(random.Random(3), 200_000)
    rows = [(1, None, None), (2, "x://a/", ""), (None, "", "plain é🚚")]
    rows += [(3, "x://a/", f"<article>{long_text}")] * 6
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    assert count_row_occurrences(
        extract_main_text(pages), "page_id", "text", "n_chars"
    ) == Counter(
        [
            (1, "", 0),
            (2, "", 0),
            (None, "plain é🚚", 8),
            *[(3, long_text, len(long_text))] * 6,
        ]
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_report_extracts_full_article_from_each_page(spark, large_fleet_dir):
    rows_by_id = collect_by_id(queries.page_texts(spark, large_fleet_dir), "page_id")
    for page_id, page_html in count_row_occurrences(
        load_corpus_table(spark, large_fleet_dir, "pages"), "page_id", "html"
    ):
        article = page_html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert rows_by_id[page_id]["text"] == "\n".join(filter(None, blocks))
    assert sum(row["n_repeated_blocks"] for row in rows_by_id.values()) > len(
        rows_by_id
    )
