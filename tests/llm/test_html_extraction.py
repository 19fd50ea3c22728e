"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import random
from collections import Counter
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segscore.llm.html_extraction import extract_main_text, induce_wrappers
from segscore.llm.kernels.alignment import (
    extract_article_text,
    match_text_slots,
    build_skeleton,
)
from segscore.llm.kernels.dom import parse
from segscore.sources.output import materialize_to_parquet
from segscore.sources.tables import local_table
from tests.llm.corpus import generate_text, sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = "Our shop is closed on Monday"


def extract_single_page(html):
    return extract_article_text(parse(html), None, {})


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp; <b>b</b>c&#233;\n\t d&nbsp;&lt;p&gt;<p><i>e<br>f < g",
            "a & bcé d <p>\ne\nf < g",
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='>'>yes",
            "yes",
        ),
        ("<header><h1>Site</h1></header><nav>a</nav><footer>b</footer>", ""),
        (
            "<div class=ad>buy</div><article><header><h1>T</h1></header><p>a<span class=share>x</span> b</p>"
            "<div class='cookie-notice'>ok?</div><form><p>join</form><ul><li>c<li>d</ul><p hidden>h</p>"
            "<section id=comments><article><p>first!</article></section></article><aside>more</aside>",
            "T\na b\nc\nd",
        ),
        (
            "<form><div class=layout-sidebar><h1>Title</h1><p>The text.</p></div></form>",
            "Title\nThe text.",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><div><p>See <a href=/>this</a> page",
            "See this page",
        ),
        (
            "<div>Hello</div><div><h1>T</h1><p>first<p>second</div><div><div>me too</div></div>",
            "T\nfirst\nsecond",
        ),
        (
            "<div class=c1>Hello</div><div class=c2><h1>T</h1></div><div class=x9ad3f><p>the body<p>of it</div>"
            "<div class=c4><div>a long reply</div><div>and another</div></div>",
            "T\nthe body\nof it",
        ),
        (
            "<h1>T</h1><div class='post-body comments-open'>text</div><div class='post comment'>no</div>",
            "T\ntext",
        ),
        (
            "<main><section><h1>T</h1><p>a<p>b</section><section><h2>U</h2><p>c</section></main>",
            "T\na\nb\nU\nc",
        ),
        ("<table><tr><th>a<td>b<tr><td>c</table></div></span>", "a\nb\nc"),
        pytest.param("<div>" * 5000 + "deep" + "</div>" * 5000, "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "�", id="huge reference"),
    ],
)
def test_extracts_text_without_wrapper(html, text):
    assert extract_single_page(html) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> <li> <td> <nav> <a> <h1> <!-- < > " = x &'.split()
            + [" "]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    page = "".join(fragments)
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_single_page(page).splitlines()
    )
    text_nodes = [node for node in parse(page).walk() if node.blocks]
    assert len(
        list(
            match_text_slots(parse(page), build_skeleton([parse("<p>x"), parse(page)]))
        )
    ) == len(text_nodes)


def test_learns_unmarked_template_from_pages_of_same_host(spark):
    rng = random.Random(0)
    ads = [generate_text(rng, 20) for _ in range(3)]
    footer = generate_text(rng, 300)
    rows, expected = [], []
    for page_id in range(40):
        blocks = [generate_text(rng, 15) for _ in range(rng.randint(2, 6))]
        body = f"<h2>{blocks[0]}</h2>" + "".join(
            f"<p>{block}</p>" for block in blocks[1:]
        )
        optional_banner = "<div>Closed on Monday</div>" * (page_id % 2)
        html = f"<div>Our site</div>{optional_banner}<section>{body}</section><div>{rng.choice(ads)}</div>{footer}"
        rows.append(
            (page_id, f"https://{rng.choice(['A', 'a'])}.example:80/{page_id}", html)
        )
        expected.append((page_id, "\n".join(blocks)))
    pages = local_table(spark, rows, PAGES_SCHEMA).repartition(4)
    assert footer in extract_single_page(rows[0][2])
    assert sorted_tuples(
        extract_main_text(pages).select("page_id", "text").collect()
    ) == sorted_tuples(expected)

    held_out_df = extract_main_text(
        pages.filter("page_id >= 35"), induce_wrappers(pages.filter("page_id < 35"))
    )
    assert sorted_tuples(
        held_out_df.select("page_id", "text").collect()
    ) == sorted_tuples(expected[35:])


def test_preserves_text_of_duplicate_and_edge_case_pages(spark, nothing_is_small):
    duplicate_html = "<div><h1>Title</h1></div><div><p>The same text</div>"
    long_blocks = [f"n{n}" for n in range(20_000)]
    cases = [
        *[(1, "http://copies.example/", duplicate_html, "Title\nThe same text")] * 3,
        (
            2,
            "http://near.example/1",
            "<article><h1>T</h1><ul><li>same</ul><p>one",
            "T\nsame\none",
        ),
        (
            3,
            "http://near.example/2",
            "<article><h1>T</h1><ul><li>same</ul><p>two",
            "T\nsame\ntwo",
        ),
        (
            4,
            "http://near.example/3",
            "".join(f"<div>{block}</div>" for block in long_blocks),
            "\n".join(long_blocks),
        ),
        (5, "http://near.example/4", None, ""),
        (6, "", "", ""),
        (None, None, "<p>no host", "no host"),
    ]
    pages = local_table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    pages = pages.withColumns(dict.fromkeys(["text", "host", "_wrapper"], F.lit("own")))
    assert sorted_tuples(extract_main_text(pages).collect()) == sorted_tuples(
        (*case, "own", "own") for case in cases
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_splits_skewed_host_when_wrappers_cannot_be_broadcast(
    spark, nothing_is_small, small_skew_counts
):
    rng = random.Random(0)
    hosts = ["large"] * 900 + [f"small{i % 40}" for i in range(120)]
    bodies = [generate_text(rng, 40) for _ in hosts]
    rows = [
        (
            page_id,
            f"http://{host}.example/{page_id}",
            f"<div>Our site</div><section><p>{body}</section>",
        )
        for page_id, (host, body) in enumerate(zip(hosts, bodies))
    ]
    extracted_df = extract_main_text(
        materialize_to_parquet(local_table(spark, rows, PAGES_SCHEMA).repartition(8))
    )
    actual = extracted_df.select(
        "page_id", "text", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == list(enumerate(bodies))
    assert max(Counter(row.task for row in actual).values()) < hosts.count("large")


def article(rng, n_paragraphs, boilerplate="", insert_at=0, tags=("p class=text",)):
    """Return article HTML with ``boilerplate`` inserted among its paragraphs, and the expected text without it."""
    title, *blocks = [generate_text(rng, 12) for _ in range(n_paragraphs + 1)]
    elements = [
        f"<{tag}>{block}</{tag.split()[0]}>" for tag, block in zip(cycle(tags), blocks)
    ]
    elements.insert(insert_at, boilerplate)
    return f"<article><h1>{title}</h1>{''.join(elements)}</article>", "\n".join(
        [title, *blocks]
    )


def count_mismatches_by_host(spark, pages_by_host):
    """Count, per host, the (html, text) pairs whose extracted text differs from the expected text."""
    cases = [(host, *page) for host, pages in pages_by_host.items() for page in pages]
    rows = [
        (page_id, f"http://{host}.example/{page_id}", html)
        for page_id, (host, html, _) in enumerate(cases)
    ]
    actual = dict(
        extract_main_text(local_table(spark, rows, PAGES_SCHEMA).repartition(3))
        .select("page_id", "text")
        .collect()
    )
    return dict(
        Counter(
            host
            for page_id, (host, _, text) in enumerate(cases)
            if actual[page_id] != text
        )
    )


def test_removes_unmarked_boilerplate_regardless_of_position_and_page_size(spark):
    rng = random.Random(0)
    boilerplate = f"<div>{NOTICE}</div>"
    lookalike = f"<p class=text>{NOTICE}</p>"

    def generate_sectioned_article():
        title = generate_text(rng, 8)
        sections = [[generate_text(rng, 8) for _ in range(26)] for _ in range(20)]
        body = "".join(
            f"<section><p class=text>{'<p class=text>'.join(blocks)}</section>"
            for blocks in sections
        )
        return f"<article><h1>{title}</h1>{body}{boilerplate}</article>", "\n".join(
            [title, *map("\n".join, sections)]
        )

    ads = [f"<p class=text>{generate_text(rng, 30)}</p>" for _ in range(3)]
    html, text = article(rng, 60)
    near_duplicates = [
        (html, text),
        (html.replace("<h1>", "<h1>Again: "), f"Again: {text}"),
    ]
    pages_by_host = {
        "short": [article(rng, 25, boilerplate, 20) for _ in range(6)],
        "long": [article(rng, 60, boilerplate, 20) for _ in range(6)],
        "moving": [article(rng, 60 + 2 * n, lookalike, 20 + n) for n in range(6)],
        "rotating": [
            article(rng, 60 + n, ad, 20) for n, ad in enumerate([*ads * 3, ""])
        ],
        "sections": [generate_sectioned_article() for _ in range(3)],
        "alternating": [
            article(rng, 3000, boilerplate, 1500, ("p class=text", "h3 class=part"))
            for _ in range(2)
        ],
        "reprinted": [*near_duplicates, *(article(rng, 10) for _ in range(20))],
    }
    assert count_mismatches_by_host(spark, pages_by_host) == {}


def test_wrapper_covers_every_layout_of_a_host(spark):
    rng = random.Random(0)
    boilerplate = f"<div>{NOTICE}</div>"
    common_pages = [article(rng, 3) for _ in range(300)]
    rare_pages = [
        article(rng, 3, f"<div class=kind{n // 2}>{NOTICE}</div>", 2) for n in range(40)
    ]
    div_pages = [article(rng, 3, tags=["div"]) for _ in range(100)]
    pages_by_host = {
        "layouts": common_pages + rare_pages,
        "copies": [common_pages[0]] * 300 + rare_pages,
        "shared": div_pages + [article(rng, 3, boilerplate, 2) for _ in range(3)],
    }
    assert count_mismatches_by_host(spark, pages_by_host) == {}
