import random
from collections import defaultdict

import pyarrow as pa
import pytest

from afterbell.llm import extraction, markup
from afterbell.llm.content import TemplateRules
from tests.llm.corpus import (
    replace_words,
    generate_text,
    rows_equal,
    with_conflicting_columns,
)

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id=cookieNotice>Accept</div>
<main><p>Teaser<article><header><h1>Caf&eacute; &amp;
 bar</h1></header><!-- <p>note --><p title="a>b">One <b>bo</b>ld<br>two &lt;p&gt; 1 < 2<p>Three
<div class="ad-slot">Buy</div><form><p>Mail</form><ul><li><a href=x>Four</a><li>Five</ul><p hidden>No</p>
<section class="comments"><article><p>First!</article></section></article><aside>More</aside></main><footer>Legal"""


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return (
        extraction.extract_main_text(pages_df)
        .select("page_id", "text", "n_chars")
        .collect()
    )


def make_site_pages(host, first_id, num_pages):
    """Return pages whose boilerplate cannot be identified from markup alone, and their expected main text."""
    blocks = (
        generate_text(first_id, 12),
        "Home",
        "News",
        "%s",
        generate_text(first_id + 1, 9),
    )
    template = "".join(f"<div>{block}</div>" for block in blocks)
    texts = {
        first_id + page: generate_text(first_id + page + 2, 25)
        for page in range(num_pages)
    }
    return [
        (page_id, f"https://{host}/{page_id}", template % text)
        for page_id, text in texts.items()
    ], texts


def test_extracts_main_text_and_handles_edge_cases(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, "http://one.example/", FULL_PAGE),
        (2, None, "<p>no  url 😀"),
        (3, "http://one.example/null", None),
        (4, "not a url", ""),
        (None, "http://two.example/", f"<article>{long_text}"),
        *[(5, "http://three.example/", "<p>the very same page was fetched three times")]
        * 3,
    ]
    texts = [
        "Café & bar One bold two <p> 1 < 2 Three Four Five",
        "no url 😀",
        "",
        "",
        long_text,
    ]
    texts += ["the very same page was fetched three times"] * 3
    assert rows_equal(
        run_extraction(spark, rows),
        [(row[0], text, len(text)) for row, text in zip(rows, texts)],
    )


@pytest.mark.parametrize("shard_pages", [400, 20])
def test_removes_boilerplate_repeated_within_host(spark, monkeypatch, shard_pages):
    monkeypatch.setattr(extraction, "SHARD_PAGES", shard_pages)
    (large_site, large_texts), (small_site, small_texts) = make_site_pages(
        "large.example", 1000, 90
    ), make_site_pages("small.example", 2000, 2)
    other_host_page = (
        1,
        "https://other.example/",
        f"<p>{generate_text(1000, 12)}<p>own words",
    )
    expected = large_texts | small_texts | {1: f"{generate_text(1000, 12)} own words"}
    assert {
        row.page_id: row.text
        for row in run_extraction(spark, [*large_site, *small_site, other_host_page])
    } == expected


@pytest.mark.parametrize(
    "setting, size",
    [
        ("SHARD_PAGES", 400),
        ("SHARD_PAGES", 60),
        ("SHARD_PAGES", 7),
        ("SHARD_BYTES", 2000),
    ],
)
def test_extracted_text_is_independent_of_shard_size(spark, monkeypatch, setting, size):
    monkeypatch.setattr(extraction, setting, size)
    at_threshold, below_threshold, boilerplate, quote = (
        generate_text(seed, 12) for seed in range(4)
    )
    rows, expected = [], {}

    def add_page(host, html, expected_text):
        expected[len(rows)] = expected_text
        rows.append((len(rows), f"https://{host}/{len(rows)}", html))

    # Text on 5 of 100 distinct pages meets the threshold; 4 does not, even if one is refetched with different menus.
    for page in [*range(100), *[5] * 80]:
        body = generate_text(page + 10, 30)
        shared = at_threshold if page < 5 else below_threshold if page < 9 else ""
        html = f"<nav>{generate_text(len(rows) + 1000, 3)}</nav><div>{body}</div><div>{shared}</div>"
        add_page(
            "plain.example",
            html,
            f"{body} {shared}" if shared == below_threshold else body,
        )
    # Text in 12 of 20 articles meets the threshold; 11 does not.
    for page in range(20):
        body = generate_text(page + 200, 40) + f" {quote}" * (page < 11)
        add_page(
            "articles.example",
            f"<article><p>{body}<p>{boilerplate * (page >= 8)}</article>",
            body,
        )
    for html in (None, "") * 10:
        add_page("empty.example", html, "")
    assert rows_equal(
        run_extraction(spark, rows),
        [(page_id, text, len(text)) for page_id, text in expected.items()],
    )


def test_removes_article_text_only_when_repeated_on_most_pages(spark):
    boilerplate = generate_text(1, 10)
    quote = generate_text(2, 20)
    bodies = {
        page: (
            f"{generate_text(page + 10, 40)} {quote}"
            if page < 3
            else generate_text(page + 10, 40)
        )
        for page in range(10)
    }
    rows = [
        (page, "http://a.example/", f"<article><p>{body}<p>{boilerplate}</article>")
        for page, body in bodies.items()
    ]
    assert {row.page_id: row.text for row in run_extraction(spark, rows)} == bodies


@pytest.mark.parametrize(
    "html",
    [
        "<" * 20_000,
        "<a " * 20_000,
        "<div>" * 20_000 + "x",
        '<p a="' * 20_000,
        "<!--" * 20_000,
    ],
)
def test_parses_malformed_html_in_linear_time(html):
    assert len(markup.parse_page(html)[0]) <= 1


def make_host_shard(pages):
    """Build a single tokenized shard from HTML pages without using Spark."""
    batch = pa.record_batch(
        {"row": range(len(pages)), "row_hash": range(len(pages)), "html": pages}
    )
    parsed = extraction._parse_pages(
        batch.append_column("shard", pa.repeat(0, len(pages))), TemplateRules()
    )
    return extraction._TokenizedShards(pa.record_batch(parsed), TemplateRules())


def extract_texts(pages):
    shard = make_host_shard(pages)
    return shard.extract(shard.pages_per_run(), shard.distinct_pages())[
        "text"
    ].to_pylist()


@pytest.mark.parametrize(
    "frame",
    [
        '<article class="post category-social-media"><p>{}<p>{}</article>',
        '<article class="tag-cookies"><p>{}<p>{}</article><div class="cookie-banner">Accept our cookies</div>',
        '<div class="page comments-open"><article><p>{}<p>{}</article></div>',
        "<form><nav>Home</nav><p>{}<p>{}<div class=ad>Buy</div></form>",
        '<div class="content-sidebar-wrap"><p>{}<p>{}<div class="sidebar">About us</div></div>',
        '<div class="sidebar"><h1>{}</h1><p>{}</div>',
        '<article><p>{}<section id="discussion">{}</section></article>',
        '<article><p>{}<section id="related-work">{}</section><div class="related-news"><a href=/>Next</a></div>',
        "<main><p>{}<p>{}</main><article>Other story</article>",
        "<header><nav>Never closed<main><p>{}<p>{}</main>",
        f'<article><p>{{}}<p>{{}}</article><div id="comments"><article>{generate_text(9, 900)}</article></div>',
    ],
    ids=range(11),
)
def test_preserves_main_text_despite_misleading_markup(frame):
    paragraphs = generate_text(1, 40), generate_text(2, 30)
    assert extract_texts([frame.format(*paragraphs)]) == [" ".join(paragraphs)]


@pytest.mark.parametrize("fetches", [2, 30])
def test_treats_fetches_differing_only_in_view_count_as_one_page(fetches):
    page_blocks = [
        (generate_text(1, 60), f"Viewed {count} times") for count in range(fetches)
    ]
    assert extract_texts(
        ["<div>%s</div><div>%s</div>" % blocks for blocks in page_blocks]
    ) == list(map(" ".join, page_blocks))


def test_preserves_near_duplicate_content_and_removes_boilerplate():
    article = [generate_text(seed, 40) for seed in range(6)]
    bodies = [
        article,
        [replace_words(article[0], {7}), *article[1:5], generate_text(7, 20)],
        *([generate_text(10 + n, 30)] for n in range(8)),
    ]
    pages = [
        "".join(
            f"<div>{block}</div>"
            for block in (generate_text(50, 12), *body, generate_text(51, 60))
        )
        for body in bodies
    ]
    assert extract_texts(pages) == list(map(" ".join, bodies))


def test_interval_page_counts_match_brute_force_substring_search():
    rng = random.Random(0)
    phrases = [generate_text(seed, 2 + seed).split() for seed in range(8)]
    pages = [[sum(rng.choices(phrases, k=3), []) for _ in range(3)] for _ in range(14)]
    token_sequences = [
        tuple(token for block in page for token in ("<p>", *block))
        for page in [*pages, pages[0]]
    ]
    pages_by_ngram = defaultdict(set)
    for tokens in token_sequences:
        for start in range(len(tokens)):
            for end in range(start + 6, len(tokens) + 1):
                pages_by_ngram[tokens[start:end]].add(tokens)
    expected = [
        max(
            (
                len(pages_by_ngram[tokens[start:end]])
                for end in range(start + 6, len(tokens) + 1)
            ),
            default=0,
        )
        for tokens in token_sequences
        for start in range(len(tokens))
    ]
    assert (
        max(expected) > 5
        and make_host_shard(list(map(" ".join, token_sequences)))
        .pages_per_run()
        .tolist()
        == expected
    )
