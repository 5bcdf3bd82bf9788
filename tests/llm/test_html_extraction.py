"""Tests for main text extraction from synthetic HTML pages, many deliberately malformed."""

import re
from html import unescape
from random import Random

import pytest
from pyspark.sql.functions import lit

from rainledger.llm import jobs
from rainledger.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    learn_weights,
    main_text,
)
from rainledger.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import LONG_TEXT, prose, read_table_rows

STORY = prose(1, 60)
MORE = prose(2, 40)
OTHER = prose(3, 200)
LINKS = "".join(f'<div><a href="/{i}">Link {i}</a></div>' for i in range(20))


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def weights(spark):
    html = f"<body><div>Site</div><article><h1>A</h1><p>{STORY}</p></article><footer>B</footer>"
    pages = make_pages_df(spark, [(i, None, html) for i in range(50)])
    return learn_weights(pages, label_by_markup(pages))


def test_max_subarray_matches_brute_force():
    for seed in range(200):
        scores = Random(seed).choices(range(-5, 5), k=seed % 15)
        max_sum = max(
            sum(scores[start:end])
            for end in range(len(scores) + 1)
            for start in range(end + 1)
        )
        assert sum(scores[slice(*find_max_subarray(scores))]) == max_sum


def test_learned_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight < 0) == feature.startswith("<") for feature, weight in weights.items()
    )
    assert (
        weights["<div>"] < 100 * weights["<p>"]
        and weights["article"] > 100 * weights["outside"]
    )


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            f"{LINKS}<div><p>{STORY}<p>{MORE}</div>{LINKS}<div>About us</div>",
            f"{STORY} {MORE}",
        ),
        (
            f"<header>Site</header><article><header><h1>Head</h1></header><p>{STORY}</p>"
            f"<aside>{LINKS}</aside><div class='ad-slot'>Buy</div><p>{MORE}</p></article>"
            f'<section id="comments"><article><p>{OTHER}</p></article></section><div>{OTHER}</div>',
            f"Head {STORY} {MORE}",
        ),
        (
            f'<body class="sidebar"><div class="has-sidebar"><main>{STORY}</main></div>',
            STORY,
        ),
        (
            f'<div class="page sidebar-left"><article><h1>Go</h1><p>{STORY}</p></article>'
            f"<div>{OTHER}</div></div><div>Imprint</div>",
            f"Go {STORY}",
        ),
        (
            f'<article class="comments-open"><h1>Go</h1>{STORY}<p class="comment">No',
            f"Go {STORY}",
        ),
        (
            f"<aside><article><h1>Next</h1><p>Read on</p></article></aside><p>{STORY}</p>",
            STORY,
        ),
        (
            f'<article>{STORY}<pre>x <span class="comment"># one</span></pre>',
            f"{STORY} x # one",
        ),
        (f"<div>{OTHER}</div><main><p>{STORY}</p></main><div>{OTHER}</div>", STORY),
        (
            f"<form><nav><ul><li>Home</nav><article>{STORY}</article><button>Send</button>",
            STORY,
        ),
        (
            f'<div class="cookie-notice">{OTHER}</div><p hidden>{OTHER}</p><p>{STORY}',
            STORY,
        ),
        (
            f'<article><h1>Go</h1><div class="share">Like</div><div><p>{STORY}</div>',
            f"Go {STORY}",
        ),
        (
            f'<article><p class="ad">Buy<p>{STORY}<p class=ad>Buy<h2>{MORE}</h2>',
            f"{STORY} {MORE}",
        ),
        (
            "<ARTICLE><P title='a > b'>un<b>believ</b>able &lt;b&gt; &amp;amp;&#233;\n 1 < 2<br>"
            'so<!-- <p>not</p> --><script>"</p>"</script> it goes<style>p {}',
            "unbelievable <b> &amp;é 1 < 2 so it goes",
        ),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (f"<title>{STORY}</title><nav>{LINKS}</nav>", ""),
        ("<div>" * 20_000 + STORY + "</span>" * 20_000 + '<a href="' * 20_000, STORY),
    ],
    ids=lambda text: str(len(text)),
)
def test_main_text(weights, html, expected):
    assert main_text(html, weights) == expected


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("count", [0, 6])
def test_handles_edge_case_and_empty_tables(spark, count):
    long_page = (3, None, f"<article>{LONG_TEXT}</article>")
    rows = [
        (1, "u", None),
        (None, "u", "😀"),
        (2, "u", ""),
        long_page,
        long_page,
        (2, "u", "<"),
    ]
    pages = make_pages_df(spark, rows[:count]).withColumns(
        {"text": lit(1), "content_end": lit(1)}
    )
    actual = extract_main_text(
        pages, learn_weights(pages, label_by_markup(pages))
    ).collect()
    expected_texts = ["", "😀", "", LONG_TEXT, LONG_TEXT, "<"][:count]
    assert actual == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]
