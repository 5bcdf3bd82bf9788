"""Main text extraction from web pages using the maximum-scoring token subsequence.

Follows Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (WWW 2009). Labelled pages are used to estimate the probability that a token with a
given feature is content. Words score that probability (positive) and tags score its logarithm
(negative). A single scan then finds the highest-scoring contiguous span.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    length,
    lit,
    regexp_count,
    regexp_like,
    split,
)

from rainledger.llm.batches import Columns, map_text_batches
from rainledger.llm.corpus import bounded_sample, text_or_empty
from rainledger.llm.html_tokens import (
    ARTICLE,
    BOILERPLATE,
    INLINE_TAGS,
    LAYOUT_TAGS,
    OUTSIDE,
    TAG_IN_ARTICLE,
    TEXT_TAGS,
    UNMARKED,
    Token,
    tokenize,
)
from rainledger.workspace import materialize

# Prior probability that a token with each feature is content.
PRIOR_PROBABILITIES = {
    **{f"<{tag}>": 0.9 for tag in INLINE_TAGS | TEXT_TAGS},
    **{f"<{tag}>": 0.1 for tag in LAYOUT_TAGS},
    **{f"<{kind}>": 0.3 for kind in BOILERPLATE},
    **{
        f"{zone}{link}": 0.001
        for zone in (OUTSIDE, *BOILERPLATE)
        for link in ("", " link")
    },
    TAG_IN_ARTICLE: 0.99,
    ARTICLE: 0.99,
    f"{ARTICLE} link": 0.7,
    UNMARKED: 0.8,
    f"{UNMARKED} link": 0.1,
}
# Strength of each prior, as a pseudo-count of labelled tokens.
_PRIOR_TOKENS = 10
# Cap the tag penalty at three words so that a rare tag cannot split an article.
_LOWEST_TAG_SCORE = -3.0

# Python rejects very long integer strings; no valid code point has eight digits anyway.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Label pages that have exactly one ``<article>`` with its start and end offsets."""
    open_tag = lit(r"(?i)<article[\s>]")
    close_tag = lit(r"(?i)</article\s*>")
    article_pages = pages.filter(
        (regexp_count("html", open_tag) == 1) & regexp_like("html", close_tag)
    )
    return article_pages.select(
        "page_id",
        (length(split("html", open_tag, 2)[0]) + 1).alias("content_start"),
        length(split("html", close_tag, 2)[0]).alias("content_end"),
    )


def learn_weights(
    pages: DataFrame, labels: DataFrame, max_pages: int = 5000
) -> dict[str, float]:
    """Learn a weight for each feature from at most ``max_pages`` labelled pages.

    A label is a ``page_id`` with ``content_start`` and ``content_end`` code point offsets into its
    ``html``. Tokens starting in that range count as content, except for boilerplate text. Labels
    containing nulls are dropped; with no labels, weights are derived from ``PRIOR_PROBABILITIES``.
    """
    valid_labels = materialize(
        labels.select("page_id", "content_start", "content_end").dropna()
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, "page_id", max_pages))
    labelled = pages.select("page_id", text_or_empty("html")).join(
        sampled_labels, "page_id"
    )
    counts = map_text_batches(
        labelled, _count_features, "feature string, content long, total long"
    )
    counts_by_feature = {
        row[0]: row[1:] for row in counts.groupBy("feature").sum().collect()
    }

    weights = {}
    for feature, prior in PRIOR_PROBABILITIES.items():
        content_count, total_count = counts_by_feature.get(feature, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * prior) / (
            total_count + _PRIOR_TOKENS
        )
        is_tag = feature.startswith("<")
        weights[feature] = (
            max(math.log(probability), _LOWEST_TAG_SCORE) if is_tag else probability
        )
    return weights


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and text length (``n_chars``).

    Null, empty or boilerplate-only ``html`` yields an empty text. Null or duplicate ids and null
    URLs are passed through, with one output row per input row.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = list(
            map(partial(main_text, weights=weights), batch["text"].to_pylist())
        )
        lengths = list(map(len, texts))
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": lengths,
        }

    schema = "page_id long, url string, text string, n_chars long"
    return map_text_batches(
        pages.select("page_id", "url", text_or_empty("html")), extract_batch, schema
    )


def main_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the highest-scoring span's text, with boilerplate removed and entities decoded."""
    tokens = tokenize(html)
    start, end = find_max_subarray(
        weights[token.feature] * _size(token) for token in tokens
    )
    return " ".join("".join(map(_render_token, tokens[start:end])).split())


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first subarray with the maximum positive sum."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_span = running_sum, (start, end)
        elif running_sum <= 0:
            running_sum, start = 0.0, end
    return best_span


def _size(token: Token) -> int:
    return 1 if token.tag else len(token.text.split())


def _render_token(token: Token) -> str:
    if token.tag:
        return "" if token.tag in INLINE_TAGS else " "
    return (
        ""
        if token.zone in BOILERPLATE
        else unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", token.text))
    )


def _count_features(batch: pa.RecordBatch) -> Columns:
    content_counts = Counter()
    total_counts = Counter()
    for page in batch.to_pylist():
        for token in tokenize(page["text"]):
            in_content_span = (
                page["content_start"] <= token.position < page["content_end"]
            )
            # Also count tags in marked articles by name, to learn weights for unmarked pages.
            features = (
                {token.feature, f"<{token.tag}>"} if token.tag else {token.feature}
            )
            increments = dict.fromkeys(features, _size(token))
            total_counts.update(increments)
            if in_content_span and token.zone not in BOILERPLATE:
                content_counts.update(increments)
    return {
        "feature": list(total_counts),
        "content": [content_counts[feature] for feature in total_counts],
        "total": list(total_counts.values()),
    }
