"""PII detection and redaction using gradient-boosted trees over candidate spans.

Strict patterns find base spans, which are always redacted. Loose patterns generate overlapping
candidates, which the trees score on format and context. A threshold per PII kind is calibrated on
held-out examples, and the highest-scoring non-overlapping candidates that meet it are redacted.

The fitted trees are evaluated map-side, so redaction needs no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64

from rainledger.llm.batches import Columns, map_text_batches
from rainledger.llm.corpus import bounded_sample, text_or_empty
from rainledger.llm.pii_examples import SPANS_TYPE
from rainledger.llm.pii_patterns import (
    FEATURES,
    KINDS,
    Span,
    base_spans,
    find_candidate_spans,
    extract_features,
)
from rainledger.llm.trees import Leaf, extract_leaves
from rainledger.workspace import materialize

# Hold out one in every N texts to calibrate the thresholds.
_HOLD_OUT_EVERY = 3
_SCORE_LEVELS = 1000
_EVEN_ODDS = 0.5

_CANDIDATES_SCHEMA = (
    "origin long, start long, kind string, label double, features array<double>"
)
_RESULT_SCHEMA = (
    f"doc_id long, text string, base_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and a threshold per PII kind. A kind without a threshold is never selected."""

    leaves: Sequence[Leaf]
    thresholds: Mapping[str, float]

    def probabilities(self, features: Sequence[Sequence[float]]) -> np.ndarray:
        columns = dict(
            zip(FEATURES, np.array(features, float).reshape(-1, len(FEATURES)).T)
        )
        conditions = {condition for leaf in self.leaves for condition in leaf.path}
        masks = {
            condition: condition.holds(columns[condition.feature])
            for condition in conditions
        }
        margins = np.zeros(len(features))
        for leaf in self.leaves:
            margins += leaf.value * reduce(and_, map(masks.get, leaf.path), True)
        # MLlib's GBT margin is half the log-odds.
        return (1 + np.tanh(margins)) / 2


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = 20_000,
    trees: int = 20,
    depth: int = 5,
    min_precision: float = 0.98,
) -> SpanModel:
    """Train on up to ``max_candidates`` candidates from ``text`` rows with ground-truth ``spans``.

    Each threshold is the lowest that achieves ``min_precision`` on all held-out candidates of its
    kind, with a floor of 0.5. Null ``spans`` are treated as empty. With no examples, the model
    selects nothing.
    """
    labelled = examples.select(
        text_or_empty(), "spans", xxhash64("text").alias("origin")
    )
    candidates = materialize(
        map_text_batches(labelled, _label_candidates, _CANDIDATES_SCHEMA)
    )
    candidates = candidates.withColumn("features", array_to_vector(col("features")))
    is_held_out = pmod("origin", lit(_HOLD_OUT_EVERY)) == 0
    training = materialize(
        bounded_sample(candidates.filter(~is_held_out), "origin", max_candidates)
    )
    if training.isEmpty():
        return SpanModel([], {})
    booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, seed=0).fit(
        training
    )

    score = (
        floor(vector_to_array(col("probability"))[1] * _SCORE_LEVELS) / _SCORE_LEVELS
    )
    predictions = booster.transform(candidates.filter(is_held_out))
    score_bins = defaultdict(list)
    for kind, *score_bin in (
        predictions.groupBy("kind", score).agg(F.count("*"), F.sum("label")).collect()
    ):
        score_bins[kind].append(score_bin)
    thresholds = {
        kind: calibrate_threshold(score_bins[kind], min_precision)
        for kind in score_bins
    }
    return SpanModel(extract_leaves(booster, FEATURES), thresholds)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in each row's ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Also returns ``base_spans`` (strict pattern matches) and ``spans`` (base spans plus those the
    model adds). Both use code point offsets into the original text and are sorted by kind, then
    start. Spans added by the model never overlap another span. Null text becomes an empty string.
    Null and duplicate ids pass through, with one output row per input row.
    """
    return map_text_batches(
        docs.select("doc_id", text_or_empty()),
        partial(_redact_batch, model),
        _RESULT_SCHEMA,
    )


def calibrate_threshold(
    score_bins: Iterable[Sequence[float]], min_precision: float
) -> float:
    """Return the threshold that selects the most candidates while meeting ``min_precision``.

    Each bin is ``(score, candidate count, positive count)``. The threshold is the midpoint of the
    lowest selected score and the highest rejected score, with a floor of 0.5.
    """
    threshold = math.inf
    selected = 0
    true_positives = 0
    for (score, count, positives), (next_score, *_) in pairwise(
        [*sorted(score_bins, reverse=True), [0.0]]
    ):
        selected = selected + count
        true_positives = true_positives + positives
        if score >= _EVEN_ODDS and true_positives >= min_precision * selected:
            threshold = max((score + next_score) / 2, _EVEN_ODDS)
    return threshold


def _feature_row(text: str, span: Span) -> list[float]:
    features = extract_features(text, span)
    return [float(features[name]) for name in FEATURES]


def _label_candidates(batch: pa.RecordBatch) -> Columns:
    columns = {name: [] for name in ("origin", "start", "kind", "label", "features")}
    for example in batch.to_pylist():
        true_spans = {Span(**span) for span in example["spans"] or () if span}
        for span in find_candidate_spans(example["text"]):
            columns["origin"].append(example["origin"])
            columns["start"].append(span.start)
            columns["kind"].append(span.kind)
            columns["label"].append(float(span in true_spans))
            columns["features"].append(_feature_row(example["text"], span))
    return columns


def _redact_batch(model: SpanModel, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    candidates = [
        (row, span)
        for row, text in enumerate(texts)
        for span in find_candidate_spans(text)
    ]
    scores = model.probabilities(
        [_feature_row(texts[row], span) for row, span in candidates]
    )
    predicted_spans = defaultdict(list)
    for score, (row, span) in sorted(zip(scores.tolist(), candidates), reverse=True):
        if score >= model.thresholds.get(span.kind, math.inf):
            predicted_spans[row].append(span)

    strict_spans = [base_spans(text) for text in texts]
    spans = [
        _add_disjoint_spans(strict_spans[row], predicted_spans[row], len(text))
        for row, text in enumerate(texts)
    ]
    redacted = list(map(_mask_spans, texts, spans))
    return {
        "doc_id": batch["doc_id"],
        "text": redacted,
        "base_spans": strict_spans,
        "spans": spans,
    }


def _add_disjoint_spans(
    strict_spans: list[Span], ranked_candidates: Iterable[Span], text_length: int
) -> list[Span]:
    spans, covered = [], np.zeros(text_length, bool)
    for index, span in enumerate([*strict_spans, *ranked_candidates]):
        if index < len(strict_spans) or not covered[span.start : span.end].any():
            spans.append(span)
            covered[span.start : span.end] = True
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder for its kind.

    Base spans of different kinds can overlap, in which case the first placeholder replaces both.
    """
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
