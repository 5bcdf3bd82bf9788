"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import math
import re
from hashlib import sha256
from random import Random

import pytest

from rainledger.llm import jobs
from rainledger.llm.pii import calibrate_threshold, fit_span_model, redact
from rainledger.llm.pii_examples import (
    SPANS_TYPE,
    inject_values,
    generate_synthetic_examples,
)
from rainledger.llm.pii_patterns import base_spans, find_candidate_spans
from rainledger.session import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose, read_table_rows


def find_reference_base_spans(text):
    """Find unambiguous PII spans using simple but potentially slow reference regexes."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        reversed_digits = enumerate(reversed(extract_digits(value)))
        luhn_sum = sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] if i % 2 else d
            for i, d in reversed_digits
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_span_model(generate_synthetic_examples(odd_docs))


def test_base_spans_match_reference_regexes():
    rng = Random(2)
    fragments = [*"a@.+- (é٣", "0", "0255.", "256", "1.2", "x@y.z", "+1 555", "5555"]
    fragments.append("4111111111111111")
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(4000)]
    detected = [base_spans(text) for text in texts]
    assert detected == [find_reference_base_spans(text) for text in texts]
    assert len({span.kind for spans in detected for span in spans}) == 4


@pytest.mark.parametrize("unit", ["a", "1", "a.", "1.", "1 ", "+1", "a@", "a:"])
def test_repetitive_input_avoids_catastrophic_backtracking(unit):
    text = f"{unit * 30_000} .1 a@b.cc"
    assert ("email", len(text) - 6, len(text)) in set(base_spans(text)) & set(
        find_candidate_spans(text)
    )


def test_threshold_maximises_recall_at_target_precision():
    score_counts = [(0.7, 2, 1), (0.9, 1, 1), (0.8, 1, 1), (0.6, 1, 0), (0.1, 1, 1)]
    assert calibrate_threshold(score_counts, 0.9) == pytest.approx(0.75)
    assert calibrate_threshold(score_counts, 0.75) == pytest.approx(0.65)
    assert calibrate_threshold(score_counts, 0.1) == 0.5
    assert (
        calibrate_threshold([(0.9, 2, 1)], 0.9)
        == calibrate_threshold([], 0.9)
        == math.inf
    )


def test_redacts_based_on_context_and_format(spark, model):
    expected = {
        "😀 see ann@mail.example or 10.0.0.1": "😀 see [EMAIL] or [IP]",
        "ask bob [at] mail [dot] example today": "ask [EMAIL] today",
        "please call 2025550143 today": "please call [PHONE] today",
        "your order 2025550143 left": "your order 2025550143 left",
        "we got (202) 555-0143 from her": "we got [PHONE] from her",
        "his SSN 900-12-3456 is here": "his SSN [SSN] is here",
        "paid with 378282246310005 then": "paid with [CARD] then",
        "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
        "set password=b7db7aa4a5fcc78305 now": "set password=[SECRET] now",
        "on 2021-03-15 at 12:30:05, version 2.0": "on 2021-03-15 at 12:30:05, version 2.0",
        "+1 202.55.50.143": "[PHONE]",
    }
    redacted = redact(corpus(spark, expected), model).collect()
    assert [row.text for row in redacted] == list(expected.values())


def test_detects_unseen_injected_pii_with_high_precision_and_recall(spark, model):
    word_lists = [prose(i).replace(".", "").split() for i in range(200)]
    examples = [
        inject_values(words, Random(5000 + i)) for i, words in enumerate(word_lists)
    ]
    rows = redact(corpus(spark, [text for text, _ in examples]), model).collect()
    detected = {(row.doc_id, *span) for row in rows for span in row.spans}
    injected = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(detected & injected) > 0.95 * max(len(detected), len(injected))


def test_sample_output_includes_all_base_spans(spark, sample_dir, model, monkeypatch):
    monkeypatch.setattr(jobs, "fit_span_model", lambda *args, **kwargs: model)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = jobs.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in find_reference_base_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert sum(row[1:5]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
        assert not row.spans or re.search(r"\d\d|\d\.\d\.", texts[row.doc_id])


def test_handles_edge_case_and_empty_corpora(spark, odd_docs, no_docs, model):
    expected = [(doc_id, text or "", [], []) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert redact(odd_docs, model).collect() == expected
    null_examples_df = create_small_df(
        spark, [(None, None)], f"text string, spans {SPANS_TYPE}"
    )
    untrained_model = fit_span_model(null_examples_df)
    assert (
        redact(corpus(spark, ["call 2025550143"]), untrained_model).first().spans == []
    )
    assert redact(no_docs, model).collect() == []
    assert generate_synthetic_examples(no_docs, texts=3).count() == 3
