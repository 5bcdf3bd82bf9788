"""Test per-section token counts against brute-force counts from a reference tokenizer's offsets."""

from random import Random

import pytest
from pyspark.sql.functions import col, expr

from rainledger.llm.token_counts import CROSSING_RULES, count_field_tokens, count_tokens
from rainledger.llm.tokenization import ByteEncoder
from rainledger.session import create_small_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, prose, load_tokenizer

TEXTS = ["", "Hello world.  Next\n\nline", "é😀中文 x", prose(1, 30), prose(2, 30)]


@pytest.fixture(scope="module")
def offsets():
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_handles_nested_sections_gaps_and_boundary_crossing_tokens(
    spark, offsets, rule
):
    def get_token_weight(token, section_positions):
        token_positions = range(*token)
        rule_positions = {
            "first": token_positions[:1],
            "last": token_positions[-1:],
            "proportional": token_positions,
        }[rule]
        return len(section_positions.intersection(rule_positions)) / len(rule_positions)

    rng = Random(3)
    input_rows = [
        (
            i,
            text,
            [
                ("s", *sorted(rng.choices(range(len(text) + 1), k=2)))
                for _ in range(i % 4)
            ],
        )
        for i, text in enumerate(TEXTS * 4)
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: long, end: long>>"
    rows = count_tokens(
        create_small_df(spark, input_rows, schema), col("parts"), rule
    ).collect()
    for row, (_, text, sections) in zip(rows, input_rows, strict=True):
        tokens, position_sets = offsets(text), [
            set(range(start, end)) for _, start, end in sections
        ]
        expected = [
            sum(get_token_weight(token, positions) for token in tokens)
            for positions in position_sets
        ]
        assigned_tokens = sum(
            get_token_weight(token, set().union(*position_sets)) for token in tokens
        )
        boundaries = [boundary for _, *bounds in sections for boundary in bounds]
        assert row.n_tokens == len(tokens)
        assert [section.tokens for section in row.sections] == pytest.approx(
            expected, abs=1e-5
        )
        assert row.unassigned_tokens == pytest.approx(
            len(tokens) - assigned_tokens, abs=1e-5
        )
        assert row.crossing_tokens == sum(
            any(a < boundary < b for boundary in boundaries) for a, b in tokens
        )


def test_assigns_token_with_leading_space_to_following_sentence(spark):
    (row,) = count_tokens(corpus(spark, ["It works. So do you"])).collect()
    assert row == (0, 6, 1, 0, [(None, 0, 10, 3), (None, 10, 19, 3)])


def test_counts_field_tokens_in_concatenated_text(spark):
    schema = "doc_id long, a string, b string, c string"
    records_df = create_small_df(spark, [(1, "A title", None, "The body")], schema)
    (row,) = count_field_tokens(records_df, ["a", "b", "c"]).collect()
    assert row == (1, 6, 0, 2, [("a", 0, 7, 2), ("b", 8, 8, 0), ("c", 9, 17, 2)])


def test_clips_null_reversed_and_out_of_bounds_spans(spark):
    spans_sql = "array(null, ('a', null, 3), ('b', 5, 2), ('c', -4, 99))"
    sections_col = expr(f"if(doc_id = 0, {spans_sql}, null)")
    row_with_spans, row_without_spans = count_tokens(
        corpus(spark, ["one two"] * 2), sections_col
    ).collect()
    assert [section.tokens for section in row_with_spans.sections] == [0, 0, 0, 2]
    assert (row_without_spans.sections, row_without_spans.unassigned_tokens) == ([], 2)


def test_encodes_very_long_whitespace_run():
    starts, ends = ByteEncoder().spans(" " * 1_100_000 + "x")
    assert (starts[0], ends[-1]) == (0, 1_100_001)


def test_handles_edge_case_and_empty_corpora(odd_docs, no_docs, offsets):
    rows = count_tokens(odd_docs).collect()
    assert [row[:2] for row in rows] == [
        (i, len(offsets(text))) for i, text, *_ in EDGE_CASE_ROWS
    ]
    assert all(
        sum(section.tokens for section in row.sections) == row.n_tokens for row in rows
    )
    assert count_tokens(no_docs).collect() == []
