"""Test content-defined chunking against its definition, and deduplication of injected passages."""

from itertools import accumulate, pairwise
from random import Random
from string import ascii_lowercase

import pytest

from rainledger.llm import substring_dedup
from rainledger.llm.match_extension import extended_matches, merge_spans
from rainledger.llm.substring_dedup import (
    GEAR,
    chunk_bounds,
    gear_hashes,
    remove_repeated_passages,
)
from rainledger.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import LONG_TEXT, corpus, prose


def chunks(data):
    return [data[start:end] for start, end in pairwise(chunk_bounds(data, 64))]


@pytest.mark.parametrize("size", [1, 5, 500])
def test_unrolled_gear_hash_matches_rolling_hash(size):
    data = prose(1).encode()[:size]
    rolling_hashes = accumulate(
        data, lambda h, byte: (2 * h + int(GEAR[byte])) % 2**16, initial=0
    )
    assert gear_hashes(data).tolist() == list(rolling_hashes)[1:]


def test_chunk_boundaries_are_window_minima_with_minimum_spacing():
    data = prose(2, 400).encode()
    hashes = gear_hashes(data).tolist()
    windows = [range(start, start + 64) for start in range(len(data) - 63)]
    minima = {
        i + 1 for w in windows for i in w if hashes[i] == min(hashes[w.start : w.stop])
    }
    boundaries = [
        pos for prev_pos, pos in pairwise([0, *sorted(minima)]) if pos - prev_pos >= 10
    ]
    assert chunk_bounds(data, 64).tolist() == sorted({0, *boundaries, len(data)})


def test_insertion_changes_only_nearby_chunks():
    data = prose(3, 2000).encode()
    edited = data[:5000] + b"a few more words" + data[5000:]
    assert b"".join(chunks(edited)) == edited
    assert len(set(chunks(data)) - set(chunks(edited))) <= 4 < len(chunks(data)) / 50


def test_removes_duplicate_passages_but_keeps_first_occurrences_and_short_phrases(
    spark,
):
    passages = [prose(100 + i, 51) for i in range(30)]
    phrase = prose(99, 12)
    cjk_text = "".join(chr(0x4E00 + i * i % 997) for i in range(200))
    originals = [
        f"{prose(200 + i)} {passage} {phrase}" for i, passage in enumerate(passages)
    ]
    clean_texts = [f"{prose(300 + i)} {phrase} {prose(400 + i)}" for i in range(30)] + [
        cjk_text
    ]
    duplicates = [
        f"{prose(500 + i, i)} {passages[i % 30]} {prose(800 + i)}" for i in range(30)
    ]
    duplicates += [passages[0]] * 150 + [
        f"{prose(98)} {prose(97)} {prose(98)}",
        f"前{cjk_text}後",
    ]
    texts = originals + clean_texts + duplicates
    rows = sorted(remove_repeated_passages(corpus(spark, texts)).collect())

    assert [row.text for row in rows[:61]] == originals + clean_texts
    assert [row.repeated_bytes > 0 for row in rows[:60]] == [True] * 30 + [False] * 30
    for row, text in zip(rows[61:], duplicates, strict=True):
        ((start, end),) = row.removed_spans
        assert row.text == text[:start] + text[end:]
        assert row.removed_chars == end - start > 80
        assert text[start:end] in "\n".join([*texts[:61], text[:start]])
        assert set(row.text.split()) <= set(text.split()) or " " not in text
    assert rows[-2].text.startswith(f"{prose(98)} {prose(97)}")


def test_fully_removes_51_word_duplicates_regardless_of_word_length(spark):
    def make_passage(seed):
        rng, word_length = Random(seed), 2 + seed % 4
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=word_length)) for _ in range(51)
        )

    originals = [
        f"{prose(i, 30)} A {make_passage(i)} B {prose(300 + i, 30)}" for i in range(200)
    ]
    duplicates = [
        f"{prose(600 + i, 30)} C {make_passage(i)} D {prose(900 + i, 30)}"
        for i in range(200)
    ]
    rows = sorted(
        remove_repeated_passages(corpus(spark, originals + duplicates)).collect()
    )
    expected = [
        text.replace(f"{make_passage(i)} ", "") for i, text in enumerate(duplicates)
    ]
    assert [row.text for row in rows] == originals + expected
    assert all(
        row.repeated_bytes >= len(make_passage(row.doc_id % 200)) for row in rows
    )


def test_extends_match_to_full_duplicate_span(spark):
    docs_df = corpus(spark, [f"A{prose(1)}B", f"CC{prose(1)}D"])
    schema = "doc_id long, start int, end int, first_id long, shift int"
    matches_df = extended_matches(
        docs_df, create_small_df(spark, [(1, 400, 420, 0, -1)], schema), 120
    )
    assert merge_spans(matches_df.select("low", "high").collect()) == [
        [2, 2 + len(prose(1).encode())]
    ]


def test_prunes_provably_short_matches_before_extension(spark, monkeypatch):
    def spy_extended_matches(texts_df, duplicates_df, min_bytes):
        matches_per_call.append({row[:5] for row in duplicates_df.collect()})
        return extended_matches(texts_df, duplicates_df, min_bytes)

    def needs_extension(doc_id, start, end, first_id, shift):
        duplicate, original = (
            bytes(16) + texts[i].encode() + bytes(16) for i in (doc_id, first_id)
        )
        margins_match = (
            duplicate[pos:][:16] == original[pos + shift :][:16]
            for pos in (start, end + 16)
        )
        return any(margins_match) or end - start + 32 > 120

    phrases = [prose(i, 40)[: 80 + i] for i in range(60)]
    texts = [
        f"{prose(200 + i, 60)} {phrases[i % 60]} {prose(400 + i, 60)}"
        for i in range(120)
    ]
    docs_df = corpus(spark, texts)
    matches_per_call = []
    monkeypatch.setattr(substring_dedup, "extended_matches", spy_extended_matches)
    rows = sorted(remove_repeated_passages(docs_df, chunk_bytes=32).collect())
    assert all(needs_extension(*match) for match in matches_per_call[0])

    # Margins as wide as the minimum passage length disable pruning, so every match is extended.
    monkeypatch.setattr(substring_dedup, "_MARGIN_BYTES", 120)
    assert sorted(remove_repeated_passages(docs_df, chunk_bytes=32).collect()) == rows
    assert (
        {match for match in matches_per_call[1] if needs_extension(*match)}
        == matches_per_call[0]
        < matches_per_call[1]
    )
    assert any(row.removed_chars for row in rows)


def test_handles_edge_case_and_empty_corpora(odd_docs, no_docs):
    rows = sorted(remove_repeated_passages(odd_docs).collect())
    assert [row.text for row in rows[:5]] == [
        "",
        "",
        " \t\n\x0b\x0c\r",
        LONG_TEXT,
        "x" * 50_000,
    ]
    modified_rows = [(row.text, row.removed_chars) for row in rows if row.removed_chars]
    assert_same_rows(modified_rows, [("", len(prose(7)))])
    assert (len(rows), rows[6].text) == (11, prose(7))
    assert remove_repeated_passages(no_docs).collect() == []
