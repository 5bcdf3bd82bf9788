"""Test near-duplicate detection against a brute-force pairwise comparison."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from rainledger.llm import jobs, jobs_sql, near_dedup
from rainledger.llm.minhash import MinHasher
from rainledger.llm.star_components import find_connected_components
from rainledger.session import create_small_df
from tests.comparing import assert_matches_sql
from tests.llm.corpora import prose, write_corpus


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.mark.parametrize("shift", [0, 50, 250, 1000])
def test_minhash_approximates_jaccard_similarity(shift):
    hasher = MinHasher(shingle_words=1)
    left, right = (
        hasher.shingles(make_numbered_words("w", i, i + 1000).encode())
        for i in (0, shift)
    )
    similarity = np.mean(hasher.signature(left) == hasher.signature(right))
    assert similarity == pytest.approx((1000 - shift) / (1000 + shift), abs=0.08)


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = Random(1).sample(range(12), 12)
    edges = [*pairwise(chain), *((999, node) for node in range(100, 300)), (50, 50)]
    roots = dict(
        find_connected_components(
            create_small_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_sample_near_duplicates_match_sql(spark, sample_dir):
    groups_df = jobs.near_duplicates(spark, sample_dir)
    assert_matches_sql(groups_df, jobs_sql.NEAR_DUPLICATES, sample_dir)


def test_finds_all_matches_in_multi_block_buckets(spark, tmp_path, monkeypatch):
    def make_near_duplicate(seed):
        words = prose(0, 100).split()
        for position in Random(seed).sample(range(100), 1 + seed % 3):
            words[position] = f"edit{seed}"
        return " ".join(words)

    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 3)
    near_duplicates = [make_near_duplicate(seed) for seed in range(90)]
    templated_texts = [
        f"{prose(1, 100)} {make_numbered_words(f'own{i // 2}-', i % 2, 25)}"
        for i in range(120)
    ]
    chained_texts = [
        make_numbered_words("c", 5 * step, 5 * step + 100) for step in (2, 0, 3, 1, 4)
    ]
    borderline_texts = [
        make_numbered_words("t", 0, 102),
        make_numbered_words("t", 0, 87),
        make_numbered_words("t", 16, 102),
    ]
    short_texts = [
        "One two",
        "one\tTWO",
        "one",
        "one one",
        "one one one one",
        "É",
        "é",
        None,
        "",
        "",
    ]
    texts = (
        near_duplicates
        + templated_texts
        + chained_texts
        + borderline_texts
        + short_texts
        + [make_near_duplicate(5)] * 150
    )
    data_dir = write_corpus(tmp_path, texts)
    groups_df = jobs.near_duplicates(spark, data_dir)
    assert_matches_sql(groups_df, jobs_sql.NEAR_DUPLICATES, data_dir)


def test_handles_edge_case_and_empty_corpora(odd_docs, no_docs):
    rows = sorted(near_dedup.find_near_duplicates(odd_docs).collect())
    assert [row.n_shingles for row in rows[:3]] == [0, 0, 0]
    assert rows[3].n_shingles > 59_000 and rows[4].n_shingles == 1
    assert len(rows) == 11 and [row.component_id for row in rows if not row.kept] == [7]
    assert near_dedup.find_near_duplicates(no_docs).collect() == []
