"""Tests comparing quotient filters with ``Counter`` and duplicate groups with reference SQL."""

from collections import Counter

import numpy as np
import pytest

from rainledger.llm import jobs, jobs_sql
from rainledger.llm.corpus import read_table
from rainledger.llm.exact_dedup import find_exact_duplicates
from rainledger.llm.quotient_filter import QuotientFilter
from tests.comparing import assert_matches_sql
from tests.llm.corpora import prose, write_corpus


@pytest.mark.parametrize("bits", [1, 6, 20, 60])
def test_merging_filters_of_different_sizes_is_lossless(bits):
    rng = np.random.default_rng(bits)
    batches = [rng.integers(0, 2**bits, size) for size in (1, 7, 300, 5000)]
    batches += [np.full(70_000, 2**bits - 1), batches[2], np.arange(min(2**bits, 500))]
    merged = QuotientFilter.merge(QuotientFilter.of(batch, bits) for batch in batches)
    assert list(zip(*merged.entries())) == sorted(
        Counter(np.concatenate(batches).tolist()).items()
    )
    assert merged == QuotientFilter.of(np.concatenate(batches), bits)


def test_exact_duplicates_match_sql_on_sample_data(spark, sample_dir):
    groups = jobs.exact_duplicates(spark, sample_dir)
    assert_matches_sql(groups, jobs_sql.EXACT_DUPLICATES, sample_dir)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    texts = ["ab", "a b", "a\tb", "a\xa0b", "AB", "éé", " éé", None, "\n"]
    data_dir = write_corpus(
        tmp_path, texts + [prose(i % 40, 5) for i in range(60)] + ["hot"] * 200
    )
    docs = read_table(spark, data_dir, "documents").repartition(3)
    groups = find_exact_duplicates(docs, fingerprint_bits=3)
    assert_matches_sql(groups, jobs_sql.EXACT_DUPLICATES, data_dir)


def test_handles_edge_case_and_empty_corpora(odd_docs, no_docs):
    rows = sorted(find_exact_duplicates(odd_docs).collect())
    assert [row[1:3] for row in rows[:8]] == [
        *[(3, 3)] * 3,
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 2),
        (8, 1),
    ]
    assert sorted(row.kept for row in rows[8:]) == [False, True, True]
    assert find_exact_duplicates(no_docs).collect() == []
