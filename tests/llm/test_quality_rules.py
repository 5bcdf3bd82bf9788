"""Test base quality rules against SQL, exact binomial bounds, and held-out rejection rates."""

import math

import pytest
from pyspark.sql.functions import col, lit

from rainledger.llm import jobs, jobs_sql
from rainledger.llm.corpus import read_table
from rainledger.llm.quality_rules import (
    binomial_cdf,
    binomial_upper_bound,
    screen_documents,
)
from rainledger.session import create_small_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_labels_df, prose, write_corpus

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 200), (40, 1000), (5, 5)])
def test_binomial_cdf_and_upper_bound_are_exact(events, trials):
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(events + 1)
    )
    assert binomial_cdf(events, trials, 0.05) == pytest.approx(numerator / 20**trials)
    assert binomial_upper_bound(0, trials, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / trials)
    )


def test_base_rules_match_sql_on_sample_documents(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    base_df = verdicts_df.select(*BASE_COLUMNS, "base_failed")
    assert_matches_sql(base_df, jobs_sql.BASE_QUALITY_RULES, sample_dir)
    outcomes = verdicts_df.select("base_failed", "kept").distinct().collect()
    assert_same_rows(outcomes, [(True, False), (False, False), (False, True)])


def test_base_rules_match_sql_on_boundary_values(spark, tmp_path):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(unique_words[:n] + ["a"] * n_repeats)
        for n, n_repeats in [(49, 0), (25, 25), (25, 26)]
    ]
    texts += [
        "a a a",
        "a a a a",
        "x\nx\r\n \n \nx\nx ",
        "<é\xa0&>",
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    docs_df = read_table(spark, write_corpus(tmp_path, texts), "documents")
    verdicts_df = screen_documents(
        docs_df.withColumn("lang", lit("en")), make_labels_df(spark, [])
    ).verdicts
    base_df = verdicts_df.select(*BASE_COLUMNS, (~col("kept")).alias("base_failed"))
    assert_matches_sql(base_df, jobs_sql.BASE_QUALITY_RULES, str(tmp_path))


def test_calibrates_cutoffs_per_stratum(spark):
    def make_document(i):
        """Build a labelled document row.

        Good code has up to 400 symbols, other good texts have none, and bad texts have 20 to 2000.
        """
        stratum = "rare" if i % 100 == 0 else "code" if i % 7 == 0 else None
        is_good = i % 3 > 0
        n_symbols = (
            (i * 37 % 400 if stratum == "code" else 0)
            if is_good
            else 20 + (i % 45) ** 2
        )
        return i, f"{prose(i, 60)} {'#' * n_symbols}", stratum, int(is_good)

    rows = [make_document(i) for i in range(9000)]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    screening = screen_documents(
        docs_df, make_labels_df(spark, [(row[0], row[3]) for row in rows[:6000]])
    )
    kept_by_doc_id = dict(screening.verdicts.select("doc_id", "kept").collect())
    cutoffs = {row.stratum: row for row in screening.cutoffs.collect()}

    def get_rejection_rate(stratum, quality):
        held_out_ids = [row[0] for row in rows[6000:] if row[2:] == (stratum, quality)]
        return sum(not kept_by_doc_id[doc_id] for doc_id in held_out_ids) / len(
            held_out_ids
        )

    assert get_rejection_rate(None, 1) < 0.05 and get_rejection_rate(None, 0) > 0.95
    assert get_rejection_rate("code", 1) < 0.05 and get_rejection_rate("code", 0) > 0.4
    assert cutoffs["code"].symbols > 5 * cutoffs[None].symbols
    assert max(row.false_rejection_bound for row in cutoffs.values()) <= 0.05
    assert cutoffs["rare"].rung is None and get_rejection_rate("rare", 0) == 0


def test_handles_edge_case_and_empty_corpora(spark, odd_docs, no_docs):
    labels_df = make_labels_df(
        spark, [(4, 1), (7, 1), (7, 1), (8, 0), (None, 1), (1, None)]
    )
    verdicts = (
        screen_documents(odd_docs, labels_df)
        .verdicts.select("doc_id", "kept")
        .collect()
    )
    assert_same_rows(
        verdicts,
        [(i, len((text or "").split()) >= 50) for i, text, *_ in EDGE_CASE_ROWS],
    )
    assert screen_documents(no_docs, labels_df).verdicts.collect() == []
