"""Test the rule ensemble's held-out accuracy and check its components against MLlib."""

import zlib

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from rainledger.llm import jobs
from rainledger.llm.lasso import fit_lasso
from rainledger.llm.rule_ensemble import fit_rule_ensemble, extract_rules
from rainledger.llm.trees import Condition, Leaf, extract_leaves
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    junk,
    make_labels_df,
    prose,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = corpus(
        spark, [prose(i, 20 + i) if i % 4 else junk(i) for i in range(200)]
    )
    return fit_rule_ensemble(
        docs_df, make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(200)])
    )


def test_extracted_leaves_reproduce_gbt_predictions(spark):
    points_df = spark.range(300, numPartitions=1).selectExpr(
        "rand(1) AS x", "rand(2) AS y"
    )
    points_df = points_df.withColumn("label", expr("int(x * y > 0.2)"))
    points_df = points_df.withColumn("features", array_to_vector(array("x", "y")))
    ensemble = GBTClassifier(maxIter=2, maxDepth=3).fit(points_df)
    leaves = extract_leaves(ensemble, ["x", "y"])
    for row in ensemble.transform(points_df).collect():
        matched_leaves = [
            leaf for leaf in leaves if all(c.holds(row[c.feature]) for c in leaf.path)
        ]
        assert sum(leaf.value for leaf in matched_leaves) == pytest.approx(
            row.rawPrediction[1]
        )


def test_extracts_one_rule_per_path_prefix_with_tightest_bounds():
    path = (
        Condition("b", True, 1.0),
        Condition("a", False, 5.0),
        Condition("b", True, 2.0),
    )
    expected = ["b > 1.0D", "a <= 5.0D AND b > 1.0D", "a <= 5.0D AND b > 2.0D"]
    assert extract_rules([Leaf(path, 0), Leaf(path[:1], 1)]) == expected


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (200, 30))
    counts = rng.integers(1, 9, 200)
    positives = rng.binomial(
        counts, 1 / (1 + np.exp(3 * features[:, 0] - 2 * features[:, 1]))
    )
    intercept, weights = fit_lasso(features, counts, positives, penalty=0.02)
    residuals = (
        counts / (1 + np.exp(-intercept - features @ weights)) - positives
    ) / counts.sum()
    gradient = residuals @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *gradient[:2]] == pytest.approx([0, 0.02, -0.02], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_sparse_model_separates_held_out_prose_from_junk(spark, model):
    held_out_df = corpus(
        spark, [make_text(1000 + i) for make_text in (prose, junk) for i in range(30)]
    )
    assert [row.doc_id for row in model.keep_good(held_out_df).collect()] == list(
        range(30)
    )
    assert 0 < len(model.weights) < 15


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    rows = {row.doc_id: row for row in jobs.quality_scores(spark, sample_dir).collect()}
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if rows[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in labels]
        )
        > 0.93
    )


def test_edge_case_scores_depend_only_on_text(model, odd_docs, no_docs):
    rows = model.score(odd_docs).collect()
    assert [row.doc_id for row in rows] == [row[0] for row in EDGE_CASE_ROWS]
    assert rows[0].score == rows[1].score and rows[6].score == rows[-1].score
    expected_docs = [
        doc for doc, row in zip(odd_docs.collect(), rows) if row.score >= 0.7
    ]
    assert model.keep_good(odd_docs).collect() == expected_docs
    assert model.score(no_docs).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [([(4, None), (None, 0), (5, 0), (5, 1), (99, 0)], 0.8), ([(1, 0), (2, 1)], 0.6)],
    ids=["nothing usable", "nothing to tell apart"],
)
def test_uninformative_labels_produce_constant_score(spark, odd_docs, labels, score):
    scored_df = fit_rule_ensemble(odd_docs, make_labels_df(spark, labels)).score(
        odd_docs
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_ROWS)
    )
