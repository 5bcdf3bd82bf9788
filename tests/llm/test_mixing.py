"""Tests that the sampling exponent meets its targets and token counts match the source weights."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from rainledger.errors import UsageError
from rainledger.llm.mixing import choose_exponent, mix_sources, resample_documents
from rainledger.llm.tokenization import token_count
from tests.comparing import assert_same_rows

SIZES = np.array([100, 1000, 100_000])
COUNTS = np.array([3, 1, 1])
TOTAL = int(SIZES @ COUNTS)


def weights(exponent):
    raw_weights = SIZES.repeat(COUNTS) ** exponent
    return raw_weights / raw_weights.sum()


def entropy(probabilities):
    return -(probabilities * np.log(probabilities)).sum()


@pytest.mark.parametrize("gain", [0, 0.3, 0.8, 1])
def test_exponent_meets_target_entropy(gain):
    target_entropy = (1 - gain) * entropy(weights(1.0)) + gain * np.log(5)
    exponent = choose_exponent(SIZES, COUNTS, TOTAL, gain, max_epochs=1000)
    assert entropy(weights(exponent)) == pytest.approx(target_entropy)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(SIZES, COUNTS, TOTAL, 1, max_epochs=4)
    assert weights(exponent)[0] * TOTAL / SIZES[0] == pytest.approx(4)
    with pytest.raises(UsageError):
        choose_exponent(SIZES, COUNTS, 5 * TOTAL, 1, max_epochs=4)


def test_source_quotas_are_filled_with_full_epochs_and_one_partial_epoch(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN null WHEN id % 5 = 0 THEN 'small' ELSE 'hot' END AS source"
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr, "1 + id % 37 AS size"
    )
    mixture = mix_sources(docs, col("size"), max_epochs=2.5).toPandas()
    repartitioned_mixture = mix_sources(
        docs.repartition(3), col("size"), max_epochs=2.5
    ).toPandas()
    assert_same_rows(mixture.values, repartitioned_mixture.values)

    sizes = docs.toPandas().fillna("null").groupby("source")["size"].sum()
    source_weights = sizes ** mixture.exponent[0] / (sizes ** mixture.exponent[0]).sum()
    assert source_weights["null"] * sizes.sum() == pytest.approx(2.5 * sizes["null"])
    for source, source_rows in mixture.fillna("null").groupby("source"):
        quota = source_weights[source] * sizes.sum()
        tokens_by_epoch = source_rows.groupby("epoch").n_tokens.sum()
        assert quota - 38 < source_rows.n_tokens.sum() <= round(quota)
        assert list(tokens_by_epoch)[:-1] == [sizes[source]] * int(
            quota // sizes[source]
        )
        assert not source_rows.duplicated(["doc_id", "epoch"]).any()
        assert source_rows[source_rows.position <= 0.5].n_tokens.sum() == pytest.approx(
            quota / 2, abs=38
        )
        assert source_rows.doc_id.mean() == pytest.approx(2500, rel=0.1)


def test_handles_edge_case_and_empty_corpora(spark, odd_docs, no_docs):
    mixture = mix_sources(odd_docs, token_count(spark), entropy_gain=0)
    assert sorted(mixture.select("doc_id", "n_tokens").collect())[:3] == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    resampled_docs = resample_documents(odd_docs, mixture)
    assert (resampled_docs.columns, resampled_docs.count()) == (odd_docs.columns, 11)
    assert mix_sources(no_docs, token_count(spark)).collect() == []
