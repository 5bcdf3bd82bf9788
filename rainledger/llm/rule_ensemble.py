"""A quality classifier based on a sparse ensemble of weighted rules (RuleFit).

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Every path from the
root of a shallow tree is a conjunctive rule over text statistics. A lasso logistic regression
selects a small subset of the rules, which is compiled into a single column expression.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr, struct

from rainledger.llm.corpus import bounded_sample, clean_quality_labels
from rainledger.llm.lasso import fit_lasso
from rainledger.llm.text_statistics import MEASURES, text_counts
from rainledger.llm.trees import Leaf, extract_leaves
from rainledger.operators.columns import with_computed
from rainledger.workspace import materialize

GOOD_SCORE_THRESHOLD = 0.7


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds that a text is good as the intercept plus its matching rules' weights.

    Rules are SQL predicates on ``MEASURES``, so the model is human-readable and JSON-serializable.
    """

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        terms = (
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        )
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(f"1 / (1 + exp(-({log_odds})))")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

        Null texts are scored as empty strings. Null and duplicate ids are passed through.
        """
        return self._scored(docs, col("doc_id")).toDF("doc_id", "score")

    def keep_good(
        self, docs: DataFrame, min_score: float = GOOD_SCORE_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping all columns. Does not shuffle."""
        scored = self._scored(docs, struct("*"))
        return scored.filter(col("score") >= min_score).select("carried.*")

    def _scored(self, docs: DataFrame, payload: Column) -> DataFrame:
        return _with_measures(docs, payload).select(
            "carried", self.probability().alias("score")
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.005,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on at most ``max_examples`` labelled documents.

    Null, conflicting and unmatched labels are ignored. If fewer than two classes remain, the model
    is intercept-only and scores every text as the smoothed fraction of good examples. With no
    examples that score is 0.8, so nothing is rejected without evidence.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    n_total, n_good = examples.agg(count("*"), count_if(col("label") == 1)).first()
    intercept_only = RuleEnsemble(
        math.log((n_good + 0.8) / (n_total - n_good + 0.2)), {}
    )
    if n_good in (0, n_total):
        return intercept_only

    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=128,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(examples.withColumn("features", array_to_vector(array(*MEASURES))))
    rules = extract_rules(extract_leaves(forest, list(MEASURES)))
    return _fit_rule_weights(rules, examples, penalty) if rules else intercept_only


def extract_rules(leaves: Iterable[Leaf]) -> list[str]:
    """Return the distinct root-to-node paths as SQL predicates, shortest first."""
    paths = {leaf.path[: i + 1] for leaf in leaves for i in range(len(leaf.path))}
    # Keep the last bound per feature and direction, since deeper splits are always tighter.
    bounds = (
        {(split.feature, split.above): split.sql() for split in path} for path in paths
    )
    rules = {
        (len(tightest), " AND ".join(sorted(tightest.values()))) for tightest in bounds
    }
    return [rule for _, rule in sorted(rules)]


def _with_measures(docs: DataFrame, payload: Column) -> DataFrame:
    doc_counts = docs.select(payload.alias("carried"), text_counts().alias("counts"))
    return with_computed(
        doc_counts, {name: expr(sql) for name, sql in MEASURES.items()}
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labels before joining, so features are computed only for the sampled documents."""
    sampled_labels = broadcast(
        bounded_sample(clean_quality_labels(labels), "doc_id", limit)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = _with_measures(labelled, struct("doc_id", col("quality").alias("label")))
    examples = features.select("carried.*", *MEASURES)
    # Reapply the limit in case of duplicate ids. Sorting makes the fit reproducible on any cluster.
    return examples.orderBy(*examples.columns).limit(limit)


def _fit_rule_weights(
    rules: Sequence[str], examples: DataFrame, penalty: float
) -> RuleEnsemble:
    rule_matches = expr(f"array({', '.join(rules)})").alias("met")
    table = examples.groupBy(rule_matches).agg(count("*"), F.sum("label")).toArrow()
    patterns, counts, good_counts = (column.to_numpy() for column in table.columns)
    patterns = np.stack(patterns)
    order = np.lexsort(patterns.T)
    patterns, counts, good_counts = patterns[order], counts[order], good_counts[order]

    # Deduplicate rules with identical or complementary matches, keeping the shortest.
    signatures = [column.tobytes() for column in (patterns ^ patterns[0]).T]
    distinct = [
        index for index, sig in enumerate(signatures) if signatures.index(sig) == index
    ]
    intercept, weights = fit_lasso(
        patterns[:, distinct].astype(float), counts, good_counts, penalty
    )
    weighted = zip(distinct, weights.tolist())
    return RuleEnsemble(
        intercept, {rules[index]: weight for index, weight in weighted if weight}
    )
