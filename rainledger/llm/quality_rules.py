"""Quality rules calibrated to bound the false rejection rate in every stratum.

Implements "Learn then Test" (Angelopoulos, Bates, Candès, Jordan and Lei, 2021). A third of the
labelled documents are used to propose a cutoff for each rule. A grid of progressively looser
cutoffs runs from each proposal to the end of the rule's range. The remaining labelled documents
are held out for calibration. In each stratum, the grid steps are tested from loosest to strictest
with an exact binomial test on the number of good documents rejected by any rule. Testing stops at
the first failure, and the last passing step is used.

Fixed-sequence testing accounts for multiple comparisons across steps. A Bonferroni correction
splits the error probability across strata, so the guarantee holds for all of them simultaneously.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from rainledger.errors import UsageError
from rainledger.llm.batches import Columns, concat_group_batches, map_groups
from rainledger.llm.bisection import bisect_threshold
from rainledger.llm.corpus import null_safe_key, clean_quality_labels
from rainledger.llm.grouping import stored
from rainledger.llm.text_statistics import MEASURES, text_counts
from rainledger.operators.joins import lookup_join
from rainledger.operators.ranking import top_per_group
from rainledger.workspace import materialize

# Thresholds for the base rules, which do not require labels.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Number of candidate cutoffs per rule, and of steps in the calibration grid.
STEPS = 200


@dataclass(frozen=True)
class QualityRule:
    """A threshold rule on one measure, with a cutoff between ``strictest`` and ``loosest``."""

    name: str
    measure: str
    strictest: float
    loosest: float

    def reach(self) -> Column:
        """Compute the measure from ``counts``, normalized to 0 at strictest and 1 at loosest."""
        return (expr(MEASURES[self.measure]) - self.strictest) / (
            self.loosest - self.strictest
        )

    def cutoff(self, fraction: Column) -> Column:
        return self.strictest + fraction * (self.loosest - self.strictest)


RULES = (
    QualityRule("symbols", "symbol_share", 0, 1),
    QualityRule("punctuation", "punctuation_share", 0, 1),
    QualityRule("capitals", "capital_share", 0, 1),
    QualityRule("digits", "digit_share", 0, 1),
    QualityRule("long_words", "word_length", 5, 25),
    QualityRule("short_words", "word_length", 5, 1),
    QualityRule("one_word", "top_word_share", 0, 1),
    QualityRule("doubled_words", "doubled_word_share", 0, 1),
    QualityRule("repeated_phrases", "repeat_word_share", 0, 1),
    QualityRule("repeated_lines", "dup_line_share", 0, 1),
)


@dataclass(frozen=True)
class ScreeningResult:
    """Per-row ``verdicts``, and the ``cutoffs`` for each stratum with held-out examples."""

    verdicts: DataFrame
    cutoffs: DataFrame


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    rules: Sequence[QualityRule] = RULES,
) -> ScreeningResult:
    """Apply the base rules, plus ``rules`` calibrated on all of ``labels.quality``.

    With probability at least ``1 - error_probability``, the calibrated rules reject at most
    ``max_false_rejection`` of the good documents that pass the base rules, in every ``stratum``.
    If a stratum has too few labels for that guarantee, only the base rules apply. Null is treated
    as its own stratum.

    Each verdict contains the text's counts, ``base_failed``, ``failed_rules`` and ``kept``. A value
    equal to a cutoff passes. Null and empty texts have no words and fail. Null and duplicate ids
    are passed through, and a duplicate id counts as one example. Null and conflicting labels are
    ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 1):
        raise UsageError(
            "max_false_rejection and error_probability must lie between 0 and 1"
        )
    doc_counts = stored(
        docs.select(
            "doc_id",
            col(stratum).cast("string").alias("stratum"),
            text_counts().alias("counts"),
        )
    )
    n_words = col("counts.n_words")
    n_repeats = col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )

    eligible_docs = top_per_group(
        doc_counts.filter(~base_failed), ["doc_id"], ["stratum", "counts"]
    )
    examples = materialize(eligible_docs.join(clean_quality_labels(labels), "doc_id"))
    is_train = pmod(xxhash64("doc_id"), lit(3)) == 0
    proposals = _propose_cutoffs(examples.filter(is_train), rules)
    held_out = examples.filter(~is_train & (col("quality") == 1))
    calibrated = materialize(
        _calibrate_cutoffs(held_out, proposals, max_false_rejection, error_probability)
    )

    steps = calibrated.select(null_safe_key("stratum").alias("key"), "rung")
    joined = lookup_join(
        doc_counts.withColumn("key", null_safe_key("stratum")), steps, ["key"], "left"
    )
    failures = (
        when(_min_passing_step(rule, fraction) > col("rung"), rule.name)
        for rule, fraction in proposals.items()
    )
    verdicts = joined.select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        array_compact(array(*failures).cast("array<string>")).alias("failed_rules"),
    )
    passes_all = ~col("base_failed") & (size("failed_rules") == 0)
    cutoffs = {
        rule.name: rule.cutoff(fraction + (1 - fraction) * col("rung") / STEPS)
        for rule, fraction in proposals.items()
    }
    return ScreeningResult(
        verdicts.withColumn("kept", passes_all), calibrated.withColumns(cutoffs)
    )


def binomial_cdf(events: int, trials: int, probability: float) -> float:
    """Return the exact probability of at most ``events`` events in ``trials`` trials."""
    if probability <= 0 or events >= trials:
        return 1.0
    counts = np.arange(events)
    log_ratios = np.log(
        (trials - counts) / (counts + 1) * probability / (1 - probability)
    )
    log_terms = trials * math.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return float(np.exp(log_terms).sum())


def binomial_upper_bound(events: int, trials: int, error_probability: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the event probability."""
    return bisect_threshold(
        lambda rate: binomial_cdf(events, trials, rate) <= error_probability
    )


def _propose_cutoffs(
    examples: DataFrame, rules: Sequence[QualityRule]
) -> dict[QualityRule, float]:
    """Return the best normalized cutoff for each rule that rejects more bad examples than good."""
    steps = array(*(_quantize_fraction(rule.reach()) for rule in rules))
    histogram = (
        examples.select("quality", posexplode(steps).alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(F.sum(1 - 2 * col("quality")))
    )
    net_counts = np.zeros((len(rules), STEPS + 2))
    for rule, step, bad_minus_good in histogram.collect():
        net_counts[rule, step] = bad_minus_good

    proposals = {}
    for rule, rule_counts in zip(rules, net_counts):
        gains = (rule_counts.sum() - rule_counts.cumsum())[:STEPS]
        best_steps = np.flatnonzero(gains == gains.max())
        if gains.max() > 0:
            # Break ties with the middle cutoff to maximize the margin to both classes.
            proposals[rule] = int(best_steps[len(best_steps) // 2]) / STEPS
    return proposals


def _quantize_fraction(fraction: Column) -> Column:
    """Round a fraction up to a step from 0 to ``STEPS``, or to ``STEPS + 1`` if it exceeds 1."""
    return greatest(lit(0), least(ceil(fraction * STEPS), lit(STEPS + 1)))


def _min_passing_step(rule: QualityRule, proposed_fraction: float) -> Column:
    return _quantize_fraction(
        (rule.reach() - proposed_fraction) / (1 - proposed_fraction)
    )


def _calibrate_cutoffs(
    good_docs: DataFrame,
    proposals: Mapping[QualityRule, float],
    rate: float,
    error_probability: float,
) -> DataFrame:
    min_steps = array(
        lit(0), *(_min_passing_step(*proposal) for proposal in proposals.items())
    )
    histogram = materialize(
        good_docs.groupBy("stratum", array_max(min_steps).alias("rung")).count()
    )
    level = error_probability / max(histogram.select("stratum").distinct().count(), 1)
    schema = (
        "stratum string, good_examples long, rung long, false_rejection_bound double"
    )
    return map_groups(
        histogram, ["stratum"], partial(_test_cutoff_steps, rate, level), schema
    )


def _test_cutoff_steps(
    rate: float, level: float, batches: Iterator[pa.RecordBatch]
) -> Columns:
    histogram = concat_group_batches(batches)
    counts = np.zeros(STEPS + 2, np.int64)
    counts[histogram["rung"].to_numpy()] = histogram["count"].to_numpy()
    total = int(counts.sum())
    rejected = (total - counts.cumsum()).tolist()

    best_step = None
    for step in range(STEPS, -1, -1):
        if binomial_cdf(rejected[step], total, rate) > level:
            break
        best_step = step
    bound = (
        0.0
        if best_step is None
        else binomial_upper_bound(rejected[best_step], total, level)
    )
    return {
        "stratum": histogram["stratum"][:1],
        "good_examples": [total],
        "rung": [best_step],
        "false_rejection_bound": [bound],
    }
