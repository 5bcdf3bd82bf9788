"""Fit multiple linear models from sufficient statistics computed in a single pass.

Linear regression needs only the sample count, the means and the *scatter matrix* (sums of products
of deviations from the means). These moments can be pooled across any grouping, so one aggregation
serves every district, holdout year and regularization strength without collecting any group's rows.

Centered sums stay numerically stable as the sample count grows. Constant measures are detected
from their min and max, which are unaffected by rounding error.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from rainledger.models.cases import FEATURES, MEASURES
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

_INDEXES = range(len(MEASURES))
_PREDICTORS = range(len(FEATURES))
_LABEL = len(FEATURES)
_PAIRS = list(combinations_with_replacement(_INDEXES, 2))

# A feature is collinear if earlier features explain all but this fraction of its variance.
_REDUNDANT_BELOW = 1e-10
# Coordinate descent stops when no update exceeds this fraction of the label's standard deviation.
_DESCENT_TOLERANCE = 1e-10
_DESCENT_SWEEPS = 1_000_000


def _scatter_column_name(i: int, j: int) -> str:
    return f"scatter_{min(i, j)}_{max(i, j)}"


def compute_moments(cases: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the sample count, per-measure mean, min and max, and scatter matrix per group."""
    aggregates = [
        "count(*) AS cases",
        # Reuse one count to keep the buffers under Spark's 100-field whole-stage codegen limit.
        *(f"sum({MEASURES[i]}) / count(*) AS avg_{i}" for i in _INDEXES),
        *(f"{f}({MEASURES[i]}) AS {f}_{i}" for f in ("min", "max") for i in _INDEXES),
        *(
            (
                f"var_pop({MEASURES[i]}) * count(*) AS {_scatter_column_name(i, j)}"
                if i == j
                else f"regr_sxy({MEASURES[i]}, {MEASURES[j]}) AS {_scatter_column_name(i, j)}"
            )
            for i, j in _PAIRS
        ),
    ]
    return cases.groupBy(*keys).agg(*map(expr, aggregates))


def pool_moments(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Pool :func:`compute_moments` rows by key, summing within-group and between-group scatter."""
    moments = materialize(moments)
    means = (expr(f"sum(cases * avg_{i}) / sum(cases) AS mean_{i}") for i in _INDEXES)
    with_pooled_means = lookup_join(moments, moments.groupBy(*keys).agg(*means), keys)
    aggregates = [
        "sum(cases) AS cases",
        *(f"first(mean_{i}) AS avg_{i}" for i in _INDEXES),
        *(f"{f}({f}_{i}) AS {f}_{i}" for f in ("min", "max") for i in _INDEXES),
        *(
            f"sum({_scatter_column_name(i, j)} + cases * (avg_{i} - mean_{i}) * (avg_{j} - mean_{j})) "
            f"AS {_scatter_column_name(i, j)}"
            for i, j in _PAIRS
        ),
    ]
    return with_pooled_means.groupBy(*keys).agg(*map(expr, aggregates))


def solve_least_squares(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Solve OLS per row of moments, returning ``cases``, ``intercept``, ``b_<feature>``, ``rmse``.

    The sweep operator (Goodnight, 1979) eliminates one predictor per projection, leaving the
    coefficients in the label's column and the residual sum of squares in its diagonal entry.
    A constant or collinear feature yields a null pivot, which makes the entire fit null.
    """
    pivot_thresholds = {
        f"floor_{k}": expr(
            f"if(min_{k} < max_{k}, {_REDUNDANT_BELOW} * {_scatter_column_name(k, k)}, null)"
        )
        for k in _PREDICTORS
    }
    passthrough_cols = [
        *keys,
        "cases",
        *pivot_thresholds,
        *(f"avg_{i}" for i in _INDEXES),
    ]
    swept = moments.withColumns(pivot_thresholds)
    for k in _PREDICTORS:
        pivot = f"if({_scatter_column_name(k, k)} > floor_{k}, {_scatter_column_name(k, k)}, null)"
        entries = (
            f"{_swept_entry(i, j, k, pivot)} AS {_scatter_column_name(i, j)}"
            for i, j in _PAIRS
        )
        swept = swept.selectExpr(*passthrough_cols, *entries)

    mean_terms = " - ".join(
        f"{_scatter_column_name(k, _LABEL)} * avg_{k}" for k in _PREDICTORS
    )
    return swept.selectExpr(
        *keys,
        "cases",
        f"avg_{_LABEL} - {mean_terms} AS intercept",
        *(f"{_scatter_column_name(k, _LABEL)} AS b_{FEATURES[k]}" for k in _PREDICTORS),
        f"sqrt(abs({_scatter_column_name(_LABEL, _LABEL)}) / cases) AS rmse",
    )


def _swept_entry(i: int, j: int, k: int, pivot: str) -> str:
    if i == j == k:
        return f"-1 / {pivot}"
    if k in (i, j):
        return f"{_scatter_column_name(i, j)} / {pivot}"
    return f"{_scatter_column_name(i, j)} - {_scatter_column_name(i, k)} * {_scatter_column_name(k, j)} / {pivot}"


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    slopes: tuple[float, ...]


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a set of samples; ``scatter`` is a symmetric matrix."""

    count: int
    means: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    scatter: np.ndarray

    @classmethod
    def by(cls, cases: DataFrame, key: Column) -> dict[int, "Moments"]:
        """Collect the moments for each value of a low-cardinality key, such as the year."""
        moments_by_key = {}
        for value, count, *stats in compute_moments(cases, key).collect():
            scatter = np.zeros((len(MEASURES), len(MEASURES)))
            for (i, j), total in zip(_PAIRS, stats[-len(_PAIRS) :]):
                scatter[i, j] = scatter[j, i] = total
            moments_by_key[value] = cls(
                count, *np.reshape(stats[: -len(_PAIRS)], (3, -1)), scatter
            )
        return moments_by_key

    @classmethod
    def of(cls, cases: DataFrame) -> "Moments":
        return cls.pooled(cls.by(cases, lit(True)).values())

    @classmethod
    def pooled(cls, group_moments: Iterable["Moments"]) -> "Moments":
        zeros = np.zeros(len(MEASURES))
        return sum(
            group_moments,
            cls(0, zeros, zeros + np.inf, zeros - np.inf, np.outer(zeros, zeros)),
        )

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.means + delta * (other.count / count),
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            self.scatter + other.scatter + between_scatter,
        )

    def determines_one_fit(self) -> bool:
        """Check for a unique OLS solution: enough samples and no constant or collinear features."""
        if self.count <= len(FEATURES):
            return False
        gram, *_ = self._standardized()
        try:
            pivots = np.diag(np.linalg.cholesky(gram)) ** 2
        except np.linalg.LinAlgError:
            return False
        return bool(np.all(pivots > _REDUNDANT_BELOW))

    def least_squares(self) -> LinearFit:
        """Return a least-squares fit; if it is not unique, all give the same fitted values."""
        gram, label_cov, _ = self._standardized()
        return self._unscaled(
            np.linalg.lstsq(gram, label_cov, rcond=_REDUNDANT_BELOW)[0]
        )

    def elastic_net(self, penalty: float, l1_ratio: float) -> LinearFit:
        """Return the same fit as ``estimators.fit_linear``, on the original feature scale."""
        return self._unscaled(
            np.array(self.standardized_elastic_net(penalty, l1_ratio).slopes)
        )

    def standardized_elastic_net(self, penalty: float, l1_ratio: float) -> LinearFit:
        """Fit an elastic net on standardized features using coordinate descent."""
        gram, label_cov, label_std = self._standardized()
        weights = np.zeros(len(FEATURES))
        lasso = penalty * l1_ratio
        ridge = penalty * (1 - l1_ratio) / (label_std or 1)
        for _ in range(_DESCENT_SWEEPS):
            prev_weights = weights.copy()
            for j in np.flatnonzero(np.diag(gram)):
                residual_cov = (
                    label_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - lasso, 0)
                    / (gram[j, j] + ridge)
                )
            if np.abs(weights - prev_weights).max() <= _DESCENT_TOLERANCE * label_std:
                return LinearFit(float(self.means[_LABEL]), tuple(weights.tolist()))
        raise ArithmeticError(
            f"the elastic net did not converge in {_DESCENT_SWEEPS} sweeps"
        )

    def squared_error(self, fit: LinearFit) -> float:
        """Return the fit's sum of squared errors over these samples."""
        coefs = np.array([*fit.slopes, -1.0])
        bias = fit.intercept + coefs @ self.means
        return max(float(coefs @ self.scatter @ coefs + self.count * bias**2), 0.0)

    def _covariance(self) -> np.ndarray:
        has_variance = self.lows < self.highs
        return self.scatter / self.count * np.outer(has_variance, has_variance)

    def _scales(self) -> np.ndarray:
        """Return each feature's inverse sample standard deviation, or 0 if it is constant."""
        variances = (
            np.diag(self._covariance())[:-1] * self.count / max(self.count - 1, 1)
        )
        return np.divide(
            1, np.sqrt(variances), out=np.zeros_like(variances), where=variances > 0
        )

    def _standardized(self) -> tuple[np.ndarray, np.ndarray, float]:
        covariance = self._covariance()
        scales = self._scales()
        gram = covariance[:-1, :-1] * np.outer(scales, scales)
        return gram, covariance[:-1, -1] * scales, float(np.sqrt(covariance[-1, -1]))

    def _unscaled(self, weights: np.ndarray) -> LinearFit:
        slopes = weights * self._scales()
        return LinearFit(
            float(self.means[-1] - self.means[:-1] @ slopes), tuple(slopes.tolist())
        )
