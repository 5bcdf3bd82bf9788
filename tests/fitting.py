"""In-memory reference implementations of linear regression, for checking the distributed fits."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from rainledger.models.cases import FEATURES, LABEL
from rainledger.plans.common_sql import MAY_SAMPLES
from tests.comparing import run_sql

Predictor = Callable[[pd.DataFrame], np.ndarray]


def load_may_samples(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"FROM {MAY_SAMPLES} LEFT JOIN locations USING (location_id)", data_dir
    ).df()


def build_design_matrix(samples: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(samples)), samples[list(FEATURES)].to_numpy(float)]
    )


def least_squares(samples: pd.DataFrame) -> np.ndarray:
    return np.linalg.lstsq(
        build_design_matrix(samples), samples[LABEL].to_numpy(), rcond=None
    )[0]


def elastic_net(
    samples: pd.DataFrame, reg_param=0.01, l1_ratio=0.5
) -> tuple[np.ndarray, Predictor]:
    """Fit by proximal gradient descent and return the standardised coefficients and a predictor."""
    x = build_design_matrix(samples)[:, 1:]
    y = samples[LABEL].to_numpy()
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z, coef, step_size = (x - mean) / std, np.zeros(len(FEATURES)), 0.15
    gram = z.T @ z / len(y)
    zty = z.T @ y / len(y)
    l2_penalty = reg_param * (1 - l1_ratio) / y.std()
    for _ in range(3000):
        coef -= step_size * (gram @ coef - zty + l2_penalty * coef)
        coef = np.sign(coef) * np.maximum(
            np.abs(coef) - step_size * reg_param * l1_ratio, 0
        )
    return (
        coef,
        lambda df: y.mean() + (build_design_matrix(df)[:, 1:] - mean) / std @ coef,
    )


def metrics(observed, predicted) -> tuple[float, float, float]:
    """Return RMSE, MAE and R²."""
    residuals = np.asarray(observed) - np.asarray(predicted)
    mse = np.mean(residuals**2)
    return (
        np.sqrt(mse),
        np.mean(np.abs(residuals)),
        1 - mse / (np.var(observed) or np.nan),
    )
