"""SQL definitions of the :mod:`rainledger.plans.modelling` results that do not require a model."""

from rainledger.models.cases import FEATURES, FREE_FEATURES, LABEL, MEASURES
from rainledger.plans.common_sql import DATED_READINGS, MAY_SAMPLES


def summary_stats_sql(expr: str) -> str:
    return f"""avg({expr}) AS mean_value, stddev_samp({expr}) AS stddev_value,
       min({expr}) AS min_value, max({expr}) AS max_value"""


MAY_MEASURE_PROFILE = (
    f"WITH may AS (SELECT * FROM {DATED_READINGS} WHERE month = 5)"
    + " UNION ALL ".join(f"""
SELECT '{measure}' AS measure, count({measure}) AS value_count,
       count(*) - count({measure}) AS null_count, {summary_stats_sql(measure)}
FROM may""" for measure in (*FREE_FEATURES, LABEL))
)

MAY_TRAINING_TABLE = f"""
SELECT location_id, city_name, obs_date, year, {", ".join(MEASURES)}
FROM {MAY_SAMPLES} LEFT JOIN locations USING (location_id)"""

_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, nullif(corr({feature}, {LABEL}), 'NaN') AS r FROM cases"
    for feature in FEATURES
)
FEATURE_CORRELATIONS = f"""
WITH cases AS {MAY_SAMPLES}
SELECT feature, round(r, 4) AS correlation,
       CASE WHEN abs(r) > 0.5 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate'
            WHEN abs(r) <= 0.3 THEN 'Weak' END AS strength,
       CASE WHEN r > 0 THEN 'Positive' WHEN r <= 0 THEN 'Negative' END AS direction
FROM ({_CORRELATIONS})"""

_Z_SCORES = ", ".join(
    f"coalesce(({feature} - avg({feature}) OVER ()) / nullif(stddev_samp({feature}) OVER (), 0), 0) "
    f"AS z_{feature}"
    for feature in FEATURES
)
STANDARDIZED_FEATURES = (
    f"SELECT location_id, obs_date, {_Z_SCORES}, {LABEL} FROM {MAY_SAMPLES}"
)
