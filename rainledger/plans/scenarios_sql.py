"""SQL definitions of the :mod:`rainledger.plans.scenarios` results that do not require a model."""

from rainledger.models.cases import MEASURES
from rainledger.plans.common_sql import DISTRICT_READINGS, IS_COMPLETE, MAY_SAMPLES
from rainledger.plans.modelling_sql import summary_stats_sql

_LOW_ET_CONDITION = "evapotranspiration < 1.5"
_COUNTS = f"""count(*) AS cases, count(*) FILTER ({_LOW_ET_CONDITION}) AS low_cases,
       100 * low_cases / nullif(count(*), 0) AS low_pct"""

LOW_ET_PROFILE = f"WITH may AS {MAY_SAMPLES}" + " UNION ALL ".join(f"""
SELECT '{measure}' AS measure, {_COUNTS}, {summary_stats_sql(f"CASE WHEN {_LOW_ET_CONDITION} THEN {measure} END")}
FROM may""" for measure in MEASURES)

LOW_ET_BY_DISTRICT_MONTH = f"""
SELECT district, month, {_COUNTS},
       avg(precipitation_hours) FILTER ({_LOW_ET_CONDITION}) AS precipitation_hours,
       avg(sunshine_hours) FILTER ({_LOW_ET_CONDITION}) AS sunshine_hours,
       avg(wind_speed) FILTER ({_LOW_ET_CONDITION}) AS wind_speed
FROM {DISTRICT_READINGS} WHERE {IS_COMPLETE} GROUP BY district, month"""
