"""DuckDB reference queries for :mod:`rainledger.plans.extremes`."""

from rainledger.plans.common_sql import DISTRICT_READINGS, KEYED_READINGS


def _build_weather_record_query(record_type: str, measure: str, direction: str) -> str:
    return f"""
SELECT district, '{record_type}' AS record_type, {measure} AS record_value, obs_date, location_id
FROM readings WHERE {measure} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY district ORDER BY {measure} {direction}, obs_date, location_id) = 1"""


DISTRICT_WEATHER_RECORDS = f"""
WITH readings AS {DISTRICT_READINGS}
{_build_weather_record_query("hottest", "temp_max", "DESC")}
UNION ALL {_build_weather_record_query("coldest", "temp_min", "ASC")}
UNION ALL {_build_weather_record_query("wettest", "precipitation_sum", "DESC")}
UNION ALL {_build_weather_record_query("windiest", "wind_gusts", "DESC")}"""

EXTREME_THRESHOLD_SWEEP = f"""
WITH by_rain AS (SELECT *, unnest([25, 50, 75, 100]) AS rain_mm FROM {KEYED_READINGS}),
by_both AS (SELECT *, unnest([40, 50, 60, 70]) AS gust_kmh FROM by_rain),
tested AS (SELECT *, precipitation_sum > rain_mm AND wind_gusts > gust_kmh AS extreme FROM by_both)
SELECT year, rain_mm, gust_kmh, count(*) FILTER (extreme) AS extreme_rows,
       count(DISTINCT (location_id, obs_date)) FILTER (extreme) AS location_days,
       count(DISTINCT location_id) FILTER (extreme) AS location_count
FROM tested GROUP BY ALL"""
