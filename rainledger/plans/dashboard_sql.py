"""DuckDB reference queries for :mod:`rainledger.plans.dashboard`."""

from rainledger.plans.common_sql import (
    VALID_DISTRICT_MONTHS,
    DISTRICT_READINGS,
    exact_mean,
    exact_total,
    count_where_sql,
)
from rainledger.plans.loading_sql import OVERVIEW_CSV_LOAD

_TOTAL_PRECIPITATION = exact_total("coalesce(precipitation_sum_mm, 0)")

# 'by_district' duplicates each row with a NULL district for the all-districts rollup;
# 'by_choice' then does the same for months.
_FILTER_CTES = f"""
WITH months AS {VALID_DISTRICT_MONTHS},
by_district AS (SELECT * REPLACE (unnest([district, NULL]) AS district) FROM months),
by_choice AS (SELECT * REPLACE (unnest([month, NULL]) AS month) FROM by_district),
districts AS (SELECT district FROM months UNION SELECT NULL),
choices AS (SELECT district, nullif(unnest(range(13)), 0)::INT AS month FROM districts),
years AS (SELECT list(DISTINCT year) AS years FROM months)"""
_DISTRICT_JOIN_CONDITION = "g.district IS NOT DISTINCT FROM r.district"
_FILTER_JOIN_CONDITION = (
    f"{_DISTRICT_JOIN_CONDITION} AND g.month IS NOT DISTINCT FROM r.month"
)

DISTRICT_MONTH_SUMMARY = f"""
SELECT district, year, month, min(temp_min) AS min_temperature_c,
       max(temp_max) AS max_temperature_c, {exact_mean("temp_mean")} AS mean_temperature_c,
       avg(wind_speed) AS avg_wind_speed_kmh,
       {exact_total("precipitation_sum")} AS precipitation_sum_mm,
       {exact_total("precipitation_hours")} AS precipitation_hours_h,
       {count_where_sql("precipitation_sum > 50 AND wind_gusts > 50")} AS extreme_weather_days,
       avg(shortwave_radiation) AS avg_shortwave_radiation_mj_m2,
       avg(evapotranspiration) AS avg_evapotranspiration_mm
FROM {DISTRICT_READINGS} GROUP BY ALL"""


def _build_kpi_query(summary_sql: str) -> str:
    return f"""
WITH lines AS (SELECT * REPLACE (unnest([district, NULL]) AS district) FROM ({summary_sql})),
wettest AS (
    SELECT district, month FROM lines GROUP BY district, month
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY {_TOTAL_PRECIPITATION} DESC, month DESC) = 1)
SELECT r.district, count(*) AS months, avg(r.mean_temperature_c) AS mean_temperature_c,
       {count_where_sql("r.mean_temperature_c > 30")} AS hot_months, {_TOTAL_PRECIPITATION} AS total_precipitation_mm,
       g.month AS wettest_month, sum(extreme_weather_days)::BIGINT AS extreme_days
FROM lines r JOIN wettest g ON {_DISTRICT_JOIN_CONDITION} GROUP BY r.district, g.month"""


DASHBOARD_FROM_READINGS = _build_kpi_query(DISTRICT_MONTH_SUMMARY)
DASHBOARD_REFRESH = _build_kpi_query(OVERVIEW_CSV_LOAD)
PUBLISHED_SUMMARY_DASHBOARD = f"""
SELECT district, months AS months_written, months AS months_read, mean_temperature_c,
       total_precipitation_mm, extreme_days
FROM ({DASHBOARD_FROM_READINGS})"""

FILTER_OPTIONS = f"""
SELECT 'district' AS dimension, district AS value, row_number() OVER (ORDER BY district) AS position
FROM {VALID_DISTRICT_MONTHS} GROUP BY district
UNION ALL
SELECT 'year', year::VARCHAR, row_number() OVER (ORDER BY year)
FROM {VALID_DISTRICT_MONTHS} GROUP BY year"""

OVERVIEW_MEANS = f"""
SELECT district, year, month, count(*) AS row_count,
       avg(min_temperature_c) AS min_temperature_c, avg(max_temperature_c) AS max_temperature_c,
       avg(mean_temperature_c) AS mean_temperature_c, avg(avg_wind_speed_kmh) AS avg_wind_speed_kmh,
       avg(avg_shortwave_radiation_mj_m2) AS avg_shortwave_radiation_mj_m2,
       avg(avg_evapotranspiration_mm) AS avg_evapotranspiration_mm
FROM {VALID_DISTRICT_MONTHS} GROUP BY CUBE (district, year, month) HAVING count(*) > 0"""

HOT_MONTH_SHARE = f"""{_FILTER_CTES}
SELECT g.district, g.year,
       100 * {count_where_sql("mean_temperature_c > 30")} / greatest(count(r.year), 1) AS percentage
FROM (SELECT district, unnest((FROM years)) AS year FROM districts) g
LEFT JOIN by_district r ON {_DISTRICT_JOIN_CONDITION} AND g.year = r.year GROUP BY ALL"""

HOT_MONTH_INSIGHTS = f"""
SELECT district, max(percentage) AS highest_pct,
       first(year ORDER BY percentage DESC, year) AS highest_year, min(percentage) AS lowest_pct,
       first(year ORDER BY percentage, year) AS lowest_year, avg(percentage) AS average_pct
FROM ({HOT_MONTH_SHARE}) GROUP BY district"""

WETTEST_DISTRICTS = f"""
SELECT row_number() OVER (ORDER BY {_TOTAL_PRECIPITATION} DESC, district)::INT AS position, district,
       {_TOTAL_PRECIPITATION} AS total_precipitation_mm
FROM {VALID_DISTRICT_MONTHS} GROUP BY district ORDER BY position LIMIT 5"""

WETTEST_MONTH_BY_DISTRICT = f"""
SELECT district, month, monthname(make_date(2000, month, 1)) AS month_name,
       {_TOTAL_PRECIPITATION} AS total_precipitation_mm
FROM {VALID_DISTRICT_MONTHS} GROUP BY district, month
QUALIFY row_number() OVER (PARTITION BY district ORDER BY {_TOTAL_PRECIPITATION} DESC, month DESC) = 1"""

PRECIPITATION_TREND = f"""{_FILTER_CTES}
SELECT g.district, g.month, g.year,
       avg(coalesce(r.precipitation_hours_h, 0)) AS precipitation_hours,
       avg(coalesce(r.precipitation_sum_mm, 0)) AS precipitation_sum_mm
FROM (SELECT *, unnest((FROM years)) AS year FROM choices) g
LEFT JOIN by_choice r ON {_FILTER_JOIN_CONDITION} AND g.year = r.year GROUP BY ALL"""

PRECIPITATION_INSIGHTS = f"""{_FILTER_CTES}
SELECT g.district, g.month, avg(precipitation_hours) AS avg_hours,
       avg(precipitation_sum_mm) AS avg_mm,
       (SELECT count(DISTINCT district) FROM months) AS district_count,
       (SELECT count(DISTINCT year) FROM months) AS year_count
FROM choices g LEFT JOIN ({PRECIPITATION_TREND}) r ON {_FILTER_JOIN_CONDITION} GROUP BY 1, 2"""

EXTREME_DAYS_BY_YEAR = f"""{_FILTER_CTES}
SELECT district, month, year, sum(coalesce(extreme_weather_days, 0))::BIGINT AS extreme_days
FROM by_choice GROUP BY ALL"""

EXTREME_DAYS_INSIGHTS = f"""{_FILTER_CTES}
SELECT g.district, g.month, coalesce(sum(extreme_days), 0)::BIGINT AS total_days,
       coalesce(avg(extreme_days), 0) AS avg_days_per_year,
       first(year ORDER BY extreme_days DESC, year) AS most_year, max(extreme_days) AS most_days,
       first(year ORDER BY extreme_days, year) AS least_year, min(extreme_days) AS least_days,
       count(year) AS year_count
FROM choices g LEFT JOIN ({EXTREME_DAYS_BY_YEAR}) r ON {_FILTER_JOIN_CONDITION} GROUP BY 1, 2"""
