"""SQL definitions of the results of :mod:`rainledger.plans.reports`."""

from rainledger.plans.common_sql import (
    exact_sum,
    hottest_month_weeks,
    month_totals,
    count_where_sql,
    round_two_places,
    with_date,
)
from rainledger.plans.loading_sql import LOCATION_LOOKUP_LOAD, WEATHER_CSV_TYPED_LOAD

DATED_LINES = f"""(
    SELECT *, year(obs_date)::INT AS year, month(obs_date)::INT AS month
    FROM {with_date(f"({WEATHER_CSV_TYPED_LOAD})")} WHERE obs_date IS NOT NULL)"""

DISTRICT_MONTHLY_REPORT = f"""
SELECT location_id, coalesce(city_name, 'Location_' || location_id) AS district, year, month,
       total_precipitation_hours, mean_temperature,
       printf('%s - %04d-%02d\tTotal Precipitation: %.2f hours, Mean Temperature: %.2f°C',
              district, year, month, total_precipitation_hours, mean_temperature) AS report_line
FROM {month_totals(DATED_LINES)} LEFT JOIN ({LOCATION_LOOKUP_LOAD}) USING (location_id)"""

WETTEST_MONTH_REPORT = f"""
WITH totals AS (
    SELECT year, month, {exact_sum("precipitation_hours")} AS total
    FROM {DATED_LINES} GROUP BY ALL)
SELECT year, month, {round_two_places("total")} AS total_precipitation_hours,
       printf('Highest Precipitation\tMonth: %02d, Year: %04d, Total Precipitation: %.2f hours',
              month, year, total_precipitation_hours) AS report_line
FROM totals WHERE total > 0 ORDER BY total DESC, year, month LIMIT 1"""

HIGH_RADIATION_SHARE = f"""
SELECT year, month, {round_two_places("high_rows * 100000000", "row_count")} AS percentage
FROM (SELECT year, month, count(*) AS row_count,
             {count_where_sql("shortwave_radiation > 15")} AS high_rows
      FROM {DATED_LINES} GROUP BY ALL)"""

HOTTEST_MONTH_WEEKLY_MAX = (
    f"SELECT * EXCLUDE (avg_max_temp) FROM ({hottest_month_weeks(DATED_LINES)})"
)
