"""SQL definitions of the final results of :mod:`rainledger.plans.streams`."""

from rainledger.plans.common_sql import (
    LATEST_DELIVERIES,
    DATED_READINGS,
    WEATHER_COLUMNS,
    data_cells,
    hottest_month_weeks,
    integer,
    month_totals,
    parse_date_sql,
    count_where_sql,
    round_two_places,
)

STREAM_WEATHER_FILE_INGEST = f"""
WITH parsed AS (
    SELECT file_name, CASE WHEN len(f) >= 14 AND {integer("f[1]")} IS NOT NULL
                           THEN {parse_date_sql("f[2]")} END AS accepted_day
    FROM {data_cells("weather_lines")})
SELECT file_name, count(accepted_day) AS accepted_lines,
       count(*) - count(accepted_day) AS rejected_lines,
       min(accepted_day) AS first_date, max(accepted_day) AS last_date
FROM parsed GROUP BY file_name"""

STREAM_LATEST_READINGS = (
    f"SELECT {WEATHER_COLUMNS}, obs_date, delivery_id FROM {LATEST_DELIVERIES}"
)

STREAM_DISTRICT_MONTHLY = f"""
SELECT location_id, coalesce(city_name, 'Location_' || location_id) AS district, year, month,
       readings::INT AS day_count, total_precipitation_hours, mean_temperature
FROM {month_totals(LATEST_DELIVERIES)} LEFT JOIN locations USING (location_id)"""

STREAM_HIGH_RADIATION_SHARE = f"""
SELECT *, {round_two_places("high_rows * 100000000", "row_count")} AS percentage
FROM (SELECT year, month, count(*) AS row_count,
             {count_where_sql("shortwave_radiation > 15")} AS high_rows
      FROM {DATED_READINGS} GROUP BY ALL)"""

STREAM_HOTTEST_MONTH_WEEKS = hottest_month_weeks(DATED_READINGS)
