"""SQL definitions of the results of :mod:`rainledger.plans.upkeep`."""

from rainledger.plans.common_sql import (
    LATEST_DELIVERIES,
    KEYED_READINGS,
    READINGS,
    WEATHER_COLUMNS,
    exact_total,
    month_totals,
    with_date,
)

DAILY_CONSOLIDATION = f"""
SELECT location_id, obs_date, count(*) AS readings, max(temp_max) AS temp_max,
       min(temp_min) AS temp_min, avg(temp_mean) AS temp_mean,
       avg(precipitation_sum) AS precipitation_sum, avg(precipitation_hours) AS precipitation_hours,
       avg(sunshine_duration) AS sunshine_duration, avg(wind_speed) AS wind_speed,
       max(wind_gusts) AS wind_gusts, avg(shortwave_radiation) AS shortwave_radiation,
       avg(evapotranspiration) AS evapotranspiration
FROM {KEYED_READINGS} GROUP BY ALL"""

WEATHER_ARCHIVE_BY_YEAR = f"""
SELECT year, count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
       {exact_total("precipitation_sum")} AS total_precipitation_mm
FROM {READINGS} GROUP BY year"""

WEATHER_CORRECTIONS_MERGE = f"""
WITH stored AS {with_date("weather_daily")}, winners AS {LATEST_DELIVERIES}
SELECT {WEATHER_COLUMNS}, obs_date, NULL::BIGINT AS delivery_id, 'kept' AS action
FROM stored ANTI JOIN winners USING (location_id, obs_date)
UNION ALL
SELECT {WEATHER_COLUMNS}, obs_date, delivery_id, 'updated'
FROM winners SEMI JOIN stored USING (location_id, obs_date)
UNION ALL
SELECT {WEATHER_COLUMNS}, obs_date, delivery_id, 'inserted'
FROM winners ANTI JOIN stored USING (location_id, obs_date)"""

WEATHER_ARCHIVE_CORRECTIONS = f"""
WITH stored AS (
    SELECT obs_date, precipitation_sum AS mm FROM ({WEATHER_CORRECTIONS_MERGE})
    UNION ALL
    SELECT DISTINCT ON (delivery_id) NULL, precipitation_sum FROM {with_date("weather_feed")}
    WHERE location_id IS NULL OR obs_date IS NULL)
SELECT year(obs_date)::INT AS year, count(*) AS row_count, min(obs_date) AS first_date,
       max(obs_date) AS last_date,
       {exact_total("CASE WHEN isfinite(mm) THEN mm END")} AS total_precipitation_mm
FROM stored GROUP BY 1"""

SUMMARY_INCREMENTAL_REFRESH = f"""
WITH touched AS (
    SELECT DISTINCT location_id, year(obs_date) AS year, month(obs_date) AS month, true AS hit
    FROM {LATEST_DELIVERIES})
SELECT totals.*, hit IS NOT NULL AS refreshed
FROM {month_totals(f"({WEATHER_CORRECTIONS_MERGE})")} totals
LEFT JOIN touched USING (location_id, year, month)"""

READING_VERSION_HISTORY = f"""
SELECT delivery_id, {WEATHER_COLUMNS}, obs_date, row_number() OVER in_order AS version,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
       lead(received_at) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT ON (delivery_id) * FROM {with_date("weather_feed")})
WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
WINDOW in_order AS (PARTITION BY location_id, obs_date ORDER BY received_at, delivery_id)"""
