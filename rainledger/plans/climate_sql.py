"""DuckDB reference queries for :mod:`rainledger.plans.climate`."""

from rainledger.plans.common_sql import (
    VALID_DISTRICT_MONTHS,
    DATED_READINGS,
    DISTRICT_READINGS,
    KEYED_READINGS,
    READINGS,
    SEASON,
    exact_mean,
    exact_sum,
    exact_total,
    hottest_month_weeks,
    month_totals,
    count_where_sql,
    round_two_places,
)

_DAILY_WATER = f"""(
    SELECT location_id, obs_date, year, month,
           avg(precipitation_sum) AS gain, avg(evapotranspiration) AS loss
    FROM {KEYED_READINGS} WHERE precipitation_sum + evapotranspiration IS NOT NULL GROUP BY ALL)"""

DISTRICT_MONTHLY_WEATHER = f"""
SELECT location_id, coalesce(city_name, 'Location_' || location_id) AS district, year, month,
       total_precipitation_hours, mean_temperature
FROM {month_totals(DATED_READINGS)} LEFT JOIN locations USING (location_id)"""

WETTEST_MONTH_BY_VOLUME = f"""
SELECT year, month, {round_two_places("total")} AS total_precipitation_sum
FROM (SELECT year, month, {exact_sum("precipitation_sum")} AS total FROM {DATED_READINGS} GROUP BY ALL)
WHERE total > 0 ORDER BY total DESC, year, month LIMIT 1"""

DISTRICT_YEAR_SCORECARD = f"""
WITH readings AS {DISTRICT_READINGS},
months AS (
    SELECT district, year, month, {exact_mean("temp_mean")} AS heat,
           {exact_total("coalesce(precipitation_sum, 0)")} AS rain
    FROM readings GROUP BY ALL),
from_months AS (
    SELECT district, year, count(*)::INT AS month_count,
           ({count_where_sql("heat > 30")})::INT AS hot_months,
           first(month ORDER BY rain DESC, month DESC) AS wettest_month
    FROM months GROUP BY ALL),
from_days AS (
    SELECT district, year,
           {exact_total("coalesce(precipitation_sum, 0)")} AS total_precipitation_mm,
           100 * {count_where_sql("shortwave_radiation > 15")} / count(*) AS high_radiation_pct,
           {count_where_sql("precipitation_sum > 50 AND wind_gusts > 50")} AS extreme_days
    FROM readings GROUP BY ALL)
SELECT district, year, month_count, hot_months, total_precipitation_mm, wettest_month,
       high_radiation_pct, extreme_days,
       rank() OVER (PARTITION BY year ORDER BY total_precipitation_mm DESC) AS wetness_rank
FROM from_months JOIN from_days USING (district, year)"""

HOTTEST_MONTH_PER_YEAR = f"""
SELECT year, month, {exact_mean("temp_max")} AS avg_max_temp
FROM {DATED_READINGS} WHERE temp_max IS NOT NULL GROUP BY year, month
QUALIFY row_number() OVER (PARTITION BY year ORDER BY avg_max_temp DESC, month) = 1"""

DISTRICT_HOTTEST_MONTH_WEEKS = hottest_month_weeks(DISTRICT_READINGS, "district, year")

CITY_TEMPERATURE_RANKING = f"""
SELECT city_name, count(*) AS readings, {exact_mean("temp_max")} AS avg_max_temperature,
       row_number() OVER (ORDER BY avg_max_temperature, city_name NULLS LAST) AS position
FROM {READINGS} JOIN locations USING (location_id) WHERE temp_max IS NOT NULL GROUP BY city_name"""

HOT_SPELLS = f"""
WITH hot AS (
    SELECT location_id, obs_date, max(temp_mean) AS peak
    FROM {KEYED_READINGS} GROUP BY ALL HAVING peak > 30),
marked AS (
    SELECT *, obs_date - lag(obs_date) OVER days IS DISTINCT FROM 1 AS begins
    FROM hot WINDOW days AS (PARTITION BY location_id ORDER BY obs_date)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY location_id ORDER BY obs_date) AS spell
    FROM marked)
SELECT location_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INT AS day_count, max(peak) AS peak_temp_mean
FROM numbered GROUP BY location_id, spell HAVING count(*) >= 3"""

SEASONAL_WATER_BALANCE = f"""
SELECT location_id, CASE WHEN month <= 3 THEN year - 1 ELSE year END AS season_year,
       {SEASON} AS season, count(*)::INT AS day_count, sum(gain) AS precipitation_mm,
       sum(loss) AS evapotranspiration_mm, sum(gain) - sum(loss) AS balance_mm
FROM {_DAILY_WATER} GROUP BY ALL"""

ROLLING_WATER_BALANCE = f"""
SELECT location_id, obs_date, (count(*) OVER recent)::INT AS day_count,
       sum(gain) OVER recent AS precipitation_30d, sum(loss) OVER recent AS evapotranspiration_30d,
       precipitation_30d / nullif(evapotranspiration_30d, 0) AS moisture_ratio
FROM {_DAILY_WATER}
WINDOW recent AS (PARTITION BY location_id ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)"""

RAINFALL_INDICES = f"""
WITH days AS (
    SELECT location_id, year, obs_date, {exact_mean("precipitation_sum")} AS mm
    FROM {KEYED_READINGS} WHERE precipitation_sum IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, CASE WHEN count(*) OVER five = 5 THEN sum(mm) OVER five END AS five_day_mm,
           obs_date - (row_number() OVER (
               PARTITION BY location_id, year, mm < 1 ORDER BY obs_date))::INT AS run
    FROM days WINDOW five AS (
        PARTITION BY location_id, year ORDER BY obs_date RANGE INTERVAL 4 DAYS PRECEDING)),
measured AS (
    SELECT *, count(*) FILTER (mm < 1) OVER (PARTITION BY location_id, year, run) AS dry_run
    FROM runs)
SELECT location_id, year, count(*) AS day_count, count(*) FILTER (mm >= 1) AS wet_days,
       count(*) FILTER (mm >= 20) AS heavy_rain_days, avg(mm) FILTER (mm >= 1) AS mean_wet_day_mm,
       max(mm) AS max_1_day_mm, max(five_day_mm) AS max_5_day_mm,
       max(dry_run)::INT AS longest_dry_spell
FROM measured GROUP BY ALL"""

MONTHLY_ANOMALIES = f"""
WITH compared AS (
    SELECT *, avg(mean_temperature_c) OVER alike AS normal_temperature_c,
           avg(precipitation_sum_mm) OVER alike AS normal_precipitation_mm,
           count(mean_temperature_c) OVER alike AS n,
           round(mean_temperature_c * 1e6)::HUGEINT * n
               - {exact_sum("mean_temperature_c")} OVER alike AS excess
    FROM {VALID_DISTRICT_MONTHS} WINDOW alike AS (PARTITION BY district, month))
SELECT district, year, month, normal_temperature_c,
       {round_two_places("excess", "n")} AS temperature_anomaly_c, normal_precipitation_mm,
       100 * precipitation_sum_mm / nullif(normal_precipitation_mm, 0)
           AS precipitation_pct_of_normal
FROM compared"""

DISTRICT_WARMING_TREND = f"""
WITH centred AS (
    SELECT district, year, year - avg(year) OVER alike AS x,
           mean_temperature_c - avg(mean_temperature_c) OVER alike AS y
    FROM {VALID_DISTRICT_MONTHS} WHERE mean_temperature_c IS NOT NULL
    WINDOW alike AS (PARTITION BY district, month))
SELECT district, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
       10 * sum(x * y) / nullif(sum(x * x), 0) AS warming_c_per_decade
FROM centred GROUP BY district"""
