"""SQL definitions of the results of :mod:`rainledger.plans.quality`."""

from rainledger.analyses.gauges import COMPARED_MEASURES
from rainledger.analyses.readings import DAILY_AGGREGATIONS
from rainledger.plans.common_sql import (
    DATED_READINGS,
    KEYED_READINGS,
    READINGS,
    with_date,
)

YEARLY_COVERAGE = f"""
SELECT year, count(*) AS row_count, count(DISTINCT location_id) AS location_count,
       count(DISTINCT city_name) AS district_count,
       count(DISTINCT (location_id, obs_date)) FILTER (location_id IS NOT NULL) AS location_days
FROM {DATED_READINGS} LEFT JOIN locations USING (location_id) GROUP BY ROLLUP (year) HAVING count(*) > 0"""

REPORTING_GAPS = f"""
SELECT location_id, obs_date + 1 AS gap_start,
       lead(obs_date) OVER (PARTITION BY location_id ORDER BY obs_date) - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days
FROM {KEYED_READINGS} QUALIFY missing_days > 0"""

READING_PLAUSIBILITY_AUDIT = f"""
WITH tested AS (
    SELECT location_id, temp_min > temp_max AS min_above_max,
           temp_mean > temp_max AS mean_above_max, precipitation_sum < 0 AS negative_precipitation,
           rain_sum > precipitation_sum AS rain_above_precipitation,
           precipitation_hours NOT BETWEEN 0 AND 24 AS hours_out_of_range,
           sunshine_duration > daylight_duration AS sunshine_above_daylight,
           wind_speed > wind_gusts AS wind_above_gusts
    FROM {READINGS})
SELECT location_id, rule_name, count(broken) AS checked_rows, count(*) FILTER (broken) AS violations
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (location_id)) INTO NAME rule_name VALUE broken)
GROUP BY ALL HAVING violations > 0"""

LOCATION_REFERENCE_AUDIT = """
WITH reported AS (SELECT location_id, count(*) AS n FROM weather_daily GROUP BY location_id)
SELECT coalesce(w.location_id, l.location_id) AS location_id, city_name,
       CASE WHEN w.location_id IS NULL AND l.location_id IS NULL THEN 'no_id'
            WHEN l.location_id IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'silent'
            WHEN city_name IS NULL THEN 'unnamed'
            ELSE 'ok' END AS status,
       coalesce(n, 0) AS row_count,
       nullif(count(city_name) OVER (PARTITION BY city_name), 0) AS ids_with_name
FROM reported w FULL JOIN locations l ON w.location_id = l.location_id"""

FEED_DELIVERY_AUDIT = f"""
WITH keyed AS (
    SELECT *, CASE WHEN location_id IS NOT NULL THEN obs_date END AS reported,
           make_timestamp(epoch_us(received_at))::DATE - reported AS delay
    FROM {with_date("weather_feed")}),
compared AS (
    SELECT *, count(DISTINCT delivery_id) OVER (PARTITION BY location_id, reported) AS versions,
           reported IS NOT NULL AND row_number() OVER (
               PARTITION BY location_id, reported ORDER BY received_at) = 1 AS is_first
    FROM keyed)
SELECT year(reported)::INT AS year, month(reported)::INT AS month,
       count(DISTINCT delivery_id) AS deliveries, count(*) - deliveries AS resent_rows,
       count(*) FILTER (is_first) AS location_days,
       count(*) FILTER (is_first AND versions > 1) AS corrected_days,
       avg(delay) FILTER (is_first) AS mean_first_delay_days, max(delay) AS max_delay_days
FROM compared GROUP BY 1, 2"""

_GAUGE_MEASURES = ", ".join(DAILY_AGGREGATIONS)
STUCK_SENSOR_RUNS = f"""
WITH readings AS (
    SELECT location_id, gauge_id, obs_date,
           {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in DAILY_AGGREGATIONS)}
    FROM {with_date("gauge_daily")} WHERE location_id IS NOT NULL AND obs_date IS NOT NULL),
numbered AS (
    SELECT *, obs_date - (dense_rank() OVER alike)::INT AS run
    FROM readings WHERE coalesce({_GAUGE_MEASURES}) IS NOT NULL
    WINDOW alike AS (PARTITION BY location_id, gauge_id, {_GAUGE_MEASURES} ORDER BY obs_date))
SELECT location_id, gauge_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(DISTINCT obs_date)::INT AS day_count, count(*) AS row_count, {_GAUGE_MEASURES}
FROM numbered GROUP BY location_id, gauge_id, {_GAUGE_MEASURES}, run HAVING day_count >= 2"""

GAUGE_DISAGREEMENT = f"""
WITH days AS (
    SELECT location_id, gauge_id, obs_date, measure, avg(amount) AS amount
    FROM {with_date("gauge_daily")} UNPIVOT (amount FOR measure IN ({", ".join(COMPARED_MEASURES)}))
    WHERE isfinite(amount) GROUP BY ALL),
compared AS (
    SELECT location_id, own.gauge_id, obs_date, measure, avg(own.amount - other.amount) AS excess
    FROM days own JOIN days other USING (location_id, obs_date, measure)
    WHERE own.gauge_id <> other.gauge_id GROUP BY ALL)
SELECT location_id, gauge_id, measure, count(*) AS compared_days,
       count(*) FILTER (excess > 1e-7) AS days_above,
       count(*) FILTER (excess < -1e-7) AS days_below, avg(excess) AS mean_difference,
       CASE WHEN compared_days < 30 THEN NULL
            WHEN 10 * days_above >= 9 * compared_days THEN 'high'
            WHEN 10 * days_below >= 9 * compared_days THEN 'low' END AS bias
FROM compared GROUP BY location_id, gauge_id, measure"""

ESTIMATES_FROM_NEIGHBOURS = f"""
WITH days AS (
    SELECT location_id, obs_date, avg(temp_mean) AS temp_mean,
           avg(precipitation_sum) AS precipitation_sum,
           avg(precipitation_hours) AS precipitation_hours
    FROM {KEYED_READINGS} GROUP BY ALL),
observed AS (
    UNPIVOT days ON temp_mean, precipitation_sum, precipitation_hours
    INTO NAME measure VALUE amount),
calendar AS (
    SELECT location_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM days GROUP BY location_id),
gaps AS (
    SELECT *, unnest(['temp_mean', 'precipitation_sum', 'precipitation_hours']) AS measure
    FROM calendar EXCEPT SELECT location_id, obs_date, measure FROM observed),
sites AS (
    SELECT location_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM locations WHERE isfinite(latitude + longitude)),
offers AS (
    SELECT a.location_id, obs_date, measure, amount,
           2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2
               + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS km
    FROM sites a JOIN sites b ON a.location_id <> b.location_id
    JOIN observed ON observed.location_id = b.location_id WHERE km <= 50)
SELECT location_id, obs_date, measure, count(amount) AS donor_count,
       sum(amount / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS estimate
FROM gaps LEFT JOIN offers USING (location_id, obs_date, measure) GROUP BY ALL"""
