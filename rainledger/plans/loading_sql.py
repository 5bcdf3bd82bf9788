"""DuckDB reference queries for :mod:`rainledger.plans.loading`."""

from rainledger.plans.common_sql import (
    INTEGER,
    NUMBER_PATTERN,
    READINGS,
    WEEK,
    cells,
    data_cells,
    integer,
    parse_double_sql,
    parse_date_sql,
    count_where_sql,
    cast_sql,
)
from rainledger.schemas import DISTRICT_MONTHS, WEATHER

_COLUMNS_BY_POSITION = ", ".join(
    f"{cast_sql(f'f[{i}]', field.dataType.simpleString())} AS {field.name}"
    for i, field in enumerate(WEATHER, start=1)
)
_COLUMNS_BY_HEADER = ", ".join(
    cast_sql(f"f[list_position(header, '{field.name}')]", field.dataType.simpleString())
    + f" AS {field.name}"
    for field in DISTRICT_MONTHS[1:]
)

WEATHER_CSV_TYPED_LOAD = (
    f"SELECT {_COLUMNS_BY_POSITION} FROM {data_cells('weather_lines')}"
)

WEATHER_CSV_SCHEMA_INFERENCE = f"""
WITH header AS (
    SELECT arg_min(f, file_name) AS names FROM {cells("weather_lines")} WHERE line_no = 1),
data AS (
    SELECT f, unnest(range(len((SELECT names FROM header)))) AS position
    FROM {data_cells("weather_lines")} WHERE f <> (SELECT names FROM header)),
texts AS (SELECT position, coalesce(f[position + 1], '') AS cell FROM data),
counts AS (
    SELECT position, count(*) AS all_cells, {count_where_sql("cell = ''")} AS empty_cells,
           {count_where_sql(f"regexp_full_match(cell, {INTEGER})")} AS integer_cells,
           count(*) FILTER (
               cell NOT IN ('', 'NaN') AND NOT regexp_full_match(cell, {NUMBER_PATTERN})) AS text_cells
    FROM texts GROUP BY position)
SELECT position::INT AS position, (SELECT names FROM header)[position + 1] AS header_name,
       {WEATHER.names}[position + 1] AS column_name,
       CASE WHEN text_cells > 0 OR empty_cells = all_cells THEN 'string'
            WHEN integer_cells + empty_cells = all_cells THEN 'integer'
            ELSE 'double' END AS inferred_type,
       empty_cells, text_cells
FROM counts"""

WEATHER_LINE_VALIDATION = f"""
SELECT file_name,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN f = [''] THEN 'blank'
            WHEN len(f) < 14 THEN 'short'
            WHEN {integer("f[1]")} IS NULL THEN 'bad_id'
            WHEN {parse_date_sql("f[2]")} IS NULL THEN 'bad_date'
            WHEN {parse_double_sql("f[6]")} IS NULL THEN 'bad_temperature'
            WHEN {parse_double_sql("f[14]")} IS NULL THEN 'bad_precipitation'
            ELSE 'valid' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM {cells("weather_lines")} GROUP BY ALL"""

LOCATION_LOOKUP_LOAD = f"""
SELECT location_id, f[8] AS city_name
FROM (SELECT *, {integer("f[1]")} AS location_id FROM {data_cells("location_lines")})
WHERE location_id IS NOT NULL AND f[8] <> ''
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY file_name DESC, line_no DESC) = 1"""

OVERVIEW_CSV_LOAD = f"""
WITH headers AS (SELECT file_name, f AS header FROM {cells("overview_lines")} WHERE line_no = 1),
parsed AS (
    SELECT f[list_position(header, 'district')] AS district, {_COLUMNS_BY_HEADER}
    FROM {data_cells("overview_lines")} JOIN headers USING (file_name))
SELECT * REPLACE (coalesce(precipitation_sum_mm, 0) AS precipitation_sum_mm,
                  coalesce(precipitation_hours_h, 0) AS precipitation_hours_h,
                  coalesce(extreme_weather_days, 0) AS extreme_weather_days)
FROM parsed WHERE district <> '' AND year IS NOT NULL AND month BETWEEN 1 AND 12"""

WEATHER_WITH_LOCATION = (
    f"SELECT * FROM {READINGS} LEFT JOIN locations USING (location_id)"
)

CALENDAR_ATTRIBUTES = f"""
WITH texts AS (
    SELECT date_str, obs_date, count(*) AS row_count,
           try_cast(regexp_extract(date_str, '^([0-9]+)/', 1) AS INT) AS text_month
    FROM {READINGS} WHERE date_str IS NOT NULL GROUP BY ALL)
SELECT date_str, row_count, text_month,
       CASE WHEN text_month IS NOT NULL
            THEN try_cast(regexp_extract(date_str, '^[0-9]+/([0-9]+)/', 1) AS INT) END AS text_day,
       try_cast(regexp_extract(date_str, '/([0-9]+)$', 1) AS INT) AS text_year,
       CASE WHEN text_month BETWEEN 1 AND 3 OR text_month BETWEEN 9 AND 12
            THEN 'September-March' ELSE 'April-August' END AS season,
       obs_date, {WEEK} AS week_of_month, strftime(obs_date, '%Y-%m') AS year_month,
       monthname(obs_date) AS month_name
FROM texts"""
