"""SQL definitions of the results of :mod:`rainledger.plans.warehouse`."""

from rainledger.plans.common_sql import (
    DATED_READINGS,
    READINGS,
    SEASON,
    WEATHER_COLUMNS,
    data_cells,
    exact_sum,
    integer,
    round_two_places,
    with_date,
)


def _build_load_check_query(
    table_name: str, column_count: int, lines_table: str
) -> str:
    return f"""
SELECT '{table_name}' AS table_name, {column_count} AS column_count, count(*) AS row_count,
       count(*) - count(id) AS rows_without_id,
       min(id) AS min_location_id, max(id) AS max_location_id
FROM (SELECT {integer("f[1]")} AS id FROM {data_cells(lines_table)})"""


WEATHER_CATALOG_SETUP = f"""{_build_load_check_query("weather_raw", 21, "weather_lines")}
UNION ALL {_build_load_check_query("locations", 8, "location_lines")}"""

TEMPERATE_CITIES_TABLE = f"""
SELECT city_name, {round_two_places(exact_sum("temp_max"), "count(*)")} AS avg_max_temperature
FROM {READINGS} JOIN locations USING (location_id) WHERE temp_max IS NOT NULL
GROUP BY city_name ORDER BY avg_max_temperature, city_name NULLS LAST LIMIT 10"""

SEASONAL_EVAPOTRANSPIRATION_TABLE = f"""
SELECT city_name AS district, {SEASON} AS season,
       {round_two_places(exact_sum("evapotranspiration"), "count(evapotranspiration)")}
           AS avg_evapotranspiration
FROM {DATED_READINGS} JOIN locations USING (location_id) GROUP BY 1, 2"""

WEATHER_WITH_SEASON_TABLE = rf"""
SELECT {WEATHER_COLUMNS}, city_name,
       try_cast(regexp_extract(date_str, '\A([0-9]+)/', 1) AS INT) AS month,
       try_cast(regexp_extract(date_str, '/([0-9]+)\z', 1) AS INT) AS year,
       if(month IN (9, 10, 11, 12, 1, 2, 3), 'September-March', 'April-August') AS season, obs_date
FROM {with_date("weather_daily")} JOIN locations USING (location_id)"""
