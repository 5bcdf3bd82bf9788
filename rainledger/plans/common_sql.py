"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over speed and expect each table as a view of the same name.
"""

from pyspark.sql.types import StructType

from rainledger.schemas import DISTRICT_MONTHS, WEATHER

WEATHER_COLUMNS = ", ".join(WEATHER.names)
INTEGER = "'[+-]?[0-9]+'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
SEASON = (
    "CASE WHEN month BETWEEN 4 AND 8 THEN 'April-August' ELSE 'September-March' END"
)
WEEK = "((day(obs_date) + 6) // 7)::INT"


def parse_date_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"AND {expr} NOT LIKE '%/0000' THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"
    )


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, {INTEGER}) THEN try_cast({expr} AS {sql_type}) END"


def parse_double_sql(expr: str) -> str:
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) AND isfinite({value}) THEN {value} END"


def cast_sql(expr: str, spark_type: str) -> str:
    return {
        "bigint": integer(expr),
        "int": integer(expr, "INT"),
        "double": parse_double_sql(expr),
        "string": f"nullif(nullif({expr}, ''), 'null')",
    }[spark_type]


def exact_sum(expr: str) -> str:
    """Build SQL for a fixed-point sum, as a 128-bit integer scaled by 1e6."""
    return f"sum(round(({expr}) * 1e6)::HUGEINT)"


def exact_total(expr: str) -> str:
    return f"({exact_sum(expr)} / 1e6)"


def exact_mean(expr: str) -> str:
    return f"({exact_sum(expr)} / (count({expr}) * 1e6))"


def round_two_places(scaled_sum: str, count: str = "1") -> str:
    """Build SQL that rounds ``scaled_sum / (count * 1e6)`` to two decimal places.

    Rounds half up using integer arithmetic.
    """
    hundredths = f"(abs({scaled_sum}) + 5000 * {count}) // (10000 * nullif({count}, 0))"
    return f"(sign({scaled_sum}) * ({hundredths}) / 1e2)"


def count_where_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def cells(table: str) -> str:
    """Build a subquery that splits each line into ``f``, a 1-indexed list of trimmed fields."""
    trimmed = (
        "[trim(cell, ' ' || chr(9) || chr(13)) FOR cell IN string_split(line, ',')]"
    )
    return f"(SELECT *, {trimmed} AS f FROM {table})"


def data_cells(table: str) -> str:
    return f"(SELECT * FROM {cells(table)} WHERE line_no <> 1 AND f <> [''])"


def with_date(table: str) -> str:
    return f"(SELECT *, {parse_date_sql('date_str')} AS obs_date FROM {table})"


def _nan_as_null(schema: StructType) -> str:
    double_cols = (
        field.name for field in schema if field.dataType.simpleString() == "double"
    )
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in double_cols
    )


READINGS = f"""(
    SELECT * REPLACE ({_nan_as_null(WEATHER)}),
           year(obs_date)::INT AS year, month(obs_date)::INT AS month,
           CASE WHEN isfinite(sunshine_duration) THEN sunshine_duration / 3600 END AS sunshine_hours
    FROM {with_date("weather_daily")})"""
DATED_READINGS = f"(SELECT * FROM {READINGS} WHERE obs_date IS NOT NULL)"
KEYED_READINGS = f"(SELECT * FROM {DATED_READINGS} WHERE location_id IS NOT NULL)"
DISTRICT_READINGS = f"""(
    SELECT w.*, city_name AS district FROM {DATED_READINGS} w JOIN locations USING (location_id)
    WHERE city_name IS NOT NULL)"""

IS_COMPLETE = """precipitation_hours + sunshine_hours + wind_speed + temp_mean
    + shortwave_radiation + evapotranspiration IS NOT NULL"""
MAY_SAMPLES = f"(SELECT * FROM {DATED_READINGS} WHERE month = 5 AND {IS_COMPLETE})"

VALID_DISTRICT_MONTHS = f"""(
    SELECT * REPLACE ({_nan_as_null(DISTRICT_MONTHS)}) FROM district_months
    WHERE district IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12)"""

LATEST_DELIVERIES = f"""(
    SELECT * FROM {with_date("weather_feed")} WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, obs_date ORDER BY received_at DESC, delivery_id DESC) = 1)"""


def month_totals(readings: str) -> str:
    """Build a subquery for precipitation hours and mean temperature per location and month.

    ``readings`` must have an ``obs_date`` column.
    """
    return f"""(
    SELECT location_id, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
           count(*) AS readings,
           {round_two_places(exact_sum("precipitation_hours"))} AS total_precipitation_hours,
           {round_two_places(exact_sum("temp_mean"), "count(*)")} AS mean_temperature
    FROM {readings}
    WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
      AND isfinite(precipitation_hours) AND isfinite(temp_mean)
    GROUP BY 1, 2, 3)"""


def hottest_month_weeks(readings: str, keys: str = "year") -> str:
    """Build a query for weekly maximum temperatures in the hottest month of each ``keys`` group."""
    return f"""
WITH readings AS (SELECT * FROM {readings}),
means AS (
    SELECT {keys}, month, {exact_mean("temp_max")} AS avg_max_temp
    FROM readings WHERE temp_max IS NOT NULL GROUP BY ALL),
hottest AS (
    SELECT * FROM means
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY avg_max_temp DESC, month) = 1)
SELECT {keys}, month, {WEEK} AS week_of_month, avg_max_temp, max(temp_max) AS weekly_max_temperature
FROM readings JOIN hottest USING ({keys}, month) GROUP BY ALL"""
