"""Date parsing, calendar bucketing and date formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    date_format,
    dayofmonth,
    expr,
    lit,
    make_date,
    when,
)

from rainledger.functions import ColumnOrName, as_column

# M/d/yyyy with no leading or trailing characters.
DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# The two growing seasons, and the months of the season that crosses the year boundary.
SEPTEMBER_TO_MARCH = "September-March"
APRIL_TO_AUGUST = "April-August"
SEPTEMBER_TO_MARCH_MONTHS = (9, 10, 11, 12, 1, 2, 3)


def parse_date(date_col: str) -> Column:
    """Parse an M/d/yyyy column, returning null for other formats and invalid dates."""
    return expr(parse_date_sql(date_col))


def parse_date_sql(date_col: str) -> str:
    """Return :func:`parse_date` as a SQL string so that stored views can reuse it.

    Casting the reordered text is faster than ``to_date`` and ignores the session's parser policy.
    """
    month_and_day = f"replace(substring_index({date_col}, '/', 2), '/', '-')"
    reordered = f"concat(substring_index({date_col}, '/', -1), '-', {month_and_day})"
    return f"try_cast(CASE WHEN {date_col} RLIKE r'{DATE_PATTERN}' THEN {reordered} END AS date)"


def starts_with_month(date_col: ColumnOrName, month: int) -> Column:
    """Match date strings by month prefix. Unlike parsing, this can be pushed down to Parquet."""
    date_col = as_column(date_col)
    return date_col.startswith(f"{month}/") | date_col.startswith(f"{month:02d}/")


def date_text_parts_sql(date_col: str) -> dict[str, str]:
    """Build SQL that extracts month, day and year from a date string without validating it."""

    def extract_int_sql(pattern: str) -> str:
        return f"try_cast(regexp_extract({date_col}, r'{pattern}', 1) AS int)"

    month, day, year = map(
        extract_int_sql, (r"\A([0-9]+)/", r"\A[0-9]+/([0-9]+)/", r"/([0-9]+)\z")
    )
    return {"month": month, "day": f"if({month} IS NULL, null, {day})", "year": year}


def week_of_month(date_col: ColumnOrName) -> Column:
    """Return the week of the month: 1 for days 1-7, 2 for days 8-14, and so on up to 5."""
    return ceil(dayofmonth(date_col) / 7).cast("int")


def season(month: ColumnOrName) -> Column:
    """The season of a month number. Anything outside September to March is April-August."""
    spans_new_year = as_column(month).isin(*SEPTEMBER_TO_MARCH_MONTHS)
    return when(spans_new_year, SEPTEMBER_TO_MARCH).otherwise(APRIL_TO_AUGUST)


def season_sql(month: str) -> str:
    """Return :func:`season` as a SQL string."""
    spans_new_year = f"{month} IN {SEPTEMBER_TO_MARCH_MONTHS}"
    return f"if({spans_new_year}, '{SEPTEMBER_TO_MARCH}', '{APRIL_TO_AUGUST}')"


def season_year(date_col: ColumnOrName) -> Column:
    """Return the year in which the date's season began."""
    return F.year(date_col) - (F.month(date_col) <= 3).cast("int")


def year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format a year and month as 'yyyy-MM', returning null if either is null."""
    return date_format(make_date(year, month, lit(1)), "yyyy-MM")


def month_name(month: ColumnOrName) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return date_format(make_date(lit(2000), month, lit(1)), "MMMM")
