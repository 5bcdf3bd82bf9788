"""Parsing of cells in unquoted CSV lines. Malformed cells become null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, split, transform
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from rainledger.functions import ColumnOrName, as_column

PADDING = " \t\r"

_PAD = r"[ \t\r]*+"
BLANK_PATTERN = rf"\A{_PAD}\z"
INTEGER_PATTERN = rf"\A{_PAD}[+-]?[0-9]++{_PAD}\z"
NUMBER_PATTERN = (
    rf"\A{_PAD}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PAD}\z"
)
PLAIN_LINE_PATTERN = r"\A[0-9,./:+\- \t\r]*+\z"

# Place name columns, in which the literal string 'null' is kept as a valid value.
NAME_COLUMNS = ("city_name", "district")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and carriage returns."""
    return btrim(text, lit(PADDING))


def is_blank(text: ColumnOrName) -> Column:
    return as_column(text).rlike(BLANK_PATTERN)


def split_cells(line: ColumnOrName) -> Column:
    """Split a line on commas, preserving padding and empty cells."""
    return split(line, ",")


def split_trimmed_cells(line: ColumnOrName) -> Column:
    return transform(split_cells(line), trimmed)


def is_integer(cell: ColumnOrName) -> Column:
    return as_column(cell).rlike(INTEGER_PATTERN)


def is_number(cell: ColumnOrName) -> Column:
    return as_column(cell).rlike(NUMBER_PATTERN)


def is_plain_line(line: ColumnOrName) -> Column:
    """Check whether a line contains only digits, padding and number, date or time punctuation."""
    return as_column(line).rlike(PLAIN_LINE_PATTERN)


def cast_cell_sql(cell: str, field: StructField, in_plain_line: str = "false") -> str:
    """Build SQL that casts a padded cell to an integer, a double or a trimmed string.

    Empty strings become null, as does 'null' outside ``NAME_COLUMNS``.

    Returns a SQL string so that stored views can reuse it. Spark's casts also accept '1d', '0x1p3'
    and 'NaN', so numbers are validated with a regex first. For lines that pass
    :func:`is_plain_line`, the cast alone is strict enough and twice as fast. A double that
    overflows stays infinite.
    """
    if isinstance(field.dataType, StringType):
        text = f"btrim({cell}, {PADDING!r})"
        null_values = "''" if field.name in NAME_COLUMNS else "'', 'null'"
        return f"CASE WHEN {text} NOT IN ({null_values}) THEN {text} END"
    sql_type = field.dataType.simpleString()
    if not isinstance(field.dataType, IntegralType | DoubleType):
        raise TypeError(f"cells cannot be read as {sql_type}")
    pattern = (
        NUMBER_PATTERN if isinstance(field.dataType, DoubleType) else INTEGER_PATTERN
    )
    should_cast = f"({in_plain_line} AND {cell} <> '') OR {cell} RLIKE r'{pattern}'"
    return f"try_cast(CASE WHEN {should_cast} THEN {cell} END AS {sql_type})"
