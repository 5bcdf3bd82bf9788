"""Measures and labels derived from a single daily reading."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from rainledger.functions.numbers import above, finite_or_null
from rainledger.thresholds import EXTREME_GUST_KMH, EXTREME_RAIN_MM

SECONDS_PER_HOUR = 3600.0


def sunshine_hours() -> Column:
    return finite_or_null("sunshine_duration") / SECONDS_PER_HOUR


def is_extreme(
    rain_mm: Column | float = EXTREME_RAIN_MM,
    gust_kmh: Column | float = EXTREME_GUST_KMH,
) -> Column:
    """Check whether a reading exceeds both the precipitation and wind gust thresholds."""
    return above("precipitation_sum", rain_mm) & above("wind_gusts", gust_kmh)


def district_label() -> Column:
    """Return the city name, falling back to 'Location_<id>' if it is null."""
    fallback_label = concat(lit("Location_"), col("location_id").cast("string"))
    return coalesce("city_name", fallback_label)
