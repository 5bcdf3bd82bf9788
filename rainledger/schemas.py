"""Schemas for the input tables and files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**types)])


WEATHER = build_schema(
    location_id=LongType(),
    date_str=StringType(),
    weather_code=IntegerType(),
    temp_max=DoubleType(),
    temp_min=DoubleType(),
    temp_mean=DoubleType(),
    apparent_temp_max=DoubleType(),
    apparent_temp_min=DoubleType(),
    apparent_temp_mean=DoubleType(),
    daylight_duration=DoubleType(),
    sunshine_duration=DoubleType(),
    precipitation_sum=DoubleType(),
    rain_sum=DoubleType(),
    precipitation_hours=DoubleType(),
    wind_speed=DoubleType(),
    wind_gusts=DoubleType(),
    wind_direction=IntegerType(),
    shortwave_radiation=DoubleType(),
    evapotranspiration=DoubleType(),
    sunrise=StringType(),
    sunset=StringType(),
)

LOCATIONS = build_schema(
    location_id=LongType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    elevation=IntegerType(),
    utc_offset_seconds=IntegerType(),
    timezone=StringType(),
    timezone_abbreviation=StringType(),
    city_name=StringType(),
)

FEED = StructType(
    [*build_schema(delivery_id=LongType(), received_at=TimestampType()), *WEATHER]
)
DATED_FEED = extend_schema(
    FEED, obs_date=DateType(), year=IntegerType(), month=IntegerType()
)

GAUGE_READINGS = StructType([*build_schema(gauge_id=LongType()), *WEATHER])

DISTRICT_MONTHS = build_schema(
    district=StringType(),
    year=IntegerType(),
    month=IntegerType(),
    min_temperature_c=DoubleType(),
    max_temperature_c=DoubleType(),
    mean_temperature_c=DoubleType(),
    avg_wind_speed_kmh=DoubleType(),
    precipitation_sum_mm=DoubleType(),
    precipitation_hours_h=DoubleType(),
    extreme_weather_days=LongType(),
    avg_shortwave_radiation_mj_m2=DoubleType(),
    avg_evapotranspiration_mm=DoubleType(),
)

LINES = build_schema(file_name=StringType(), line_no=LongType(), line=StringType())

# Maps weather export headers to canonical column names, where the two differ.
CANONICAL_COLUMN_NAMES = {
    "date": "date_str",
    "weather_code (wmo code)": "weather_code",
    "temperature_2m_max (°C)": "temp_max",
    "temperature_2m_min (°C)": "temp_min",
    "temperature_2m_mean (°C)": "temp_mean",
    "apparent_temperature_max (°C)": "apparent_temp_max",
    "apparent_temperature_min (°C)": "apparent_temp_min",
    "apparent_temperature_mean (°C)": "apparent_temp_mean",
    "daylight_duration (s)": "daylight_duration",
    "sunshine_duration (s)": "sunshine_duration",
    "precipitation_sum (mm)": "precipitation_sum",
    "rain_sum (mm)": "rain_sum",
    "precipitation_hours (h)": "precipitation_hours",
    "wind_speed_10m_max (km/h)": "wind_speed",
    "wind_gusts_10m_max (km/h)": "wind_gusts",
    "wind_direction_10m_dominant (°)": "wind_direction",
    "shortwave_radiation_sum (MJ/m²)": "shortwave_radiation",
    "et0_fao_evapotranspiration (mm)": "evapotranspiration",
}
