"""Catalog jobs that register input tables, save result tables and export them."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses import readings, temperature, water
from rainledger.filesystem import Folder
from rainledger.operators.joins import find_hot_keys, shuffle_partitions
from rainledger.operators.ranking import preview
from rainledger.schemas import LOCATIONS, WEATHER
from rainledger.session import run_concurrently
from rainledger.sinks.files import (
    export_tab_separated,
    save_text_table,
    write_raw_files,
)
from rainledger.sources.catalog import Database, summarize_load, open_database
from rainledger.sources.tables import read_table, table_path
from rainledger.workspace import make_unique_shared_path

log = logging.getLogger(__name__)

SEASON_VIEW = "weather_with_season"

_WEATHER_TABLE = "weather_daily"
_LOCATION_TABLE = "location_register"
_PLACED = "_PLACED"


def declare_csv_tables(
    spark: SparkSession,
    weather_folder: str,
    location_folder: str,
    output: str,
    database: str | None = None,
) -> DataFrame:
    """Register 'weather_raw' and 'locations' as external CSV tables and return a load summary.

    The database is stored in ``output``. Existing objects are kept, so the job is idempotent.
    """
    db = open_database(spark, output, database, weather_folder, location_folder)
    tables = {
        "weather_raw": db.declare_csv("weather_raw", weather_folder, WEATHER),
        "locations": db.declare_csv("locations", location_folder, LOCATIONS),
    }
    log.info("tables in %s: %s", db.name, ", ".join(db.table_names()))
    samples = run_concurrently(
        spark, [preview(df, "location_id").collect for df in tables.values()]
    )
    for name, rows in zip(tables, samples):
        log.info("lowest ids in %s:\n%s", name, "\n".join(map(str, rows)))
    weather_summary_df, location_summary_df = (
        summarize_load(df, name) for name, df in tables.items()
    )
    return weather_summary_df.union(location_summary_df)


def weather_catalog_setup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stage the raw files from ``data_dir`` in one folder per table and register the tables.

    Files are staged only once. Reruns leave them, and any files added since, unchanged.
    """
    output = output or make_unique_shared_path(spark, "catalog")
    folders = {
        "weather_lines": f"{output}/weather",
        "location_lines": f"{output}/locations",
    }

    def ensure_staged(table_name: str) -> None:
        folder = Folder(spark, folders[table_name])
        if not folder.is_marked(_PLACED):
            write_raw_files(read_table(spark, data_dir, table_name), folder.path)
            folder.mark(_PLACED)

    run_concurrently(
        spark, [partial(ensure_staged, table_name) for table_name in folders]
    )
    return declare_csv_tables(spark, *folders.values(), output, database)


def temperate_cities_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Save and export the ten cities with the lowest mean daily maximum temperature."""
    output = output or make_unique_shared_path(spark, "temperate-cities")
    db = open_database(spark, output, database, data_dir)
    cities_df = temperature.most_temperate_cities(*_register_input_tables(db, data_dir))
    saved_df = save_text_table(
        cities_df, db.qualified("temperate_cities"), f"{output}/table"
    )
    export_tab_separated(
        saved_df, f"{output}/export", temperature.coolest_first_order()
    )
    return saved_df


def seasonal_evapotranspiration_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Save and export mean evapotranspiration per district and season.

    The underlying readings are exposed as the view 'weather_with_season' in the same database.
    """
    output = output or make_unique_shared_path(spark, "seasonal-evapotranspiration")
    db = open_database(spark, output, database, data_dir)
    means_df = water.seasonal_evapotranspiration(*_register_input_tables(db, data_dir))
    table_name = db.qualified("seasonal_evapotranspiration")
    save_table = partial(save_text_table, means_df, table_name, f"{output}/table")
    saved_df, _ = run_concurrently(
        spark, [save_table, partial(_create_season_view, db)]
    )
    export_tab_separated(saved_df, f"{output}/export", ["district", "season"])
    return saved_df


def weather_with_season_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Keep the readings with their city, month, year and season as 'weather_with_season'.

    It is a view in the database: it outlasts the session, copies nothing and is never out of date.
    """
    db = open_database(
        spark, output or make_unique_shared_path(spark, "seasons"), database, data_dir
    )
    _register_input_tables(db, data_dir)
    return _create_season_view(db)


def _create_season_view(db: Database) -> DataFrame:
    hot_keys = find_hot_keys(db.table(_WEATHER_TABLE), "location_id")
    table_names = map(db.qualified, (_WEATHER_TABLE, _LOCATION_TABLE))
    query = readings.build_season_query(
        *table_names, hot_keys, shuffle_partitions(db.spark)
    )
    return db.replace_view(SEASON_VIEW, query)


def _register_input_tables(db: Database, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        db.declare(_WEATHER_TABLE, table_path(data_dir, "weather_daily"), WEATHER),
        db.declare(_LOCATION_TABLE, table_path(data_dir, "locations"), LOCATIONS),
    )
