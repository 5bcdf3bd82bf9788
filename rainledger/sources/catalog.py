"""Databases and external tables in the session catalog. Registering a table modifies no files."""

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rainledger.errors import UsageError
from rainledger.filesystem import Folder, require_input
from rainledger.functions.cells import cast_cell_sql
from rainledger.schemas import build_schema

log = logging.getLogger(__name__)

# Unquoted CSV with one header line per file, read recursively from the table location.
RAW_CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": "",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    # Accidentally concatenated lines can exceed the parser's default column limit.
    "maxColumns": "1000000",
}


class Database:
    """A catalog database, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise UsageError(
                f"a database name may hold only letters, digits and '_': {name!r}"
            )
        self.spark = spark
        self.name = name
        folder = Folder(spark, location).url()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :folder", {"folder": folder}
        )

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self.name}")
        return sorted(row.tableName for row in tables.collect() if not row.isTemporary)

    def declare(
        self,
        table: str,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Register an external table over ``path`` if it does not exist, and return it.

        An existing table keeps its location, even if that differs from ``path``.
        """
        require_input(self.spark, path)
        # The catalog would resolve a relative path against the warehouse directory.
        name = self.qualified(table)
        url = Folder(self.spark, path).url()
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)
            if (location := self._location_of(name)) != url:
                log.warning(
                    "%s exists and stays at %s; %s is not read", name, location, url
                )
        else:
            self.spark.catalog.createTable(name, url, file_format, schema, **options)
        return self.table(table)

    def declare_csv(self, table: str, folder: str, schema: StructType) -> DataFrame:
        """Register a typed view over a directory of raw CSV files, mapping columns by position.

        Spark's CSV parser accepts 'NaN', which would propagate into averages. The external table
        ``<table>_cells`` therefore holds raw strings, and ``table`` is a view that casts them.
        """
        string_schema = build_schema(**dict.fromkeys(schema.names, StringType()))
        self.declare(f"{table}_cells", folder, string_schema, "csv", **RAW_CSV_OPTIONS)
        name = self.qualified(table)
        columns = ", ".join(map(_typed_column, schema))
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {columns} FROM {name}_cells"
        )
        return self.table(table)

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a persistent view and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.table(view)

    def _location_of(self, name: str) -> str | None:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        return (
            Folder(self.spark, details["Location"]).url()
            if "Location" in details
            else None
        )


def open_database(
    spark: SparkSession, output: str, name: str | None, *inputs: str
) -> Database:
    """Get or create the database for a job's ``output`` directory.

    The default name is a hash of the output and input paths, so only reruns reuse the database.
    """
    urls = "\n".join(Folder(spark, path).url() for path in (output, *inputs))
    name = name or f"weather_{hashlib.sha256(urls.encode()).hexdigest()[:12]}"
    log.info("using the database %s", name)
    return Database(spark, name, f"{output}/database")


def _typed_column(field: StructField) -> str:
    cast_expr = cast_cell_sql(field.name, field)
    if field.dataType == DoubleType():
        cast_expr = f"nullif(nullif({cast_expr}, double('inf')), double('-inf'))"
    return f"{cast_expr} AS {field.name}"


def summarize_load(df: DataFrame, name: str) -> DataFrame:
    """Return a one-row summary of column and row counts, null location IDs and the ID range."""
    return df.agg(
        lit(name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        count_if(col("location_id").isNull()).alias("rows_without_id"),
        F.min("location_id").alias("min_location_id"),
        F.max("location_id").alias("max_location_id"),
    )
