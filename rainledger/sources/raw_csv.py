"""Raw CSV input, either as text files or as a table with one row per line.

The exports are unquoted and contain malformed lines that must be tracked. Spark's CSV reader
detects malformed records based only on the columns a query selects, so jobs read whole lines
through this module and parse the cells themselves.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from rainledger import schemas
from rainledger.filesystem import Folder
from rainledger.functions.cells import is_blank
from rainledger.operators.joins import lookup_join
from rainledger.operators.partitions import (
    first_row_of_each_partition,
    with_fixed_partitions,
)
from rainledger.session import clone_session
from rainledger.sources.tables import FILES_PER_BATCH
from rainledger.workspace import materialize

# Use a delimiter that never occurs in exports so the CSV reader returns whole lines while still
# skipping headers. The logged warning that the header does not match 'line' is harmless.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": "\x1f\x1e\x1d",
    "quote": "",
    "lineSep": "\n",
}
# Force one input partition per file.
_FILE_PER_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
    "spark.sql.files.maxPartitionNum": (1 << 31) - 1,
}


class RawCsv(ABC):
    """A set of CSV files whose first line is a header."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return ``file_name`` and ``line`` for the first line of each file."""

    @abstractmethod
    def data_lines(self) -> DataFrame:
        """Return ``file_name`` and ``line`` for each non-blank line after the header."""

    @abstractmethod
    def numbered_lines(self) -> DataFrame:
        """Return ``file_name``, ``line_no`` (1-based) and ``line`` for all lines."""


class LineTable(RawCsv):
    """CSV files stored as a table of file name, line number and line."""

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def headers(self) -> DataFrame:
        return self._lines.filter(col("line_no") == 1).select("file_name", "line")

    def data_lines(self) -> DataFrame:
        is_data = (col("line_no") != 1) & ~is_blank("line")
        return self._lines.filter(is_data).select("file_name", "line")

    def numbered_lines(self) -> DataFrame:
        return self._lines


class TextFiles(RawCsv):
    """UTF-8 text from a file, directory or glob. Large files are read in multiple splits."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def headers(self) -> DataFrame:
        """Read headers with one task per file, stopping at the first line to avoid a full scan."""
        lines = self._splits(clone_session(self._spark, _FILE_PER_PARTITION_SETTINGS))
        first_lines = materialize(first_row_of_each_partition(lines))
        return first_lines.filter(col("split_start") == 0).select("file_name", "line")

    def data_lines(self) -> DataFrame:
        return self._whole_lines(self._spark.read)

    def stream_data_lines(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the data lines, ingesting new files as they arrive."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._whole_lines(reader)

    def numbered_lines(self) -> DataFrame:
        """Number lines within each split, offset by the line counts of the file's earlier splits.

        A first pass counts the lines per split, and only the resulting offsets are materialized.
        """
        lines = with_fixed_partitions(self._splits(self._spark))
        split_stats = lines.groupBy("file_name", "split_start").agg(
            count("*").alias("length"), F.max("row_id").alias("last_id")
        )
        last_line_no = F.sum("length").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        offset = (last_line_no - col("last_id")).alias("shift")
        offsets = materialize(split_stats.select("file_name", "split_start", offset))
        return lookup_join(lines, offsets, ["file_name", "split_start"]).select(
            "file_name", (col("row_id") + col("shift")).alias("line_no"), "line"
        )

    def _whole_lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        lines = (
            reader.schema("line string").options(**_WHOLE_LINE_OPTIONS).csv(self._path)
        )
        return lines.select(self.file_name(), "line")

    def _splits(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self._path, lineSep="\n").select(
            self.file_name(),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line"),
        )

    def file_name(self) -> Column:
        """Return each scanned row's source file path, relative to the input directory."""
        base_path = Folder(self._spark, self._path).base_url_path()
        encoded_path = substring_index("_metadata.file_path", f"{base_path}/", -1)
        return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
            "file_name"
        )


def open_csv(spark: SparkSession, path: str) -> RawCsv:
    """Open ``path`` as a table of lines if it ends in '.parquet', otherwise as text files."""
    if path.rstrip("/").endswith(".parquet"):
        return LineTable(spark.read.schema(schemas.LINES).parquet(path))
    return TextFiles(spark, path)
