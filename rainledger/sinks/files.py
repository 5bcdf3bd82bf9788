"""File sinks for CSV results, text tables and raw files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence
from pyspark.sql.types import StructType

from rainledger.filesystem import Folder
from rainledger.functions import ColumnOrName

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A custom null marker lets the reader distinguish an empty cell (null) from "" (empty string).
LOSSLESS_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "nullValue": "\\N"}

LINES_PER_CHUNK = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files written in parallel, each with a header."""
    df.write.mode("overwrite").options(header=True, **CSV_OPTIONS).csv(path)


def write_single_csv(
    df: DataFrame, path: str, order: Sequence[ColumnOrName] = ()
) -> None:
    """Overwrite ``path`` with one CSV file sorted by ``order``. Use only for bounded results."""
    write_csv(
        df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1),
        path,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return spark.read.schema(schema).options(header=True, **LOSSLESS_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame over the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_text_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the catalog table ``name``, stored as CSV at ``path``, and return it.

    Unlike drop-and-create, overwriting also removes files left by an interrupted run.
    """
    url = Folder(df.sparkSession, path).url()
    writer = (
        df.write.mode("overwrite").format("csv").options(path=url, **LOSSLESS_OPTIONS)
    )
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def export_tab_separated(
    df: DataFrame, path: str, order: Sequence[ColumnOrName]
) -> None:
    """Overwrite ``path`` with TSV files, sorted by ``order`` when read in file name order."""
    df.orderBy(*order).write.mode("overwrite").options(sep="\t", **CSV_OPTIONS).csv(
        path
    )


def write_raw_files(
    lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Reconstruct CSV files from numbered lines under ``path``, one subdirectory per file.

    Large files are split into chunks, each with the header, so they can be written in parallel.
    Other files in the directory are preserved.
    """
    chunk_index = floor((col("line_no") - 1) / lines_per_piece)
    is_header = col("line_no") == 1
    last_chunks = lines.groupBy("file_name").agg(F.max(chunk_index).alias("last_piece"))
    headers = (
        lines.filter(is_header)
        .join(last_chunks, "file_name")
        .select(*lines.columns, explode(sequence(lit(0), "last_piece")).alias("piece"))
    )
    chunked_lines = (
        lines.filter(~is_header).withColumn("piece", chunk_index).unionByName(headers)
    )
    (
        chunked_lines.repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .select("file_name", "piece", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name", "piece")
        .text(path)
    )
