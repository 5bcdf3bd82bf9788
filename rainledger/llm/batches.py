"""Helpers for running Python on executors over size-bounded Arrow batches of text."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rainledger

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Intermediate arrays are many times larger than the text, so batches are sliced to this size.
SLICE_BYTES = 1 << 21

_MEMORY_SETTINGS = {
    # Spark sends batches of up to 64 MB, and both the JVM and the worker hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * SLICE_BYTES,
    # Each vectored read thread retains an off-heap buffer as large as a text column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )
        release_memory()

    return df.mapInArrow(run, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to batches containing about ``SLICE_BYTES`` of non-null ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group's batches, which it may stream or load into memory."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict(func(batches), arrow_schema)

    return df.groupBy(*keys).applyInArrow(run, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply a function to non-null texts as an Arrow UDF with the given SQL return type."""
    _configure_workers(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        release_memory()
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return arrow_udf(run, return_type)(text)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        split_indices = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def concat_group_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate a group's batches in memory. The caller must bound the group size."""
    return pa.concat_batches(list(batches))


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = pa.array(
        lengths_to_offsets([len(values) for values in arrays]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def release_memory() -> None:
    """Release unused memory to the OS so that a long-lived process does not stay at peak usage."""
    pools = (pa.default_memory_pool(), pa.system_memory_pool())
    for pool in {pool.backend_name: pool for pool in pools}.values():
        pool.release_unused()


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    _configure_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _configure_workers(spark: SparkSession) -> None:
    for key, value in _MEMORY_SETTINGS.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)
    environment = spark.sparkContext.environment
    # A shared allocator lets NumPy reuse memory freed by Arrow, and vice versa.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    # Local workers import the package from its current path. Remote workers need --py-files.
    root = str(Path(rainledger.__file__).resolve().parents[1])
    paths = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
