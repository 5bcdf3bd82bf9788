"""Parquet tables with partition-level overwrites, and logs of streaming micro-batches."""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructType

from rainledger.filesystem import Folder, ManagedFolder
from rainledger.schemas import extend_schema
from rainledger.session import create_small_df

Period = tuple[int, ...]

_STAGING = "_staging"
_EMPTIED = "_emptied"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not Folder(spark, path).exists():
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


class PartitionedTable:
    """A single-writer Parquet table partitioned by calendar period.

    Calendar partitioning bounds the partition count, so partition lists are safe to collect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Sequence[str] = ("year",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period = tuple(period)

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions."""
        df = read_parquet_or_empty(self.spark, self.path, self.schema).select(
            *self.schema.names
        )
        return df if periods is None else df.filter(self.within(periods))

    def periods_of(self, df: DataFrame) -> set[Period]:
        return {tuple(row) for row in df.select(*self.period).distinct().collect()}

    def within(self, periods: Collection[Period]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        literals = (
            ", ".join(repr("-".join(map(str, period))) for period in periods) or "''"
        )
        return expr(f"concat_ws('-', {', '.join(self.period)}) IN ({literals})")

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def stored_periods(self) -> set[Period]:
        return self._periods_below(Folder(self.spark, self.path))

    def load(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not derive from this table."""
        self.recover()
        self._write(df.hint("rebalance", *self.period), self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Not atomic: an interruption can leave a partial write."""
        writer = df.select(*self.schema.names).hint("rebalance", *self.period).write
        # A unique attempt ID keeps the commit from picking up files from an interrupted write.
        writer.option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        writer.partitionBy(*self.period).mode("append").parquet(self.path)

    def update(
        self, periods: Collection[Period], func: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite only the given partitions with the result of applying ``func`` to their rows.

        Spark deletes a partition before moving its replacement in, so a failure in between would
        lose data. The new rows and markers for emptied partitions are therefore staged first,
        allowing the next writer to complete an interrupted update.
        """
        self.recover()
        if not periods:
            return
        existing_periods = self.stored_periods() & set(periods)
        updated_df = func(self.read(existing_periods)).hint("rebalance", *self.period)
        if not existing_periods:
            self._write(updated_df, self.path)
            return

        staging_dir = ManagedFolder(
            self.spark, f"{self.path}/{_STAGING}/{uuid.uuid4().hex}"
        )
        self._write(updated_df, staging_dir.path)
        for period in existing_periods - self._periods_below(staging_dir):
            staging_dir.child(_EMPTIED).mark(self._subfolder(period))
        staging_dir.mark(_READY)
        self._publish(staging_dir)
        staging_dir.unmark(_READY)
        staging_dir.remove()

    def recover(self) -> None:
        """Publish any updates that were fully staged but then interrupted."""
        for staging_dir in Folder(self.spark, f"{self.path}/{_STAGING}").children():
            if staging_dir.is_marked(_READY) and not staging_dir.is_marked(_PUBLISHED):
                self._publish(staging_dir)
                staging_dir.mark(_PUBLISHED)

    def _publish(self, staging_dir: Folder) -> None:
        self._write(
            self.spark.read.schema(self.schema).parquet(staging_dir.path), self.path
        )
        for period in self._periods_below(staging_dir.child(_EMPTIED)):
            self._empty(period)

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.select(*self.schema.names).write.partitionBy(*self.period)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )

    def _empty(self, period: Period) -> None:
        empty_df = create_small_df(self.spark, [], self.schema).drop(*self.period)
        empty_df.write.mode("overwrite").parquet(
            f"{self.path}/{self._subfolder(period)}"
        )

    def _subfolder(self, period: Period) -> str:
        return "/".join(f"{name}={value}" for name, value in zip(self.period, period))

    def _periods_below(self, folder: Folder) -> set[Period]:
        pattern = "/".join(f"{name}=*" for name in self.period)
        return {
            tuple(
                int(part.partition("=")[2])
                for part in path.split("/")[-len(self.period) :]
            )
            for path in folder.glob(pattern)
        }


class BatchLog:
    """An append-only Parquet sink for streaming micro-batches.

    Partitioned by batch ID, so a retried batch overwrites its previous attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        df = read_parquet_or_empty(
            self.spark, self.path, extend_schema(self.schema, batch_id=LongType())
        )
        return df.drop("batch_id")
