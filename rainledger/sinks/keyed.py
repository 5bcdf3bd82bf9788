"""Merge-on-read tables whose write cost scales with the size of the change, not the table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegerType, StructType

from rainledger.operators.joins import lookup_join
from rainledger.operators.ranking import latest_per_key
from rainledger.schemas import extend_schema
from rainledger.sinks.partitioned import Period, PartitionedTable
from rainledger.workspace import materialize

# Compact a partition's change log after this many writes.
COMPACT_AFTER_WRITES = 16
# Compaction merges the log into the base table once it reaches this fraction of the partition's
# base row count. Smaller logs are only deduplicated.
SETTLE_AT_SHARE = 0.1


class MergeOnReadTable:
    """A base table at ``path`` and a change log at ``path_changes``, both partitioned by period.

    Upserts are append-only. Reads merge the change log with the base table, keeping the row with
    the highest ``version`` per key and breaking ties by latest write. This makes retries
    idempotent. A key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        period: Sequence[str] = ("year", "month"),
    ):
        self._names = schema.names
        self._keys = list(keys)
        self._version = [*version, "change_no"]
        self._settled = PartitionedTable(spark, path, schema, period)
        change_schema = extend_schema(schema, change_no=IntegerType())
        self._changes = PartitionedTable(
            spark, f"{path}_changes", change_schema, period
        )

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the given partitions."""
        return self._current(
            self._settled.read(periods), self._changes.read(periods), periods
        )

    def read_matching(self, lookup: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup``, which must include the partition columns."""
        periods = self._settled.periods_of(lookup)
        rows = materialize(
            lookup_join(self._written(periods), lookup, lookup.columns, "left_semi")
        )
        is_change = col("change_no").isNotNull()
        return self._current(rows.filter(~is_change), rows.filter(is_change), periods)

    def load(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Duplicate and null keys are allowed."""
        self._recover()
        if pending := self._pending():
            self._discard_changes(pending.keys() & self._settled.periods_of(rows))
        self._settled.load(rows)

    def replace(self, periods: Collection[Period], rows: DataFrame) -> None:
        """Like :meth:`load` for exactly these partitions, truncating any absent from ``rows``."""
        self._recover()
        self._discard_changes(self._pending(periods))
        self._settled.update(periods, lambda _: rows)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Each replaces all older rows of its key."""
        self._recover()
        rows = materialize(rows.select(*self._names))
        periods = self._settled.periods_of(rows)
        existing_periods = periods & self._settled.stored_periods()
        if periods - existing_periods:
            self._settled.load(rows.filter(~self._settled.within(existing_periods)))
        if not existing_periods:
            return

        pending = self._pending(existing_periods)
        next_change_no = max((stats.last for stats in pending.values()), default=0) + 1
        changes = rows.filter(self._settled.within(existing_periods))
        self._changes.append(changes.withColumn("change_no", lit(next_change_no)))
        self._compact(
            {p: s for p, s in pending.items() if s.writes + 1 >= COMPACT_AFTER_WRITES}
        )

    def insert_new(self, rows: DataFrame) -> None:
        """Deduplicate ``rows`` by key and insert those whose key is not already in the table."""
        self._recover()
        rows = rows.select(*self._names).dropDuplicates(self._keys)
        if self._settled.stored_periods():
            rows = materialize(rows)
            stored_keys = self._written(self._settled.periods_of(rows)).select(
                self._keys
            )
            matches = lookup_join(
                stored_keys, rows.select(self._keys), self._keys, "left_semi"
            )
            rows = rows.join(matches, self._keys, "left_anti")
        self.upsert(rows)

    def settle(self, periods: Collection[Period] | None = None) -> None:
        """Merge the change log into the base table so plain Parquet readers see current data."""
        self._recover()
        if pending := self._pending(periods):
            self._settled.update(pending, lambda _: self.read(pending))
            self._discard_changes(pending)

    def _recover(self) -> None:
        self._settled.recover()
        self._changes.recover()

    def _written(self, periods: Collection[Period]) -> DataFrame:
        base = self._settled.read(periods)
        changes = self._changes.read(periods)
        return base.unionByName(changes, allowMissingColumns=True)

    def _pending(self, periods: Collection[Period] | None = None) -> dict[Period, Row]:
        """Return change log stats per partition: row count, write count and last change number."""
        if not self._changes.exists():
            return {}
        stats_expr = expr(
            "struct(count(*) AS rows, count(DISTINCT change_no) AS writes, max(change_no) AS last)"
        )
        grouped = (
            self._changes.read(periods).groupBy(*self._changes.period).agg(stats_expr)
        )
        return {tuple(period): stats for *period, stats in grouped.collect()}

    def _current(
        self, base: DataFrame, changes: DataFrame, periods: Collection[Period] | None
    ) -> DataFrame:
        """Merge ``changes`` with ``base``, deduplicating only the keys that have changes."""
        base = base.select(*self._names)
        pending = self._pending(periods)
        if not pending:
            return base
        in_changed_period = self._settled.within(pending)
        changed_keys = changes.select(
            *self._keys, lit(True).alias("_changed")
        ).distinct()
        flagged = lookup_join(
            base.filter(in_changed_period), changed_keys, self._keys, "left"
        )
        candidates = flagged.filter("_changed").unionByName(
            changes, allowMissingColumns=True
        )
        return (
            base.filter(~in_changed_period)
            .union(flagged.filter(col("_changed").isNull()).select(*self._names))
            .union(
                latest_per_key(candidates, self._keys, self._version).select(
                    *self._names
                )
            )
        )

    def _compact(self, pending: dict[Period, Row]) -> None:
        if not pending:
            return
        base_counts = (
            self._settled.read(pending).groupBy(*self._settled.period).count().collect()
        )
        sizes = {tuple(period): row_count for *period, row_count in base_counts}
        to_merge = {
            p for p in pending if pending[p].rows >= SETTLE_AT_SHARE * sizes.get(p, 0)
        }
        self.settle(to_merge)

        def deduplicate_changes(changes: DataFrame) -> DataFrame:
            latest = latest_per_key(changes, self._keys, self._version)
            return latest.withColumn("change_no", lit(0))

        self._changes.update(pending.keys() - to_merge, deduplicate_changes)

    def _discard_changes(self, periods: Collection[Period]) -> None:
        self._changes.update(periods, lambda changes: changes.limit(0))
