"""Tables used as micro-batch sinks by streaming queries.

Each batch reads the table state left by earlier batches and writes under its own label. This makes retries
idempotent: a batch replayed after a restart computes the same rows and overwrites its previous attempt.

Batch writes (deltas) are periodically compacted into the base table's id ranges, rewriting only the affected
ranges. A batch therefore reads only the ranges containing its keys plus a bounded number of deltas, regardless
of the length of the table's history.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import IntegralType, StructType

from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.joins import KeyFilter, semi_join
from tillhouse.schemas import LONG, extend_schema
from tillhouse.sources.id_ranges import read_matching_ranges, rewrite_ranges
from tillhouse.sources.tables import Table, Warehouse

COMPACTION_THRESHOLD = 16

_BATCH_PREFIX = "batch-"


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a batch's write."""
    return f"{_BATCH_PREFIX}{batch_id}"


def _list_base_and_delta_folders(
    table: Table, before: int | None
) -> tuple[list[str], list[str]]:
    """Return the table's base folders and the delta folders written since the last compaction."""
    # Batches run in order, so the only write not from an earlier batch is an interrupted attempt at this one.
    current_label = None if before is None else batch_label(before)
    base, deltas = [], []
    for label, folder in table.folders_by_label().items():
        if label != current_label:
            (deltas if label.startswith(_BATCH_PREFIX) else base).append(folder)
    return (base, sorted(deltas)) if base else (sorted(deltas)[:1], sorted(deltas)[1:])


class AppendOnlyTable:
    """A table to which each batch appends only new rows. ``key`` must be an integer column."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.table = warehouse.table(name, schema)
        self.key = key
        self.compact_after = compact_after

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows of ``df`` that no earlier batch appended.

        ``df`` must have a subset of the table's columns and contain no nulls.
        """
        base, deltas = _list_base_and_delta_folders(self.table, batch_id)
        key_filter = KeyFilter(df, self.key)
        existing = read_matching_ranges(self.table, base, self.key, key_filter).union(
            read_matching_ranges(self.table, deltas, self.key, key_filter)
        )
        return df.distinct().join(existing, df.columns, "left_anti")

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's rows, already deduplicated with ``unseen``, and return them as written."""
        base, deltas = _list_base_and_delta_folders(self.table, batch_id)
        if len(deltas) >= self.compact_after:
            delta_rows = self.table.read_folders(deltas)
            rewrite_ranges(self.table, base, self.key, delta_rows, delta_rows.union)
        return self.table.append(
            df.sortWithinPartitions(self.key), batch_label(batch_id)
        )


class UpsertTable:
    """A merge-on-read table with one row per ``key``, to which each batch writes only changed rows.

    Rewriting a large table for every batch would cost far more than processing the batch. Instead, changes are
    appended as deltas, reads resolve the latest version of each key, and the deltas are compacted every
    ``compact_after`` batches. A row for which ``present`` is false is a tombstone that deletes its key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str,
        present: Column | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.table = warehouse.table(name, extend_schema(schema, batch_id=LONG))
        self.key = key
        self.present = lit(True) if present is None else present
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        base, deltas = _list_base_and_delta_folders(self.table, None)
        return (
            self._updated(self.table.read_folders(base), deltas)
            .filter(self.present)
            .drop("batch_id")
        )

    def look_up(
        self, column: str, lookup_keys: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on ``column``.

        Reads the current snapshot, or the snapshot at the start of batch ``before`` if given.
        """
        return semi_join(
            self._candidates(column, lookup_keys, before), column, lookup_keys, column
        ).drop("batch_id")

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changes, which must have one row per key, and return them as written."""
        base, deltas = _list_base_and_delta_folders(self.table, batch_id)
        if len(deltas) >= self.compact_after:
            self._fold(base, deltas)
        sorted_changes = _with_batch_id(changes, batch_id).sortWithinPartitions(
            self.key
        )
        return self.table.append(sorted_changes, batch_label(batch_id)).drop("batch_id")

    def merge_versions(
        self, versions: DataFrame, order_by: Sequence[Column], batch_id: int
    ) -> DataFrame:
        """Upsert and return each key's first version by ``order_by``, if it ranks ahead of the stored version."""
        existing = self._candidates(self.key, versions, batch_id)
        top_versions = keep_first(
            existing.unionByName(_with_batch_id(versions, batch_id)), self.key, order_by
        )
        return self.merge(top_versions.filter(col("batch_id") == batch_id), batch_id)

    def merge_totals(
        self,
        increments: Sequence[DataFrame],
        agg_exprs: Sequence[Column],
        batch_id: int,
    ) -> DataFrame:
        """Aggregate ``increments`` with the stored rows for their keys using ``agg_exprs``, and upsert the result.

        An increment may omit columns it does not contribute to.
        """
        incoming = self.table.read_folders([]).drop("batch_id")
        for increment in increments:
            incoming = incoming.unionByName(increment, allowMissingColumns=True)
        existing = self.look_up(self.key, incoming, before=batch_id)
        return self.merge(
            existing.unionByName(incoming).groupBy(self.key).agg(*agg_exprs), batch_id
        )

    def _fold(self, base: list[str], deltas: list[str]) -> None:
        if isinstance(self.table.schema[self.key].dataType, IntegralType):
            # Keep tombstones, because a range that became empty would not overwrite its old folder.
            changes = self.table.read_folders(deltas)
            rewrite_ranges(
                self.table,
                base,
                self.key,
                changes,
                lambda base_rows: self._updated(base_rows, deltas),
            )
        else:
            self.table.replace(
                self._updated(self.table.read_folders(base), deltas).filter(
                    self.present
                )
            )

    def _candidates(
        self, column: str, lookup_keys: DataFrame, before: int | None
    ) -> DataFrame:
        (base, deltas), key_filter = _list_base_and_delta_folders(
            self.table, before
        ), KeyFilter(lookup_keys, column)
        if column != self.key:
            # An older version may match the filter when the latest does not, so deltas are read unfiltered.
            latest = self._updated(
                key_filter.narrow(self.table.read_folders(base), column), deltas
            )
            return latest.filter(self.present)
        base_rows = read_matching_ranges(self.table, base, column, key_filter)
        return self._updated(
            base_rows, deltas, lambda changes: key_filter.narrow(changes, column)
        ).filter(self.present)

    def _updated(
        self,
        base_rows: DataFrame,
        deltas: list[str],
        filter_changes: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not deltas:
            return base_rows
        changes = filter_changes(self.table.read_folders(deltas))
        changed_keys = changes.select(col(self.key).alias("_changed_key"))
        unchanged = base_rows.join(
            changed_keys, col(self.key).eqNullSafe(col("_changed_key")), "left_anti"
        )
        return unchanged.union(keep_first(changes, self.key, [desc("batch_id")]))


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast(LONG))
