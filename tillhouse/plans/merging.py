"""Incremental upserts whose cost scales with the batch size rather than the table size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, explode, lit

from tillhouse.functions.money import to_cents
from tillhouse.operators.joins import KeyFilter
from tillhouse.operators.merge import merge
from tillhouse.quality.counting import count_where
from tillhouse.schemas import MART_AMOUNTS, MART_KEY
from tillhouse.sources.id_ranges import (
    read_matching_ranges,
    rewrite_ranges,
    write_range_partitioned,
)
from tillhouse.sources.inputs import find_input
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``outcome`` holds the table rows matching ``batch_keys``, each with its ``action``."""

    table: Table
    key: list[str]
    folders_before: list[str]
    outcome: DataFrame
    batch_keys: KeyFilter

    @property
    def batch(self) -> DataFrame:
        """The batch rows as stored after the merge, with the ``action`` taken on each."""
        return self.outcome.filter(col("action") != "kept")

    def with_actions(self) -> DataFrame:
        """Return the full table with an ``action`` column, which is not stored. Rows outside the batch are ``kept``.

        Rows not in ``outcome`` are read from the pre-merge files to avoid scanning newly inserted rows,
        so the result must be consumed before those superseded files are deleted.
        """
        _, unmatched_df = self.batch_keys.split(
            self.table.read_folders(self.folders_before), self.key[0]
        )
        return self.outcome.unionByName(unmatched_df.withColumn("action", lit("kept")))

    def action_counts(self, checks: Mapping[str, Column] | None = None) -> DataFrame:
        """Return partial ``(action, n_rows)`` counts to sum per action, counting named ``checks`` in the same scan."""
        batch_counts = self.batch.select(
            explode(create_map("action", lit(1), lit("kept"), lit(-1)))
        )
        table_counts = count_where(
            self.table.read(), {"kept": lit(True), **(checks or {})}
        )
        return batch_counts.union(table_counts).toDF("action", "n_rows")


def taken_over(table: Table, source_dir: str, input_name: str) -> Table:
    """Return the table, seeding it from the input ``input_name``, if available, when it doesn't exist yet."""
    seed_df = (
        None if table.exists() else find_input(table.spark, source_dir, input_name)
    )
    if seed_df is not None:
        write_range_partitioned(table, seed_df, seed_df.columns[0], seed_df)
    return table


def read_candidate_parents(
    table: Table, child_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Read the table rows whose leading id column may be referenced by ``foreign_key`` in ``child_df``."""
    return read_matching_ranges(
        table,
        table.live_folders(),
        table.schema.names[0],
        KeyFilter(child_df, foreign_key),
    )


def merge_into(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    batch_keys: KeyFilter | None = None,
    **merge_options
) -> MergeResult:
    """Upsert a ``batch`` with one row per key, forwarding ``merge_options`` to ``merge``.

    Only id ranges with an inserted or updated row are rewritten, so replaying a batch writes nothing.
    If given, ``batch_keys`` must match every leading id in the batch, which is then read only once; otherwise the batch
    should be checkpointed. Any other stored rows that the filter matches appear in the outcome as ``kept``.
    """
    key, folders, batch_keys = (
        list(key),
        table.live_folders(),
        batch_keys or KeyFilter(batch, key[0]),
    )
    existing_df = read_matching_ranges(table, folders, key[0], batch_keys)
    merged_df = checkpointed(merge(existing_df, batch, key, **merge_options))
    changes = merged_df.filter(col("action").isin("inserted", "updated")).drop("action")
    rewrite_ranges(
        table,
        folders,
        key[0],
        changes,
        lambda df: changes.union(df.join(changes, key, "left_anti")),
    )
    return MergeResult(table, key, folders, merged_df, batch_keys)


def merge_into_mart(
    mart: Table, flattened_df: DataFrame, item_ids: KeyFilter | None = None
) -> MergeResult:
    """Upsert mart rows by item and order, comparing amounts in cents. ``item_ids`` must match every batch item."""
    batch = flattened_df if item_ids else checkpointed(flattened_df)
    return merge_into(
        mart,
        batch,
        MART_KEY,
        item_ids,
        compare_as=dict.fromkeys(MART_AMOUNTS, to_cents),
    )
