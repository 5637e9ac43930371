"""Folder-based warehouse tables whose writes are staged first and then published.

Every write goes to a new folder ``<table>/<number>-<label>`` and becomes visible when the empty marker file
``<number>-<label>.published`` is created next to it. Writes are therefore atomic per table even if a job
fails, a table can be overwritten from its own data, and checks can run before readers see the rows.

The label ``whole`` overwrites the entire table. The label ``parts`` also replaces earlier writes, but retains
the partitions it doesn't contain. Any other label appends rows and replaces only an earlier write with the
same label, which makes appends idempotent. Earlier writes are never deleted; ``Table.superseded`` lists
them for a retention policy. Concurrent writers to the same table are not supported.
"""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_local_df
from tillhouse.schemas import WAREHOUSE_TABLES
from tillhouse.session import run_concurrently
from tillhouse.settings import HASH_PARTITIONS
from tillhouse.sources import storage
from tillhouse.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

WHOLE, PARTS = "whole", "parts"
PARTITION_COLUMN = "partition_no"
_PUBLISHED_MARKER = ".published"
_FOLDER_NAME_PATTERN = re.compile(r"(?P<number>\d{8})-(?P<label>[\w-]+)")


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers of its table."""

    table: "Table"
    folder: str
    schema: StructType

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, including columns that are not in the table's declared schema."""
        return self.table.read_folders([self.folder], self.schema)

    def publish(self) -> DataFrame:
        """Publish the write and return its rows."""
        publish_all([self])
        return self.rows


def publish_all(staged_writes: Iterable[StagedWrite]) -> None:
    """Publish the staged writes in the given order."""
    for staged in staged_writes:
        storage.create_marker(staged.table.spark, staged.folder + _PUBLISHED_MARKER)
        log.info("published %s", staged.folder)


@dataclass(frozen=True)
class Table:
    """A table stored in the folder ``path``."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    file_format: FileFormat = PARQUET

    def folders_by_label(self) -> dict[str, str]:
        """Return the live folders by label. After a ``parts`` write, partitions are keyed by partition name."""
        markers = [
            name
            for name in storage.list_names(self.spark, self.path)
            if name.endswith(_PUBLISHED_MARKER)
        ]
        writes = [
            _FOLDER_NAME_PATTERN.fullmatch(name.removesuffix(_PUBLISHED_MARKER))
            for name in markers
        ]
        last_index = {write["label"]: index for index, write in enumerate(writes)}
        by_label: dict[str, str] = {}
        for index in range(last_index.get(WHOLE, 0), len(writes)):
            label = writes[index]["label"]
            folder = f"{self.path}/{writes[index].string}"
            if index > last_index.get(PARTS, -1):
                by_label[label] = folder
            elif label in (WHOLE, PARTS):
                by_label |= self.partitions_of(folder)
        return by_label

    def partitions_of(self, folder: str) -> dict[str, str]:
        """Return a write's partition folders, keyed by partition name."""
        return {
            name: f"{folder}/{name}"
            for name in storage.list_names(self.spark, folder)
            if "=" in name
        }

    def live_folders(self) -> list[str]:
        """Return the folders in the table's current snapshot, oldest first."""
        return sorted(self.folders_by_label().values())

    def superseded(self) -> list[str]:
        """List replaced and abandoned writes, their markers and replaced partitions.

        These paths are safe to delete once no reader is using them.
        """
        live_paths = set(self.live_folders())
        in_use = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in live_paths
        }
        paths = []
        for name in storage.list_names(self.spark, self.path):
            path = f"{self.path}/{name}"
            write = name.removesuffix(_PUBLISHED_MARKER)
            if name in in_use and path not in live_paths:
                paths += sorted(set(self.partitions_of(path).values()) - live_paths)
            elif (
                _FOLDER_NAME_PATTERN.fullmatch(write)
                and write not in in_use
                and write < max(in_use, default="")
            ):
                paths.append(path)
        return paths

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return bool(self.live_folders())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the published rows, or return an empty DataFrame if the table doesn't exist yet."""
        return self.read_folders(self.live_folders(), schema)

    def read_folders(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given folders of the table."""
        schema = schema or self.schema
        if schema is None:
            raise ValueError(f"{self.path} has no declared schema; pass one")
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format.source).options(
            **self.file_format.read_options
        )
        # Appended folders may be partitioned differently, so only use partition discovery for a single folder.
        reader = reader.schema(schema).option("recursiveFileLookup", len(folders) > 1)
        return reader.load(list(folders)).select(*schema.names)

    def read_as_stored(self) -> DataFrame:
        """Read the published rows with schema merging: declared columns first, then any others in the files."""
        declared_df = self.read()
        if declared_df.isEmpty():
            return declared_df
        merged_df = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        ).parquet(*self.live_folders())
        extra_fields = [
            field for field in merged_df.schema if field.name not in self.schema.names
        ]
        return self.read(StructType([*self.schema, *extra_fields]))

    def stage(
        self, df: DataFrame, label: str = WHOLE, partition_by: str | None = None
    ) -> StagedWrite:
        """Write ``df`` without publishing it."""
        folder = self.folder(self.next_number(), label)
        options = self.file_format.write_options
        df.write.save(
            folder, self.file_format.source, "errorifexists", partition_by, **options
        )
        return StagedWrite(self, folder, df.schema)

    def stage_hashed(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        partitions: int = HASH_PARTITIONS,
        order: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage an overwrite hash-partitioned by ``key_cols``, with each file sorted by ``order``.

        ``partitions`` counts folders, not tasks: rebalancing splits each into tasks of the advisory size, so
        neither the partition count nor a hot key limits parallelism, and small files are avoided.
        """
        if partitions < 1:
            raise ValueError("a table needs at least one partition")
        hashed_df = df.withColumn(PARTITION_COLUMN, pmod(F.hash(*key_cols), partitions))
        hashed_df = hashed_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
            PARTITION_COLUMN, *order
        )
        return StagedWrite(
            self, self.stage(hashed_df, partition_by=PARTITION_COLUMN).folder, df.schema
        )

    def stage_empty(self) -> StagedWrite:
        """Stage an empty overwrite, which truncates the table when published."""
        folder = self.folder(self.next_number(), WHOLE)
        storage.make_folder(self.spark, folder)
        return StagedWrite(self, folder, self.schema)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self.stage(df, partition_by=partition_by).publish()

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` and return the written rows. Retrying with the same label is idempotent."""
        return self.stage(df, label).publish()

    def next_number(self) -> int:
        """Return the next write's sequence number, which exceeds that of every earlier write, published or not."""
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.match, storage.list_names(self.spark, self.path)),
        )
        return max((int(match["number"]) for match in matches), default=0) + 1

    def folder(self, sequence_number: int, label: str) -> str:
        """Return the output path for a write."""
        name = f"{sequence_number:08d}-{label}"
        if not _FOLDER_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label consists of letters, digits, hyphens and underscores: {label!r}"
            )
        return f"{self.path}/{name}"


class Warehouse:
    """The tables below one folder: ``ods.customer`` lives in ``<root>/ods/customer``.

    Without a root it is a new, empty warehouse in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root.rstrip("/")
            if root
            else storage.make_unique_path(storage.get_shared_root(spark), "warehouse")
        )

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Return the table ``layer.name``, using its declared schema by default."""
        path = f"{self.root}/{name.replace('.', '/')}"
        return Table(
            self.spark, path, schema or WAREHOUSE_TABLES.get(name), file_format
        )

    def create_views(self) -> list[str]:
        """Let SQL query the loaded tables, ``ods.customer`` as ``ods_customer``. Returns the views' names."""
        tables = {name.replace(".", "_"): self.table(name) for name in WAREHOUSE_TABLES}
        views = [view for view, table in tables.items() if table.exists()]
        for view in views:
            tables[view].read().createOrReplaceTempView(view)
        return views

    def superseded(self) -> list[str]:
        """List the superseded paths of all tables. See ``Table.superseded``."""
        return [
            path
            for layer in storage.list_names(self.spark, self.root)
            for name in storage.list_names(self.spark, f"{self.root}/{layer}")
            for path in Table(self.spark, f"{self.root}/{layer}/{name}").superseded()
        ]

    def stage_all(
        self, tables: Mapping[str, DataFrame], label: str = WHOLE
    ) -> dict[str, StagedWrite]:
        """Stage writes to several tables concurrently."""
        tasks = {
            name: partial(self.table(name).stage, df, label)
            for name, df in tables.items()
        }
        return run_concurrently(self.spark, tasks)

    def stage_routed(
        self, df: DataFrame, route: Column, targets: Mapping[int, tuple[str, str]]
    ) -> dict[int, StagedWrite]:
        """Compute ``df`` once and stage each row to the ``(table name, label)`` target selected by ``route``."""
        staged = {}
        with storage.scratch_folder(self.spark, self.root) as scratch:
            df.withColumn("route", route).write.partitionBy("route").parquet(
                f"{scratch}/rows"
            )
            written_partitions = {
                name
                for name in storage.list_names(self.spark, f"{scratch}/rows")
                if "=" in name
            }
            if unrouted := written_partitions - {
                f"route={route_id}" for route_id in targets
            }:
                raise ValueError(f"rows have no target: {sorted(unrouted)}")
            write_numbers = {
                name: count(self.table(name).next_number())
                for name in dict(targets.values())
            }
            for route_id, (name, label) in targets.items():
                table = self.table(name)
                staged[route_id] = StagedWrite(
                    table, table.folder(next(write_numbers[name]), label), df.schema
                )
                if f"route={route_id}" in written_partitions:
                    storage.move_folder(
                        self.spark,
                        f"{scratch}/rows/route={route_id}",
                        staged[route_id].folder,
                    )
                else:
                    storage.make_folder(self.spark, staged[route_id].folder)
        return staged

    def stage_with_rejects(
        self, df: DataFrame, is_rejected: Column, name: str, rejects: str
    ) -> dict[str, StagedWrite]:
        """Stage overwrites of the table ``name`` and its rejected-rows table ``rejects`` in a single pass."""
        staged = self.stage_routed(
            df, is_rejected.cast("int"), {0: (name, WHOLE), 1: (rejects, WHOLE)}
        )
        return {name: staged[0], rejects: staged[1]}
