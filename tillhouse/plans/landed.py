"""Metadata shared by all landing jobs to track which time windows a landing table contains.

Each write records its windows in empty marker files next to its data files, so both are published and replaced together.
Each row also has a ``window_day`` column: the last UTC day of the window it was loaded for.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.ranges import MICROSECOND, TimeWindow
from tillhouse.sources import storage
from tillhouse.sources.tables import StagedWrite, Table

# Spark's readers skip files whose names start with an underscore.
_WINDOW_MARKER_PREFIX = "_window-"


def merge_windows(windows: Iterable[TimeWindow]) -> list[TimeWindow]:
    """Merge overlapping or adjacent windows and return them sorted by start time."""
    merged: list[TimeWindow] = []
    for window in sorted(windows, key=lambda window: window.start):
        if merged and window.start <= merged[-1].end:
            merged[-1] = TimeWindow(merged[-1].start, max(merged[-1].end, window.end))
        else:
            merged.append(window)
    return merged


def with_window_day(df: DataFrame, window: TimeWindow) -> DataFrame:
    """Add the ``window_day`` column stored in landing tables."""
    return df.withColumn("window_day", lit((window.end - MICROSECOND).date()))


def record_windows(staged_write: StagedWrite, *windows: TimeWindow) -> StagedWrite:
    """Create marker files recording that the staged write contains the changes for these windows."""
    for window in merge_windows(windows):
        storage.create_marker(
            staged_write.table.spark,
            f"{staged_write.folder}/{_WINDOW_MARKER_PREFIX}{_name(window.start)}-{_name(window.end)}",
        )
    return staged_write


def _name(timestamp: datetime) -> str:
    return f"{timestamp.year:04}{timestamp:%m%dT%H%M%S.%f}"


def get_recorded_windows(table: Table) -> dict[str, list[TimeWindow]]:
    """Return the windows recorded for each of the table's writes, keyed by write label."""

    def read_window_markers(folder: str) -> list[TimeWindow]:
        marker_names = [
            name
            for name in storage.list_names(table.spark, folder)
            if name.startswith(_WINDOW_MARKER_PREFIX)
        ]
        bounds = (
            name.removeprefix(_WINDOW_MARKER_PREFIX).split("-") for name in marker_names
        )
        return [TimeWindow(*map(datetime.fromisoformat, pair)) for pair in bounds]

    return {
        label: read_window_markers(folder)
        for label, folder in table.folders_by_label().items()
    }


def write_landing_table(
    table: Table, df: DataFrame, window: TimeWindow, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a landing table with a window's rows and return the written rows without ``window_day``."""
    staged_write = table.stage(with_window_day(df, window), partition_by=partition_by)
    return record_windows(staged_write, window).publish().drop("window_day")
