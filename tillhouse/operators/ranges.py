"""Half-open time and integer ranges, and utilities for splitting them into slices.

A row's slice number is computed from its value, so slicing needs neither a join nor a scan per slice.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)

# Holds the difference of any two longs without overflow.
_WIDE_INTEGER = "decimal(20,0)"


def to_utc_datetime(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def ceil_div(dividend, divisor) -> int:
    """Divide two integers or durations, rounding up."""
    return -(-dividend // divisor)


def slice_width(
    span: int, width: int | None, count: int | None, min_span: int = 0
) -> int:
    """Return ``width`` if given, otherwise the width needed to cover ``span`` with ``count`` slices.

    When slicing by ``count``, a span no larger than ``min_span`` is not split.
    """
    if (width is None) == (count is None):
        raise ValueError("give either the size of a slice or the number of slices")
    if (count if width is None else width) < 1:
        raise ValueError("the size and the number of slices must be positive")
    if width is not None:
        return width
    return max(span if span <= min_span else ceil_div(span, count), 1)


@dataclass(frozen=True)
class TimeWindow:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self):
        object.__setattr__(self, "start", to_utc_datetime(self.start))
        object.__setattr__(self, "end", to_utc_datetime(self.end))
        if self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def ending_at(cls, run_time: date | datetime, days: int = 1) -> "TimeWindow":
        """Create the window for a scheduled run, covering the ``days`` before ``run_time``."""
        return cls(to_utc_datetime(run_time) - timedelta(days=days), run_time)

    @classmethod
    def starting_at(cls, watermark: date | datetime, days: int = 1) -> "TimeWindow":
        """Create a window that resumes or replays from a watermark."""
        return cls(watermark, to_utc_datetime(watermark) + timedelta(days=days))

    def contains(self, timestamp_column: str = "modified_at") -> Column:
        """Test whether the timestamp is in the window (null for null input). Supports predicate pushdown."""
        return (col(timestamp_column) >= self.start) & (
            col(timestamp_column) < self.end
        )

    def covers(self, other: "TimeWindow") -> bool:
        """Return whether this window fully contains ``other``."""
        return self.start <= other.start and other.end <= self.end

    def overlaps(self, other: "TimeWindow") -> bool:
        """Return whether the two windows have a non-empty intersection."""
        return max(self.start, other.start) < min(self.end, other.end)

    def sliced(
        self, minutes: int | None = None, count: int | None = None
    ) -> "TimeSlices":
        """Split into slices of ``minutes`` each, or into at most ``count`` slices of whole minutes."""
        span = ceil_div(self.end - self.start, MINUTE)
        return TimeSlices(self, slice_width(span, minutes, count) * MINUTE)


@dataclass(frozen=True)
class TimeSlices:
    """A window split into contiguous slices, numbered from 0. Only the last can be shorter."""

    window: TimeWindow
    length: timedelta

    def __len__(self) -> int:
        return ceil_div(self.window.end - self.window.start, self.length)

    def __getitem__(self, number: int) -> TimeWindow:
        if not 0 <= number < len(self):
            raise IndexError(f"there is no slice {number}")
        start = self.window.start + number * self.length
        return TimeWindow(start, min(start + self.length, self.window.end))

    def number_of(self, timestamp_column: str = "modified_at") -> Column:
        """Return the slice number for the timestamp, or null if it is outside the window."""
        elapsed = (
            unix_micros(timestamp_column) - (self.window.start - EPOCH) // MICROSECOND
        )
        number = call_function("div", elapsed, lit(self.length // MICROSECOND))
        return when(self.window.contains(timestamp_column), number.cast("int"))

    def start_of(self, number: Column) -> Column:
        """Return a slice's start timestamp, which is also the previous slice's exclusive end."""
        elapsed = number.cast("long") * (self.length // MICROSECOND)
        start = timestamp_micros(elapsed + (self.window.start - EPOCH) // MICROSECOND)
        return least(start, lit(self.window.end))


def _wide_integer_literal(number: int) -> Column:
    return lit(Decimal(number)).cast(_WIDE_INTEGER)


@dataclass(frozen=True)
class IdSlices:
    """The integer range ``[start, end)`` split into slices of ``width``. Only the last can be narrower."""

    start: int
    end: int
    width: int

    @classmethod
    def covering(
        cls,
        lowest: int | None,
        highest: int | None,
        width: int | None = None,
        count: int | None = None,
        min_span: int = 0,
    ) -> "IdSlices":
        """Create slices covering ids ``lowest`` to ``highest`` inclusive; empty if there are no ids."""
        start, end = (0, 0) if lowest is None else (lowest, highest + 1)
        return cls(start, end, slice_width(end - start, width, count, min_span))

    def __len__(self) -> int:
        return ceil_div(self.end - self.start, self.width)

    def inclusive_bounds(self) -> list[tuple[int, int]]:
        """Return the first and last id of each slice, for use in ``BETWEEN`` predicates."""
        return [
            (low, min(low + self.width, self.end) - 1)
            for low in range(self.start, self.end, self.width)
        ]

    def number_of(self, id_column: str) -> Column:
        """Return the slice number for the id in ``id_column``."""
        offset = col(id_column).cast(_WIDE_INTEGER) - _wide_integer_literal(self.start)
        return call_function("div", offset, _wide_integer_literal(self.width)).cast(
            "int"
        )

    def start_of(self, number: Column) -> Column:
        """Return a slice's first id (the previous slice's exclusive end), or null if it overflows a long."""
        return least(
            _wide_integer_literal(self.start)
            + number * _wide_integer_literal(self.width),
            _wide_integer_literal(self.end),
        ).try_cast("long")
