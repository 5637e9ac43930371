"""Tests for time windows, ID ranges and how they are split into slices."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_as_map
from tests.shop import utc
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.ranges import IdSlices, TimeWindow, to_utc_datetime

DAY_WINDOW = TimeWindow(date(2021, 7, 6), date(2021, 7, 7))


def test_naive_datetimes_are_treated_as_utc():
    assert to_utc_datetime(datetime(2021, 7, 6, 4)) == utc("2021-07-06 04:00")
    assert to_utc_datetime(
        datetime(2021, 7, 6, 4, tzinfo=timezone(timedelta(hours=4)))
    ) == to_utc_datetime(date(2021, 7, 6))


def test_windows_from_run_time_and_watermark_are_equal():
    assert (
        TimeWindow.ending_at(DAY_WINDOW.end)
        == TimeWindow.starting_at(DAY_WINDOW.start)
        == DAY_WINDOW
    )
    with pytest.raises(ValueError, match="before its start"):
        TimeWindow(DAY_WINDOW.end, DAY_WINDOW.start)


@pytest.mark.parametrize(
    ("how", "minutes"),
    [
        ({"minutes": 360}, [360] * 4),
        ({"minutes": 1000}, [1000, 440]),
        ({"count": 7}, [206] * 6 + [204]),
    ],
)
def test_time_slices_are_contiguous_and_cover_window(how, minutes):
    slices = list(DAY_WINDOW.sliced(**how))
    assert [(s.end - s.start) / timedelta(minutes=1) for s in slices] == minutes
    assert [s.start for s in slices] + [DAY_WINDOW.end] == [DAY_WINDOW.start] + [
        s.end for s in slices
    ]


def test_slicing_by_count_handles_short_and_empty_windows():
    assert (
        len(TimeWindow(DAY_WINDOW.start, utc("2021-07-06 06:00")).sliced(count=4)) == 4
    )
    assert len(TimeWindow(DAY_WINDOW.start, DAY_WINDOW.start).sliced(count=4)) == 0


@pytest.mark.parametrize(
    "how", [{}, {"minutes": 10, "count": 2}, {"minutes": 0}, {"count": -1}]
)
def test_slicing_requires_exactly_one_positive_size_argument(how):
    with pytest.raises(ValueError):
        DAY_WINDOW.sliced(**how)


@pytest.mark.parametrize(
    ("lowest", "highest", "how", "bounds"),
    [
        (None, None, {"count": 4}, []),
        (1, 4, {"count": 4}, [(1, 1), (2, 2), (3, 3), (4, 4)]),
        (1, 1000, {"count": 4, "min_span": 1000}, [(1, 1000)]),
        (
            0,
            1000,
            {"count": 4, "min_span": 1000},
            [(0, 250), (251, 501), (502, 752), (753, 1000)],
        ),
        (-3, 2, {"width": 3}, [(-3, -1), (0, 2)]),
    ],
)
def test_id_slice_bounds(lowest, highest, how, bounds):
    assert IdSlices.covering(lowest, highest, **how).inclusive_bounds() == bounds


def test_id_slices_cover_full_int64_range(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    slices = IdSlices.covering(ids[0], ids[-1], count=4)
    df = create_local_df(spark, [(value,) for value in ids], "id long").withColumn(
        "slice", slices.number_of("id")
    )
    assert collect_as_map(df, "id", "slice") == dict(zip(ids, range(4), strict=True))
    lower_bounds = collect_as_map(
        df.withColumn("start", slices.start_of(col("slice"))), "slice", "start"
    )
    assert lower_bounds == {
        index: lower for index, (lower, _) in enumerate(slices.inclusive_bounds())
    }
