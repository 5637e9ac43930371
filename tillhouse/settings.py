"""Default job parameters. A scheduler passes its own run time; the rest rarely change."""

from datetime import date, datetime, timezone

# The high-water mark used when the warehouse has none yet, and the time of the run that loads that day.
INITIAL_HIGH_WATER_MARK = datetime(2021, 7, 6, tzinfo=timezone.utc)
FIRST_RUN = datetime(2021, 7, 7, tzinfo=timezone.utc)

# The second run, which is the first with its own day of data to retain.
SECOND_RUN = datetime(2021, 7, 8, tzinfo=timezone.utc)

# The run after the source system's bulk updates of 6 to 9 July 2021.
CATCH_UP_RUN = datetime(2021, 7, 10, tzinfo=timezone.utc)

# Mart exports start from the first reporting date.
FIRST_EXPORT_DATE = date(2016, 11, 23)

# The shop's local time zone, and the fixed UTC offset of the timestamps in its exports.
SHOP_ZONE = "Asia/Dubai"
EXPORT_UTC_OFFSET = "+04:00"

HASH_PARTITIONS = 16

# Extract partitioning. ID slices enable parallel reads; ranges up to MIN_ID_SPAN are too small to be worth splitting.
SLICE_MINUTES = 360
PAGE_ROWS = 1000
ID_SLICES = 4
MIN_ID_SPAN = 1000
