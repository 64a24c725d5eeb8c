"""Shared job configuration and defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if not (self.south <= self.north and self.west <= self.east):
            raise ValueError(f"south must not exceed north, nor west east: {self!r}")

    def __str__(self) -> str:
        return f"{self.south},{self.north},{self.west},{self.east}"


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo is None for bound in (self.start, self.end)):
            raise ValueError(f"the bounds of a time range need a time zone: {self}")
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"a time range must not end before it starts: {self}")

    @property
    def whole_hours(self) -> int:
        """The duration in whole hours, which is one less than the number of hourly buckets in the range."""
        if self.start is None or self.end is None:
            raise ValueError("an open time range has no length")
        return (self.end - self.start) // timedelta(hours=1)


# Approximate bounding boxes for California: the main one for extracts, and an earlier draft for trial pulls.
MAIN_BOX = Box(south=32.5, north=42.0, west=-124.5, east=-114.0)
DRAFT_BOX = Box(south=32.53, north=42.01, west=-124.48, east=-114.13)

# The full backfill range, the start of incremental loads right after it, and the two-week trial range.
BACKFILL_RANGE = TimeRange(
    datetime(2016, 1, 1, tzinfo=UTC), datetime(2025, 7, 31, 23, 59, 59, tzinfo=UTC)
)
INCREMENTAL_START = BACKFILL_RANGE.end + timedelta(seconds=1)
TRIAL_RANGE = TimeRange(
    datetime(2016, 3, 1, tzinfo=UTC), datetime(2016, 3, 15, tzinfo=UTC)
)

# API pagination and rate limits, and the number of sensors an extract processes between saves.
PAGE_SIZE = 1000
MAX_PAGES = 100
QUOTA_PER_MINUTE = 60
REQUEST_PAUSE_SECONDS = 1.2
SAVE_INTERVAL = 10

# A site that has not reported for longer than this is considered inactive.
MAX_SITE_AGE = timedelta(days=7)

PM25 = "pm25"
PM10 = "pm10"
POLLUTANTS = (PM25, PM10, "o3", "no2")

# The PM2.5 exceedance threshold, and the minimum number of hourly readings for a valid day.
PM25_LIMIT = 35.0
MIN_READINGS_PER_DAY = 18


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the sensors a job processes.

    Site metadata uses 0 for an unknown coordinate, so these sites are excluded by default. Disable ``drop_zero``
    for a bounding box on the equator or the prime meridian. A ``country`` of ``None`` matches any country.
    If ``active_since`` is set, only sites that last reported at or after that time are included.
    """

    country: str | None = "US"
    pollutant: str = PM25
    box: Box = MAIN_BOX
    drop_zero: bool = True
    active_since: datetime | None = None
