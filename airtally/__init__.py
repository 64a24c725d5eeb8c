"""Extract, load and analyse air-quality sensor readings on Apache Spark."""

from airtally.config import (
    BACKFILL_RANGE,
    DRAFT_BOX,
    MAIN_BOX,
    Box,
    Selection,
    TimeRange,
)
from airtally.session import build_session

__all__ = [
    "BACKFILL_RANGE",
    "DRAFT_BOX",
    "MAIN_BOX",
    "Box",
    "Selection",
    "TimeRange",
    "build_session",
]
