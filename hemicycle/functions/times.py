"""Timestamp parsing and date helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions.columns import as_column

# An ISO 8601 date, optionally followed by hours and minutes, seconds, up to six fractional digits and an offset.
ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?:T\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?(?:[+-]\d\d:\d\d)?)?\z"
# Collection and load runs are identified by their UTC start time.
RUN_ID_FORMAT = "%Y%m%dT%H%M%S"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def time_text(text: Column | str, zone: str = "UTC") -> Column:
    """Parse an ISO 8601 string as a timestamp. Returns null for other formats and invalid dates.

    Strings without an offset are interpreted as local time in ``zone``.
    """
    text = as_column(text)
    length = F.length(text)
    # Spark resolves the zone for every row, so only append it when it differs from the session time zone.
    zone_suffix = F.when(F.current_timezone().isin(zone, f"Etc/{zone}"), "").otherwise(
        zone
    )
    # Spark only parses a zone or offset after the seconds field, so pad shorter formats first.
    padded = (
        F.when(length == 10, F.concat(text, F.lit("T00:00:00"), zone_suffix))
        .when(length == 16, F.concat(text, F.lit(":00"), zone_suffix))
        .when(F.substring(text, 17, 1) != ":", F.overlay(text, F.lit(":00"), 17, 0))
        .when(F.substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(F.concat(text, zone_suffix))
    )
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), padded.try_cast("timestamp"))


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def is_before(timestamp: Column | str, cutoff: datetime) -> Column:
    """Return true if the timestamp is before ``cutoff``, and false otherwise, including for null."""
    return F.coalesce(as_column(timestamp) < F.lit(cutoff), F.lit(False))


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def format_run_id(start_time: datetime) -> str:
    """Format a start time as a run ID, such as ``20260701T030000``."""
    return start_time.astimezone(timezone.utc).strftime(RUN_ID_FORMAT)
