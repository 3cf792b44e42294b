"""Helpers for event time, effective time and ingestion time."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, pmod, to_date, unix_micros

from lakeconform.declarations import Dimension, EventFeed
from lakeconform.functions.parsing import parse_iso_timestamp


def event_date(feed: EventFeed) -> Column:
    """Return the date an event occurred, regardless of when it arrived."""
    return to_date(feed.event_time)


def effective_time(dimension: Dimension) -> Column:
    """Return the timestamp at which a record's attributes take effect."""
    return coalesce(*dimension.effective_time).cast("timestamp")


def resolve_ingestion_time(ingested_at: str, snapshot_date: str) -> Column:
    """Parse ``ingested_at`` as an ISO timestamp, defaulting to midnight on ``snapshot_date`` when it is null.

    Both arguments are SQL expression strings. An unparseable value returns null. The default does not use the
    current time, so re-ingesting a drop is idempotent.
    """
    return expr(
        f"if({ingested_at} IS NULL, timestamp({snapshot_date}), {parse_iso_timestamp(ingested_at)})"
    )


def time_bucket_start(timestamp: Column | str, width: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the fixed-width time bucket containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(width // timedelta(microseconds=1)))


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
