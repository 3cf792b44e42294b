"""Declarative ingestion of raw daily drops into typed, deduplicated Parquet tables with change history."""

from lakeconform.declarations import (
    Dimension,
    EventFeed,
    Field,
    Measure,
    Rule,
    largest,
    smallest,
)
from lakeconform.plans.inspection import register_views
from lakeconform.plans.loads import DimensionLoad, EventLoad, ingest, open_load
from lakeconform.runtime import build_session, use_utc

__all__ = [
    "Dimension",
    "DimensionLoad",
    "EventFeed",
    "EventLoad",
    "Field",
    "Measure",
    "Rule",
    "build_session",
    "ingest",
    "largest",
    "open_load",
    "register_views",
    "smallest",
    "use_utc",
]
