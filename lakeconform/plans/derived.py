"""Derived tables maintained alongside Silver for consumers that need a different grain or partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from lakeconform.declarations import (
    EFFECTIVE_AT,
    EVENT_DATE,
    SNAPSHOT_DATE,
    Dimension,
    EventFeed,
    SortKey,
    largest,
    smallest,
)
from lakeconform.functions.ordering import sort_columns
from lakeconform.operators.dedup import (
    keep_first,
    cross_snapshot_order,
    deduplicate_with_aggregates,
)
from lakeconform.runtime import passing_tables
from lakeconform.sources.dated import DatedTable, filter_by_snapshot_dates
from lakeconform.sources.upserts import UpsertTable


def create_deduplicated_table(
    spark: SparkSession,
    path: str,
    schema: str,
    keys: Sequence[str],
    order: Sequence[SortKey],
) -> UpsertTable:
    """Create an upsert table that keeps the first row per key by ``order``, regardless of batch arrival order."""
    return UpsertTable(
        spark, path, schema, keys, lambda df: keep_first(df, keys, sort_columns(order))
    )


def create_latest_events_table(
    spark: SparkSession, path: str, feed: EventFeed
) -> UpsertTable:
    """Create a table with one row per event across all snapshots. Upserts expect valid rows with ``event_date``."""
    return create_deduplicated_table(
        spark, path, feed.silver_schema, feed.key, cross_snapshot_order(feed)
    )


class CurrentState:
    """The latest record for each entity, with the first and last snapshot dates on which the entity was seen.

    A stale record never overwrites a newer one, so snapshots may be applied in any order and more than once.
    """

    def __init__(self, spark: SparkSession, path: str, dimension: Dimension) -> None:
        recency_cols = [EFFECTIVE_AT, *dimension.version_order, SNAPSHOT_DATE]
        tiebreaker_cols = [
            name
            for name in (*dimension.tracked, *dimension.carried)
            if name not in recency_cols
        ]
        order = [*map(largest, recency_cols), *map(smallest, tiebreaker_cols)]

        def merge(df: DataFrame) -> DataFrame:
            return deduplicate_with_aggregates(
                df,
                dimension.key,
                order,
                first_seen=F.min("first_seen"),
                last_seen=F.max("last_seen"),
            )

        schema = (
            f"{dimension.typed_schema(*dimension.version_fields)}, {EFFECTIVE_AT} timestamp, "
            f"first_seen date, last_seen date, {SNAPSHOT_DATE} date"
        )
        self._table = UpsertTable(spark, path, schema, dimension.key, merge)

    def apply(self, extracts: DataFrame) -> None:
        """Upsert the cleaned extracts from one or more snapshots."""
        snapshot_date = col(SNAPSHOT_DATE)
        self._table.upsert(
            extracts.withColumns(
                {"first_seen": snapshot_date, "last_seen": snapshot_date}
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(SNAPSHOT_DATE)


def rewrite_by_event_date(
    silver: DataFrame, path: str, snapshot_dates: Sequence[date] | None = None
) -> DataFrame:
    """Maintain and return a copy of Silver at ``path``, partitioned by ``event_date``.

    Pass the ``snapshot_dates`` loaded since the last run to rewrite only the event dates that those snapshots contain
    or previously contained. Small partitions are compacted into one file and large ones are split, regardless of how
    many snapshots contributed to them.
    """
    target = DatedTable(
        silver.sparkSession, path, silver.schema.toNullable().toDDL(), by=EVENT_DATE
    )
    previous_dates = (
        filter_by_snapshot_dates(target.read(), snapshot_dates)
        .select(EVENT_DATE)
        .distinct()
    )
    with passing_tables(silver.sparkSession) as materialize:
        emptied_dates = materialize(previous_dates.subtract(silver.select(EVENT_DATE)))
        if snapshot_dates is not None:
            # Small enough to broadcast: at most one row per calendar day.
            affected_dates = materialize(
                previous_dates.union(
                    filter_by_snapshot_dates(silver, snapshot_dates).select(EVENT_DATE)
                ).distinct()
            )
            silver = silver.join(broadcast(affected_dates), EVENT_DATE, "left_semi")
        target.overwrite(silver, regroup=True)
        # Cast to string because an event date may be outside the year range that Python supports.
        for (day,) in emptied_dates.select(
            col(EVENT_DATE).cast("string")
        ).toLocalIterator():
            target.write_empty(day)
    return target.read()
