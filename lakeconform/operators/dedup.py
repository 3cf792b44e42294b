"""Deduplicate rows by key.

Duplicates are removed map-side before the shuffle, so even a hot key that makes up a third of the input shuffles
only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeconform.declarations import (
    EFFECTIVE_AT,
    EVENT_DATE,
    SNAPSHOT_DATE,
    Dimension,
    EventFeed,
    SortKey,
    smallest,
)
from lakeconform.functions.clocks import effective_time, event_date
from lakeconform.functions.ordering import build_sort_struct, sort_columns


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    **aggregates: Column,
) -> DataFrame:
    """Return the top-ranked row's ``order_by`` columns per key, plus ``aggregates`` over all of the key's rows."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    grouped_df = df.groupBy(*keys).agg(
        F.min(build_sort_struct(df.schema, order_by)).alias("_winner"), *agg_exprs
    )
    return grouped_df.select(
        *keys, *(f"_winner.{sort_key.column}" for sort_key in order_by), *aggregates
    )


def with_event_date(events_df: DataFrame, feed: EventFeed) -> DataFrame:
    """Add ``event_date`` after the declared fields. Late-arriving events keep their arrival ``snapshot_date``."""
    extra_cols = [
        name
        for name in events_df.columns
        if name not in (*feed.field_names, EVENT_DATE)
    ]
    return events_df.select(
        *feed.field_names, event_date(feed).alias(EVENT_DATE), *extra_cols
    )


def cross_snapshot_order(feed: EventFeed) -> tuple[SortKey, ...]:
    """Return the sort order for deduplicating across snapshots, with ties going to the earliest snapshot."""
    return (*feed.winner_order, smallest(SNAPSHOT_DATE))


def deduplicate_events_per_snapshot(valid_df: DataFrame, feed: EventFeed) -> DataFrame:
    """Build silver events: one row per key and snapshot, with ``event_date``. Cross-snapshot duplicates are kept."""
    return with_event_date(
        keep_first(
            valid_df, [*feed.key, SNAPSHOT_DATE], sort_columns(feed.winner_order)
        ),
        feed,
    )


def deduplicate_events(valid_df: DataFrame, feed: EventFeed) -> DataFrame:
    """Deduplicate events by key across all snapshots and add ``event_date``."""
    return with_event_date(
        keep_first(valid_df, feed.key, sort_columns(cross_snapshot_order(feed))), feed
    )


def clean_extracts(valid_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``effective_at`` and deduplicate dimension records within each snapshot.

    Keeps the latest record per key for a full extract, and one record per version for a change log.
    """
    keys = [*dimension.key, SNAPSHOT_DATE]
    if not dimension.full_extract:
        keys += [EFFECTIVE_AT, *dimension.version_order]
    timestamped_df = valid_df.withColumn(EFFECTIVE_AT, effective_time(dimension))
    return keep_first(timestamped_df, keys, sort_columns(dimension.winner_order))
