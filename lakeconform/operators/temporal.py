"""Point-in-time lookups.

A *timeline* has one row per key and ``since``; the row's other columns are valid from then until the key's next row.
Events are matched to a timeline by unioning and sorting the two, so the cost grows with the sum of a key's events
and versions rather than their product, as it would in a range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from lakeconform.operators.skew import SALT, SLICE, SaltPlan, salted_join, with_slice
from lakeconform.runtime import materialize, union_all

SINCE = "since"

_NON_EMPTY_INTERVAL = "valid_to IS NULL OR valid_to > valid_from"
# Time buckets are aligned and 2**level microseconds wide. Open-ended intervals run to the end of the top-level bucket.
_MAX_LEVEL = 62


def as_of_join(
    events: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    keys_are_short: bool = True,
) -> DataFrame:
    """Join distinct ``events`` to the values in effect for their key at ``time_col``, or nulls if there are none yet.

    Keys with many events are salted, and their timeline is replicated to each salt bucket. If a key's timeline may
    itself be too large for one task, pass ``keys_are_short=False`` to range-partition both inputs together.
    """
    value_cols = [name for name in timeline.columns if name not in (*keys, SINCE)]
    changes = timeline.select(
        *keys, col(SINCE).alias(time_col), struct(*value_cols).alias("_state")
    )
    if keys_are_short:
        salt_plan = SaltPlan(events, keys)
        matched = _forward_fill_state(
            _union_events_and_changes(salt_plan.spread(), salt_plan.replicate(changes)),
            [*keys, SALT],
            time_col,
        )
    else:
        order = [*keys, time_col, "_is_event", xxhash64(*events.columns)]
        sliced = materialize(
            with_slice(_union_events_and_changes(events, changes), *order), "slices"
        )
        matched = _forward_fill_state(
            union_all([sliced, _initial_slice_states(sliced, keys, time_col)]),
            [*keys, SLICE],
            time_col,
        )
    return matched.select(*events.columns, "_state.*")


def _union_events_and_changes(events: DataFrame, changes: DataFrame) -> DataFrame:
    return union_all([events.withColumn("_is_event", lit(True)), changes])


def _forward_fill_state(
    combined: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Fill each event's ``_state`` from the latest change at or before it. Changes with a null time sort first."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = combined.withColumn(
        "_state", last("_state", ignorenulls=True).over(window)
    )
    return filled.filter("_is_event").drop("_is_event")


def _initial_slice_states(
    sliced: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest state from earlier slices for each key and slice that has events."""
    final_states = (
        sliced.filter(isnull("_is_event"))
        .groupBy(*keys, SLICE)
        .agg(max_by("_state", time_col).alias("_state"))
    )
    event_slices = sliced.filter("_is_event").select(*keys, SLICE).distinct()
    initial_states = _forward_fill_state(
        _union_events_and_changes(
            event_slices, final_states.withColumn(SLICE, col(SLICE) + 1)
        ),
        keys,
        SLICE,
    )
    return initial_states.filter(isnotnull("_state"))


def history_to_timeline(
    history: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Convert a valid SCD Type 2 history (contiguous intervals, the last one open-ended) to a timeline."""
    return history.filter(_NON_EMPTY_INTERVAL).select(
        *keys, col("valid_from").alias(SINCE), *value_cols
    )


def build_resolved_timeline(
    versions: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build a timeline from versions that may have overlaps, duplicates or gaps.

    Where versions overlap, the latest start takes precedence, with ties broken by the smallest ``value_cols``.
    All values are null during a gap.
    """
    start = unix_micros("valid_from")
    spans = versions.filter(_NON_EMPTY_INTERVAL).select(
        *keys,
        start.alias("_start"),
        unix_micros("valid_to").alias("_end"),
        struct((-start).alias("_recency"), *value_cols).alias("_claim"),
    )
    # A span that starts at a boundary takes precedence there, so only end times with no matching start need a lookup.
    boundaries = (
        spans.select(
            *keys, expr("stack(2, _start, _claim, _end, NULL) AS (_at, _claim)")
        )
        .filter(isnotnull("_at"))
        .groupBy(*keys, "_at")
        .agg(F.min("_claim").alias("_claim"))
    )
    unmatched_ends = boundaries.filter(isnull("_claim")).drop("_claim")
    affected = salted_join(
        spans.distinct(), unmatched_ends.select(*keys).distinct(), keys, "left_semi"
    )
    changes = boundaries.filter(isnotnull("_claim")).unionByName(
        _resolve_covering_spans(unmatched_ends, affected, keys)
    )
    return changes.select(
        *keys,
        timestamp_micros("_at").alias(SINCE),
        *(f"_claim.{name}" for name in value_cols),
    )


def _resolve_covering_spans(
    timestamps: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum ``_claim`` among the spans covering each timestamp, without a range join.

    As in a segment tree, each span is decomposed into aligned buckets, at most two per level, and each timestamp
    falls in one bucket per level. A span covers a timestamp if and only if they share a bucket.
    """
    level = explode(sequence(lit(0), lit(_MAX_LEVEL)))
    bucket_keys = [*keys, "_level", "_cell"]
    buckets = (
        spans.withColumn("_level", level)
        .withColumn("_low", expr("-shiftright(-_start, _level)"))
        .withColumn(
            "_high", expr(f"shiftright(coalesce(_end, {2**_MAX_LEVEL}), _level)")
        )
        .filter("_low < _high")
        .withColumn(
            "_cell",
            expr(
                "stack(2, if(_low % 2 != 0, _low, NULL), if(_high % 2 != 0, _high - 1, NULL))"
            ),
        )
        .filter(isnotnull("_cell"))
        .groupBy(*bucket_keys)
        .agg(F.min("_claim").alias("_claim"))
    )
    probes = timestamps.withColumn("_level", level).withColumn(
        "_cell", expr("shiftright(_at, _level)")
    )
    return (
        salted_join(probes, buckets, bucket_keys, "left")
        .groupBy(*keys, "_at")
        .agg(F.min("_claim").alias("_claim"))
    )
