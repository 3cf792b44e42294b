"""Type-2 history: one row per version of a key, in force from ``valid_from`` up to but excluding ``valid_to``.

Versions follow source time, not load order. Only a change in a tracked attribute opens one, and no key is ever
deleted: one that a later drop omits or rejects keeps its current version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lakeconform.declarations import EFFECTIVE_AT, SNAPSHOT_DATE, Dimension
from lakeconform.operators.dedup import keep_first
from lakeconform.operators.skew import SLICE, with_slice

# A key with more versions than this is not left to one task.
SHORT_HISTORY_VERSIONS = 10_000


def build_version_candidates(
    extracts: DataFrame, stored: DataFrame | None, dimension: Dimension
) -> DataFrame:
    """Clean extract rows as possible versions, together with the stored versions.

    ``snapshot_date`` is null for a stored version. Its old end stays on as ``_stored_until``, only to settle ties.
    """
    incoming = extracts.select(
        *dimension.version_fields,
        col(EFFECTIVE_AT).alias("valid_from"),
        SNAPSHOT_DATE,
        lit(None).cast("timestamp").alias("_stored_until"),
    )
    return (
        incoming
        if stored is None
        else incoming.unionByName(_stored_candidates(stored, dimension))
    )


def resolve_ties(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """One candidate per key and position: the latest drop's, or else the stored one that lasted longest."""
    precedence = [desc(SNAPSHOT_DATE), *stored_precedence(dimension)]
    return keep_first(
        candidates, [*dimension.key, *dimension.version_position], precedence
    )


def stored_precedence(dimension: Dimension) -> list[Column | str]:
    """The order of stored candidates that share a position, as only those of a damaged history do."""
    return [desc_nulls_first("_stored_until"), *dimension.tracked, *dimension.carried]


def drop_unchanged(
    candidates: DataFrame, dimension: Dimension, *within: str
) -> DataFrame:
    """Each key's first candidate, and every one whose tracked attributes differ from its predecessor's."""
    opens = _differs_from_previous(dimension, timeline(dimension, *within))
    return candidates.withColumn("_opens", opens).filter("_opens").drop("_opens")


def close_intervals(
    versions: DataFrame, dimension: Dimension, *within: str
) -> DataFrame:
    """End each version where the next one starts. The last stays open and is the current one."""
    return _as_history(
        versions,
        dimension,
        lead("valid_from").over(timeline(dimension, *within)),
        *within,
    )


def merge_history(
    extracts: DataFrame,
    stored: DataFrame | None,
    dimension: Dimension,
    *,
    keys_are_short: bool = False,
) -> DataFrame:
    """The history after adding clean ``extracts`` to the ``stored`` one, which is ``None`` on a first run.

    Merging the same extracts again changes nothing. Given all drops and no stored history, this rebuilds the
    history independently of load order.

    If ``keys_are_short`` (see ``is_short``), every key's candidates fit one task and a single shuffle does
    everything. That always holds for full extracts alone, which bring one row per key and drop. Otherwise copies
    are removed before the shuffle, and long timelines are cut into slices.
    """
    candidates = build_version_candidates(extracts, stored, dimension)
    if keys_are_short or (dimension.full_extract and stored is None):
        distinct = resolve_ties(candidates.repartition(*dimension.key), dimension)
        return close_intervals(drop_unchanged(distinct, dimension), dimension)
    return _build_history_in_slices(candidates, dimension)


def repair_history(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """A sound history from a damaged one: repeats and equal neighbours go, and all intervals are recomputed."""
    return _build_history_in_slices(_stored_candidates(stored, dimension), dimension)


def long_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """The keys that have too many rows for one task."""
    sizes = versions.groupBy(*dimension.key).agg(count("*").alias("_versions"))
    return sizes.filter(col("_versions") > SHORT_HISTORY_VERSIONS).drop("_versions")


def has_no_long_keys(versions: DataFrame, dimension: Dimension) -> bool:
    """Whether there are no ``long_keys``. Runs a job that shuffles only counts."""
    return long_keys(versions, dimension).isEmpty()


def is_valid_at(instant: Column) -> Column:
    """Whether a history row is the version in force at ``instant``."""
    return (col("valid_from") <= instant) & (
        isnull("valid_to") | (col("valid_to") > instant)
    )


def timeline(dimension: Dimension, *within: str) -> WindowSpec:
    """A key's versions in order."""
    return Window.partitionBy(*dimension.key, *within).orderBy(
        *dimension.version_position
    )


def _stored_candidates(stored: DataFrame, dimension: Dimension) -> DataFrame:
    no_drop = lit(None).cast("date").alias(SNAPSHOT_DATE)
    return stored.select(
        *dimension.version_fields,
        "valid_from",
        no_drop,
        col("valid_to").alias("_stored_until"),
    )


def _differs_from_previous(dimension: Dimension, window: WindowSpec) -> Column:
    state = struct(*dimension.tracked)
    return ~state.eqNullSafe(lag(state).over(window))


def _as_history(
    versions: DataFrame, dimension: Dimension, end: Column, *extra: str
) -> DataFrame:
    closed = versions.select(
        *extra, *dimension.version_fields, "valid_from", end.alias("valid_to")
    )
    return closed.withColumn("is_current", isnull("valid_to"))


def _build_history_in_slices(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a history per key and slice, then join the slices.

    A slice's first version may merely continue the slice before, in which case its second version is the one
    that ends that slice's last. So only these three rows per slice meet by key; all others stay in their slice.
    """
    distinct = with_slice(
        resolve_ties(candidates, dimension), *dimension.key, *dimension.version_position
    )
    slices = close_intervals(
        drop_unchanged(distinct, dimension, SLICE), dimension, SLICE
    )
    at_seam = (col("_position") <= 2) | col("is_current")
    grouped = slices.withColumn(
        "_position", row_number().over(timeline(dimension, SLICE))
    ).withColumn("_inner_slice", when(~at_seam, col(SLICE)))
    seams = timeline(dimension, "_inner_slice")
    opens = (col("_position") > 1) | _differs_from_previous(dimension, seams)
    versions = grouped.withColumn("_opens", opens).filter("_opens")
    return _as_history(
        versions, dimension, coalesce("valid_to", lead("valid_from").over(seams))
    )
