"""Apply multiple full extracts to an SCD Type 2 history in one pass, equivalent to merging them day by day.

A daily merge discards unchanged rows, so the result depends on snapshot order and a single window over all
snapshots would produce a different history. Merging day by day, however, rewrites the whole table once per snapshot.
This module instead folds each key's snapshots in date order after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    map_concat,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lakeconform.declarations import SNAPSHOT_DATE, Dimension
from lakeconform.functions.aggregates import sum_where
from lakeconform.operators.dedup import top_n_per_key
from lakeconform.operators.history import (
    drop_unchanged,
    repair_history,
    stored_precedence,
    build_version_candidates,
)
from lakeconform.operators.skew import salted_join
from lakeconform.runtime import materialize

# This many snapshots can affect about 10,000 versions per key, regardless of the length of its history.
MAX_DROPS_ON_LONG_HISTORY = 100


class SnapshotReplay:
    """Apply the cleaned ``extracts`` for ``dates`` to the ``stored`` history in date order.

    Each key's versions and its one row per snapshot are collected into an array. To bound the array size when
    ``keys_are_short`` is false (see ``history.has_no_long_keys``), only versions that the snapshots can affect are
    folded. This requires a valid history, as produced by any merge, and at most ``MAX_DROPS_ON_LONG_HISTORY`` dates.
    """

    def __init__(
        self,
        extracts: DataFrame,
        stored: DataFrame | None,
        dimension: Dimension,
        dates: Sequence[date],
        *,
        keys_are_short: bool = True,
    ) -> None:
        if not dimension.full_extract:
            raise ValueError(
                f"{dimension.name} is a change log, whose rows per key and drop have no bound"
            )
        self._dimension = dimension
        self._dates = sorted(dates)
        self._first_drop = lit(min(dates, default=None)).cast("date")
        self._out_of_reach = None
        if stored is not None and not keys_are_short:
            stored, self._out_of_reach = _split_affected_versions(
                stored, extracts, dimension, len(dates)
            )

        is_stored = isnull(SNAPSHOT_DATE)
        arrival = struct(SNAPSHOT_DATE, "_version")
        per_key = (
            _relevant_versions(
                build_version_candidates(extracts, stored, dimension), dimension
            )
            .groupBy(*dimension.key)
            .agg(
                sort_array(collect_list(when(is_stored, col("_version")))).alias(
                    "_stored"
                ),
                sort_array(collect_list(when(~is_stored, arrival))).alias("_arrivals"),
            )
        )
        # The first merge also removes unchanged stored versions for keys that are missing from its snapshot.
        in_first_snapshot = get("_arrivals", 0)[SNAPSHOT_DATE] == self._first_drop
        initial = when(in_first_snapshot, col("_stored")).otherwise(
            _drop_unchanged_versions(col("_stored"))
        )
        self._keys = per_key.withColumn("_opening", initial)

    def history(self, growth: Observation | None = None) -> DataFrame:
        """Return the history after the last snapshot is applied.

        ``growth`` observes the number of versions added per date. Stored versions count towards the first date.
        """
        dimension = self._dimension
        initial = struct(
            col("_opening").alias("_versions"),
            create_map().cast("map<date, int>").alias("_growth"),
        )
        fold = inline(array(aggregate("_arrivals", initial, _merge_and_count)))
        per_key = self._keys.select(
            *dimension.key, size("_opening").alias("_opened_with"), fold
        )
        if growth:
            added = [
                coalesce(try_element_at("_growth", lit(day)), lit(0))
                for day in self._dates
            ]
            added[0] += col("_opened_with")
            per_key = per_key.observe(
                growth,
                *(
                    F.sum(n).alias(str(day))
                    for n, day in zip(added, self._dates, strict=True)
                ),
            )
        merged = per_key.select(
            *dimension.key, inline(_with_end_times(col("_versions")))
        ).select(
            *dimension.key,
            "_version._state.*",
            *(f"_version.{name}" for name in dimension.carried),
            "_version._position.valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
        if self._out_of_reach is None:
            return merged
        return repair_history(merged.unionByName(self._out_of_reach), dimension)

    def effects(self) -> DataFrame:
        """Return ``new_keys``, ``changed_keys`` and the resulting history size (``versions_after``) per snapshot.

        A key counts as changed if the snapshot alters the start time or tracked attributes of any of its versions.
        """
        initial_step = _step_struct(self._first_drop, lit("stored"), size("_opening"))
        initial = struct(
            col("_opening").alias("versions"), array(initial_step).alias("steps")
        )
        steps = self._keys.select(
            inline(aggregate("_arrivals", initial, _merge_and_record)["steps"])
        )
        if self._out_of_reach is not None:
            unaffected_step = _step_struct(self._first_drop, lit("stored"), lit(1))
            steps = steps.unionByName(
                self._out_of_reach.select(inline(array(unaffected_step)))
            )
        steps_to_date = (
            steps.groupBy("applied_on", "outcome")
            .agg(count("*").alias("keys"), F.sum("growth").alias("growth"))
            .withColumn(SNAPSHOT_DATE, explode(lit(self._dates).cast("array<date>")))
            .filter(col(SNAPSHOT_DATE) >= col("applied_on"))
        )

        def count_keys(outcome: str) -> Column:
            is_match = (col("applied_on") == col(SNAPSHOT_DATE)) & (
                col("outcome") == outcome
            )
            return sum_where(is_match, "keys").alias(f"{outcome}_keys")

        return steps_to_date.groupBy(SNAPSHOT_DATE).agg(
            count_keys("new"),
            count_keys("changed"),
            F.sum("growth").alias("versions_after"),
        )


def _split_affected_versions(
    history: DataFrame, extracts: DataFrame, dimension: Dimension, num_snapshots: int
) -> tuple[DataFrame, DataFrame]:
    """Split a valid history into the versions that merging ``extracts`` may remove or compare against, and the rest.

    A key's extract rows divide its timeline into segments. Each row is compared with the preceding version, may
    replace a version at the same position, and removes at most the following one. Only the first few versions and
    the final state of each segment are therefore needed.
    """
    if num_snapshots > MAX_DROPS_ON_LONG_HISTORY:
        raise ValueError(
            f"replay at most {MAX_DROPS_ON_LONG_HISTORY} drops at a time on a long history"
        )
    position = struct(*dimension.version_position)
    segment_keys = [*dimension.key, "_stretch"]
    incoming_by_key = build_version_candidates(extracts, None, dimension).groupBy(
        *dimension.key
    )
    boundaries = incoming_by_key.agg(collect_set(position).alias("_cuts"))
    segment_id = size(F.filter("_cuts", lambda boundary: boundary <= position))
    segmented = salted_join(history, boundaries, dimension.key).select(
        *history.columns, segment_id.alias("_stretch")
    )
    earliest = top_n_per_key(
        segmented, segment_keys, [position], num_snapshots + 2, "_rank"
    )
    latest = top_n_per_key(segmented, segment_keys, [position.desc()], 1, "_rank")
    affected = materialize(
        drop_unchanged(
            earliest.unionByName(latest).select(*history.columns), dimension
        ),
        "within-reach",
    )

    version_key = struct(*dimension.key, *dimension.version_position)
    return affected, history.join(
        affected.select(version_key.alias("_near")),
        version_key == col("_near"),
        "left_anti",
    )


def _relevant_versions(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the candidates that can change the history, each packed into a ``_version`` struct.

    Stored rows at the same position are deduplicated. An extract row identical to the key's previous one is a
    no-op and is filtered out, which removes most rows of a full extract.
    """
    position = struct(*dimension.version_position)
    snapshot_date = col(SNAPSHOT_DATE)
    version = struct(
        position.alias("_position"),
        struct(*dimension.tracked).alias("_state"),
        *dimension.carried,
    )
    order = [
        asc_nulls_first(SNAPSHOT_DATE),
        *dimension.version_position,
        *stored_precedence(dimension),
    ]
    window = Window.partitionBy(*dimension.key).orderBy(*order)
    is_stored_duplicate = snapshot_date.isNull() & position.eqNullSafe(
        col("_previous._position")
    )
    is_unchanged = isnotnull("_previous_drop") & (col("_version") == col("_previous"))
    return (
        candidates.withColumn("_version", version)
        .withColumns(
            {
                "_previous": lag("_version").over(window),
                "_previous_drop": lag(snapshot_date).over(window),
            }
        )
        .filter(~is_stored_duplicate & ~is_unchanged)
    )


def _merge(versions: Column, arrival: Column) -> Column:
    """Merge one snapshot's row into a key's array of versions."""
    incoming = arrival["_version"]
    retained = F.filter(
        versions, lambda version: version["_position"] != incoming["_position"]
    )
    return _let(sort_array(array_append(retained, incoming)), _drop_unchanged_versions)


def _merge_and_count(so_far: Column, arrival: Column) -> Column:
    def count_added(after: Column) -> Column:
        added = create_map(
            arrival[SNAPSHOT_DATE], size(after) - size(so_far["_versions"])
        )
        return struct(
            after.alias("_versions"),
            map_concat(so_far["_growth"], added).alias("_growth"),
        )

    return _let(_merge(so_far["_versions"], arrival), count_added)


def _merge_and_record(so_far: Column, arrival: Column) -> Column:
    before = so_far["versions"]

    def record_step(after: Column) -> Column:
        outcome = when(size(before) == 0, "new").when(
            _dated_states(before) != _dated_states(after), "changed"
        )
        step = _step_struct(
            arrival[SNAPSHOT_DATE],
            outcome.otherwise("unchanged"),
            size(after) - size(before),
        )
        return struct(
            after.alias("versions"), array_append(so_far["steps"], step).alias("steps")
        )

    return _let(_merge(before, arrival), record_step)


def _step_struct(day: Column, outcome: Column, growth: Column) -> Column:
    return struct(
        day.alias("applied_on"), outcome.alias("outcome"), growth.alias("growth")
    )


def _drop_unchanged_versions(versions: Column) -> Column:
    return F.filter(
        versions,
        lambda version, i: ~version["_state"].eqNullSafe(
            get(versions, i - 1)["_state"]
        ),
    )


def _with_end_times(versions: Column) -> Column:
    def add_valid_to(version: Column, i: Column) -> Column:
        return struct(
            version.alias("_version"),
            get(versions, i + 1)["_position"]["valid_from"].alias("valid_to"),
        )

    return transform(versions, add_valid_to)


def _dated_states(versions: Column) -> Column:
    states = transform(
        versions,
        lambda version: struct(version["_position"]["valid_from"], version["_state"]),
    )
    return sort_array(array_distinct(states))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), body)[0]
