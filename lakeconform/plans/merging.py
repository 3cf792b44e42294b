"""Merge any number of drops into a dimension history in date order, so the result can be published once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate, batched
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakeconform.declarations import SNAPSHOT_DATE, Dimension
from lakeconform.operators.history import has_no_long_keys, long_keys, merge_history
from lakeconform.operators.replay import MAX_DROPS_ON_LONG_HISTORY, SnapshotReplay
from lakeconform.runtime import materialize
from lakeconform.sources.dated import filter_by_snapshot_dates


class MergeResult(NamedTuple):
    history: DataFrame
    # Returns the version count after each drop. Counts are collected while ``history`` is written, so write it first.
    sizes: Callable[[], list[int]]


def merge_drops(
    extracts_df: DataFrame,
    stored: DataFrame | None,
    dimension: Dimension,
    dates: Sequence[date],
) -> MergeResult:
    """Merge cleaned extracts for one or more ascending ``dates``. The result is equivalent to one merge per day.

    Full extracts are merged per key in a single pass. Only change logs and keys with very long histories need
    multiple passes, with intermediate results materialized to scratch storage.
    """
    if not dimension.full_extract:
        return _merge_in_passes(
            extracts_df, stored, dimension, [[day] for day in dates]
        )
    if stored is None or has_no_long_keys(stored, dimension):
        return _in_one_pass(extracts_df, stored, dimension, dates, keys_are_short=True)

    skewed_keys_df = materialize(long_keys(stored, dimension), "long-keys")
    key_columns = list(dimension.key)
    regular_inputs, skewed_inputs = (
        [df.join(skewed_keys_df, key_columns, how) for df in (extracts_df, stored)]
        for how in ("anti", "semi")
    )
    # Merge the first drop separately. This repairs an inconsistent history enough to allow partial replay.
    date_batches = [dates[:1], *batched(dates[1:], MAX_DROPS_ON_LONG_HISTORY)]
    regular_result = _in_one_pass(
        *regular_inputs, dimension, dates, keys_are_short=True
    )
    skewed_result = _merge_in_passes(*skewed_inputs, dimension, date_batches)
    return MergeResult(
        regular_result.history.unionByName(skewed_result.history),
        lambda: list(map(add, regular_result.sizes(), skewed_result.sizes())),
    )


def _merge_in_passes(
    extracts_df: DataFrame,
    stored: DataFrame | None,
    dimension: Dimension,
    date_batches: Sequence[Sequence[date]],
) -> MergeResult:
    prior_counts, result = [], None
    for dates in date_batches:
        if result:
            stored = materialize(result.history, "history")
            prior_counts += result.sizes()
        batch_df = filter_by_snapshot_dates(extracts_df, dates)
        input_dfs = (df for df in (stored, batch_df) if df is not None)
        keys_are_short = not dimension.full_extract and all(
            has_no_long_keys(df, dimension) for df in input_dfs
        )
        result = _in_one_pass(
            batch_df, stored, dimension, dates, keys_are_short=keys_are_short
        )
    return MergeResult(result.history, lambda: prior_counts + result.sizes())


def _in_one_pass(
    extracts_df: DataFrame,
    stored: DataFrame | None,
    dimension: Dimension,
    dates: Sequence[date],
    *,
    keys_are_short: bool,
) -> MergeResult:
    observation = Observation()
    if len(dates) == 1:
        history_df = merge_history(
            extracts_df, stored, dimension, keys_are_short=keys_are_short
        )
        return MergeResult(
            history_df.observe(observation, F.count("*").alias("versions")),
            lambda: [observation.get["versions"]],
        )
    replay = SnapshotReplay(
        extracts_df, stored, dimension, dates, keys_are_short=keys_are_short
    )
    if keys_are_short:
        return MergeResult(
            replay.history(observation),
            lambda: list(accumulate(observation.get[str(day)] or 0 for day in dates)),
        )
    version_counts_df = replay.effects().orderBy(SNAPSHOT_DATE).select("versions_after")
    return MergeResult(
        replay.history(), lambda: [count for (count,) in version_counts_df.collect()]
    )
