"""Group each key's events into sessions, starting a new session after inactivity longer than ``gap``.

Events in the same time bucket of width ``gap`` always belong to the same session. A key of any size can therefore be
pre-aggregated by bucket before the shuffle, so one task only has to process a few dozen buckets per day for that key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_micros, when

from lakeconform.functions.clocks import time_bucket_start
from lakeconform.operators.skew import SaltPlan, salted_join


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Return one row per session, with ``first_<time_col>``, ``last_<time_col>`` and any aggregate ``measures``.

    Non-skewed keys need one shuffle. Skewed keys are sessionized by time bucket, then joined back to their events.
    """

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "_session").agg(
            F.max(time_col).alias(f"last_{time_col}"), *measures
        )

    salt_plan = SaltPlan(events, keys)
    non_skewed = _with_session(salt_plan.ordinary_rows(), keys, time_col, time_col, gap)
    skewed = salt_plan.crowded_rows().withColumn(
        "_cell", time_bucket_start(time_col, gap)
    )
    buckets = _sessionize_time_buckets(skewed, keys, time_col, gap).select(
        *keys, "_cell", "_session"
    )
    sessions = summarize(non_skewed).unionByName(
        summarize(salted_join(skewed, buckets, [*keys, "_cell"]))
    )
    return sessions.withColumnRenamed("_session", f"first_{time_col}")


def sessionize_with_sums(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *sum_cols: str,
) -> DataFrame:
    """Like ``sessionize``, but for sums only. Sums roll up from time buckets, avoiding the join back to the events."""
    sums = [F.sum(name).alias(name) for name in sum_cols]
    buckets = _sessionize_time_buckets(
        events.withColumn("_cell", time_bucket_start(time_col, gap)),
        keys,
        time_col,
        gap,
        *sums,
    )
    sessions = buckets.groupBy(*keys, "_session").agg(
        F.max("_last").alias(f"last_{time_col}"), *sums
    )
    return sessions.withColumnRenamed("_session", f"first_{time_col}")


def _sessionize_time_buckets(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta, *sums: Column
) -> DataFrame:
    buckets = events.groupBy(*keys, "_cell").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *sums
    )
    return _with_session(buckets, keys, "_first", "_last", gap)


def _with_session(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Add ``_session``, the session start timestamp, to non-overlapping time spans."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    idle_micros = unix_micros(start_col) - unix_micros(lag(end_col).over(window))
    is_new_session = idle_micros.isNull() | (
        idle_micros > gap // timedelta(microseconds=1)
    )
    with_starts = spans.withColumn("_session", when(is_new_session, col(start_col)))
    return with_starts.withColumn("_session", F.max("_session").over(window))
