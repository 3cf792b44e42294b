"""Forecast final play counts for recent event dates, accounting for late-arriving data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
)

from lakeconform.declarations import EVENT_DATE, SNAPSHOT_DATE
from lakeconform.feeds import PLAYS
from lakeconform.functions.aggregates import sum_where
from lakeconform.functions.clocks import event_date
from lakeconform.functions.ordering import sort_columns
from lakeconform.operators.dedup import keep_first


def estimate_expected_plays(
    valid_df: DataFrame,
    first_snapshot: date | None,
    last_snapshot: date | None,
    horizon: int = 3,
) -> DataFrame:
    """Return the plays observed so far and expected at the horizon for each event date under ``horizon`` days old.

    The share of plays that arrives within one day, two days and so on is estimated from mature dates, meaning
    those observed for the full horizon. Each play is counted in the first snapshot that contains it.
    """
    start_date = lit(first_snapshot).cast("date")
    end_date = lit(last_snapshot).cast("date")
    day = col("day")
    arrival_lag = col("age")
    current_age = col("age_now")
    arrivals_df = (
        keep_first(
            valid_df, PLAYS.key, [SNAPSHOT_DATE, *sort_columns(PLAYS.winner_order)]
        )
        .groupBy(
            event_date(PLAYS).alias("day"),
            datediff(SNAPSHOT_DATE, event_date(PLAYS)).alias("age"),
        )
        .agg(count("*").alias("plays"))
        .withColumn("age_now", explode(sequence(lit(0), lit(horizon - 1))))
        .withColumn(EVENT_DATE, date_sub(end_date, current_age))
    )
    is_mature = day.between(start_date, date_sub(end_date, horizon)) & (
        arrival_lag <= horizon
    )
    completeness = try_divide(
        sum_where(is_mature & (arrival_lag <= current_age), "plays"),
        sum_where(is_mature, "plays"),
    )
    return (
        arrivals_df.groupBy(EVENT_DATE)
        .agg(
            sum_where(day == col(EVENT_DATE), "plays").alias("seen_plays"),
            completeness.alias("completeness"),
        )
        .filter(col("seen_plays") > 0)
        .withColumn("expected_plays", try_divide("seen_plays", "completeness"))
    )
