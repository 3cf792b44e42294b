"""Listening activity and user engagement reports. Daily metrics use the event date, not the arrival date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
)

from lakeconform.declarations import EVENT_DATE, SNAPSHOT_DATE
from lakeconform.operators.dedup import top_n_per_key
from lakeconform.operators.sessions import sessionize

SESSION_GAP = timedelta(minutes=30)
WEEK_DAYS = 7


def play_totals() -> tuple[Column, Column]:
    return count("*").alias("plays"), F.sum("ms_played").alias("total_ms")


def listener_count() -> Column:
    return count_distinct("user_id").alias("listeners")


def daily_totals(silver_df: DataFrame) -> DataFrame:
    """Aggregate plays, listening time, distinct listeners and late-arriving plays per event date."""
    late_plays = count_if(col(EVENT_DATE) < col(SNAPSHOT_DATE)).alias("late_plays")
    return silver_df.groupBy(EVENT_DATE).agg(
        *play_totals(), listener_count(), late_plays
    )


def arrival_profile(silver_df: DataFrame) -> DataFrame:
    """Break down each drop by event date, with the arrival delay and the share of the drop's plays."""
    recorded_late = count_if(to_date("created_at") > col(EVENT_DATE)).alias(
        "recorded_late"
    )
    return (
        silver_df.groupBy(
            SNAPSHOT_DATE,
            EVENT_DATE,
            datediff(SNAPSHOT_DATE, EVENT_DATE).alias("days_late"),
        )
        .agg(*play_totals(), recorded_late)
        .withColumn(
            "share",
            col("plays") / F.sum("plays").over(Window.partitionBy(SNAPSHOT_DATE)),
        )
    )


def sessionize_plays(plays_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's plays into sessions across devices. A pause of exactly ``gap`` does not start a new session."""
    events_df = plays_df.select(
        "play_id", "user_id", "played_at", "ms_played", "device_id"
    )
    device_count = count_distinct("device_id").alias("devices")
    return sessionize(
        events_df, ["user_id"], "played_at", gap, *play_totals(), device_count
    )


def daily_top_content(plays_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most played items per day. Ties are broken by higher listening time, then by lower ID."""
    content_totals_df = plays_df.groupBy(EVENT_DATE, "content_id").agg(
        *play_totals(), listener_count()
    )
    ranked_df = top_n_per_key(
        content_totals_df,
        [EVENT_DATE],
        [desc("plays"), desc("total_ms"), "content_id"],
        top_n,
        "chart_position",
    )
    return ranked_df.select(
        EVENT_DATE, "chart_position", "content_id", "plays", "total_ms", "listeners"
    )


def active_users(plays_df: DataFrame) -> DataFrame:
    """Return exact daily active, rolling 7-day active and first-time user counts for each day with plays.

    Each active day is exploded into the seven days starting on it, stopping before the user's next active day. A user
    therefore appears at most once per day, which avoids a distinct count over overlapping windows.
    """
    user_window = Window.partitionBy("user_id").orderBy(EVENT_DATE)
    days_covered = least(
        datediff(lead(EVENT_DATE).over(user_window), EVENT_DATE), lit(WEEK_DAYS)
    )
    exploded_df = (
        plays_df.select("user_id", EVENT_DATE)
        .distinct()
        .withColumns(
            {
                "days": days_covered,
                "is_first": lag(EVENT_DATE).over(user_window).isNull(),
            }
        )
        .withColumn("days_since", explode(sequence(lit(0), col("days") - 1)))
    )
    is_active = col("days_since") == 0
    counts_df = exploded_df.groupBy(
        date_add(EVENT_DATE, "days_since").alias(EVENT_DATE)
    ).agg(
        count_if(is_active).alias("daily_users"),
        count("*").alias("weekly_users"),
        count_if(is_active & col("is_first")).alias("first_time_users"),
    )
    return counts_df.filter(col("daily_users") > 0)


def cohort_retention(plays_df: DataFrame, extracts_df: DataFrame) -> DataFrame:
    """Return the share of each daily signup cohort that was active on the signup date and on each later day."""
    signups_df = extracts_df.groupBy("user_id").agg(
        to_date(F.min("created_at")).alias("signup_date")
    )
    cohorts_df = signups_df.groupBy("signup_date").agg(count("*").alias("cohort_users"))
    active_users_df = (
        plays_df.select("user_id", EVENT_DATE)
        .distinct()
        .join(signups_df, "user_id")
        .groupBy("signup_date", datediff(EVENT_DATE, "signup_date").alias("day_number"))
        .agg(count("*").alias("active_users"))
        .filter(col("day_number") >= 0)
    )
    return active_users_df.join(cohorts_df, "signup_date").selectExpr(
        "signup_date",
        "day_number",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )
