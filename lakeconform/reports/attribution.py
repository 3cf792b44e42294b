"""Point-in-time attribution of plays to user account attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from lakeconform.declarations import (
    EFFECTIVE_AT,
    EVENT_DATE,
    REJECT_REASON,
    SNAPSHOT_DATE,
)
from lakeconform.feeds import PLAYS, USERS
from lakeconform.functions.clocks import effective_time, event_date
from lakeconform.operators.skew import salted_join
from lakeconform.operators.temporal import as_of_join, history_to_timeline
from lakeconform.operators.validation import validate
from lakeconform.reports.listening import listener_count, play_totals
from lakeconform.runtime import union_all

VERSION_COLUMNS = ("country", "plan_tier", "valid_from")
PLAY_COLUMNS = ("play_id", "user_id", "played_at", "ms_played")


def with_user_version(plays_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each play to its user's country and plan as of play time, or nulls if the user had no version yet."""
    timeline_df = history_to_timeline(history_df, USERS.key, VERSION_COLUMNS)
    return as_of_join(
        plays_df.select(*PLAY_COLUMNS), timeline_df, USERS.key, "played_at"
    )


def totals_by_plan_and_country(plays_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate daily listening totals by the user's plan and country as of play time."""
    grouped = with_user_version(plays_df, history_df).groupBy(
        event_date(PLAYS).alias(EVENT_DATE), "plan_tier", "country"
    )
    return grouped.agg(*play_totals(), listener_count())


def find_orphan_plays(plays_df: DataFrame, bronze_users_df: DataFrame) -> DataFrame:
    """Summarize plays with no matching user version, by user and reason.

    The user's first version may start after the play, or the user may be rejected or unknown. Only the start of each
    user's history is needed. It is the minimum of the per-drop maximum effective times, so the full history is not
    built.
    """
    first_versions_df = (
        validate(bronze_users_df, USERS)
        .groupBy("user_id", SNAPSHOT_DATE)
        .agg(
            F.max(when(isnull(REJECT_REASON), effective_time(USERS))).alias(
                EFFECTIVE_AT
            )
        )
        .groupBy("user_id")
        .agg(F.min(EFFECTIVE_AT).alias("known_from"))
        .withColumn(
            "reason",
            when(isnull("known_from"), "user_rejected").otherwise(
                "before_first_version"
            ),
        )
    )
    return (
        salted_join(
            plays_df.select(*PLAY_COLUMNS), first_versions_df, USERS.key, "left"
        )
        .filter("known_from IS NULL OR played_at < known_from")
        .groupBy("user_id", coalesce("reason", lit("user_unknown")).alias("reason"))
        .agg(
            *play_totals(),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def with_inferred_versions(history_df: DataFrame, plays_df: DataFrame) -> DataFrame:
    """Add inferred versions to a valid user history so that a point-in-time inner join retains every play.

    A user who has plays before their first version, or plays but no version, gets an extra version flagged
    ``is_inferred``. It starts at their first play and has null attributes.
    """
    first_plays_df = plays_df.groupBy("user_id").agg(
        F.min("played_at").alias("valid_from")
    )
    first_versions_df = history_df.groupBy("user_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    inferred_df = (
        first_plays_df.join(first_versions_df, "user_id", "left")
        .filter("valid_to IS NULL OR valid_from < valid_to")
        .withColumns({"is_current": isnull("valid_to"), "is_inferred": lit(True)})
    )
    return union_all([history_df.withColumn("is_inferred", lit(False)), inferred_df])


def find_changed_attributions(
    silver_df: DataFrame, extracts_df: DataFrame
) -> DataFrame:
    """Find Silver plays whose attributed country or plan was changed by extracts that arrived after the play's drop.

    In any history, the attributes at a given time come from the latest candidate version effective by then. Each play
    is therefore checked against its user's candidates, which avoids building one history per drop. A user has at most
    one candidate per drop, and usually only one in total.
    """
    candidate = struct(
        EFFECTIVE_AT,
        "created_at",
        SNAPSHOT_DATE,
        struct("country", "plan_tier").alias("state"),
    )

    def differs_from_previous(version: Column, index: Column) -> Column:
        return ~version.dropFields(SNAPSHOT_DATE).eqNullSafe(
            get("sent", index - 1).dropFields(SNAPSHOT_DATE)
        )

    user_candidates_df = (
        extracts_df.groupBy("user_id")
        .agg(sort_array(collect_list(candidate)).alias("sent"))
        .select("user_id", F.filter("sent", differs_from_previous).alias("candidates"))
    )
    effective_versions = F.filter(
        "candidates", lambda version: version[EFFECTIVE_AT] <= col("played_at")
    )
    known_versions = F.filter(
        effective_versions, lambda version: version[SNAPSHOT_DATE] <= col(SNAPSHOT_DATE)
    )
    known_state, final_state = (
        try_element_at(versions, lit(-1))["state"]
        for versions in (known_versions, effective_versions)
    )
    plays_df = silver_df.select(SNAPSHOT_DATE, "play_id", "user_id", "played_at")
    return (
        salted_join(plays_df, user_candidates_df, USERS.key)
        .filter(~known_state.eqNullSafe(final_state))
        .select(
            SNAPSHOT_DATE,
            "play_id",
            "user_id",
            known_state["country"].alias("known_country"),
            known_state["plan_tier"].alias("known_plan_tier"),
            final_state["country"].alias("final_country"),
            final_state["plan_tier"].alias("final_plan_tier"),
        )
    )
