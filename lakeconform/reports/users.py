"""Reports on how user accounts change over time.

Clean extracts, and a history rebuilt from them, contain at most one row per user and drop. This keeps the per-user
window partitions in this module small.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    translate,
    trim,
    unix_micros,
    when,
)

from lakeconform.declarations import (
    EFFECTIVE_AT,
    REJECT_REASON,
    SNAPSHOT_DATE,
    Dimension,
)
from lakeconform.feeds import USERS
from lakeconform.operators.components import connected_components
from lakeconform.operators.history import is_valid_at, timeline
from lakeconform.operators.skew import salted_join
from lakeconform.operators.validation import validate
from lakeconform.runtime import create_local_df, materialize

_MICROSECONDS_PER_HOUR = 3_600_000_000


def get_state_as_of(history: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the versions valid at ``as_of``, which must be timezone-aware."""
    if as_of is not None and as_of.tzinfo is None:
        raise ValueError(
            "a datetime without a time zone would be read in the machine's zone"
        )
    return history.filter(is_valid_at(lit(as_of))).drop("is_current")


def diff_consecutive_extracts(
    extracts: DataFrame, dimension: Dimension, dates: Sequence[date]
) -> DataFrame:
    """Return the keys ``added``, ``changed`` or ``missing`` in each drop of ``dates`` relative to the previous drop."""
    by_drop = Window.partitionBy(*dimension.key).orderBy(SNAPSHOT_DATE)
    state = struct(*dimension.tracked)
    in_previous_drop = lag(SNAPSHOT_DATE).over(by_drop) == col("_previous_drop")
    with_adjacent = _with_adjacent_drop_dates(extracts, dates).withColumns(
        {
            "_before": when(in_previous_drop, lag(state).over(by_drop)),
            "_stays": lead(SNAPSHOT_DATE).over(by_drop).eqNullSafe(col("_next_drop")),
        }
    )

    def build_change(day: Column, old: Column, new: Column) -> Column:
        return struct(day.alias(SNAPSHOT_DATE), old.alias("old"), new.alias("new"))

    has_changed = isnotnull("_previous_drop") & ~state.eqNullSafe(col("_before"))
    upsert = when(has_changed, build_change(col(SNAPSHOT_DATE), col("_before"), state))
    removal = when(~col("_stays"), build_change(col("_next_drop"), state, lit(None)))
    return with_adjacent.select(
        *dimension.key, inline(array_compact(array(upsert, removal)))
    ).select(
        SNAPSHOT_DATE,
        *dimension.key,
        when(isnull("old"), "added")
        .when(isnull("new"), "missing")
        .otherwise("changed")
        .alias("change"),
        *(
            col(side)[name].alias(f"{side}_{name}")
            for side in ("old", "new")
            for name in dimension.tracked
        ),
    )


def build_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and tracked attribute that differs from the previous version."""
    window = timeline(dimension)
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            lag(name).over(window).cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in dimension.tracked
    )
    later_versions = history.withColumns(
        {"_comparisons": array(*comparisons), "_position": row_number().over(window)}
    ).filter(col("_position") > 1)
    return later_versions.select(
        *dimension.key,
        col("valid_from").alias("changed_at"),
        *dimension.version_order,
        inline("_comparisons"),
    ).filter("old_value IS DISTINCT FROM new_value")


def find_history_mismatches(
    history: DataFrame, expected: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find versions that are ``missing``, ``surplus`` or ``altered`` (in attributes or ``valid_to``) in a history."""
    join_key = struct(*dimension.key, *dimension.version_position).alias("version")
    payload = struct(*dimension.tracked, *dimension.carried, "valid_to")
    left = history.select(join_key, payload.alias("found"))
    right = expected.select(join_key, payload.alias("wanted"))
    mismatch_type = (
        when(isnull("found"), "missing")
        .when(isnull("wanted"), "surplus")
        .otherwise("altered")
    )
    mismatches = left.join(right, "version", "full").filter(
        "found IS DISTINCT FROM wanted"
    )
    return mismatches.select("version.*", mismatch_type.alias("difference"))


def diff_versions(
    before: DataFrame, after: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the versions ``removed``, ``added`` or ``changed`` between two histories, with their latest values."""
    join_key = struct(*dimension.key, *dimension.version_position).alias("version")
    old = before.select(join_key, struct("*").alias("old"))
    new = after.select(join_key, struct("*").alias("new"))
    change_type = (
        when(isnull("new"), "removed").when(isnull("old"), "added").otherwise("changed")
    )
    diff = old.join(new, "version", "full").filter("old IS DISTINCT FROM new")
    return diff.select(
        change_type.alias("change"), coalesce("new", "old").alias("last")
    ).select("change", "last.*")


def find_silent_or_backdated_changes(
    extracts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find changes whose effective time equals (``silent``) or precedes (``backdated``) the key's previous one."""
    by_drop = Window.partitionBy(*dimension.key).orderBy(SNAPSHOT_DATE)
    state = struct(*dimension.tracked)
    current_ts = col(EFFECTIVE_AT)
    previous_ts = lag(EFFECTIVE_AT).over(by_drop)
    kind = when(current_ts == previous_ts, "silent").when(
        current_ts < previous_ts, "backdated"
    )
    return extracts.select(
        *dimension.key,
        SNAPSHOT_DATE,
        when(state != lag(state).over(by_drop), kind).alias("kind"),
        EFFECTIVE_AT,
        lag(SNAPSHOT_DATE).over(by_drop).alias("previous_snapshot"),
        previous_ts.alias("previous_effective_at"),
    ).filter(isnotnull("kind"))


def find_unconfirmed_keys(
    bronze: DataFrame, dimension: Dimension, dates: Sequence[date]
) -> DataFrame:
    """Find previously valid keys that are ``absent`` from, or ``rejected`` in, the latest drop of ``dates``."""
    per_key = (
        validate(bronze, dimension)
        .groupBy(*dimension.key)
        .agg(
            F.max(when(isnull(REJECT_REASON), col(SNAPSHOT_DATE))).alias(
                "last_confirmed"
            ),
            F.max(SNAPSHOT_DATE).alias("last_sent"),
        )
        .withColumn(SNAPSHOT_DATE, col("last_confirmed"))
    )
    reason = when(
        col("last_sent") == lit(max(dates, default=None)), "rejected"
    ).otherwise("absent")
    return (
        _with_adjacent_drop_dates(per_key, dates)
        .select(
            *dimension.key,
            "last_confirmed",
            col("_later_drops").alias("missed_drops"),
            reason.alias("reason"),
        )
        .filter(col("missed_drops") > 0)
    )


def subscriber_base(
    history: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Count users per plan and country at the end of each day from ``start_date`` to ``end_date``, inclusive.

    Versions are aggregated into daily net changes first, which avoids exploding each version into a row per day.
    """
    group_cols = ("plan_tier", "country")
    start = lit(start_date).cast("date")
    end = lit(end_date).cast("date")
    daily_deltas = (
        history.select(
            *group_cols,
            expr("stack(2, valid_from, 1, valid_to, -1) AS (moment, change)"),
        )
        .filter(to_date("moment") <= end)
        .groupBy(*group_cols, greatest(to_date("moment"), start).alias("day"))
        .agg(F.sum("change").alias("change"))
    )
    by_day = Window.partitionBy(*group_cols).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "users": F.sum("change").over(by_day),
            "until": coalesce(date_sub(lead("day").over(by_day), 1), end),
        }
    )
    return running_totals.filter(col("users") > 0).select(
        explode(sequence("day", "until")).alias("as_of_date"), *group_cols, "users"
    )


def plan_moves(history: DataFrame) -> DataFrame:
    """Count transitions between plan tiers, with the mean hours spent on the previous tier."""
    window = timeline(USERS)
    plan_periods = history.withColumn(
        "from_tier", lag("plan_tier").over(window)
    ).filter("from_tier IS DISTINCT FROM plan_tier")
    start_us = unix_micros("valid_from")
    return (
        plan_periods.withColumn(
            "hours", (start_us - lag(start_us).over(window)) / _MICROSECONDS_PER_HOUR
        )
        .filter(isnotnull("hours"))
        .groupBy("from_tier", col("plan_tier").alias("to_tier"))
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg("hours").alias("mean_hours"),
        )
    )


def group_accounts_by_email(addresses: DataFrame) -> DataFrame:
    """Group the accounts in ``(user_id, email)`` rows into connected components linked by shared addresses.

    Matching ignores surrounding spaces and ASCII case, and empty addresses never match. Each account is linked only
    to the lowest ``user_id`` with the same address, so the edge count is linear rather than quadratic.
    """
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    user_emails = materialize(
        addresses.select("user_id", normalized_email.alias("address")).distinct(),
        "addresses",
    )
    shared_emails = (
        user_emails.groupBy("address")
        .agg(F.min("user_id").alias("parent"), count("*").alias("holders"))
        .filter("address != '' AND holders > 1")
    )
    edges = salted_join(user_emails, shared_emails, ["address"]).select(
        col("user_id").alias("node"), "parent"
    )
    members = connected_components(edges).toDF("user_id", "group_id")

    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked = salted_join(members, sizes, ["group_id"]).unionByName(
        sizes.withColumn("user_id", col("group_id"))
    )
    return (
        user_emails.select("user_id")
        .distinct()
        .join(linked, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _with_adjacent_drop_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add the previous and next drop dates and the number of later drops. The broadcast has one row per drop."""
    padded = [None, *sorted(dates), None]
    calendar = create_local_df(
        df.sparkSession,
        [
            (padded[i], padded[i - 1], padded[i + 1], len(dates) - i)
            for i in range(1, len(dates) + 1)
        ],
        f"{SNAPSHOT_DATE} date, _previous_drop date, _next_drop date, _later_drops bigint",
    )
    return df.join(broadcast(calendar), SNAPSHOT_DATE)
