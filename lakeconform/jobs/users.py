"""Jobs that use only the user feed: clean extracts, current state and history reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import EFFECTIVE_AT, SNAPSHOT_DATE
from lakeconform.feeds import USERS
from lakeconform.functions.clocks import start_of_day_utc
from lakeconform.jobs.inputs import Dates, Inputs, resolve_output_root
from lakeconform.plans.derived import CurrentState
from lakeconform.plans.loads import layer_path
from lakeconform.reports import users
from lakeconform.runtime import union_all
from lakeconform.sources.dated import filter_by_snapshot_dates


def dedup_user_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each extract to the latest valid, typed row per user.

    Rows are ranked by ``effective_at``: the last update time, or the sign-up time if never updated.
    """
    return (
        Inputs(spark, data_dir)
        .user_extracts()
        .select(SNAPSHOT_DATE, *USERS.field_names, EFFECTIVE_AT)
    )


def upsert_current_users(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Upsert the ingested extracts into a table holding the latest row per user, and return it.

    Intended for consumers that need no history. A stale row never overwrites a newer one, regardless of load order.
    """
    extracts = filter_by_snapshot_dates(Inputs(spark, data_dir).user_extracts(), dates)
    current_state = CurrentState(
        spark, layer_path(resolve_output_root(spark, out), "latest", USERS), USERS
    )
    current_state.apply(extracts)
    return current_state.read()


def users_as_of(
    spark: SparkSession, data_dir: str, instant: datetime | None = None
) -> DataFrame:
    """Return the user table as of ``instant``, which defaults to the start of the latest snapshot date in UTC.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    inputs = Inputs(spark, data_dir)
    if instant is None:
        _, latest_date = inputs.landed_span(USERS)
        instant = latest_date and start_of_day_utc(latest_date)
    return users.get_state_as_of(inputs.user_history(), instant)


def user_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full extracts into a change feed of added, changed and missing users.

    This lets consumers process only the changes. A user is ``missing`` if absent from, or rejected in, the later
    extract.
    """
    inputs = Inputs(spark, data_dir)
    return users.diff_consecutive_extracts(
        inputs.user_extracts(), USERS, inputs.landed_dates(USERS)
    )


def user_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a tracked attribute, with its source timestamp, old value and new value.

    One row per version and changed attribute. A user's first version does not count as a change.
    """
    return users.build_change_log(Inputs(spark, data_dir).user_history(), USERS)


def untimed_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that overwrite or reorder history because their source timestamp did not advance.

    A change is ``silent`` if its timestamp is unchanged and ``backdated`` if it decreased. Both are upstream data
    quality issues.
    """
    return users.find_silent_or_backdated_changes(
        Inputs(spark, data_dir).user_extracts(), USERS
    )


def unconfirmed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who are still current in the history but have no valid row in the latest extract.

    Users are never deleted from the history, so this report is how closed accounts are detected.
    """
    inputs = Inputs(spark, data_dir)
    return users.find_unconfirmed_keys(
        inputs.bronze(USERS), USERS, inputs.landed_dates(USERS)
    )


def daily_subscriber_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by plan and country at the end of each day from the first extract to the last.

    Days without an extract are included, since the history's validity intervals also cover them.
    """
    inputs = Inputs(spark, data_dir)
    return users.subscriber_base(inputs.user_history(), *inputs.landed_span(USERS))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plan transitions and the time users spent on the previous plan.

    One row per pair of plans. Changing only the email or country does not reset the time on a plan.
    """
    return users.plan_moves(Inputs(spark, data_dir).user_history())


def link_accounts_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate users as connected components of accounts sharing past or present email addresses.

    One row per account. The group ID is the group's smallest user ID, and an unlinked account forms its own group.
    """
    inputs = Inputs(spark, data_dir)
    sources = (inputs.user_versions(), inputs.valid(USERS))
    return users.group_accounts_by_email(
        union_all(df.select("user_id", "email") for df in sources)
    )
