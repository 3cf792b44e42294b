"""Jobs that join the plays and users feeds to attribute plays to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs.inputs import Inputs, resolve_output_root
from lakeconform.plans.loads import layer_path
from lakeconform.reports import attribution, listening
from lakeconform.sources.published import PublishedTable


def plays_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each play with the user's country and plan as of play time.

    Uses a point-in-time join, since joining the current user row would change historical results on every update.
    Plays with no matching version are kept with null user attributes.
    """
    inputs = Inputs(spark, data_dir)
    return attribution.with_user_version(inputs.unique_plays(), inputs.user_history())


def orphan_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plays with no matching user version, per user and with the reason.

    Referential integrity is not checked at load time.
    """
    inputs = Inputs(spark, data_dir)
    return attribution.find_orphan_plays(inputs.unique_plays(), inputs.bronze(USERS))


def restate_play_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays whose plan or country, as known on arrival, was changed by later user extracts.

    A report run on the arrival date would have misattributed these plays.
    """
    inputs = Inputs(spark, data_dir)
    return attribution.find_changed_attributions(
        inputs.silver_plays(), inputs.user_extracts()
    )


def listening_by_plan_country(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and return daily listening totals by plan and country as of play time.

    Plays with no matching user version are grouped separately, so the totals cover all deduplicated plays.
    """
    inputs = Inputs(spark, data_dir)
    totals_df = attribution.totals_by_plan_and_country(
        inputs.unique_plays(), inputs.user_history()
    )
    path = layer_path(resolve_output_root(spark, out), "by_plan_country", PLAYS)
    summary_table = PublishedTable(spark, path, totals_df.schema.toDDL())
    summary_table.publish(totals_df)
    return summary_table.read()


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users and retention for each signup date cohort.

    ``retention`` is active users divided by cohort size, which includes users who never listened.
    """
    inputs = Inputs(spark, data_dir)
    return listening.cohort_retention(inputs.unique_plays(), inputs.user_extracts())
