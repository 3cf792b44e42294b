"""Warehouse maintenance jobs: quality checks on incoming data, staleness detection and data recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs.inputs import Inputs, resolve_output_root, union_feed_reports
from lakeconform.operators.replay import SnapshotReplay
from lakeconform.operators.salvage import recover_rejected_rows
from lakeconform.operators.validation import get_rejected_rows
from lakeconform.plans.loads import EventLoad
from lakeconform.plans.verification import verify_dates
from lakeconform.reports import attribution, duplicates, quality, source_schema, users
from lakeconform.sources.dated import get_snapshot_dates, filter_by_snapshot_dates


def screen_resent_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each resent drop meets the quality thresholds to safely overwrite its date partition."""
    inputs = Inputs(spark, data_dir)
    resent_df = inputs.resent_plays()
    return quality.check_drop_quality(
        resent_df,
        filter_by_snapshot_dates(inputs.bronze(PLAYS), get_snapshot_dates(resent_df)),
        PLAYS,
    )


def find_stale_play_dates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the Bronze plays, apply the resends to Bronze only, and report which layers and dates need a replay."""
    inputs = Inputs(spark, data_dir)
    dates = inputs.landed_dates(PLAYS)
    resent_df = inputs.resent_plays()
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    load.bronze.replace(inputs.bronze(PLAYS), dates)
    load.conform(dates)
    load.bronze.replace(resent_df, get_snapshot_dates(resent_df))
    return verify_dates(load)


def user_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that differ between daily merges and a full rebuild due to backdated or silent changes."""
    inputs = Inputs(spark, data_dir)
    incremental_history = SnapshotReplay(
        inputs.user_extracts(), None, USERS, inputs.landed_dates(USERS)
    ).history()
    return users.find_history_mismatches(
        incremental_history, inputs.user_history(), USERS
    )


def salvage_quarantined_plays(
    spark: SparkSession, data_dir: str, time_pattern: str = "dd/MM/yyyy HH:mm"
) -> DataFrame:
    """Recover rejected plays that pass validation once malformed numbers and timestamps are normalized."""
    return recover_rejected_rows(
        get_rejected_rows(Inputs(spark, data_dir).bronze(PLAYS), PLAYS),
        PLAYS,
        [time_pattern],
    )


def infer_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user history with an inferred placeholder version for users whose plays predate any known version."""
    inputs = Inputs(spark, data_dir)
    return attribution.with_inferred_versions(
        inputs.user_history(), inputs.unique_plays()
    )


def trace_silver_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Silver play's lineage (source file and load), which Silver itself does not store."""
    return duplicates.get_survivor_provenance(Inputs(spark, data_dir).bronze(PLAYS))


def suggest_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each JSON key in the pending drops, as a starting point for declaring a new field or feed."""
    inputs = Inputs(spark, data_dir)
    return union_feed_reports(
        lambda table: source_schema.suggested_types(inputs.lines(table))
    )
