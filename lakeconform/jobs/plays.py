"""Jobs that use only the play feed: type casting, duplicate detection, derived tables and listening reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from lakeconform.declarations import EVENT_DATE, SNAPSHOT_DATE
from lakeconform.feeds import PLAYS
from lakeconform.jobs.inputs import Dates, Inputs, resolve_output_root
from lakeconform.operators.dedup import deduplicate_events_per_snapshot, with_event_date
from lakeconform.operators.validation import cast_fields, get_valid_rows
from lakeconform.plans.derived import create_latest_events_table, rewrite_by_event_date
from lakeconform.plans.loads import EventLoad, layer_path
from lakeconform.plans.restatement import DailyTotals
from lakeconform.reports import duplicates, listening
from lakeconform.sources.dated import get_snapshot_dates, filter_by_snapshot_dates


def type_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every Bronze play record to its declared types, with nulls for values that fail to cast.

    No rows are rejected, so the result shows the input to the validation rules.
    """
    return cast_fields(Inputs(spark, data_dir).bronze(PLAYS), PLAYS).select(
        *PLAYS.field_names, SNAPSHOT_DATE
    )


def duplicate_play_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate plays within a snapshot, whether they conflict, and which field broke the tie.

    Exact duplicates are harmless retries. For conflicting ones, the deduplication order determines what is reported.
    """
    return duplicates.find_duplicate_conflicts(Inputs(spark, data_dir).valid(PLAYS))


def redelivered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that appear in multiple Silver snapshots and are therefore overcounted in sums over Silver.

    Returns one row per play, with its first and last snapshot dates and whether the duplicates differ.
    """
    return duplicates.find_redeliveries(Inputs(spark, data_dir).silver_plays())


def double_logged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays logged again under a new id, which deduplication by key cannot catch.

    Plays with the same user, content, device and timestamp are treated as one event. Each duplicate is listed with
    the id that was recorded first.
    """
    return duplicates.find_double_logged_plays(Inputs(spark, data_dir).unique_plays())


def resent_drop_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the Silver plays that the resent snapshots would add, remove or change, without overwriting anything.

    Values are compared after casting, so formatting differences do not count as changes.
    """
    inputs = Inputs(spark, data_dir)
    resent_df = inputs.resent_plays()
    existing_df = filter_by_snapshot_dates(
        inputs.silver_plays(), get_snapshot_dates(resent_df)
    )
    return duplicates.diff_silver(
        existing_df,
        deduplicate_events_per_snapshot(get_valid_rows(resent_df, PLAYS), PLAYS),
    )


def upsert_latest_plays(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Upsert valid Bronze plays into a table with one row per play, and return it.

    Silver is only deduplicated within each snapshot, so use this table for counts. A redelivery replaces the stored
    play only if it ranks higher in the deduplication order, so the upsert is idempotent and order-independent.
    """
    valid_df = filter_by_snapshot_dates(Inputs(spark, data_dir).valid(PLAYS), dates)
    latest_table = create_latest_events_table(
        spark, layer_path(resolve_output_root(spark, out), "latest", PLAYS), PLAYS
    )
    latest_table.upsert(with_event_date(valid_df, PLAYS))
    return latest_table.read()


def compact_plays_by_event_date(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Write Silver plays and a compacted copy partitioned by event date, and return statistics per partition.

    Silver is partitioned by snapshot date, so a query for one event date would otherwise scan every later snapshot.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    load = EventLoad(spark, PLAYS, warehouse)
    load.write_silver(inputs.bronze(PLAYS), inputs.landed_dates(PLAYS, dates))
    compacted_df = rewrite_by_event_date(
        load.silver.read(), layer_path(warehouse, "by_event_date", PLAYS), dates
    )
    return (
        compacted_df.groupBy(
            EVENT_DATE, SNAPSHOT_DATE, col("_metadata.file_name").alias("file")
        )
        .agg(*listening.play_totals())
        .groupBy(EVENT_DATE)
        .agg(
            F.sum("plays").alias("play_rows"),
            F.sum("total_ms").alias("total_ms"),
            count_distinct(SNAPSHOT_DATE).alias("drops"),
            count_distinct("file").alias("data_files"),
        )
    )


def restate_daily_listening(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Update daily totals incrementally for each snapshot, and return their change log.

    The log has one row per snapshot and affected event date, which explains why a total differs from an earlier report.
    """
    inputs = Inputs(spark, data_dir)
    totals = DailyTotals(
        spark, layer_path(resolve_output_root(spark, out), "daily_totals", PLAYS)
    )
    totals.apply(inputs.silver_plays(), inputs.landed_dates(PLAYS, dates))
    return totals.log.read()


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event dates in each snapshot and how late their plays arrived.

    Use it to decide how long to wait before treating a day's metrics as final.
    """
    return listening.arrival_profile(Inputs(spark, data_dir).silver_plays())


def daily_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play count, listening time, distinct listeners and late arrivals by event date.

    Silver is not deduplicated across snapshots, so a play delivered in two snapshots counts twice.
    """
    return listening.daily_totals(Inputs(spark, data_dir).silver_plays())


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays by event time across snapshots, including late arrivals.

    A gap of more than 30 minutes between the start times of consecutive plays begins a new session.
    """
    return listening.sessionize_plays(Inputs(spark, data_dir).unique_plays())


def top_content_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played items per event date, including late arrivals and excluding redeliveries.

    Ties are broken by highest listening time, then by lowest content id.
    """
    return listening.daily_top_content(Inputs(spark, data_dir).unique_plays())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, weekly active and first-time users by event date.

    The counts are exact. The rolling weekly window covers the event date and the six preceding days.
    """
    return listening.active_users(Inputs(spark, data_dir).unique_plays())
