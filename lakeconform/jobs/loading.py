"""Jobs that load JSON drops or Bronze data into quarantine and Silver. Each returns the data it wrote."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import Table
from lakeconform.feeds import DAILY_FEEDS, EVENTS, ORDERS, PLAYS, USERS
from lakeconform.functions.clocks import event_date
from lakeconform.jobs.inputs import (
    FULL_LOAD_SNAPSHOT_DATE,
    Dates,
    Inputs,
    resolve_output_root,
    union_feed_reports,
)
from lakeconform.plans.catch_up import catch_up
from lakeconform.plans.loads import DimensionLoad, EventLoad, Load, open_load
from lakeconform.plans.requests import validate_requests, run_requests
from lakeconform.runtime import run_concurrently
from lakeconform.sources.drops import export_drops, folder_name, read_folders


def ingest_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all pending play drops into Bronze, quarantine and Silver, and return Silver.

    This is the daily job for plays. Silver has one typed row per play and drop: the latest valid record, with ties
    broken by longest duration. A late-arriving play stays in its drop's partition and keeps its own ``event_date``.
    """
    return _ingest(spark, data_dir, PLAYS, out).silver.read()


def ingest_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all pending user extracts in date order, and return the published history.

    This is the daily job for users. The history is an SCD Type 2 table: a change to email, country or plan creates
    a new version, effective from the source's change timestamp.
    """
    return _ingest(spark, data_dir, USERS, out).silver.read()


def land_plays(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Land the pending play drops as raw strings with lineage columns, and return Bronze.

    No casting, validation or deduplication is applied, so Bronze can be replayed if the rules change.
    """
    source_dir, dates = Inputs(spark, data_dir).waiting_drops(PLAYS)
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    load.run(source_dir, dates, stage="bronze")
    return load.bronze.read()


def land_users(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    time_of_day: str = "06:00:00+02:00",
) -> DataFrame:
    """Land each pending user extract with ``ingested_at`` set to ``time_of_day`` on its date, and return Bronze.

    The timestamp is stored in UTC. Pass a time when the actual arrival time matters more than reproducible reruns.
    """
    source_dir, dates = Inputs(spark, data_dir).waiting_drops(USERS)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    load.run(
        source_dir,
        dates,
        stage="bronze",
        ingested_at={day: f"{day}T{time_of_day}" for day in dates},
    )
    return load.bronze.read()


def conform_plays(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Replay Bronze plays into Silver and quarantine, and return Silver.

    The source is not needed, so this also works after its files have expired.
    """
    return _conform_bronze(spark, data_dir, PLAYS, out, dates).silver.read()


def conform_users(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Replay Bronze user extracts in date order, and return the published history.

    Equivalent to running one daily load per extract on top of any history already published in ``out``.
    """
    return _conform_bronze(spark, data_dir, USERS, out, dates).silver.read()


def quarantine_plays(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Quarantine and return every invalid play record with its raw values, lineage columns and first failed rule.

    Duplicates are retained so that reject counts reflect the full extent of a problem.
    """
    return _build_quarantine(spark, data_dir, PLAYS, out, dates)


def quarantine_users(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Quarantine and return every invalid user record with its raw values, lineage columns and first failed rule.

    A record is rejected only if a required field is null or unparseable. Empty strings are not treated as null.
    """
    return _build_quarantine(spark, data_dir, USERS, out, dates)


def merge_user_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all landed extracts into the existing user history and repair its validity intervals.

    Existing rows with the same version key are deduplicated, keeping the one valid longest. Users are never deleted.
    """
    inputs = Inputs(spark, data_dir)
    load = DimensionLoad(
        spark,
        USERS,
        resolve_output_root(spark, out),
        inherited_history=inputs.path("user_versions"),
    )
    load.conform(inputs.landed_dates(USERS), inputs.bronze(USERS))
    return load.silver.read()


def rebuild_user_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild and publish the user history from all landed extracts, regardless of their load order.

    Daily merges discard rows that appear unchanged. A full rebuild reprocesses them, so use it to repair the history
    after late-arriving extracts or backdated changes.
    """
    bronze_df = Inputs(spark, data_dir).bronze(USERS)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    load.rebuild(bronze_df)
    return load.silver.read()


def conform_declared_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Conform application events using only their table declaration, and return Silver.

    The full table is loaded as a single drop, so there is one row per event. Use this as a template for new feeds.
    """
    return _conform_full_table(spark, data_dir, EVENTS, out).drop("snapshot_date")


def historize_declared_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each customer's order status and priority using only the orders declaration.

    Orders are read as a change log, so one drop may contain multiple versions of a key.
    """
    return _conform_full_table(spark, data_dir, ORDERS, out)


def catch_up_warehouse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill each feed's missing Bronze dates, conform new or stale dates, and report row counts per layer and date.

    Run this after an outage. For users, ``silver_rows`` is the row count of the full history after merging that date.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    loads = (
        EventLoad(spark, PLAYS, warehouse),
        DimensionLoad(
            spark, USERS, warehouse, inherited_history=inputs.path("user_versions")
        ),
    )

    def backfill_feed(load: Load) -> tuple[str, DataFrame]:
        source_dir, _ = inputs.waiting_drops(load.table)
        return load.table.name, catch_up(load, source_dir, inputs.bronze(load.table))

    reports = dict(
        run_concurrently(spark, *(partial(backfill_feed, load) for load in loads))
    )
    return union_feed_reports(lambda table: reports[table.name])


def check_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the queued load requests and resolve their ingestion timestamps, without running them.

    For an invalid request, only ``bad_argument`` is populated, with the name of the first invalid argument.
    """
    return validate_requests(
        Inputs(spark, data_dir).table("load_requests"),
        [table.name for table in DAILY_FEEDS],
    )


def run_load_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process the queued load requests. Any source named in a request resolves to its feed's pending drops.

    Each request is marked ``done``, ``refused`` or ``failed``. Completed requests also report their feed's row
    counts immediately after the load.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    pending_drops = run_concurrently(
        spark, *(partial(inputs.waiting_drops, table) for table in DAILY_FEEDS)
    )
    source_dirs = {
        table.name: source_dir
        for table, (source_dir, _) in zip(DAILY_FEEDS, pending_drops, strict=True)
    }
    loads = [open_load(spark, table, warehouse) for table in DAILY_FEEDS]
    return run_requests(inputs.table("load_requests"), loads, source_dirs)


def export_json_drops(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export application events as JSON drops with string values, one folder per day, and read them back.

    The drops use the load jobs' input format, so any typed table can feed a test or another warehouse.
    """
    events_df = Inputs(spark, data_dir).table(EVENTS.name)
    folders = export_drops(
        events_df,
        f"{resolve_output_root(spark, out)}/{EVENTS.name}",
        EVENTS.field_names,
        event_date(EVENTS),
    )
    drop_folder = folder_name("source_file").alias("drop_folder")
    return read_folders(spark, folders, EVENTS).select(drop_folder, *EVENTS.field_names)


def _conform_bronze(
    spark: SparkSession, data_dir: str, table: Table, out: str | None, dates: Dates
) -> Load:
    inputs = Inputs(spark, data_dir)
    load = open_load(spark, table, resolve_output_root(spark, out))
    load.conform(inputs.landed_dates(table, dates), inputs.bronze(table))
    return load


def _ingest(spark: SparkSession, data_dir: str, table: Table, out: str | None) -> Load:
    source_dir, dates = Inputs(spark, data_dir).waiting_drops(table)
    load = open_load(spark, table, resolve_output_root(spark, out))
    load.run(source_dir, dates)
    return load


def _build_quarantine(
    spark: SparkSession, data_dir: str, table: Table, out: str | None, dates: Dates
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    load = open_load(spark, table, resolve_output_root(spark, out))
    load.write_quarantine(inputs.bronze(table), inputs.landed_dates(table, dates))
    return load.quarantine.read()


def _conform_full_table(
    spark: SparkSession, data_dir: str, table: Table, out: str | None
) -> DataFrame:
    bronze_df = Inputs(spark, data_dir).as_single_drop(table)
    load = open_load(spark, table, resolve_output_root(spark, out))
    load.conform([FULL_LOAD_SNAPSHOT_DATE], bronze_df)
    return load.silver.read()
