"""Input tables for the built-in jobs, each stored in the input directory as ``<name>.parquet``.

``bronze_plays``, ``bronze_users``
    Drops already landed in Bronze.
``play_lines``, ``user_lines``
    Pending drops, archived as one row per physical line of their JSON files.
``resent_plays``
    Redelivered play drops, as string columns plus ``snapshot_date``.
``user_versions``
    The existing user history from previous loads.
``load_requests``
    A queue of calls to the load entry points.
``erasure_requests``
    The accounts that requested erasure.
``events``, ``orders``
    Additional tables, already typed.

The directory may also be a populated warehouse. In that case, its Bronze tables and published user history are used
in place of the corresponding input tables, and play reports read from its Silver table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeconform.declarations import SNAPSHOT_DATE, Table
from lakeconform.feeds import DAILY_FEEDS, PLAYS, USERS
from lakeconform.operators.dedup import (
    clean_extracts,
    deduplicate_events_per_snapshot,
    deduplicate_events,
)
from lakeconform.operators.history import merge_history
from lakeconform.operators.validation import get_valid_rows
from lakeconform.runtime import scratch_path, union_all, use_utc
from lakeconform.sources.dated import DatedTable, get_snapshot_dates
from lakeconform.sources.drops import (
    MissingDropError,
    to_bronze,
    list_delivered_dates,
    restore_drops,
)
from lakeconform.sources.files import Folder
from lakeconform.sources.published import get_current_location

LINES_SCHEMA = f"{SNAPSHOT_DATE} date, file_name string, line_no bigint, line string"
# Placeholder snapshot date for tables that have no daily drops and are loaded in full.
FULL_LOAD_SNAPSHOT_DATE = date(1970, 1, 1)

_LINE_TABLES = {PLAYS.name: "play_lines", USERS.name: "user_lines"}
_WAREHOUSE_LAYERS = {
    "bronze_plays": "bronze/plays",
    "bronze_users": "bronze/users",
    "silver_plays": "silver/plays",
    "user_versions": "silver/users",
}

# Snapshot dates for an incremental job to process; ``None`` means all landed dates.
type Dates = Sequence[date] | None


class Inputs:
    """Reader for the tables in ``data_dir`` and their conformed views. Sets the session time zone to UTC on init."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        use_utc(spark)
        self._spark = spark
        self._folder = Folder(spark, data_dir)

    def path(self, name: str) -> str:
        if self._in_warehouse(name):
            return get_current_location(
                self._spark, f"{self._folder.path}/{_WAREHOUSE_LAYERS[name]}"
            )
        return f"{self._folder.path}/{name}.parquet"

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        return self._spark.read.load(self.path(name), "parquet", schema)

    def bronze_path(self, table: Table) -> str:
        return self.path(f"bronze_{table.name}")

    def bronze(self, table: Table) -> DataFrame:
        return self._spark.read.load(
            self.bronze_path(table), "parquet", table.bronze_schema
        )

    def landed_dates(self, table: Table, requested_dates: Dates = None) -> list[date]:
        """Return all landed dates, or ``requested_dates`` after checking that they have landed, in ascending order."""
        path = self.bronze_path(table)
        if self._in_warehouse(f"bronze_{table.name}"):
            bronze_dates = DatedTable(self._spark, path, table.bronze_schema).dates()
        else:
            bronze_dates = get_snapshot_dates(self.bronze(table))
        if missing_dates := [
            day for day in requested_dates or () if day not in bronze_dates
        ]:
            raise MissingDropError(path, missing_dates)
        return bronze_dates if requested_dates is None else sorted(set(requested_dates))

    def landed_span(self, table: Table) -> tuple[date | None, date | None]:
        """Return the earliest and latest landed dates."""
        dates = self.landed_dates(table)
        return min(dates, default=None), max(dates, default=None)

    def lines(self, table: Table) -> DataFrame:
        return self.table(_LINE_TABLES[table.name], LINES_SCHEMA)

    def waiting_drops(self, table: Table) -> tuple[str, list[date]]:
        """Restore the archived lines as JSON files in a scratch directory and return its path and snapshot dates."""
        source_dir = scratch_path(self._spark, f"source-{table.name}")
        restore_drops(self.lines(table), source_dir)
        return source_dir, list_delivered_dates(self._spark, source_dir)

    def resent_plays(self) -> DataFrame:
        """Return the redelivered play drops with the Bronze schema."""
        return _to_bronze_rows(
            self.table("resent_plays", f"{PLAYS.source_schema}, {SNAPSHOT_DATE} date"),
            PLAYS,
        )

    def as_single_drop(self, table: Table) -> DataFrame:
        """Return the input table named ``table.name`` with the Bronze schema, dated ``FULL_LOAD_SNAPSHOT_DATE``."""
        return _to_bronze_rows(
            self.table(table.name).withColumn(
                SNAPSHOT_DATE, lit(FULL_LOAD_SNAPSHOT_DATE)
            ),
            table,
        )

    def user_versions(self) -> DataFrame:
        return self.table("user_versions", USERS.history_schema)

    def valid(self, table: Table) -> DataFrame:
        return get_valid_rows(self.bronze(table), table)

    def silver_plays(self) -> DataFrame:
        """Return plays deduplicated within each snapshot date."""
        if self._in_warehouse("silver_plays"):
            return self.table("silver_plays", PLAYS.silver_schema)
        return deduplicate_events_per_snapshot(self.valid(PLAYS), PLAYS)

    def unique_plays(self) -> DataFrame:
        """Return plays deduplicated across all snapshot dates."""
        return deduplicate_events(
            (
                self.silver_plays()
                if self._in_warehouse("silver_plays")
                else self.valid(PLAYS)
            ),
            PLAYS,
        )

    def user_extracts(self) -> DataFrame:
        return clean_extracts(self.valid(USERS), USERS)

    def user_history(self) -> DataFrame:
        """Return the SCD Type 2 user history rebuilt from all landed extracts."""
        return merge_history(self.user_extracts(), None, USERS)

    def _in_warehouse(self, name: str) -> bool:
        return name in _WAREHOUSE_LAYERS and self._folder.exists(
            _WAREHOUSE_LAYERS[name]
        )


def resolve_output_root(spark: SparkSession, out: str | None) -> str:
    return out or scratch_path(spark, "warehouse")


def union_feed_reports(build_report: Callable[[Table], DataFrame]) -> DataFrame:
    """Build a report for each daily feed and union the results, with ``feed`` as the first column."""
    return union_all(
        build_report(table).select(lit(table.name).alias("feed"), "*")
        for table in DAILY_FEEDS
    )


def _to_bronze_rows(df: DataFrame, table: Table) -> DataFrame:
    source_file = col("_metadata.file_path").alias("source_file")
    return to_bronze(df.select(*table.field_names, source_file, SNAPSHOT_DATE), table)
