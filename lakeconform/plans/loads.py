"""Load a declared table's daily drops into a warehouse.

::

    <source>/<date>/*.json --land--> <warehouse>/bronze/<table> --conform--> <warehouse>/silver/<table>
                                                                        \\--> <warehouse>/quarantine/<table>

The conform step always reads from Bronze, never from the source, so the JSON is parsed once and stage ``all`` is
equivalent to ``bronze`` followed by ``silver``. Loads are idempotent: each write overwrites its previous output, and
a dimension history tracks which drops have been merged. To recover from a failed run, rerun it.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from lakeconform.declarations import (
    REJECT_REASON,
    SNAPSHOT_DATE,
    Dimension,
    EventFeed,
    Table,
)
from lakeconform.functions.parsing import parse_field
from lakeconform.operators.dedup import clean_extracts, deduplicate_events_per_snapshot
from lakeconform.operators.fingerprints import fingerprint_snapshots
from lakeconform.operators.history import merge_history
from lakeconform.operators.validation import get_rejected_rows, get_valid_rows
from lakeconform.plans.merging import merge_drops
from lakeconform.runtime import run_concurrently, create_local_df, require_utc
from lakeconform.sources.dated import (
    DatedTable,
    get_snapshot_dates,
    filter_by_snapshot_dates,
)
from lakeconform.sources.drops import (
    CORRUPT_RECORD_COLUMN,
    IngestionTime,
    to_bronze,
    validate_ingestion_time,
    read_drops,
)
from lakeconform.sources.files import Folder
from lakeconform.sources.published import Notes, PublishedTable

STAGES = ("all", "bronze", "silver")
LAYERS = ("bronze", "quarantine", "silver")
# After deduplication, each task writes one file per date. Above this limit, an extra shuffle repartitions the output.
MAX_FILES_PER_TASK = 14


def layer_path(warehouse: str, layer: str, table: Table) -> str:
    return f"{str(warehouse).rstrip('/')}/{layer}/{table.name}"


class Load(ABC):
    """Base class for loading one table's warehouse layers. Each step accepts any number of dates.

    If ``keep_broken_lines`` is set, Bronze and quarantine also store the raw text of corrupt JSON records.
    """

    silver: DatedTable | PublishedTable

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        warehouse: str,
        *,
        keep_broken_lines: bool = False,
    ) -> None:
        require_utc(spark)
        self.spark = spark
        self.table = table
        self.warehouse = str(warehouse).rstrip("/")
        bronze_schema = (
            f"{table.bronze_schema}, {CORRUPT_RECORD_COLUMN} string"
            if keep_broken_lines
            else table.bronze_schema
        )
        quarantine_schema = f"{bronze_schema}, {REJECT_REASON} string"
        self.bronze = DatedTable(
            spark, layer_path(warehouse, "bronze", table), bronze_schema
        )
        self.quarantine = DatedTable(
            spark, layer_path(warehouse, "quarantine", table), quarantine_schema
        )
        # Erased account IDs, shared by all tables that use the same account field.
        self.erased = table.account and PublishedTable(
            spark,
            f"{self.warehouse}/erased/{table.account}",
            table.typed_schema(table.account),
        )
        # One empty marker file per retention cutoff, named after the earliest retained date.
        self._expiries = Folder(spark, layer_path(warehouse, "expired", table))

    def run(
        self,
        source: str | None,
        dates: Sequence[date],
        *,
        stage: str = "all",
        ingested_at: IngestionTime = None,
        replay: bool = False,
    ) -> None:
        """Land and/or conform ``dates``, depending on ``stage``. Invalid arguments raise before any write.

        If ``replay`` is set, drops are merged into a dimension history even if they were already merged.
        """
        if stage not in STAGES:
            raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}")
        if stage == "silver":
            validate_ingestion_time(self.spark, ingested_at)
        elif source is None:
            raise ValueError(f"stage {stage} needs a source")
        else:
            self.land(source, dates, ingested_at)
        if stage != "bronze":
            self.conform(dates, replay=replay)

    def land(
        self, source: str, dates: Sequence[date], ingested_at: IngestionTime = None
    ) -> None:
        """Write the drops for ``dates`` to Bronze as strings, with provenance columns."""
        if dates:
            self._require_retained(dates)
            raw_df = self.admitted(read_drops(self.spark, source, dates, self.table))
            self.bronze.replace(to_bronze(raw_df, self.table, ingested_at), dates)

    def conform(
        self,
        dates: Sequence[date],
        bronze_df: DataFrame | None = None,
        *,
        replay: bool = False,
    ) -> None:
        """Write Silver and quarantine for ``dates`` from ``bronze_df``, which defaults to this warehouse's Bronze."""
        if not (dates := sorted(set(dates))):
            return
        self._require_retained(dates)
        input_df = (
            self.bronze.read(dates)
            if bronze_df is None
            else filter_by_snapshot_dates(bronze_df, dates)
        )
        run_concurrently(
            self.spark,
            lambda: self.write_silver(input_df, dates, replay=replay),
            lambda: self.write_quarantine(input_df, dates),
        )
        if bronze_df is None:
            self.mark_conformed(self.bronze.versions(dates))

    def write_quarantine(self, bronze_df: DataFrame, dates: Sequence[date]) -> None:
        """Write rejected rows to quarantine as part of ``conform``."""
        self.quarantine.replace(
            self.admitted(get_rejected_rows(bronze_df, self.table)), dates, regroup=True
        )

    @abstractmethod
    def write_silver(
        self, bronze_df: DataFrame, dates: Sequence[date], *, replay: bool = False
    ) -> None:
        """Write the Silver layer as part of ``conform``."""

    @abstractmethod
    def silver_counts(self, dates: Sequence[date]) -> DataFrame:
        """Return ``silver_rows`` per conformed date: its event count, or the history's row count after its merge."""

    def mark_conformed(self, versions: Mapping[date, str]) -> None:
        """Record the Bronze version conformed for each date. Rewriting a date's quarantine clears its marker."""
        for day, version in versions.items():
            self.quarantine.mark(day, self._under_rules(version))

    def stale_dates(self, versions: Mapping[date, str]) -> list[date]:
        """Return the dates not yet conformed from these Bronze versions under the current table declaration."""
        return [
            day
            for day in sorted(versions)
            if not self.quarantine.is_marked(day, self._under_rules(versions[day]))
        ]

    def retained_from(self) -> date | None:
        """Return the earliest retained date for Bronze and quarantine, or None if nothing has expired."""
        return max(map(date.fromisoformat, self._expiries.names()), default=None)

    def retained(self, dates: Iterable[date]) -> list[date]:
        """Return the ``dates`` that have not expired."""
        cutoff = self.retained_from()
        return [day for day in dates if cutoff is None or day >= cutoff]

    def expire_before(self, cutoff: date) -> None:
        """Record a retention cutoff. Earlier dates can no longer be landed or conformed."""
        self._expiries.mark(str(cutoff))

    def admitted(self, df: DataFrame) -> DataFrame:
        """Filter out rows belonging to erased accounts. ``df`` may be raw or typed."""
        erased_df = self.erased.read_if_present() if self.erased else None
        if erased_df is None:
            return df
        return df.join(
            erased_df.toDF("_erased"),
            self.account_of(df) == col("_erased"),
            "left_anti",
        )

    def account_of(self, df: DataFrame) -> Column:
        """Return the parsed account ID column of a raw or typed DataFrame. Unparseable values become null."""
        return expr(
            parse_field(
                self.table.field(self.table.account),
                df.schema[self.table.account].dataType,
            )
        )

    def _require_retained(self, dates: Sequence[date]) -> None:
        if expired_dates := sorted({*dates} - {*self.retained(dates)}):
            raise ValueError(
                f"{self.table.name} has expired for {', '.join(map(str, expired_dates))}"
            )

    def _under_rules(self, version: str) -> str:
        return hashlib.sha256(f"{version} {self.table!r}".encode()).hexdigest()[:32]


class EventLoad(Load):
    """Load an event feed. Silver contains one typed, dated row per key and drop."""

    table: EventFeed
    silver: DatedTable

    def __init__(
        self, spark: SparkSession, feed: EventFeed, warehouse: str, **options: bool
    ) -> None:
        super().__init__(spark, feed, warehouse, **options)
        self.silver = DatedTable(
            spark, layer_path(warehouse, "silver", feed), feed.silver_schema
        )

    def conformed(self, bronze_df: DataFrame) -> DataFrame:
        """Derive Silver rows from Bronze by validating, excluding erased accounts and deduplicating."""
        return deduplicate_events_per_snapshot(
            self.admitted(get_valid_rows(bronze_df, self.table)), self.table
        )

    def write_silver(
        self, bronze_df: DataFrame, dates: Sequence[date], *, replay: bool = False
    ) -> None:
        self.silver.replace(
            self.conformed(bronze_df), dates, regroup=len(dates) > MAX_FILES_PER_TASK
        )

    def silver_counts(self, dates: Sequence[date]) -> DataFrame:
        date_spine_df = create_local_df(
            self.spark,
            [(day, 0) for day in dates],
            f"{SNAPSHOT_DATE} date, rows bigint",
        )
        counts_df = (
            self.silver.read(dates)
            .select(SNAPSHOT_DATE, lit(1).alias("rows"))
            .unionByName(date_spine_df)
        )
        return counts_df.groupBy(SNAPSHOT_DATE).agg(F.sum("rows").alias("silver_rows"))

    def stale_dates(self, versions: Mapping[date, str]) -> list[date]:
        return sorted(
            {*super().stale_dates(versions), *(versions.keys() - self.silver.dates())}
        )


class MergedDrop(NamedTuple):
    """Metadata for a merged drop: a hash of its records and rules, and the resulting history row count, if known."""

    fingerprint: str
    versions: int | None


class DimensionLoad(Load):
    """Load a dimension. Silver is an SCD Type 2 history, republished in full because versions span drops.

    ``inherited_history`` is the path of an existing plain Parquet history that seeds the first load. A plain Parquet
    history at the table's own path is used in the same way.
    """

    table: Dimension
    silver: PublishedTable

    def __init__(
        self,
        spark: SparkSession,
        dimension: Dimension,
        warehouse: str,
        *,
        inherited_history: str | None = None,
        **options: bool,
    ) -> None:
        super().__init__(spark, dimension, warehouse, **options)
        path = layer_path(warehouse, "silver", dimension)
        self.silver = PublishedTable(
            spark, path, dimension.history_schema, inherited_history
        )

    def write_silver(
        self, bronze_df: DataFrame, dates: Sequence[date], *, replay: bool = False
    ) -> None:
        """Merge drops in date order, starting at the first new or changed drop, and publish once.

        A merge discards unchanged rows, so re-merging an old drop could reintroduce a discarded row. For the same
        reason, merging a drop out of order invalidates the merge metadata of all later drops.
        """
        self.silver.recover()
        stored_df, metadata, drops_by_date = (
            self.silver.read_if_present(),
            self.silver.notes(),
            self.merged_drops(),
        )
        checked_fingerprints = self.fingerprints(
            self.admitted(bronze_df),
            [] if replay else [day for day in dates if day in drops_by_date],
        )
        unchanged_dates = {
            day
            for day, fingerprint in checked_fingerprints.items()
            if fingerprint == drops_by_date[day].fingerprint
        }
        if not (
            pending_dates := list(
                dropwhile(unchanged_dates.__contains__, sorted(dates))
            )
        ):
            return

        def merge_and_stage() -> tuple[str, list[int]]:
            history_df = None if stored_df is None else self.admitted(stored_df)
            result = merge_drops(
                self.extracts(filter_by_snapshot_dates(bronze_df, pending_dates)),
                history_df,
                self.table,
                pending_dates,
            )
            return self.silver.stage(result.history), result.sizes()

        (attempt, version_counts), fingerprints = run_concurrently(
            self.spark,
            merge_and_stage,
            lambda: checked_fingerprints
            | self.fingerprints(
                self.admitted(bronze_df), [*{*pending_dates} - {*checked_fingerprints}]
            ),
        )
        drops_by_date = {
            day: drop if day < pending_dates[0] else MergedDrop("", None)
            for day, drop in drops_by_date.items()
        }
        drops_by_date |= {
            day: MergedDrop(fingerprints[day], count)
            for day, count in zip(pending_dates, version_counts, strict=True)
        }
        predates_bronze = metadata.get("predates_bronze", stored_df is not None)
        self.silver.commit(
            attempt, build_history_metadata(drops_by_date, predates_bronze)
        )

    def rebuild(self, bronze_df: DataFrame | None = None) -> None:
        """Rebuild and publish the history from all of Bronze, ignoring the existing history and the arrival order.

        If any dates have expired, a complete ``bronze_df`` is required so that their versions are not lost.
        """
        if bronze_df is None and (cutoff := self.retained_from()):
            raise ValueError(
                f"{self.bronze.path} has expired before {cutoff}; rebuild from a complete copy"
            )
        input_df = self.bronze.read() if bronze_df is None else bronze_df
        attempt, fingerprints = run_concurrently(
            self.spark,
            lambda: self.silver.stage(
                merge_history(self.extracts(input_df), None, self.table)
            ),
            lambda: self.fingerprints(
                self.admitted(input_df), get_snapshot_dates(input_df)
            ),
        )
        drops_by_date = {
            day: MergedDrop(fingerprint, None)
            for day, fingerprint in fingerprints.items()
        }
        self.silver.commit(
            attempt, build_history_metadata(drops_by_date, predates_bronze=False)
        )

    def merged_drops(self) -> dict[date, MergedDrop]:
        """Return metadata for the drops merged into the published history, keyed by date."""
        drops = self.silver.notes().get("drops", {})
        return {
            date.fromisoformat(day): MergedDrop(*drop) for day, drop in drops.items()
        }

    def silver_counts(self, dates: Sequence[date]) -> DataFrame:
        version_counts = [
            (day, drop.versions)
            for day, drop in self.merged_drops().items()
            if day in dates
        ]
        return create_local_df(
            self.spark, version_counts, f"{SNAPSHOT_DATE} date, silver_rows bigint"
        )

    def stale_dates(self, versions: Mapping[date, str]) -> list[date]:
        """Return the first stale date and all later dates, because merges are order-dependent."""
        merged_dates = {
            day for day, drop in self.merged_drops().items() if drop.fingerprint
        }
        fresh_dates = merged_dates - {*super().stale_dates(versions)}
        return list(dropwhile(fresh_dates.__contains__, sorted(versions)))

    def extracts(self, bronze_df: DataFrame) -> DataFrame:
        """Return the valid, cleaned Bronze records to merge into the history, excluding erased accounts."""
        return clean_extracts(
            self.admitted(get_valid_rows(bronze_df, self.table)), self.table
        )

    def fingerprints(
        self, bronze_df: DataFrame, dates: Sequence[date]
    ) -> dict[date, str]:
        """Return a fingerprint per date. Provenance is excluded, so re-ingesting the same drop does not change it."""
        content_hashes = fingerprint_snapshots(bronze_df, self.table.field_names, dates)
        return {
            day: self._under_rules(content_hash)
            for day, content_hash in content_hashes.items()
        }


def build_history_metadata(
    drops_by_date: Mapping[date, MergedDrop], predates_bronze: bool
) -> Notes:
    """Build the metadata published with a history. ``predates_bronze`` marks a history seeded by another program."""
    return {
        "drops": {str(day): drops_by_date[day] for day in sorted(drops_by_date)},
        "predates_bronze": predates_bronze,
    }


def open_load(
    spark: SparkSession, table: Table, warehouse: str, **options: bool
) -> Load:
    """Create a ``DimensionLoad`` or ``EventLoad``, depending on the type of ``table``."""
    load_cls = DimensionLoad if isinstance(table, Dimension) else EventLoad
    return load_cls(spark, table, warehouse, **options)


def ingest(
    spark: SparkSession,
    table: Table,
    source: str | None,
    snapshot_date: date | str,
    warehouse: str,
    *,
    stage: str = "all",
    ingested_at: IngestionTime = None,
) -> Load:
    """Run the daily load for one date of ``table`` and return the ``Load`` for reading its layers.

    For a dimension, the requested date is always merged, even if the history already includes later dates.
    """
    load = open_load(spark, table, warehouse)
    load.run(
        source,
        [date.fromisoformat(str(snapshot_date))],
        stage=stage,
        ingested_at=ingested_at,
        replay=True,
    )
    return load
