"""Daily listening totals, restated for late-arriving and corrected plays, with a full change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnotnull, to_date

from lakeconform.declarations import EVENT_DATE, SNAPSHOT_DATE
from lakeconform.feeds import PLAYS
from lakeconform.functions.ordering import build_sort_struct
from lakeconform.operators.dedup import keep_first, cross_snapshot_order
from lakeconform.operators.fingerprints import fingerprint_snapshots
from lakeconform.operators.ranges import filter_by_keys
from lakeconform.runtime import union_all
from lakeconform.sources.dated import DatedTable, filter_by_snapshot_dates
from lakeconform.sources.published import PublishedTable

_TOTALS_SCHEMA = (
    f"{SNAPSHOT_DATE} date, {EVENT_DATE} date, plays bigint, total_ms bigint"
)


class DailyTotals:
    """Deduplicated play counts and listening time per event date, maintained incrementally under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._totals = PublishedTable(spark, f"{path}/totals", _TOTALS_SCHEMA)
        self.log = DatedTable(
            spark,
            f"{path}/log",
            f"{_TOTALS_SCHEMA}, plays_change bigint, ms_change bigint",
        )

    def apply(self, silver_df: DataFrame, dates: Sequence[date]) -> None:
        """Apply the ``dates`` that are new or whose plays have changed. ``silver_df`` must include the other drops too.

        A late or redelivered drop affects the deltas of later drops, so the log is restated from that date onwards.
        Earlier drops are only searched for matching play IDs. The totals are published last and record which drops
        have been applied.
        """
        applied_fingerprints = {
            date.fromisoformat(day): fingerprint
            for day, fingerprint in self._totals.notes().items()
        }
        fingerprints = applied_fingerprints | fingerprint_snapshots(
            silver_df, PLAYS.field_names, dates
        )
        pending_dates = list(
            dropwhile(
                lambda day: fingerprints[day] == applied_fingerprints.get(day),
                sorted(fingerprints),
            )
        )
        if not pending_dates:
            return
        plays_df = filter_by_snapshot_dates(silver_df, pending_dates)
        prior_dates = [day for day in applied_fingerprints if day < pending_dates[0]]
        if prior_dates:
            plays_df = plays_df.unionByName(
                filter_by_keys(
                    filter_by_snapshot_dates(silver_df, prior_dates),
                    plays_df.select(*PLAYS.key),
                )
            )
        opening_totals_df = _get_latest_totals(self.log.read(prior_dates))
        self.log.replace(
            _with_running_totals(
                filter_by_snapshot_dates(
                    _compute_deltas_per_drop(plays_df), pending_dates
                ),
                opening_totals_df,
            ),
            pending_dates,
            regroup=True,
        )
        metadata = {str(day): fingerprint for day, fingerprint in fingerprints.items()}
        self._totals.publish(
            _get_latest_totals(self.log.read(list(fingerprints))), metadata
        )

    def read(self) -> DataFrame:
        """Return the totals per event date, with the ``snapshot_date`` of the drop that last changed them."""
        return self._totals.read()


def _get_latest_totals(log_df: DataFrame) -> DataFrame:
    return keep_first(log_df, [EVENT_DATE], [desc(SNAPSHOT_DATE)]).drop(
        "plays_change", "ms_change"
    )


def _compute_deltas_per_drop(plays_df: DataFrame) -> DataFrame:
    """Compute the net change in totals per drop and event date. Assumes at most one row per play and drop."""
    arrival_window = Window.partitionBy(*PLAYS.key).orderBy(SNAPSHOT_DATE)
    previous_best = F.min("copy").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    upserts_df = (
        plays_df.withColumn(
            "copy", build_sort_struct(plays_df.schema, cross_snapshot_order(PLAYS))
        )
        .withColumn("beaten", previous_best)
        .filter("beaten IS NULL OR copy < beaten")
    )
    return (
        upserts_df.select(
            SNAPSHOT_DATE, expr("stack(2, 1, copy, -1, beaten) AS (sign, play)")
        )
        .filter(isnotnull("play"))
        .groupBy(SNAPSHOT_DATE, to_date("play.played_at").alias(EVENT_DATE))
        .agg(
            F.sum("sign").alias("plays_change"),
            F.sum(col("sign") * col("play.ms_played")).alias("ms_change"),
        )
        .filter("plays_change != 0 OR ms_change != 0")
    )


def _with_running_totals(
    deltas_df: DataFrame, opening_totals_df: DataFrame
) -> DataFrame:
    cumulative_window = Window.partitionBy(EVENT_DATE).orderBy(SNAPSHOT_DATE)
    running_totals = {
        "plays": F.sum(coalesce("plays_change", "plays")).over(cumulative_window),
        "total_ms": F.sum(coalesce("ms_change", "total_ms")).over(cumulative_window),
    }
    return (
        union_all([opening_totals_df, deltas_df])
        .withColumns(running_totals)
        .filter(isnotnull("plays_change"))
    )
