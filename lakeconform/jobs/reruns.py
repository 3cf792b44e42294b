"""Jobs that reprocess snapshots after a resend, a rule change, a late arrival or a failure."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeconform.declarations import SNAPSHOT_DATE, Rule
from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs.inputs import Inputs, resolve_output_root
from lakeconform.operators.validation import violates_rule
from lakeconform.plans.inspection import count_rows_per_date
from lakeconform.plans.loads import DimensionLoad, EventLoad
from lakeconform.runtime import run_concurrently, materialize, union_all
from lakeconform.sources.dated import DatedTable, get_snapshot_dates
from lakeconform.sources.published import Notes, PublishedTable

PLAYED_BEFORE_RECORDED = Rule("played_at out of range", "played_at <= created_at")


def reload_resent_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the Bronze plays, overwrite the resent snapshot dates in every layer, and return Silver.

    A resend replaces its whole partition: omitted plays are removed, and old rows take no part in deduplication.
    """
    inputs = Inputs(spark, data_dir)
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    for batch_df in (inputs.bronze(PLAYS), inputs.resent_plays()):
        dates = get_snapshot_dates(batch_df)
        load.bronze.replace(batch_df, dates)
        load.conform(dates)
    return load.silver.read()


def revalidate_plays(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rule: Rule = PLAYED_BEFORE_RECORDED,
) -> DataFrame:
    """Conform the Bronze plays, reprocess them with an additional ``rule``, and report its impact per snapshot date.

    A rule only removes deduplication candidates, so the row retained for a play changes if and only if the old row
    violates the rule and the play is still in Silver. This avoids keeping a copy of the old Silver table.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    bronze_df = inputs.bronze(PLAYS)
    dates = inputs.landed_dates(PLAYS)
    join_keys = [*PLAYS.key, SNAPSHOT_DATE]
    load = EventLoad(spark, PLAYS, warehouse)
    load.conform(dates, bronze_df)
    silver_df = load.silver.read()
    rejected_df = load.quarantine.read()
    counts_before_df, invalid_keys_df = run_concurrently(
        spark,
        lambda: materialize(
            count_rows_per_date(
                dates, silver_before=silver_df, quarantine_before=rejected_df
            ),
            "counts",
        ),
        lambda: materialize(
            silver_df.filter(violates_rule(rule)).select(*join_keys), "displaced"
        ),
    )

    EventLoad(spark, PLAYS.with_rule(rule), warehouse).conform(dates, bronze_df)
    counts_after_df = count_rows_per_date(
        dates,
        silver_after=load.silver.read(),
        quarantine_after=load.quarantine.read(),
        winners_changed=load.silver.read().join(
            invalid_keys_df, join_keys, "left_semi"
        ),
    )
    return counts_before_df.join(counts_after_df, SNAPSHOT_DATE).select(
        SNAPSHOT_DATE,
        "silver_before",
        "silver_after",
        "quarantine_before",
        "quarantine_after",
        "winners_changed",
    )


def backfill_late_user_drop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the user history after backfilling the second-latest snapshot, and again after replaying the latest.

    The first load of the latest snapshot discards rows that appear unchanged. Replaying it restores the versions of
    users whose attributes changed in the late snapshot and then reverted.
    """
    source, dates = Inputs(spark, data_dir).waiting_drops(USERS)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    late_dates = dates[-2:-1]
    for snapshot_date in [*dates[:-2], *dates[-1:], *late_dates]:
        load.run(source, [snapshot_date])
    backfilled_df = materialize(load.silver.read(), "history")
    load.run(None, dates[-1:], stage="silver", replay=True)
    return _union_phases(late=backfilled_df, replayed=load.silver.read())


def restart_play_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Interrupt the latest play load twice, recover it from Bronze alone, and return row counts per layer."""
    source, dates = Inputs(spark, data_dir).waiting_drops(PLAYS)
    warehouse = resolve_output_root(spark, out)
    latest_dates = dates[-1:]
    load = EventLoad(spark, PLAYS, warehouse)

    def count_layer_rows() -> DataFrame:
        bronze_df = load.bronze.read()
        rejected_df = load.quarantine.read()
        silver_df = load.silver.read()
        return count_rows_per_date(
            dates,
            bronze_rows=bronze_df,
            quarantine_rows=rejected_df,
            silver_rows=silver_df,
        )

    load.run(source, dates[:-1])
    load.run(source, latest_dates, stage="bronze")
    after_stop_df = materialize(count_layer_rows(), "counts")

    failing_load = EventLoad(spark, PLAYS, warehouse)
    failing_load.quarantine = _WriteFailingTable(
        spark, load.quarantine.path, load.quarantine.schema
    )
    with suppress(_InjectedFailure):
        failing_load.run(None, latest_dates, stage="silver")

    load.run(None, latest_dates, stage="silver")
    return _union_phases(after_stop=after_stop_df, after_restart=count_layer_rows())


def recover_user_publish(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Simulate a failure just before the latest user load commits, and return the history before and after a retry."""
    source, dates = Inputs(spark, data_dir).waiting_drops(USERS)
    warehouse = resolve_output_root(spark, out)
    latest_dates = dates[-1:]
    load = DimensionLoad(spark, USERS, warehouse)
    load.run(source, dates[:-1])

    failing_load = DimensionLoad(spark, USERS, warehouse)
    failing_load.silver = _CommitFailingTable(
        spark, load.silver.path, load.silver.schema
    )
    with suppress(_InjectedFailure):
        failing_load.run(source, latest_dates)
    after_stop_df = materialize(load.silver.read(), "history")

    load.run(source, latest_dates)
    return _union_phases(after_stop=after_stop_df, after_retry=load.silver.read())


class _InjectedFailure(Exception):
    """Raised to abort a load at a chosen point when testing recovery."""


class _WriteFailingTable(DatedTable):
    def replace(
        self, rows: DataFrame, dates: Sequence[date], *, regroup: bool = False
    ) -> None:
        raise _InjectedFailure


class _CommitFailingTable(PublishedTable):
    def commit(self, attempt: str, notes: Notes | None = None) -> None:
        raise _InjectedFailure


def _union_phases(**phases: DataFrame) -> DataFrame:
    return union_all(
        df.select(lit(phase).alias("phase"), "*") for phase, df in phases.items()
    )
