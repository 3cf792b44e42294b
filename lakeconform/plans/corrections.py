"""Remove data from a warehouse: erase accounts and roll back extracts that were loaded by mistake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeconform.plans.loads import (
    DimensionLoad,
    EventLoad,
    Load,
    build_history_metadata,
    layer_path,
)
from lakeconform.plans.merging import merge_drops
from lakeconform.runtime import run_concurrently
from lakeconform.sources.dated import DatedTable, get_snapshot_dates
from lakeconform.sources.files import Folder

_WITHDRAWN = "withdrawn"
_RAW_LAYERS = ("quarantine", "bronze")


def erase_accounts(loads: Sequence[Load], accounts: DataFrame) -> None:
    """Erase ``accounts`` from every layer of ``loads``, as if their rows had never been ingested.

    ``accounts`` must contain the column that the tables declare as their ``account``. The IDs are persisted first, so
    later ingestion and replays exclude their rows. Only affected date partitions are rewritten, and a failed run can
    be completed by rerunning it. Tables derived from Silver and the raw text of corrupt records are not searched.
    """
    for load in loads:
        if not load.erased:
            raise ValueError(f"{load.table.name} declares no account field")
        load.bronze.require_batch_writer()
    for load in {load.erased.path: load for load in loads}.values():
        load.erased.recover()
        load.erased.publish(
            load.erased.read()
            .unionByName(accounts.select(load.table.account))
            .dropna()
            .distinct()
        )
    run_concurrently(
        accounts.sparkSession,
        *(partial(_erase_from_dated_layers, load) for load in loads),
    )


def withdraw_extract(load: DimensionLoad, snapshot_date: date) -> None:
    """Roll back the extract for ``snapshot_date`` as if it had never been loaded, without reading the source.

    Only the keys in that extract are merged again, using Bronze data from the remaining dates. The date's Bronze and
    quarantine partitions are archived in ``<warehouse>/withdrawn`` for inspection. This operation is idempotent.
    """
    load.silver.recover()
    snapshots, predates_bronze = load.merged_drops(), load.silver.notes().get(
        "predates_bronze", False
    )
    if snapshots.pop(snapshot_date, None):
        inherited = load.silver.read_inherited() if predates_bronze else None
        if predates_bronze and inherited is None:
            raise ValueError(
                f"{load.silver.path} began before its Bronze; pass that beginning as inherited_history"
            )
        key_cols = list(load.table.key)
        affected_keys = load.extracts(load.bronze.read([snapshot_date])).select(
            *key_cols
        )
        rebuilt = (
            None
            if inherited is None
            else inherited.join(affected_keys, key_cols, "left_semi")
        )
        if snapshots:
            extracts = load.extracts(load.bronze.read(list(snapshots))).join(
                affected_keys, key_cols, "left_semi"
            )
            rebuilt = merge_drops(
                extracts, rebuilt, load.table, sorted(snapshots)
            ).history
        unaffected = load.silver.read().join(affected_keys, key_cols, "left_anti")
        snapshots = {
            day: entry if day < snapshot_date else entry._replace(versions=None)
            for day, entry in snapshots.items()
        }
        metadata = build_history_metadata(snapshots, predates_bronze)
        load.silver.publish(
            unaffected if rebuilt is None else unaffected.unionByName(rebuilt), metadata
        )

    archive_path = f"{layer_path(load.warehouse, _WITHDRAWN, load.table)}/{uuid4().hex}"
    for layer in _RAW_LAYERS:
        getattr(load, layer).move_date(snapshot_date, f"{archive_path}/{layer}")


def _erase_from_dated_layers(load: Load) -> None:
    """Delete erased accounts from each layer. Bronze is last because a retry uses it to find the affected dates."""
    if isinstance(load, EventLoad):
        # Deduplication may now keep another account's copy of an event, so reprocess the dates still in Bronze.
        dates = {*_get_affected_dates(load, load.silver)} & {*load.bronze.dates()}
        load.write_silver(load.bronze.read(list(dates)), list(dates))
        _rewrite_affected_partitions(load, load.silver)
    else:
        _erase_from_history(load)
    withdrawn = Folder(load.spark, layer_path(load.warehouse, _WITHDRAWN, load.table))
    for layer in _RAW_LAYERS:
        table = getattr(load, layer)
        for name in withdrawn.names():
            _rewrite_affected_partitions(
                load,
                DatedTable(
                    load.spark, f"{withdrawn.path}/{name}/{layer}", table.schema
                ),
            )
        _rewrite_affected_partitions(load, table)


def _erase_from_history(load: DimensionLoad) -> None:
    load.silver.recover()
    if (history := load.silver.read_if_present()) is None:
        return
    # Update the fingerprints so that snapshots about to lose rows are not mistaken for redeliveries.
    snapshots = load.merged_drops()
    dates = [day for day in _get_affected_dates(load, load.bronze) if day in snapshots]
    bronze = load.bronze.read(dates)
    before, after = (
        load.fingerprints(df, dates) for df in (bronze, load.admitted(bronze))
    )
    snapshots |= {
        day: snapshots[day]._replace(fingerprint=after[day])
        for day in dates
        if snapshots[day].fingerprint == before[day]
    }
    load.silver.publish(
        load.admitted(history),
        build_history_metadata(
            snapshots, load.silver.notes().get("predates_bronze", True)
        ),
    )


def _rewrite_affected_partitions(load: Load, table: DatedTable) -> None:
    dates = _get_affected_dates(load, table)
    table.replace(load.admitted(table.read(dates)), dates)


def _get_affected_dates(load: Load, table: DatedTable) -> list[date]:
    df = table.read()
    return get_snapshot_dates(
        df.join(
            load.erased.read().toDF("_erased"),
            load.account_of(df) == col("_erased"),
            "semi",
        )
    )
