"""Backfill a table that has fallen behind its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.operators.fingerprints import fingerprint_snapshots
from lakeconform.plans.inspection import count_rows_per_date
from lakeconform.plans.loads import Load
from lakeconform.sources.dated import get_snapshot_dates, filter_by_snapshot_dates
from lakeconform.sources.drops import list_delivered_dates


def catch_up(
    load: Load, source: str, external_bronze: DataFrame | None = None
) -> DataFrame:
    """Ingest the source dates missing from Bronze, then conform all new or stale dates.

    ``external_bronze`` contains snapshots ingested outside this warehouse, which are conformed without being copied
    to Bronze. Returns each date's ``origin`` (``bronze`` or ``source``) and row count per layer. The Silver count is
    null for a rebuilt history, whose size after each date is unknown. Expired dates are excluded.
    """
    external_dates = (
        []
        if external_bronze is None
        else load.retained(get_snapshot_dates(external_bronze))
    )
    ingested_dates = {*external_dates, *load.retained(load.bronze.dates())}
    missing_dates = [
        day
        for day in load.retained(list_delivered_dates(load.spark, source))
        if day not in ingested_dates
    ]
    load.land(source, missing_dates)

    dates = sorted([*ingested_dates, *missing_dates])
    versions = load.bronze.versions([day for day in dates if day not in external_dates])
    bronze = load.bronze.read(list(versions))
    if external_bronze is not None:
        bronze = bronze.unionByName(
            filter_by_snapshot_dates(external_bronze, external_dates),
            allowMissingColumns=True,
        )
        versions |= fingerprint_snapshots(
            external_bronze, external_bronze.columns, external_dates
        )
    stale_dates = load.stale_dates(versions)
    load.conform(stale_dates, bronze)
    load.mark_conformed({day: versions[day] for day in stale_dates})

    counts = count_rows_per_date(
        dates, bronze_rows=bronze, quarantine_rows=load.quarantine.read(dates)
    )
    return counts.join(load.silver_counts(dates), SNAPSHOT_DATE, "left").select(
        SNAPSHOT_DATE,
        when(col(SNAPSHOT_DATE).isin(*missing_dates), "source")
        .otherwise("bronze")
        .alias("origin"),
        "bronze_rows",
        "quarantine_rows",
        "silver_rows",
    )
