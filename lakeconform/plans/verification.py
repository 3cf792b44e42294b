"""Reconcile the stored Silver and quarantine layers against Bronze.

A layer becomes stale when a date is re-ingested but not conformed, when a load stops between writes, or when a rule
changes. In each case, rerun the stale dates with stage ``silver``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.operators.fingerprints import row_hash
from lakeconform.operators.validation import get_rejected_rows
from lakeconform.plans.loads import EventLoad, Load
from lakeconform.runtime import union_all
from lakeconform.sources.dated import filter_by_snapshot_dates


def verify_dates(load: Load, dates: Sequence[date] | None = None) -> DataFrame:
    """Return ``stored_rows``, ``implied_rows`` and ``is_stale`` per date-partitioned ``layer`` and non-empty date.

    Stored and expected rows are compared by summing row hashes, which ignores row order and file layout and avoids a
    join. A dimension history is not date-partitioned; use ``reports.users.find_history_mismatches`` to compare it with
    a rebuild. Expired dates are excluded because Silver is retained longer than Bronze.
    """
    bronze_df = load.bronze.read(dates)
    layers = {
        "quarantine": (load.quarantine.read(), get_rejected_rows(bronze_df, load.table))
    }
    if isinstance(load, EventLoad):
        layers["silver"] = (load.silver.read(), load.conformed(bronze_df))
    hashes_df = union_all(
        _hash_rows(
            filter_by_snapshot_dates(df, dates).select(*stored_df.columns), side
        ).withColumn("layer", lit(layer))
        for layer, (stored_df, expected_df) in layers.items()
        for side, df in (("stored", stored_df), ("implied", expected_df))
    )
    if cutoff := load.retained_from():
        hashes_df = hashes_df.filter(col(SNAPSHOT_DATE) >= cutoff)
    return hashes_df.groupBy("layer", SNAPSHOT_DATE).agg(
        count("stored").alias("stored_rows"),
        count("implied").alias("implied_rows"),
        (~F.sum("stored").eqNullSafe(F.sum("implied"))).alias("is_stale"),
    )


def _hash_rows(df: DataFrame, hash_column: str) -> DataFrame:
    return df.select(SNAPSHOT_DATE, row_hash(df.columns).alias(hash_column))
