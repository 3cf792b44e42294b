"""Snapshot checksums for change detection, and key fingerprints for duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from lakeconform.declarations import SNAPSHOT_DATE

KEY_SUMMARY_SCHEMA = f"bits int, fingerprint bigint, {SNAPSHOT_DATE} date"
# The Parquet v2 writer delta-encodes sorted fingerprints to about two bytes each.
KEY_SUMMARY_OPTIONS = {"parquet.writer.version": "v2"}
# Fingerprint width increases in steps, so a feed has to grow 16x before a key needs an additional lookup.
_BITS_PER_STEP = 4
_USUAL_LENGTHS = 4


def row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash that can be summed into an order-independent checksum without overflow."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")


def fingerprint_snapshots(
    df: DataFrame, columns: Sequence[str], dates: Sequence[date]
) -> dict[date, str]:
    """Return a checksum string over ``columns`` for each snapshot in ``dates``."""
    if not dates:
        return {}
    snapshots_df = df.filter(col(SNAPSHOT_DATE).isin(*dates))
    checksums = dict(
        snapshots_df.groupBy(SNAPSHOT_DATE).agg(F.sum(row_hash(columns))).collect()
    )
    return {day: str(checksums.get(day, 0)) for day in dates}


def summarise_keys(
    df: DataFrame, keys: Sequence[str], total_keys: int, false_positive_rate: float
) -> DataFrame:
    """Return sorted key fingerprints per snapshot, sized to meet ``false_positive_rate`` for ``total_keys`` overall."""
    required_bits = math.log2(_USUAL_LENGTHS * max(total_keys, 1) / false_positive_rate)
    bits = min(_BITS_PER_STEP * math.ceil(required_bits / _BITS_PER_STEP), 64)
    summary_df = df.select(
        lit(bits).alias("bits"),
        _fingerprint(keys, bits).alias("fingerprint"),
        SNAPSHOT_DATE,
    )
    return summary_df.orderBy(SNAPSHOT_DATE, "fingerprint")


def flag_possible_duplicates(
    df: DataFrame, summaries_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, marking every row whose key is in an earlier snapshot's summary. False positives are possible.

    Summaries with the same bit width are aggregated to each fingerprint's first-seen date. This needs one join per
    width, regardless of the number of snapshots.
    """
    flagged_df = df.withColumn(flag_col, lit(False))
    for (bits,) in summaries_df.select("bits").distinct().collect():
        same_width_df = summaries_df.filter(col("bits") == bits)
        first_seen_df = same_width_df.groupBy(col("fingerprint").alias("_known")).agg(
            F.min(SNAPSHOT_DATE).alias("_since")
        )
        seen_before = col(flag_col) | coalesce(
            col("_since") < col(SNAPSHOT_DATE), lit(False)
        )
        joined_df = flagged_df.join(
            first_seen_df, _fingerprint(keys, bits) == col("_known"), "left"
        )
        flagged_df = joined_df.select(*df.columns, seen_before.alias(flag_col))
    return flagged_df


def _fingerprint(keys: Sequence[str], bits: int) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 64 - bits)
