"""Integrity checks for SCD Type 2 history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lead,
    lit,
    when,
)

from lakeconform.declarations import Dimension
from lakeconform.functions.aggregates import sum_where
from lakeconform.operators.skew import SLICE, with_slice

_VIOLATION_COLUMNS = ("gaps", "overlapping", "wrong_flags")


def audit_history(
    history_df: DataFrame, dimension: Dimension, *, keys_are_short: bool = False
) -> DataFrame:
    """Count versions and violations per key. A valid key has one current row, contiguous intervals and an open end.

    Zero-length versions are counted but are not violations, because two changes can share a timestamp.

    A corrupt history can be arbitrarily skewed. Unless ``keys_are_short`` (see ``history.has_no_long_keys``),
    duplicates are therefore aggregated before the shuffle, adjacent versions are compared within slices, and only
    one summary row per slice is shuffled by key.
    """
    key = dimension.key
    start = col("valid_from")
    end = col("valid_to")
    row_count = col("_copies")
    next_start = col("_next_start")

    order_by = [start, end.asc_nulls_last(), "is_current"]
    if keys_are_short:
        versions_df = history_df.repartition(*key).withColumns(
            {"_copies": lit(1), SLICE: lit(0)}
        )
    else:
        distinct_df = history_df.groupBy(
            *key, "valid_from", "valid_to", "is_current"
        ).agg(count("*").alias("_copies"))
        versions_df = with_slice(distinct_df, *key, *order_by)
    slice_stats_df = (
        versions_df.withColumn(
            "_next_start",
            lead(start).over(Window.partitionBy(*key, SLICE).orderBy(*order_by)),
        )
        .groupBy(*key, SLICE)
        .agg(
            F.sum(row_count).alias("versions"),
            sum_where(col("is_current"), row_count).alias("current_rows"),
            (
                sum_where(_has_gap(start), row_count - 1)
                + count_if(_has_gap(next_start))
            ).alias("gaps"),
            (
                sum_where(_has_overlap(start), row_count - 1)
                + count_if(_has_overlap(next_start))
            ).alias("overlapping"),
            sum_where(end <= start, row_count).alias("empty_versions"),
            sum_where(col("is_current") != end.isNull(), row_count).alias(
                "wrong_flags"
            ),
            F.min(start).alias("valid_from"),
            F.max(when(next_start.isNull(), end)).alias("valid_to"),
        )
    )
    key_stats_df = (
        slice_stats_df.withColumn(
            "_next_start", lead(start).over(Window.partitionBy(*key).orderBy(SLICE))
        )
        .groupBy(*key)
        .agg(
            F.sum("versions").alias("versions"),
            F.sum("current_rows").alias("current_rows"),
            (F.sum("gaps") + count_if(_has_gap(next_start))).alias("gaps"),
            (F.sum("overlapping") + count_if(_has_overlap(next_start))).alias(
                "overlapping"
            ),
            F.sum("empty_versions").alias("empty_versions"),
            F.sum("wrong_flags").alias("wrong_flags"),
            bool_or(next_start.isNull() & end.isNull()).alias("last_open"),
        )
    )
    return key_stats_df.withColumn(
        "is_sound",
        (col("current_rows") == 1)
        & col("last_open")
        & (greatest(*_VIOLATION_COLUMNS) == 0),
    )


def get_invalid_keys(audit_df: DataFrame) -> DataFrame:
    return audit_df.filter("NOT is_sound")


def _has_gap(next_start: Column) -> Column:
    return col("valid_to") < next_start


def _has_overlap(next_start: Column) -> Column:
    return next_start.isNotNull() & (
        isnull("valid_to") | (col("valid_to") > next_start)
    )
