"""Convert a set of values into range filters for Parquet predicate pushdown and data skipping."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    signum,
)
from pyspark.sql.types import DateType, IntegralType, TimestampType

MAX_RANGES = 16
_BANDS_PER_DOUBLING = 16


def covering_ranges(df: DataFrame, column: str) -> list[tuple[Column, Column]]:
    """Return up to ``MAX_RANGES`` inclusive ranges that cover all non-null values, split at the widest gaps.

    An outlier, such as one old ID among new ones, gets its own range instead of widening another. Values are grouped
    into at most about 2,000 log-scale buckets by distance from the median. String columns get a single range.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, DateType | TimestampType):
        numeric_value = col(column).cast("timestamp").cast("double")
    else:
        numeric_value = (
            col(column).cast("double")
            if isinstance(data_type, IntegralType)
            else lit(0.0)
        )
    non_null_df = df.filter(isnotnull(column))
    distance = numeric_value - lit(
        non_null_df.agg(percentile_approx(numeric_value, 0.5, 100)).first()[0]
    )
    bucket = signum(distance) * floor(log2(1 + F.abs(distance)) * _BANDS_PER_DOUBLING)
    # Collect bounds as strings: Python datetimes are converted to the local time zone and cannot exceed year 9999.
    bounds = [
        F.min(numeric_value),
        F.max(numeric_value),
        F.min(column).cast("string"),
        F.max(column).cast("string"),
    ]
    buckets = sorted(
        row[1:] for row in non_null_df.groupBy(bucket).agg(*bounds).collect()
    )

    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
    return [
        (
            lit(buckets[start][2]).cast(data_type),
            lit(buckets[end - 1][3]).cast(data_type),
        )
        for start, end in pairwise(split_points)
    ]


def any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, pushing range filters on the first column down to the scan."""
    leading_col = keys_df.columns[0]
    range_filter = any_of(
        [
            col(leading_col).between(low, high)
            for low, high in covering_ranges(keys_df, leading_col)
        ]
    )
    return (
        df.filter(range_filter)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(*df.columns)
    )
