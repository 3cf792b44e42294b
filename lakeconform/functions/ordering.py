"""Convert a deduplication order to sort columns, or to a sortable struct for use in aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    desc,
    isnull,
    negative,
    struct,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StructType,
    TimestampType,
)

from lakeconform.declarations import SortKey


def sort_columns(sort_keys: Sequence[SortKey]) -> list[Column]:
    """Return sort expressions that rank the preferred row first."""
    return [
        desc(key.column) if key.descending else asc(key.column) for key in sort_keys
    ]


def build_sort_struct(schema: StructType, sort_keys: Sequence[SortKey]) -> Column:
    """Build a struct that sorts lowest for the preferred row and contains the sort columns under their own names.

    Taking its ``min`` selects the row to keep in a regular aggregation, alongside counts and sums over duplicates.
    """
    struct_fields = []
    for key in sort_keys:
        if key.descending:
            struct_fields.append(isnull(key.column).alias(f"_no_{key.column}"))
            struct_fields.append(
                _descending_sort_key(key.column, schema[key.column].dataType).alias(
                    f"_reversed_{key.column}"
                )
            )
        struct_fields.append(col(key.column))
    return struct(*struct_fields)


def _descending_sort_key(column: str, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return bitwise_not(unix_micros(column))
    if isinstance(data_type, DateType):
        return bitwise_not(unix_date(column))
    if isinstance(data_type, IntegralType):
        return bitwise_not(column)
    if isinstance(data_type, NumericType):
        return negative(column)
    raise TypeError(
        f"cannot aggregate by the largest {column}: {data_type.simpleString()} has no reverse order"
    )
