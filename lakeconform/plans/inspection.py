"""Utilities for inspecting warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lakeconform.declarations import SNAPSHOT_DATE, Table
from lakeconform.plans.loads import LAYERS, open_load
from lakeconform.runtime import create_local_df, union_all
from lakeconform.sources.published import get_current_location


def read_layer(
    spark: SparkSession,
    layer: str,
    warehouse: str | None = None,
    table: Table | None = None,
) -> DataFrame:
    """Read a warehouse table's ``bronze``, ``quarantine`` or ``silver`` layer. ``layer`` may also be any table path."""
    if layer not in LAYERS:
        return spark.read.parquet(get_current_location(spark, layer))
    if warehouse is None or table is None:
        raise ValueError(f"the name {layer} needs a warehouse and a table")
    return getattr(open_load(spark, table, warehouse), layer).read()


def register_views(spark: SparkSession, warehouse: str, *tables: Table) -> None:
    """Register the current contents of each table's layers as temporary views, such as ``silver_users``."""
    for table in tables:
        for layer in LAYERS:
            read_layer(spark, layer, warehouse, table).createOrReplaceTempView(
                f"{layer}_{table.name}"
            )


def profile(df: DataFrame) -> DataFrame:
    """Return ``row_count`` per ``snapshot_date``, if that column exists, plus a total row with a null date."""
    null_date = lit(None).cast("date").alias(SNAPSHOT_DATE)
    if SNAPSHOT_DATE not in df.columns:
        return df.agg(null_date, count("*").alias("row_count"))
    counts = df.groupBy(SNAPSHOT_DATE).agg(count("*").alias("row_count"))
    return counts.agg(
        null_date, coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    ).unionByName(counts)


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows sorted by ``snapshot_date``, then by the other columns, independent of file layout."""
    return df.orderBy(
        *sorted(df.columns, key=lambda name: name != SNAPSHOT_DATE)
    ).limit(num_rows)


def format_schema(df: DataFrame) -> str:
    """Format the schema with one column name and type per line."""
    return "\n".join(f"{name} {data_type}" for name, data_type in df.dtypes)


def count_rows_per_date(dates: Sequence[date], **layers: DataFrame) -> DataFrame:
    """Return one row per date with a count column for each named layer, including ``dates`` that have no rows."""
    spark = next(iter(layers.values())).sparkSession
    date_spine = create_local_df(
        spark, [(day,) for day in dates], f"{SNAPSHOT_DATE} date"
    )
    tagged = (
        df.select(SNAPSHOT_DATE, lit(1).alias(name)) for name, df in layers.items()
    )
    return (
        union_all([date_spine, *tagged])
        .groupBy(SNAPSHOT_DATE)
        .agg(*(count(name).alias(name) for name in layers))
    )
