"""Approximate aggregates from mergeable, bounded-size sketches, for metrics whose exact value needs a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from lakeconform.declarations import EVENT_DATE, SNAPSHOT_DATE
from lakeconform.reports.listening import WEEK_DAYS

LISTENER_SKETCH_SCHEMA = f"{EVENT_DATE} date, listeners binary, {SNAPSHOT_DATE} date"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LISTENER_SKETCH_BITS = 14
# A KLL quantile sketch of this size has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192
# Number of counters in a frequent-items sketch. The count error is at most 0.05% of all rows.
_TRACKED_VALUES = 4_000
# Per-task sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 256


def build_listener_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct users per drop and event date."""
    sketch = hll_sketch_agg("user_id", _LISTENER_SKETCH_BITS)
    return silver.groupBy(SNAPSHOT_DATE, EVENT_DATE).agg(sketch.alias("listeners"))


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week listeners for each day with plays from ``build_listener_sketches`` output."""
    exploded = sketches.withColumn(
        "days_since", explode(sequence(lit(0), lit(WEEK_DAYS - 1)))
    )
    daily_sketch = when(col("days_since") == 0, col("listeners"))
    estimates = exploded.groupBy(
        date_add(EVENT_DATE, "days_since").alias(EVENT_DATE)
    ).agg(
        hll_sketch_estimate(hll_union_agg(daily_sketch)).alias("daily_users"),
        hll_sketch_estimate(hll_union_agg("listeners")).alias("weekly_users"),
    )
    return estimates.filter(col("daily_users") > 0)


def estimate_delay_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate per-drop quantiles of the delay from ``played_at`` to ``created_at``, in microseconds."""
    delay = unix_micros("created_at") - unix_micros("played_at")
    per_drop = (
        silver.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(SNAPSHOT_DATE, "merge_group")
        .agg(kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_SIZE).alias("delays"))
        .groupBy(SNAPSHOT_DATE)
        .agg(kll_merge_agg_bigint("delays").alias("delays"))
    )
    quantiles = (
        struct(
            lit(percentile).alias("percent"),
            kll_sketch_get_n_bigint("delays").alias("plays"),
            kll_sketch_get_quantile_bigint("delays", lit(percentile / 100)).alias(
                "delay_us"
            ),
        )
        for percentile in percentiles
    )
    return per_drop.select(SNAPSHOT_DATE, inline(array(*quantiles)))


def find_hot_keys(
    df: DataFrame, fields: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values of integer ``fields`` that occur in at least ``share`` of the rows, plus some just below that."""
    threshold = 0.75 * share
    if threshold * _TRACKED_VALUES < 10:
        raise ValueError(f"a share of {share} is within the error of the sketch")
    values = (
        struct(lit(name).alias("field"), col(name).cast("bigint").alias("value"))
        for name in fields
    )
    per_field = (
        df.select(
            (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
            inline(array(*values)),
        )
        .groupBy("field", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("field")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_values = expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})")
    estimates = per_field.select(
        "field", inline(top_values).alias("key_value", "estimated_rows"), "total_rows"
    )
    return estimates.filter(col("estimated_rows") >= threshold * col("total_rows"))
