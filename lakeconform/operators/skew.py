"""Distribute skewed keys across multiple tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never splits a
window. This module detects skewed keys from a sample and salts only those keys. Operations that need a key's rows
in order use range partitions (slices) instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

SALT = "_lane"
SLICE = "_slice"
ROWS_PER_LANE = 50_000
MAX_SALT_BUCKETS = 4_096
# Limits the broadcast size (two numbers per key). Keys over the limit stay unsalted; each has under 0.01% of the rows.
MAX_CROWDED_KEYS = 10_000
# Sampling this many rows per full salt bucket estimates a skewed key's row count to within about 10%.
_SAMPLES_PER_SALT = 100


class SaltPlan:
    """Estimate how many salt buckets each key in ``rows`` needs. Salting affects only partitioning, never results."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._key_hash = xxhash64(
            *(col(key).cast(rows.schema[key].dataType) for key in keys)
        )
        # Use hashes instead of random numbers so that a retried task picks the same sample and the same salts.
        self._row_hash = xxhash64(*rows.columns)
        rows_per_sample = max(ROWS_PER_LANE // _SAMPLES_PER_SALT, 1)
        self._crowded = broadcast(
            rows.filter(pmod(self._row_hash, lit(rows_per_sample)) == 0)
            .groupBy(self._key_hash.alias("_key_hash"))
            .agg(ceil(count("*") * rows_per_sample / ROWS_PER_LANE).alias("_lanes"))
            .filter(col("_lanes") > 1)
            .orderBy(desc("_lanes"), "_key_hash")
            .limit(MAX_CROWDED_KEYS)
        )

    def spread(self) -> DataFrame:
        """Return all rows with a ``SALT`` column that assigns each row to one of its key's buckets."""
        return self._with_lane(self._rows, pmod(self._row_hash, self._lane_count()))

    def replicate(self, partners: DataFrame) -> DataFrame:
        """Replicate each row of ``partners`` once per ``SALT`` value of its key."""
        return self._with_lane(
            partners, explode(sequence(lit(0), self._lane_count() - 1))
        )

    def crowded_rows(self) -> DataFrame:
        """Return the rows of skewed keys, which need more than one salt bucket."""
        return self._matched(self._rows, "left_semi")

    def ordinary_rows(self) -> DataFrame:
        """Return the rows of non-skewed keys, each of which fits in a single task."""
        return self._matched(self._rows, "left_anti")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._crowded, self._key_hash == col("_key_hash"), how)

    def _with_lane(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self._matched(rows, "left").select(*rows.columns, salt.alias(SALT))

    @staticmethod
    def _lane_count() -> Column:
        return least(coalesce("_lanes", lit(1)), lit(MAX_SALT_BUCKETS))


def salted_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct, possibly skewed ``rows`` to ``partners``, which must have few rows per join key."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched partners once per lane")
    salt_plan = SaltPlan(rows, keys)
    return (
        salt_plan.spread()
        .join(salt_plan.replicate(partners), [*keys, SALT], how)
        .drop(SALT)
    )


def with_key_aggregate(
    rows: DataFrame, keys: Sequence[str], name: str, aggregate: Column
) -> DataFrame:
    """Add a per-key ``aggregate`` as column ``name``. Rows must be distinct and keys must not be null.

    Non-skewed keys use a window. Skewed keys (at most ``MAX_CROWDED_KEYS``) are pre-aggregated to one row each and
    joined back with a broadcast, which avoids shuffling their rows.
    """
    salt_plan = SaltPlan(rows, keys)
    non_skewed = salt_plan.ordinary_rows().withColumn(
        name, aggregate.over(Window.partitionBy(*keys))
    )
    skewed_aggregates = (
        salt_plan.crowded_rows().groupBy(*keys).agg(aggregate.alias(name))
    )
    return non_skewed.unionByName(
        salt_plan.crowded_rows().join(broadcast(skewed_aggregates), list(keys))
    )


def with_slice(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows that are unique on ``order`` into similarly sized slices, numbered in order by ``SLICE``.

    Partition boundaries are stable across task retries but not across jobs. Materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
