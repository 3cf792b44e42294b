"""Reproducible random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from lakeconform.operators.dedup import top_n_per_key


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement, adding ``sample_no`` and ``group_rows``.

    Each row gets a random score and the lowest scores are selected. Scores come from a hash of the row's content,
    so row order does not matter. Duplicate rows need different scores to be sampled with equal probability, but
    numbering them would send them all to one task. Instead, duplicates are counted and only their lowest scores are
    generated, as exponential order statistics: each increment is an exponential variate divided by the number of
    remaining duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))

    def add_increment(score: Column, rank: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64("_content", rank), 12) + 0.5) / 2.0**52
        return score - log(uniform) / (col("_copies") - rank + 1)

    scored = (
        row_counts.withColumn(
            "_content", xxhash64(lit(seed), to_json(struct(*df.columns)))
        )
        .withColumn(
            "_copy", explode(sequence(lit(1), least("_copies", lit(sample_size))))
        )
        .withColumn(
            "_ticket", aggregate(sequence(lit(1), "_copy"), lit(0.0), add_increment)
        )
    )
    group_sizes = row_counts.groupBy(struct(*keys).alias("_group")).agg(
        F.sum("_copies").alias("group_rows")
    )
    sampled = top_n_per_key(
        scored, keys, ["_ticket", *value_cols], sample_size, "sample_no"
    )
    return sampled.join(group_sizes, struct(*keys) == col("_group")).select(
        *keys, "sample_no", "group_rows", *value_cols
    )
