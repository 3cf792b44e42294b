"""Distributed ranking for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lakeconform.operators.dedup import top_n_per_key

POSITION = "position"
_TIE_BANDS = 64


def with_position(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str
) -> DataFrame:
    """Add a 1-based ``position`` per key, by descending ``score_col``. Ties are broken by a hash of ``id_col``.

    Rows are numbered within hash buckets of equal score, and only the bucket counts are shuffled by key. This suits
    count-based scores, which have low cardinality regardless of the number of rows.
    """
    bucket_cols = [*keys, score_col, "_band"]
    bucketed_df = df.withColumn("_band", pmod(xxhash64(id_col), lit(_TIE_BANDS)))
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc(score_col), "_band")
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - col("count")).alias("_offset"))
    )
    position = col("_offset") + row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(id_col)
    )
    return bucketed_df.join(offsets_df, bucket_cols).select(
        *df.columns, position.alias(POSITION)
    )


def first_free_positions(
    occupied_df: DataFrame, keys: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return each key's ``n`` smallest 1-based positions missing from ``occupied_df``, numbered in ``rank_col``.

    Uses a gaps-and-islands approach: each occupied position emits +1 at that position and -1 at the next, so
    consecutive positions cancel out. This leaves the gap boundaries, of which only the first ``2 * n`` are needed.
    """
    boundaries_df = (
        occupied_df.select(
            *keys,
            expr(
                f"stack(3, {POSITION}, 1, {POSITION} + 1, -1, 1L, 0) AS (_edge, _change)"
            ),
        )
        .groupBy(*keys, "_edge")
        .agg((F.sum("_change") - (col("_edge") == 1).cast("int")).alias("_change"))
        .filter(col("_change") != 0)
    )
    next_boundary = lead("_edge").over(Window.partitionBy(*keys).orderBy("_edge"))
    free_positions_df = (
        top_n_per_key(boundaries_df, keys, ["_edge"], 2 * n, rank_col)
        .withColumn("_last", least(next_boundary, col("_edge") + n) - 1)
        .filter(col("_change") < 0)
        .select(*keys, explode(sequence("_edge", "_last")).alias(POSITION))
    )
    return top_n_per_key(free_positions_df, keys, [POSITION], n, rank_col)
