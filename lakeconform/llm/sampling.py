"""Size-limited sampling of training data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lakeconform.operators.dedup import top_n_per_key

_ROWS_PER_SALT = 10


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], max_per_stratum: int, max_rows: int
) -> pa.Table:
    """Sample up to ``max_per_stratum`` distinct rows per stratum and ``max_rows`` in total, chosen and ordered by hash.

    Each stratum is salted, and every task keeps only its local top rows per salt. This keeps the shuffle small and
    prevents skew from a dominant stratum or heavily duplicated rows.
    """
    row_hash = xxhash64(*df.columns)
    rows_per_salt = min(max_per_stratum, _ROWS_PER_SALT)
    salted_df = df.withColumn(
        "_lane", pmod(row_hash, lit(max_per_stratum // rows_per_salt))
    )
    sampled_df = top_n_per_key(
        salted_df, [*strata_cols, "_lane"], [row_hash], rows_per_salt, "_rank"
    )
    distinct_df = sampled_df.groupBy(*df.columns).agg(F.min("_rank").alias("_rank"))
    return (
        distinct_df.orderBy("_rank", row_hash).limit(max_rows).drop("_rank").toArrow()
    )
