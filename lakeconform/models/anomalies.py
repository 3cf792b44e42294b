"""Detect snapshots that pass validation but whose value distributions differ from the feed's other snapshots.

Typical causes are a changed unit, a clock offset, or a field stuck on its default value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    greatest,
    hour,
    inline,
    length,
    lit,
    log2,
    median,
    pmod,
    row_number,
    signum,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lakeconform.declarations import SNAPSHOT_DATE, Dimension, Measure, Table

# Drift below this Hellinger distance is negligible, however stable the feed is.
MIN_DISTANCE = 0.1
_HASH_BINS = 32


def detect_distribution_drift(
    valid_df: DataFrame, table: Table, tolerance: float = 3.0
) -> DataFrame:
    """Compute the Hellinger ``distance`` from the baseline and an ``is_abnormal`` flag per snapshot and feature.

    ``is_abnormal`` is null (unknown) while the feed has fewer than three snapshots, as counted in ``drops``.

    The baseline histogram uses each bin's median share across all snapshots, so it is robust to a few bad ones. The
    ``threshold`` is ``tolerance`` times the larger of the median distance and the expected sampling noise for a
    snapshot of this size. A single aggregation scans the records; the windows see only a few dozen bins per snapshot.
    """
    feature_bins = (
        struct(lit(name).alias("feature"), bin_expr.cast("int").alias("bin"))
        for name, bin_expr in _binned_features(table).items()
    )
    histograms_df = (
        valid_df.select(SNAPSHOT_DATE, inline(array(*feature_bins)))
        .groupBy("feature", SNAPSHOT_DATE, "bin")
        .count()
        .repartition("feature")
    )

    by_feature = Window.partitionBy("feature")
    snapshot_count = size(collect_set(SNAPSHOT_DATE).over(by_feature))
    share = col("count") / F.sum("count").over(
        Window.partitionBy("feature", SNAPSHOT_DATE)
    )
    # Rank in descending order to find the median without adding rows for snapshots in which the bin is empty.
    share_rank = row_number().over(
        Window.partitionBy("feature", "bin").orderBy(desc("share"))
    )
    median_share = when(share_rank == ceil(col("drops") / 2), col("share"))
    baseline_share = F.max("median").over(Window.partitionBy("feature", "bin")) / F.sum(
        "median"
    ).over(by_feature)
    overlap = coalesce(F.sum(sqrt(col("share") * col("usual"))), lit(0.0))
    distances_df = (
        histograms_df.withColumns({"drops": snapshot_count, "share": share})
        .withColumn("median", median_share)
        .withColumns(
            {"usual": baseline_share, "usual_bins": count("median").over(by_feature)}
        )
        .groupBy("feature", SNAPSHOT_DATE, "drops", "usual_bins")
        .agg(
            F.sum("count").alias("valid_rows"),
            sqrt(greatest(1 - overlap, lit(0.0))).alias("distance"),
        )
    )

    noise = sqrt(col("usual_bins") / (8 * col("valid_rows")))
    threshold = greatest(
        tolerance * greatest(median("distance").over(by_feature), noise),
        lit(MIN_DISTANCE),
    )
    # At least three snapshots are needed to distinguish an outlier from the baseline.
    is_abnormal = when(col("drops") > 2, col("distance") > col("threshold"))
    return distances_df.withColumn("threshold", threshold).select(
        SNAPSHOT_DATE,
        "feature",
        "valid_rows",
        "drops",
        "distance",
        "threshold",
        is_abnormal.alias("is_abnormal"),
    )


def _binned_features(table: Table) -> dict[str, Column]:
    """Return expressions that map each non-key field to a bounded number of bins, keyed by feature name."""
    # Full extracts repeat their timestamps, so ages grow daily. Only the sign (past, present, future) is informative.
    age_bin = (
        signum
        if isinstance(table, Dimension) and table.full_extract
        else _magnitude_bin
    )
    features = {}
    for field in map(table.field, table.value_names):
        value = col(field.name)
        if field.type == "timestamp":
            features[f"{field.name}.hour"] = hour(value)
            features[f"{field.name}.age"] = age_bin(datediff(SNAPSHOT_DATE, value))
        elif isinstance(field, Measure):
            features[f"{field.name}.magnitude"] = _magnitude_bin(value)
        else:
            features[f"{field.name}.values"] = pmod(xxhash64(value), lit(_HASH_BINS))
            if field.type == "string":
                features[f"{field.name}.length"] = _magnitude_bin(length(value))
    return features


def _magnitude_bin(number: Column) -> Column:
    return signum(number) * ceil(log2(1 + F.abs(number.cast("double"))))
