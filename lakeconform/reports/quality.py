"""Data quality and reconciliation reports for a table's drops. They work with any declared table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    inline,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
)

from lakeconform.declarations import (
    REJECT_REASON,
    SNAPSHOT_DATE,
    Dimension,
    EventFeed,
    Field,
    Table,
)
from lakeconform.functions.aggregates import sum_where
from lakeconform.operators.dedup import clean_extracts, deduplicate_with_aggregates
from lakeconform.operators.replay import SnapshotReplay
from lakeconform.operators.skew import SLICE
from lakeconform.operators.validation import RAW, cast_fields, get_valid_rows, validate
from lakeconform.runtime import union_all
from lakeconform.sources.dated import get_snapshot_dates

VALUES_PER_TASK = 1_000_000


def reject_reasons(bronze: DataFrame, table: Table) -> DataFrame:
    """Report the rejected row count, its share of the drop, and the source file count per drop and reject reason."""
    rejected_file = when(isnotnull(REJECT_REASON), col("source_file"))
    per_reason = (
        validate(bronze, table)
        .groupBy(SNAPSHOT_DATE, REJECT_REASON)
        .agg(
            count("*").alias("rejected_rows"),
            count_distinct(rejected_file).alias("source_files"),
        )
    )
    share = col("rejected_rows") / F.sum("rejected_rows").over(
        Window.partitionBy(SNAPSHOT_DATE)
    )
    shares = per_reason.select(
        SNAPSHOT_DATE,
        REJECT_REASON,
        "rejected_rows",
        share.alias("share"),
        "source_files",
    )
    return shares.filter(isnotnull(REJECT_REASON))


def profile_fields(bronze: DataFrame, table: Table) -> DataFrame:
    """Profile each field per drop: null and unparseable counts, distinct typed values, and maximum raw length.

    Fields are profiled independently, which exposes errors masked by a row's first reject reason or by an optional
    field being set to null. Values are pre-aggregated within hash buckets and then aggregated by value. Both stages
    get one task per ``VALUES_PER_TASK`` values, so task memory does not grow with the table.
    """

    def build_field_struct(field: Field) -> Column:
        value = (
            unix_micros(field.name) if field.type == "timestamp" else col(field.name)
        )
        is_number = field.type in ("timestamp", "bigint", "int")
        return struct(
            lit(field.name).alias("field"),
            (value if is_number else lit(None)).cast("bigint").alias("number"),
            (lit(None) if is_number else value).cast("string").alias("text"),
            length(col(f"{RAW}.{field.name}").cast("string")).alias("length"),
        )

    min_tasks = bronze.count() * len(table.fields) // VALUES_PER_TASK + 1
    num_tasks = max(min_tasks, bronze.sparkSession.sparkContext.defaultParallelism)
    df = bronze.select(SNAPSHOT_DATE, *table.field_names)
    # Hashing gives a retried task the same records. Duplicates share a bucket, but aggregate to one entry per value.
    bucketed = df.withColumn(
        SLICE, pmod(F.hash(*df.columns), lit(num_tasks))
    ).repartitionById(num_tasks, SLICE)
    keys = [SNAPSHOT_DATE, "field", "number", "text"]
    per_value = (
        cast_fields(bucketed, table)
        .select(
            SLICE, SNAPSHOT_DATE, inline(array(*map(build_field_struct, table.fields)))
        )
        .groupBy(SLICE, *keys)
        .agg(
            count("*").alias("rows"),
            count("length").alias("filled"),
            F.max("length").alias("length"),
        )
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("filled").alias("filled"),
            F.max("length").alias("length"),
        )
    )
    is_parsed = isnotnull("number") | isnotnull("text")
    return per_value.groupBy(SNAPSHOT_DATE, "field").agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("filled")).alias("null_rows"),
        sum_where(~is_parsed, "filled").alias("unreadable_rows"),
        count_if(is_parsed).alias("distinct_values"),
        F.max("length").alias("max_length"),
    )


def drop_volumes(
    records: DataFrame, *, lookback_days: int = 7, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare the daily row count of each ``feed`` with the median of its recent drops, including missing days."""
    by_date = Window.partitionBy("feed").orderBy(SNAPSHOT_DATE)
    range_end = coalesce(
        date_sub(lead(SNAPSHOT_DATE).over(by_date), 1), col(SNAPSHOT_DATE)
    )
    daily_counts = (
        records.groupBy("feed", SNAPSHOT_DATE)
        .count()
        .withColumn("days", sequence(SNAPSHOT_DATE, range_end))
        .select("feed", "count", posexplode("days").alias("days_after", SNAPSHOT_DATE))
        .select(
            "feed",
            SNAPSHOT_DATE,
            when(col("days_after") == 0, col("count")).alias("rows"),
        )
        .withColumn(
            "baseline",
            percentile("rows", 0.5).over(by_date.rowsBetween(-lookback_days, -1)),
        )
    )
    volume = col("rows")
    baseline = col("baseline")
    status = (
        when(volume.isNull(), "missing")
        .when(volume < low * baseline, "low")
        .when(volume > high * baseline, "high")
        .otherwise("normal")
    )
    row_count = coalesce(volume, lit(0)).alias("row_count")
    return daily_counts.select(
        "feed", SNAPSHOT_DATE, row_count, baseline, status.alias("status")
    )


def reconcile_events(bronze: DataFrame, table: EventFeed, measure: str) -> DataFrame:
    """Count each drop's rejected, silver and duplicate rows, and sum ``measure`` for the silver and duplicate rows."""
    validated = validate(bronze, table).withColumn("_valid", isnull(REJECT_REASON))
    # The remaining sort keys only break ties between duplicates with the same measure.
    sort_keys = table.winner_order[
        : [key.column for key in table.winner_order].index(measure) + 1
    ]
    per_key = deduplicate_with_aggregates(
        validated,
        [*table.key, SNAPSHOT_DATE, "_valid"],
        sort_keys,
        _copies=count("*"),
        _total=F.sum(measure),
    )
    is_valid = col("_valid")
    row_count = col("_copies")
    unit = table.field(measure).unit or measure
    return per_key.groupBy(SNAPSHOT_DATE).agg(
        F.sum(row_count).alias("bronze_rows"),
        sum_where(~is_valid, row_count).alias("rejected_rows"),
        count_if(is_valid).alias("silver_rows"),
        sum_where(is_valid, row_count - 1).alias("duplicate_rows"),
        sum_where(is_valid, measure).alias(f"silver_{unit}"),
        sum_where(is_valid, col("_total") - col(measure)).alias(f"duplicate_{unit}"),
    )


def reconcile_dimension(bronze: DataFrame, dimension: Dimension) -> DataFrame:
    """Count rejected and duplicate rows, and new, changed and unchanged keys, for each drop merged in date order."""
    is_valid = isnull(REJECT_REASON)
    row_counts = (
        validate(bronze, dimension)
        .groupBy(SNAPSHOT_DATE)
        .agg(
            count("*").alias("bronze_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            count_distinct(
                *(when(is_valid, col(name)) for name in dimension.key)
            ).alias("winners"),
        )
    )
    extracts = clean_extracts(get_valid_rows(bronze, dimension), dimension)
    merge_stats = SnapshotReplay(
        extracts, None, dimension, get_snapshot_dates(bronze)
    ).effects()
    return (
        row_counts.join(merge_stats, SNAPSHOT_DATE, "left")
        .fillna(0)
        .selectExpr(
            SNAPSHOT_DATE,
            "bronze_rows",
            "rejected_rows",
            "bronze_rows - rejected_rows - winners AS duplicate_rows",
            f"new_keys AS `new_{dimension.name}`",
            f"changed_keys AS `changed_{dimension.name}`",
            f"winners - new_keys - changed_keys AS `unchanged_{dimension.name}`",
            "versions_after",
        )
    )


def reject_coverage(bronze: DataFrame, resent: DataFrame, table: Table) -> DataFrame:
    """Count rejects per drop and reason by whether their key has a valid record in that drop, another, or a resend.

    Duplicates are pre-aggregated, so each key's window holds only one row per drop and reason.
    """
    key_counts = (
        union_all(
            [validate(bronze, table), get_valid_rows(resent, table).drop(SNAPSHOT_DATE)]
        )
        .groupBy(*table.key, SNAPSHOT_DATE, REJECT_REASON)
        .agg(count("*").alias("_copies"))
        .repartition(*table.key)
    )
    is_valid = isnull(REJECT_REASON)
    by_key = Window.partitionBy(*table.key)
    conditions = {
        "no_key_rows": array_contains(array(*map(isnull, table.key)), True),
        "same_drop_rows": bool_or(is_valid).over(
            Window.partitionBy(*table.key, SNAPSHOT_DATE)
        ),
        "other_drop_rows": bool_or(is_valid & isnotnull(SNAPSHOT_DATE)).over(by_key),
        "resent_rows": bool_or(is_valid).over(by_key),
        "lost_rows": lit(True),
    }
    first_match = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return (
        key_counts.withColumn("_verdict", first_match)
        .filter(~is_valid)
        .groupBy(SNAPSHOT_DATE, REJECT_REASON)
        .agg(
            F.sum("_copies").alias("rejected_rows"),
            *(
                sum_where(col("_verdict") == name, "_copies").alias(name)
                for name in conditions
            ),
        )
    )


def check_drop_quality(
    incoming: DataFrame,
    stored: DataFrame,
    table: Table,
    *,
    max_reject_share: float = 0.2,
    max_lost_share: float = 0.2,
) -> DataFrame:
    """Check each ``incoming`` drop against quality thresholds before it overwrites any ``stored`` rows for its date.

    The ``verdict`` is ``too_many_rejects``, ``too_many_lost`` if too many currently valid keys have no valid record
    in the incoming drop, or ``accepted``.
    """
    new = validate(incoming, table).select(
        *table.key, SNAPSHOT_DATE, isnotnull(REJECT_REASON).alias("_rejected")
    )
    existing = get_valid_rows(stored, table).select(*table.key, SNAPSHOT_DATE)
    row_count = col("row_count")
    reject_count = col("rejected_rows")
    per_drop = (
        union_all([new, existing])
        .groupBy(*table.key, SNAPSHOT_DATE)
        .agg(
            count("_rejected").alias("row_count"),
            count_if("_rejected").alias("rejected_rows"),
            bool_or(isnull("_rejected")).alias("_stored"),
        )
        .groupBy(SNAPSHOT_DATE)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(reject_count).alias("rejected_rows"),
            count_if("_stored").alias("stored_keys"),
            count_if(col("_stored") & (row_count == reject_count)).alias("lost_keys"),
        )
    )
    verdict = (
        when(reject_count > max_reject_share * row_count, "too_many_rejects")
        .when(col("lost_keys") > max_lost_share * col("stored_keys"), "too_many_lost")
        .otherwise("accepted")
    )
    return per_drop.withColumn("verdict", verdict)
