"""Reports on duplicate plays within and across drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct, when

from lakeconform.declarations import SNAPSHOT_DATE, smallest
from lakeconform.feeds import PLAYS
from lakeconform.functions.ordering import sort_columns
from lakeconform.operators.dedup import top_n_per_key, deduplicate_with_aggregates
from lakeconform.operators.skew import with_key_aggregate
from lakeconform.operators.validation import get_valid_rows

_PLAY_DROP_KEY = ("play_id", SNAPSHOT_DATE)
_PLAY_NATURAL_KEY = ("user_id", "played_at", "content_id", "device_id")


def find_duplicate_conflicts(valid_df: DataFrame) -> DataFrame:
    """Find plays with multiple valid rows in a drop, and the tie-breaking column between the top two distinct rows."""
    variants_df = valid_df.groupBy(*_PLAY_DROP_KEY, *PLAYS.value_names).agg(
        count("*").alias("copies")
    )
    duplicates_df = (
        variants_df.groupBy(*_PLAY_DROP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("distinct_copies"),
            F.max("ms_played").alias("max_ms"),
        )
        .filter(col("copies") > 1)
    )
    record = struct(*PLAYS.value_names)
    # Sorting by "copies" never changes the ranking. It prevents column pruning, so both branches reuse one shuffle.
    top_two_df = (
        top_n_per_key(
            variants_df,
            _PLAY_DROP_KEY,
            [*sort_columns(PLAYS.winner_order), "copies"],
            2,
            "place",
        )
        .drop("copies")
        .join(duplicates_df, list(_PLAY_DROP_KEY))
        .groupBy(*duplicates_df.columns)
        .agg(
            min_by(record, "place").alias("winner"),
            max_by(record, "place").alias("rival"),
        )
    )
    winner = col("winner")
    runner_up = col("rival")
    decided_by = coalesce(
        *(
            when(
                ~winner[sort_key.column].eqNullSafe(runner_up[sort_key.column]),
                sort_key.column,
            )
            for sort_key in PLAYS.winner_order
        )
    )
    return top_two_df.select(
        SNAPSHOT_DATE,
        "play_id",
        "copies",
        "distinct_copies",
        decided_by.alias("decided_by"),
        winner["ms_played"].alias("kept_ms"),
        "max_ms",
    )


def get_survivor_provenance(bronze_df: DataFrame) -> DataFrame:
    """Return the source file and ingestion time of each Silver play, and its number of valid rows in that drop.

    Provenance comes from the row that survives deduplication. Ties between identical rows go to the first source file.
    """
    provenance_columns = ("source_file", "ingested_at")
    sort_order = [*PLAYS.winner_order, *map(smallest, provenance_columns)]
    survivors_df = deduplicate_with_aggregates(
        get_valid_rows(bronze_df, PLAYS, *provenance_columns),
        _PLAY_DROP_KEY,
        sort_order,
        copies=count("*"),
    )
    return survivors_df.select(SNAPSHOT_DATE, "play_id", *provenance_columns, "copies")


def find_redeliveries(silver_df: DataFrame) -> DataFrame:
    """Find plays that appear in multiple Silver partitions and flag those whose values differ."""
    record = struct(*PLAYS.value_names)
    # A play has at most one Silver row per drop, so map-side aggregation would add a sort without reducing the shuffle.
    grouped = silver_df.repartition("play_id").groupBy("play_id")
    deliveries_df = grouped.agg(
        count("*").alias("drops"),
        F.min(SNAPSHOT_DATE).alias("first_snapshot"),
        F.max(SNAPSHOT_DATE).alias("last_snapshot"),
        (F.min(record) != F.max(record)).alias("copies_differ"),
    )
    return deliveries_df.filter(col("drops") > 1)


def find_double_logged_plays(plays_df: DataFrame) -> DataFrame:
    """Find plays with distinct IDs but the same user, content, device and time, linking each to the first recorded."""
    events_df = plays_df.select(
        "play_id", *_PLAY_NATURAL_KEY, "created_at", "ms_played"
    )
    with_original_df = with_key_aggregate(
        events_df, _PLAY_NATURAL_KEY, "original", F.min(struct("created_at", "play_id"))
    )
    return with_original_df.filter(col("play_id") != col("original.play_id")).select(
        "play_id",
        col("original.play_id").alias("original_play_id"),
        "user_id",
        "played_at",
        "ms_played",
    )


def diff_silver(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the plays ``added``, ``removed`` or ``changed`` between two versions of the same Silver partitions."""
    record = struct(*PLAYS.value_names)
    joined_df = before_df.select(*_PLAY_DROP_KEY, record.alias("old")).join(
        after_df.select(*_PLAY_DROP_KEY, record.alias("new")),
        list(_PLAY_DROP_KEY),
        "full",
    )
    old, new = col("old"), col("new")
    return joined_df.filter(~old.eqNullSafe(new)).select(
        SNAPSHOT_DATE,
        "play_id",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old["ms_played"].alias("ms_before"),
        new["ms_played"].alias("ms_after"),
    )
