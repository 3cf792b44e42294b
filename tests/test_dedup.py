import pytest
from pyspark.sql.functions import count

from lakeconform import largest, smallest
from lakeconform.feeds import PLAYS, USERS
from lakeconform.functions.ordering import sort_columns
from lakeconform.jobs.inputs import Inputs
from lakeconform.operators.dedup import (
    clean_extracts,
    deduplicate_events_per_snapshot,
    keep_first,
    deduplicate_events,
    deduplicate_with_aggregates,
)
from lakeconform.operators.validation import get_valid_rows
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_tables_equal,
    bronze,
    play,
    rows,
    user,
    values,
)


def make_valid_plays_df(spark, records):
    return get_valid_rows(bronze(spark, PLAYS, records), PLAYS)


@pytest.mark.parametrize("step", [1, -1])
def test_dedup_applies_sort_keys_in_priority_order(spark, step):
    ranked_values = {
        "created_at": ("2025-06-02", "2025-06-01"),
        "ms_played": ("1000", "999"),
        "played_at": ("2025-05-01", "2025-05-02"),
        "content_id": ("9", "10"),
        "device_id": ("9", "10"),
        "user_id": ("9", "10"),
        "updated_at": (None, "2025-01-01"),
    }
    expected, duplicates = [], []
    for key_index in range(len(ranked_values)):
        fields = list(enumerate(ranked_values.items()))
        expected.append(
            play(key_index, **{name: pair[i > key_index] for i, (name, pair) in fields})
        )
        duplicates.append(
            play(
                f"00{key_index}",
                **{name: pair[i == key_index] for i, (name, pair) in fields},
            )
        )
    deduplicated_df = deduplicate_events_per_snapshot(
        make_valid_plays_df(spark, (expected + duplicates)[::step]), PLAYS
    )
    assert_tables_equal(
        deduplicated_df.drop("event_date"), make_valid_plays_df(spark, expected)
    )


def test_invalid_duplicate_does_not_replace_valid_record(spark):
    records = [play(1, ms_played="5"), play(1, created_at="2025-07-01", device_id="?")]
    assert values(
        deduplicate_events_per_snapshot(make_valid_plays_df(spark, records), PLAYS),
        "ms_played",
    ) == [5]


def test_redelivered_play_is_kept_per_snapshot_but_deduplicated_globally(spark):
    valid_df = make_valid_plays_df(
        spark, [play(1, snapshot_date=DAY_3), play(1, snapshot_date=DAY_2)]
    )
    assert rows(
        deduplicate_events_per_snapshot(valid_df, PLAYS), "event_date", "snapshot_date"
    ) == [(DAY_1, DAY_2), (DAY_1, DAY_3)]
    assert values(deduplicate_events(valid_df, PLAYS), "snapshot_date") == [DAY_2]


def test_clean_extracts_keeps_latest_record(spark):
    records = [
        user(1, "a-stale"),
        user(1, "solo", "2025-05-01"),
        user(1, "duo", "2025-05-01"),
    ]
    assert values(
        clean_extracts(get_valid_rows(bronze(spark, USERS, records), USERS), USERS),
        "plan_tier",
    ) == ["duo"]


def test_dedup_is_independent_of_partitioning(spark, odd_dir):
    valid_df = Inputs(spark, odd_dir).valid(PLAYS)
    assert_tables_equal(
        deduplicate_events_per_snapshot(valid_df.repartition(7), PLAYS),
        deduplicate_events_per_snapshot(valid_df.coalesce(1), PLAYS),
    )


def test_aggregate_and_sort_based_dedup_match_with_nulls(spark, odd_dir):
    order = [
        largest("updated_at"),
        largest("snapshot_date"),
        largest("ms_played"),
        smallest("user_id"),
    ]
    plays_df = (
        Inputs(spark, odd_dir)
        .valid(PLAYS)
        .select("play_id", *(sort_key.column for sort_key in order))
    )
    aggregated_df = deduplicate_with_aggregates(
        plays_df, ["play_id"], order, copies=count("*")
    )
    assert_tables_equal(
        aggregated_df.drop("copies"),
        keep_first(plays_df, ["play_id"], sort_columns(order)),
    )
    assert sum(values(aggregated_df, "copies")) == plays_df.count()
