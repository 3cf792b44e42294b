import random
from datetime import timedelta
from itertools import groupby

import pytest

from lakeconform import Dimension, Field
from lakeconform.feeds import USERS
from lakeconform.jobs.inputs import Inputs
from lakeconform.operators.audit import audit_history
from lakeconform.operators.dedup import clean_extracts
from lakeconform.operators.history import merge_history, repair_history
from lakeconform.operators.replay import SnapshotReplay
from lakeconform.operators.validation import get_valid_rows
from lakeconform.runtime import create_local_df
from tests.support import (
    DAY_1,
    assert_tables_equal,
    parse_utc,
    bronze,
    timestamp_at_minute,
    rows,
    user,
    values,
)

PRICES = Dimension(
    name="prices",
    fields=(
        Field("item", "int"),
        Field("price", "int", required=False),
        Field("set_at", "timestamp"),
    ),
    key=("item",),
    tracked=("price",),
    effective_time=("set_at",),
)
DATES = [DAY_1 + timedelta(days=day) for day in range(6)]


def build_merged_history(spark, *batches):
    history_df = None
    for records in batches:
        extracts_df = clean_extracts(
            get_valid_rows(bronze(spark, USERS, records), USERS), USERS
        )
        history_df = merge_history(extracts_df, history_df, USERS, keys_are_short=True)
    return history_df


def test_reverted_change_produces_three_contiguous_versions(spark):
    history_df = build_merged_history(
        spark,
        [user(1)],
        [user(1, "duo", "2025-06-02")],
        [user(1, "solo", "2025-06-03")],
    )
    assert rows(history_df, "valid_from", "valid_to", "plan_tier", "is_current") == [
        (parse_utc("2025-01-05T12:00"), parse_utc("2025-06-02"), "solo", False),
        (parse_utc("2025-06-02"), parse_utc("2025-06-03"), "duo", False),
        (parse_utc("2025-06-03"), None, "solo", True),
    ]


def test_timestamp_only_updates_and_missing_users_leave_history_unchanged(spark):
    initial = [user(1), user(2), user(3)]
    updates = [
        user(1, updated_at="2025-06-02"),
        user(2, "duo", "2025-06-02", email=None),
    ]
    assert_tables_equal(
        build_merged_history(spark, initial, updates),
        build_merged_history(spark, initial),
    )


def test_change_with_same_effective_time_overwrites_version(spark):
    assert rows(
        build_merged_history(spark, [user(1)], [user(1, "duo")]),
        "plan_tier",
        "is_current",
    ) == [("duo", True)]


@pytest.fixture(scope="module")
def price_records():
    """Generate stored versions and daily extracts for many items, with few distinct timestamps to force ties."""
    rng = random.Random(3)

    def random_state():
        return rng.choice([None, 1, 1, 2]), timestamp_at_minute(rng.randrange(12) * 20)

    stored = [
        (item, *random_state(), timestamp_at_minute(999 + n), False)
        for item in range(150)
        for n in range(item % 15)
    ]
    extracts = [
        (item, *random_state(), day)
        for item in range(170)
        for day in DATES
        if rng.random() < 0.7
    ]
    return stored, extracts


def make_input_dfs(spark, stored, extracts):
    schema = "item int, price int, effective_at timestamp, snapshot_date date"
    return create_local_df(spark, extracts, schema), create_local_df(
        spark, stored, PRICES.history_schema
    )


def brute_force_history(spark, stored, *batches):
    """Build the expected history by upserting each batch in order and collapsing consecutive equal prices per item."""
    prices = {(item, start): price for item, price, start, *_ in stored}
    for batch in batches:
        prices |= {(item, start): price for item, price, start, _ in batch}
        runs = groupby(
            sorted(prices.items()), key=lambda version: (version[0][0], version[1])
        )
        prices = dict(next(run) for _, run in runs)
    versions = []
    for (item, start), price in prices.items():
        end = min(
            (ts for other_item, ts in prices if other_item == item and ts > start),
            default=None,
        )
        versions.append((item, price, start, end, end is None))
    return create_local_df(spark, versions, PRICES.history_schema)


@pytest.mark.parametrize("keys_are_short", [True, False])
def test_per_key_and_sliced_merges_match_brute_force(
    spark, price_records, thin_slices, keys_are_short
):
    history_df = merge_history(
        *make_input_dfs(spark, *price_records), PRICES, keys_are_short=keys_are_short
    )
    assert_tables_equal(history_df, brute_force_history(spark, *price_records))


@pytest.mark.parametrize("versions", [60, 150, 600])
def test_repair_of_key_spanning_many_slices_matches_brute_force(
    spark, thin_slices, versions
):
    rng = random.Random(versions)
    stored = [
        (1, rng.choice([None, 1, 1, 1, 1, 2]), timestamp_at_minute(n), None, True)
        for n in range(versions)
    ]
    _, corrupt_df = make_input_dfs(spark, stored, [])
    assert_tables_equal(
        repair_history(corrupt_df, PRICES), brute_force_history(spark, stored, [])
    )


def test_sliced_audit_matches_per_key_audit(spark, odd_dir, thin_slices):
    corrupt_df = Inputs(spark, odd_dir).user_versions()
    assert_tables_equal(
        audit_history(corrupt_df, USERS),
        audit_history(corrupt_df, USERS, keys_are_short=True),
    )


def test_replay_matches_daily_merges(spark, price_records):
    stored, extracts = price_records
    batches = [[record for record in extracts if record[-1] == day] for day in DATES]
    replay = SnapshotReplay(*make_input_dfs(spark, stored, extracts), PRICES, DATES)
    assert_tables_equal(replay.history(), brute_force_history(spark, stored, *batches))
    version_counts = [
        brute_force_history(spark, stored, *batches[: i + 1]).count()
        for i in range(len(batches))
    ]
    assert rows(replay.effects(), "snapshot_date", "versions_after") == list(
        zip(DATES, version_counts, strict=True)
    )


def test_replay_on_long_histories_matches_daily_merges(spark, crowded):
    rng = random.Random(4)
    stored = [
        (item, rng.choice([None, 1, 2]), timestamp_at_minute(n * 10), None, True)
        for item in range(25)
        for n in range(70)
    ]
    extracts = [
        (
            item,
            rng.choice([None, 1, 2]),
            timestamp_at_minute(rng.choice([0, 300, 680]) + rng.randrange(-2, 6) * 5),
            day,
        )
        for item in range(1, 30)
        for day in DATES
    ]
    # Each extract row for this item has the same effective time and collapses one more stored version.
    stored += [(99, n, timestamp_at_minute(n), None, True) for n in range(40)]
    extracts += [
        (99, 11 + n, timestamp_at_minute(10), day) for n, day in enumerate(DATES)
    ]

    batches = [[record for record in extracts if record[-1] == day] for day in DATES]
    extracts_df, _ = make_input_dfs(spark, stored, extracts)
    replay = SnapshotReplay(
        extracts_df,
        brute_force_history(spark, stored, []),
        PRICES,
        DATES,
        keys_are_short=False,
    )
    assert_tables_equal(
        replay.history(), brute_force_history(spark, stored, [], *batches)
    )
    version_counts = [
        brute_force_history(spark, stored, [], *batches[: i + 1]).count()
        for i in range(len(batches))
    ]
    assert rows(replay.effects(), "snapshot_date", "versions_after") == list(
        zip(DATES, version_counts, strict=True)
    )


def test_repaired_history_passes_audit(spark, price_records):
    _, stored_df = make_input_dfs(spark, *price_records)
    assert not any(values(audit_history(stored_df, PRICES), "is_sound"))
    assert all(
        values(audit_history(repair_history(stored_df, PRICES), PRICES), "is_sound")
    )
