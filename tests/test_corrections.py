"""Tests for account erasure and extract withdrawal. All accounts are synthetic."""

from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from lakeconform import DimensionLoad, EventLoad
from lakeconform.feeds import PLAYS, USERS
from lakeconform.plans.catch_up import catch_up
from lakeconform.plans.corrections import erase_accounts, withdraw_extract
from lakeconform.runtime import create_local_df
from lakeconform.sources.dated import DatedTable
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Crash,
    calls_to,
    get_parquet_mtimes,
    play,
    rows,
    user,
    values,
    write_drop,
)

DAYS = [DAY_1, DAY_2, DAY_3]


@pytest.fixture
def users(spark, tmp_path):
    """User 1 changes plan on the second day only. User 2 has a backdated change, which a repeated merge would undo."""
    backdated = [
        user(2, "solo", str(DAY_1)),
        user(2, "solo", str(DAY_3)),
        user(2, "duo", str(DAY_2)),
    ]
    for day, plan, second_user in zip(
        DAYS, ["solo", "duo", "solo"], backdated, strict=True
    ):
        write_drop(
            tmp_path / "users",
            day,
            [user(1, plan, str(day)), second_user, user(" 007"), user(7, email=None)],
        )
    load = DimensionLoad(spark, USERS, str(tmp_path / "warehouse"))
    load.run(str(tmp_path / "users"), DAYS)
    return load


def get_user_plan_tiers(load, user_id):
    return [
        plan
        for _, plan in rows(
            load.silver.read().filter(f"user_id = {user_id}"), "valid_from", "plan_tier"
        )
    ]


def test_erasure_retry_after_crash_removes_account_from_all_data_files(
    spark, tmp_path, users
):
    source = tmp_path / "plays"
    plays = EventLoad(spark, PLAYS, users.warehouse)
    write_drop(source, DAY_1, [play(1), play(2, user_id="seven")])
    plays.run(
        write_drop(source, DAY_2, [play(3), play(3, user_id="+7", ms_played="99999")]),
        DAYS[:2],
    )
    mtimes_before = get_parquet_mtimes(f"{plays.bronze.path}/snapshot_date={DAY_1}")
    accounts_df = create_local_df(spark, [(7,), (7,), (None,)], "user_id bigint")

    with calls_to(DatedTable, "overwrite", crash_at=2), suppress(Crash):
        erase_accounts([plays, users], accounts_df)
    erase_accounts([plays, users], accounts_df)
    plays.run(write_drop(source, DAY_3, [play(4, user_id="7")]), DAYS[1:])
    catch_up(users, str(tmp_path / "users"))

    files = (
        file for file in get_parquet_mtimes(users.warehouse) if "/erased/" not in file
    )
    assert not any(
        "7" in str(user_id)
        for file in files
        for user_id in values(pq.read_table(file), "user_id")
    )
    assert rows(plays.silver.read(), "play_id", "user_id") == [(1, 41), (3, 41)]
    assert values(plays.quarantine.read(), "user_id") == ["seven"]
    assert (
        get_parquet_mtimes(f"{plays.bronze.path}/snapshot_date={DAY_1}")
        == mtimes_before
    )
    assert get_user_plan_tiers(users, 2) == ["solo", "duo"]


def test_withdrawn_extract_is_archived_and_included_in_erasure(spark, users):
    assert get_user_plan_tiers(users, 1) == ["solo", "duo", "solo"]
    withdraw_extract(users, DAY_2)
    mtimes_before = get_parquet_mtimes(users.warehouse)
    withdraw_extract(users, DAY_2)
    assert (
        get_user_plan_tiers(users, 1) == ["solo"]
        and get_parquet_mtimes(users.warehouse) == mtimes_before
    )
    assert (
        users.bronze.dates()
        == users.quarantine.dates()
        == list(users.merged_drops())
        == [DAY_1, DAY_3]
    )

    erase_accounts([users], create_local_df(spark, [(7,)], "user_id bigint"))
    archived = (
        values(pq.read_table(file), "user_id")
        for file in get_parquet_mtimes(f"{users.warehouse}/withdrawn")
    )
    assert sorted(user_id for user_ids in archived for user_id in user_ids) == [
        "1",
        "2",
    ]


def test_withdrawal_from_seeded_dimension_requires_inherited_history(
    spark, tmp_path, users
):
    seeded_load = DimensionLoad(
        spark, USERS, str(tmp_path / "later"), inherited_history=users.silver.path
    )
    seeded_load.run(
        write_drop(tmp_path / "more", DAY_1, [user(1, "trio", "2025-07-01")]), [DAY_1]
    )
    with pytest.raises(ValueError, match="began before"):
        withdraw_extract(DimensionLoad(spark, USERS, seeded_load.warehouse), DAY_1)
    withdraw_extract(seeded_load, DAY_1)
    assert rows(seeded_load.silver.read()) == rows(users.silver.read())
