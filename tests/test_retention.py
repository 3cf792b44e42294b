"""Test retention of raw date partitions. All accounts are synthetic."""

import shutil

import pytest

from lakeconform import DimensionLoad, EventLoad
from lakeconform.cli import main
from lakeconform.feeds import PLAYS, USERS
from lakeconform.plans.catch_up import catch_up
from lakeconform.plans.retention import expire_raw_dates
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    get_parquet_mtimes,
    play,
    rows,
    user,
    values,
    write_drop,
)


def test_expired_date_stays_in_silver_and_is_not_reingested(spark, tmp_path, capsys):
    load = EventLoad(spark, PLAYS, str(tmp_path / "warehouse"))
    for play_id, day in enumerate((DAY_1, DAY_2, DAY_3)):
        source = write_drop(
            tmp_path / "source", day, [play(play_id), play("unreadable")]
        )
    load.run(source, [DAY_1, DAY_3])
    mtimes_before = get_parquet_mtimes(load.warehouse)
    cli_args = ["plays", "--out", load.warehouse]

    assert expire_raw_dates(load, keep_days=3) == []
    assert main(["expire", *cli_args, "--keep-days", "2"]) == 0
    expired_paths = [load.bronze.partition(DAY_1), load.quarantine.partition(DAY_1)]
    assert (
        capsys.readouterr().out.splitlines()
        == expire_raw_dates(load, keep_days=2)
        == expired_paths
    )
    for stage in ("bronze", "silver"):
        with pytest.raises(ValueError, match=f"expired for {DAY_1}"):
            load.run(source, [DAY_1, DAY_3], stage=stage)
    assert get_parquet_mtimes(load.warehouse) == mtimes_before

    for path in expired_paths:
        shutil.rmtree(path)
    assert rows(catch_up(load, source), "snapshot_date", "origin") == [
        (DAY_2, "source"),
        (DAY_3, "bronze"),
    ]
    assert values(load.silver.read(), "play_id") == [0, 1, 2]
    assert main(["verify", *cli_args]) == 0
    assert expire_raw_dates(load, keep_days=2) == []


def test_dimension_expiry_requires_conformed_date_and_blocks_rebuild(spark, tmp_path):
    load = DimensionLoad(spark, USERS, str(tmp_path / "warehouse"))
    assert expire_raw_dates(load, keep_days=1) == []
    for day, plan_tier in ((DAY_1, "solo"), (DAY_2, "duo"), (DAY_3, "trio")):
        source = write_drop(tmp_path / "source", day, [user(1, plan_tier, str(day))])
    load.land(source, [DAY_1, DAY_2])
    with pytest.raises(ValueError, match=f"not conformed for {DAY_1}"):
        expire_raw_dates(load, keep_days=1)

    load.conform([DAY_1, DAY_2])
    for path in expire_raw_dates(load, keep_days=1):
        shutil.rmtree(path)
    with pytest.raises(ValueError, match=f"expired before {DAY_2}"):
        load.rebuild()
    catch_up(load, source)
    assert load.bronze.dates() == [DAY_2, DAY_3]
    assert values(load.silver.read(), "plan_tier") == ["duo", "solo", "trio"]
