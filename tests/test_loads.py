import shutil
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from lakeconform import DimensionLoad, EventLoad, Field, ingest, open_load, use_utc
from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs import loading, loading_sql
from lakeconform.jobs.catalog import JOBS
from lakeconform.plans import merging
from lakeconform.plans.catch_up import catch_up
from lakeconform.plans.loads import LAYERS
from lakeconform.sources.drops import MissingDropError
from lakeconform.sources.files import UnreadableTableError
from lakeconform.sources.published import PublishedTable
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    assert_tables_equal,
    parse_utc,
    calls_to,
    get_parquet_mtimes,
    play,
    rows,
    run_sql,
    user,
    values,
    write_drop,
)

MIXED_DROPS = [
    (
        PLAYS,
        [
            play(1),
            play(1, ms_played="99000"),
            play(2),
            play(3, user_id=None),
            play(4, ms_played="-8"),
        ],
    ),
    (
        USERS,
        [
            user(1),
            user(1, "duo", "2025-05-30"),
            user(2),
            user(3, email=None),
            user("four"),
        ],
    ),
]


def collect_layers(load):
    return {layer: rows(getattr(load, layer).read()) for layer in LAYERS}


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "ware house")


@pytest.fixture
def there_and_back(source):
    for day, plan in ((DAY_1, "solo"), (DAY_2, "duo"), (DAY_3, "solo")):
        write_drop(source, day, [user(1, plan, str(day))])
    return str(source)


def get_ordered_plan_tiers(load):
    return [plan for _, plan in rows(load.silver.read(), "valid_from", "plan_tier")]


@pytest.mark.parametrize(("table", "records"), MIXED_DROPS)
def test_rerun_and_staged_run_match_single_run(spark, source, tmp_path, table, records):
    write_drop(source, DAY_1, records)
    expected = collect_layers(
        ingest(spark, table, str(source), DAY_1, str(tmp_path / "whole"))
    )
    assert [len(expected[layer]) for layer in LAYERS] == [5, 2, 2]
    assert (
        collect_layers(
            ingest(spark, table, str(source), str(DAY_1), str(tmp_path / "whole"))
        )
        == expected
    )

    ingest(spark, table, str(source), DAY_1, str(tmp_path / "staged"), stage="bronze")
    assert [layer.name for layer in (tmp_path / "staged").iterdir()] == ["bronze"]
    shutil.rmtree(source)
    assert (
        collect_layers(
            ingest(spark, table, None, DAY_1, str(tmp_path / "staged"), stage="silver")
        )
        == expected
    )


def test_reload_clears_stale_quarantine_and_silver_partitions(spark, source, warehouse):
    load = EventLoad(spark, PLAYS, warehouse)
    for day in (DAY_1, DAY_2, DAY_3):
        write_drop(source, day, [play(1), play("?")])
    load.run(str(source), [DAY_1, DAY_2, DAY_3])
    write_drop(source, DAY_1, [play(1)])
    write_drop(source, DAY_2, [play("?")])
    load.run(str(source), [DAY_1, DAY_2])
    assert values(load.quarantine.read(), "snapshot_date") == [DAY_2, DAY_3]
    assert values(load.silver.read(), "snapshot_date") == [DAY_1, DAY_3]


def test_duplicate_date_is_loaded_once(spark, source, warehouse):
    load = EventLoad(spark, PLAYS, warehouse)
    load.run(write_drop(source, DAY_1, [play(1), play("?")]), [DAY_1, DAY_1])
    assert [len(layer_rows) for layer_rows in collect_layers(load).values()] == [
        2,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("arguments", "error"),
    [
        ({"stage": "gold"}, ValueError),
        ({"source": None}, ValueError),
        ({"snapshot_date": "2025-06-31"}, ValueError),
        ({"ingested_at": "last night"}, ValueError),
        ({"ingested_at": "last night", "stage": "silver"}, ValueError),
        ({"snapshot_date": DAY_2}, MissingDropError),
        ({"stage": "silver"}, MissingDropError),
    ],
)
def test_invalid_arguments_raise_without_writing(
    spark, source, warehouse, arguments, error
):
    defaults = {
        "source": write_drop(source, DAY_1, [play(1)]),
        "snapshot_date": DAY_1,
        "warehouse": warehouse,
    }
    with pytest.raises(error):
        ingest(spark, PLAYS, **(defaults | arguments))
    assert not Path(warehouse).exists()


def test_keep_broken_lines_preserves_raw_text(spark, source, warehouse):
    # Synthetic truncated JSON line.
    truncated_line = '{"play_id": "1", "user_'
    load = open_load(spark, PLAYS, warehouse, keep_broken_lines=True)
    load.run(write_drop(source, DAY_1, [play(1), truncated_line]), [DAY_1])
    rejects = rows(load.quarantine.read(), "broken_line", "reject_reason")
    assert rejects == [(truncated_line, "invalid required field: play_id")]


@pytest.fixture
def far_from_utc(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TZ", "Pacific/Auckland")
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        yield
    time.tzset()
    use_utc(spark)


def test_load_is_independent_of_system_time_zone(
    spark, odd_dir, source, warehouse, far_from_utc
):
    assert_tables_equal(
        loading.run_load_requests(spark, odd_dir),
        run_sql(odd_dir, loading_sql.REQUEST_OUTCOMES),
    )
    write_drop(source, DAY_1, [play(1)])
    load = ingest(
        spark,
        PLAYS,
        str(source),
        DAY_1,
        warehouse,
        stage="bronze",
        ingested_at=datetime(2025, 6, 2, 7),
    )
    assert values(load.bronze.read(), "ingested_at") == [parse_utc("2025-06-02T07:00")]


def test_replay_restores_reversal_lost_in_out_of_order_load(
    spark, there_and_back, warehouse
):
    load = DimensionLoad(spark, USERS, warehouse)
    for day in (DAY_1, DAY_3, DAY_2):
        load.run(there_and_back, [day])
    assert get_ordered_plan_tiers(load) == ["solo", "duo"]
    load.run(None, [DAY_3], stage="silver")
    replayed = load.silver.read().toArrow()
    assert get_ordered_plan_tiers(load) == ["solo", "duo", "solo"]
    load.rebuild()
    assert_tables_equal(load.silver.read(), replayed)


@pytest.mark.parametrize("runs", [[[DAY_1, DAY_2, DAY_3]], [[DAY_1], [DAY_2], [DAY_3]]])
def test_rerun_merges_resent_drop_without_restoring_collapsed_version(
    spark, source, warehouse, runs
):
    for day, plan, updated_at in (
        (DAY_1, "solo", DAY_1),
        (DAY_2, "solo", DAY_3),
        (DAY_3, "duo", DAY_2),
    ):
        write_drop(source, day, [user(1, plan, str(updated_at))])
    load = DimensionLoad(spark, USERS, warehouse)
    for dates in runs * 2:
        load.run(str(source), dates)
    assert get_ordered_plan_tiers(load) == ["solo", "duo"]
    load.run(
        write_drop(source, DAY_3, [user(1, "trio", str(DAY_2))]), [DAY_1, DAY_2, DAY_3]
    )
    assert get_ordered_plan_tiers(load) == ["solo", "trio"]


def test_drops_without_valid_records_produce_empty_history(spark, source, warehouse):
    for day in (DAY_1, DAY_2):
        write_drop(source, day, [user("?")])
    report_df = catch_up(DimensionLoad(spark, USERS, warehouse), str(source))
    assert rows(report_df) == [(DAY_1, "source", 1, 1, 0), (DAY_2, "source", 1, 1, 0)]


def test_history_with_skewed_key_is_committed_once(
    spark, odd_dir, crowded, monkeypatch
):
    monkeypatch.setattr(merging, "MAX_DROPS_ON_LONG_HISTORY", 4)
    with calls_to(PublishedTable, "commit") as commits, calls_to(
        merging, "_in_one_pass"
    ) as passes:
        history_df = loading.merge_user_history(spark, odd_dir)
    assert (len(commits), len(passes)) == (1, 4)
    assert_tables_equal(history_df, run_sql(odd_dir, loading_sql.MERGED_USER_HISTORY))


@pytest.mark.parametrize(("table", "record"), [(PLAYS, play), (USERS, user)])
def test_catch_up_conforms_only_new_or_stale_dates(
    spark, source, warehouse, table, record
):
    for day in (DAY_1, DAY_2):
        load = ingest(
            spark,
            table,
            write_drop(source, day, [record(1), record("?")]),
            day,
            warehouse,
        )
    load.land(write_drop(source, DAY_2, [record(1), record(2)]), [DAY_2])
    write_drop(source, DAY_3, [record(1), record(2), record(3)])
    with calls_to(type(load), "write_silver") as writes:
        report = rows(catch_up(load, str(source)).drop("origin"))
        mtimes_before = get_parquet_mtimes(warehouse)
        assert rows(catch_up(load, str(source)).drop("origin")) == report
    assert report == [(DAY_1, 2, 1, 1), (DAY_2, 2, 0, 2), (DAY_3, 3, 0, 3)]
    assert [dates for *_, dates in writes] == [[DAY_2, DAY_3]] and get_parquet_mtimes(
        warehouse
    ) == mtimes_before


def test_load_raises_on_unreadable_history(spark, there_and_back, warehouse):
    load = ingest(spark, USERS, there_and_back, DAY_1, warehouse)
    for file in Path(load.silver.path).rglob("*.parquet"):
        file.unlink()
    with pytest.raises(UnreadableTableError):
        ingest(spark, USERS, there_and_back, DAY_2, warehouse)


def test_catch_up_lands_only_dates_missing_from_bronze(
    spark, source, there_and_back, warehouse
):
    load = ingest(spark, USERS, there_and_back, DAY_2, warehouse, stage="bronze")
    write_drop(source, DAY_2, [user(1, "rewritten since", str(DAY_2))])
    report_df = catch_up(load, there_and_back)
    assert rows(report_df) == [
        (DAY_1, "source", 1, 0, 1),
        (DAY_2, "bronze", 1, 0, 2),
        (DAY_3, "source", 1, 0, 3),
    ]
    assert get_ordered_plan_tiers(load) == ["solo", "duo", "solo"]


def test_single_pass_merge_handles_corrupt_inherited_history(spark, odd_dir):
    assert_tables_equal(
        loading.merge_user_history(spark, odd_dir),
        run_sql(odd_dir, loading_sql.MERGED_USER_HISTORY),
    )


def test_added_field_is_null_in_existing_rows(spark, source, warehouse):
    ingest(spark, USERS, write_drop(source, DAY_1, [user(1)]), DAY_1, warehouse)
    language = Field("language", "string", required=False)
    evolved_table = replace(
        USERS, fields=(*USERS.fields, language), tracked=(*USERS.tracked, language.name)
    )
    write_drop(source, DAY_2, [user(1, updated_at=str(DAY_2), language="mi")])
    load = ingest(spark, evolved_table, str(source), DAY_2, warehouse)
    assert values(load.bronze.read(), "language") == [None, "mi"]
    assert rows(load.silver.read(), "language", "is_current") == [
        (None, False),
        ("mi", True),
    ]


def test_ingestion_time_can_be_set_per_date(spark, there_and_back, warehouse):
    load = DimensionLoad(spark, USERS, warehouse)
    load.land(there_and_back, [DAY_1, DAY_2], {DAY_2: "2025-06-09T12:00+01:00"})
    assert values(load.bronze.read(), "ingested_at") == [
        parse_utc("2025-06-01"),
        parse_utc("2025-06-09T11:00"),
    ]


def test_invalid_rows_from_typed_sources_are_quarantined(spark, odd_dir, warehouse):
    loading.conform_declared_feed(spark, odd_dir, warehouse)
    loading.historize_declared_table(spark, odd_dir, warehouse)
    reasons = {
        name: set(
            values(
                spark.read.parquet(f"{warehouse}/quarantine/{name}"), "reject_reason"
            )
        )
        for name in ("events", "orders")
    }
    assert reasons["events"] >= {
        "invalid required field: ts",
        "unparseable value",
        "value out of range",
    }
    assert reasons["orders"] == {
        "invalid required field: o_custkey",
        "invalid required field: o_orderdate",
    }


@pytest.mark.parametrize(
    "name",
    [
        "ingest_users",
        "conform_users",
        "merge_user_history",
        "conform_dimension",
        "load_dimension_in_stages",
        "catch_up_warehouse",
        "conform_declared_feed",
        "historize_declared_table",
        "reload_resent_plays",
        "upsert_latest_plays",
        "upsert_current_users",
        "compact_plays_by_event_date",
        "restate_daily_listening",
        "listening_by_plan_country",
        "stream_ingest_plays",
        "stream_reject_monitor",
    ],
)
def test_job_is_idempotent(spark, odd_dir, warehouse, name):
    # Exclude `origin`, which records whether the current run landed the date and so can differ between runs.
    first_result = JOBS[name](spark, odd_dir, warehouse).drop("origin").toArrow()
    assert_tables_equal(
        JOBS[name](spark, odd_dir, warehouse).drop("origin"), first_result
    )
