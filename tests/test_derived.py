"""Tests that incrementally maintained tables match a full load of all drops."""

import pytest

from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs import plays_sql, users_sql
from lakeconform.jobs.catalog import JOBS
from lakeconform.jobs.inputs import Inputs
from lakeconform.jobs.plays import compact_plays_by_event_date
from lakeconform.operators.dedup import deduplicate_events_per_snapshot
from lakeconform.operators.validation import get_valid_rows
from lakeconform.plans.derived import (
    CurrentState,
    create_latest_events_table,
    rewrite_by_event_date,
)
from lakeconform.plans.restatement import DailyTotals
from lakeconform.reports.listening import play_totals
from lakeconform.runtime import create_local_df
from lakeconform.sources.dated import filter_by_snapshot_dates
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Crash,
    assert_tables_equal,
    bronze,
    crash_at_commit,
    get_parquet_mtimes,
    play,
    rows,
    run_sql,
    values,
)


def make_out_of_order_batches(dates):
    return dates[4:], dates[:2], dates[1:5], dates[:1]


def test_latest_plays_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    latest = create_latest_events_table(spark, str(tmp_path), PLAYS)
    for days in make_out_of_order_batches(inputs.landed_dates(PLAYS)):
        latest.upsert(filter_by_snapshot_dates(inputs.silver_plays(), days))
    assert_tables_equal(latest.read(), run_sql(odd_dir, plays_sql.LATEST_PLAYS))


def test_current_users_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    current = CurrentState(spark, str(tmp_path), USERS)
    for days in make_out_of_order_batches(inputs.landed_dates(USERS)):
        current.apply(filter_by_snapshot_dates(inputs.user_extracts(), days))
    assert_tables_equal(current.read(), run_sql(odd_dir, users_sql.CURRENT_USERS))


def test_daily_totals_are_restated_incrementally_and_recover_from_crash(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    silver_df = inputs.silver_plays()
    dates = inputs.landed_dates(PLAYS)
    totals = DailyTotals(spark, str(tmp_path))
    totals.apply(silver_df, dates[:1])
    totals.apply(silver_df, dates[:3])
    with crash_at_commit("/totals/"), pytest.raises(Crash):
        totals.apply(silver_df, dates[:4])
    totals.apply(silver_df, dates)

    assert_tables_equal(
        totals.log.read(), run_sql(odd_dir, plays_sql.DAILY_RESTATEMENTS)
    )
    expected_df = inputs.unique_plays().groupBy("event_date").agg(*play_totals())
    assert_tables_equal(
        totals.read().drop("snapshot_date").filter("plays > 0"), expected_df
    )


def test_restatement_log_matches_full_load_after_late_and_resent_drops(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    silver_df = inputs.silver_plays()
    dates = inputs.landed_dates(PLAYS)
    totals = DailyTotals(spark, str(tmp_path))
    on_time_dates = [*dates[:3], *dates[4:]]
    totals.apply(filter_by_snapshot_dates(silver_df, on_time_dates), on_time_dates)
    totals.apply(silver_df, dates[3:4])
    assert_tables_equal(
        totals.log.read(), run_sql(odd_dir, plays_sql.DAILY_RESTATEMENTS)
    )

    resent_df = silver_df.filter(f"snapshot_date != '{dates[2]}' OR play_id % 2 = 0")
    rebuilt_totals = DailyTotals(spark, f"{tmp_path}/new")
    mtimes_before = get_parquet_mtimes(f"{totals.log.path}/snapshot_date={dates[0]}")
    for table in (totals, rebuilt_totals):
        table.apply(resent_df, dates)
    assert_tables_equal(totals.log.read(), rebuilt_totals.log.read())
    assert_tables_equal(totals.read(), rebuilt_totals.read())
    assert (
        get_parquet_mtimes(f"{totals.log.path}/snapshot_date={dates[0]}")
        == mtimes_before
    )


def test_compaction_writes_one_file_per_small_partition(spark, odd_dir):
    partitions_df = compact_plays_by_event_date(spark, odd_dir)
    assert_tables_equal(
        partitions_df.drop("data_files"),
        run_sql(odd_dir, plays_sql.EVENT_DATE_PARTITIONS),
    )
    assert set(values(partitions_df, "data_files")) == {1}


def test_resent_drop_rewrites_only_affected_partitions(spark, tmp_path):
    def rewrite_and_get_mtimes(resent_event_date, snapshot_dates):
        records = [(1, DAY_1, DAY_1), (2, DAY_2, DAY_2), (3, resent_event_date, DAY_3)]
        silver_df = create_local_df(
            spark, records, "play_id bigint, event_date date, snapshot_date date"
        )
        assert_tables_equal(
            rewrite_by_event_date(silver_df, str(tmp_path), snapshot_dates), silver_df
        )
        return get_parquet_mtimes(tmp_path / f"event_date={DAY_1}")

    assert rewrite_and_get_mtimes(DAY_3, None) == rewrite_and_get_mtimes(DAY_2, [DAY_3])


def test_partitioning_handles_extreme_event_dates(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+02:00",
        "1582-10-10",
        "9999-12-31T23:00:00-05:00",
    ]
    bronze_df = bronze(
        spark,
        PLAYS,
        [play(play_id, played_at=ts) for play_id, ts in enumerate(timestamps)],
    )
    silver_df = deduplicate_events_per_snapshot(get_valid_rows(bronze_df, PLAYS), PLAYS)
    for _ in range(2):
        event_dates_df = rewrite_by_event_date(silver_df, str(tmp_path)).selectExpr(
            "play_id", "string(event_date)"
        )
        assert rows(event_dates_df) == [
            (0, "0000-12-31"),
            (1, "1582-10-10"),
            (2, "+10000-01-01"),
        ]


@pytest.mark.parametrize(
    "name",
    [
        "conform_users",
        "quarantine_plays",
        "upsert_latest_plays",
        "upsert_current_users",
        "compact_plays_by_event_date",
        "restate_daily_listening",
        "approx_distinct_listeners",
    ],
)
def test_incremental_job_runs_match_full_run(spark, odd_dir, tmp_path, name):
    dates = Inputs(spark, odd_dir).landed_dates(PLAYS)
    JOBS[name](spark, odd_dir, str(tmp_path), dates[:4])
    assert_tables_equal(
        JOBS[name](spark, odd_dir, str(tmp_path), dates[4:]), JOBS[name](spark, odd_dir)
    )
