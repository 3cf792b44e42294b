"""Tests for rejected row recovery, verification and type suggestions. The malformed values are synthetic."""

from lakeconform import EventLoad, Rule
from lakeconform.feeds import DAILY_FEEDS, PLAYS, USERS
from lakeconform.jobs import upkeep
from lakeconform.jobs.inputs import Inputs
from lakeconform.operators.audit import audit_history, get_invalid_keys
from lakeconform.operators.salvage import recover_rejected_rows
from lakeconform.operators.validation import get_rejected_rows, get_valid_rows
from lakeconform.plans.verification import verify_dates
from lakeconform.reports.attribution import with_user_version
from tests.support import DAY_1, DAY_2, assert_tables_equal, bronze, play, rows, values


def test_recovery_repairs_only_unambiguous_format_errors(spark):
    recoverable = [
        play("1.00"),
        play(2, ms_played="95000ms", user_id="４１"),
        play(3, played_at="1748772900000"),
        play(4, created_at="01/06/2025 10:20"),
    ]
    unrecoverable = [
        play(5, ms_played="9.5e4"),
        play(6, ms_played="95000.5"),
        play(7, ms_played="95s"),
        play(8, ms_played="-5.0"),
        play(9, ms_played="95000.0", device_id=None),
        play(10, content_id="500ms"),
        play(11, played_at="31/06/2025 10:15"),
    ]
    rejected_df = get_rejected_rows(
        bronze(spark, PLAYS, recoverable + unrecoverable), PLAYS
    )
    recovered_df = recover_rejected_rows(rejected_df, PLAYS, ["dd/MM/yyyy HH:mm"])
    assert_tables_equal(
        recovered_df.drop("reject_reason"),
        get_valid_rows(bronze(spark, PLAYS, map(play, (1, 2, 3, 4))), PLAYS),
    )
    assert values(recover_rejected_rows(rejected_df, PLAYS), "play_id") == [1, 2, 3]


def test_verify_dates_detects_changes_when_row_counts_match(spark, tmp_path):
    def get_stale_partitions(load):
        return rows(verify_dates(load).filter("is_stale"), "snapshot_date", "layer")

    load = EventLoad(spark, PLAYS, str(tmp_path))
    load.bronze.replace(
        bronze(spark, PLAYS, [{"play_id": "x"}, play(2, snapshot_date=DAY_2)]),
        [DAY_1, DAY_2],
    )
    load.conform([DAY_1, DAY_2])
    assert get_stale_partitions(load) == []

    strict_load = EventLoad(
        spark, PLAYS.with_rule(Rule("too long", "ms_played < 10")), str(tmp_path)
    )
    assert get_stale_partitions(strict_load) == [
        (DAY_2, "quarantine"),
        (DAY_2, "silver"),
    ]
    load.bronze.replace(
        bronze(spark, PLAYS, [{"user_id": "x"}, play(3, snapshot_date=DAY_2)]),
        [DAY_1, DAY_2],
    )
    assert get_stale_partitions(load) == [(DAY_1, "quarantine"), (DAY_2, "silver")]


def test_infer_missing_users_covers_all_plays_and_keeps_history_contiguous(
    spark, odd_dir
):
    history_df = upkeep.infer_missing_users(spark, odd_dir)
    assert None not in values(
        with_user_version(Inputs(spark, odd_dir).unique_plays(), history_df),
        "valid_from",
    )
    assert get_invalid_keys(audit_history(history_df, USERS)).isEmpty()


def test_suggested_types_match_declared_types_for_required_fields(spark, medium_dir):
    suggested = set(
        rows(
            upkeep.suggest_field_types(spark, medium_dir),
            "feed",
            "json_key",
            "suggested_type",
        )
    )
    for feed in DAILY_FEEDS:
        assert {
            (feed.name, field.name, field.type)
            for field in feed.fields
            if field.required
        } <= suggested
