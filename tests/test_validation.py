from datetime import date

import pytest

from lakeconform import EventFeed, Field, Measure, Rule, use_utc
from lakeconform.feeds import PLAYS, USERS
from lakeconform.functions.clocks import resolve_ingestion_time
from lakeconform.operators.validation import (
    get_rejected_rows,
    with_reject_reason,
    cast_fields,
    get_valid_rows,
)
from lakeconform.runtime import create_local_df
from tests.support import parse_utc, bronze, play, rows, user, values


def cast_texts(spark, field: Field, raw_values) -> dict:
    feed = EventFeed(
        name="t",
        fields=(Field("id", "string"), field),
        key=("id",),
        event_time=field.name,
    )
    raw_df = create_local_df(
        spark, [(text, text) for text in raw_values], f"id string, {field.name} string"
    )
    return dict(rows(cast_fields(raw_df, feed), "id", field.name))


def test_integers_are_parsed_strictly(spark):
    valid = {" 7 ": 7, "+7": 7, "007": 7, "\t-7\n": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        ["", "7.0", "1e3", "0x10", "1_000", "７", "NaN", "2147483648", "-", None]
    )
    invalid |= dict.fromkeys(["\x017", "7\x00", "7\x7f", " \x1f7", "7\x1c "])
    assert cast_texts(spark, Field("n", "int"), valid | invalid) == valid | invalid


def test_timestamps_are_parsed_strictly_in_utc(spark):
    valid = {
        "2025-06-01": parse_utc("2025-06-01T00:00"),
        " 2025-06-01 08:30:00 ": parse_utc("2025-06-01T08:30"),
        "2025-06-01T08:30:00.1234569Z": parse_utc("2025-06-01T08:30:00.123456"),
        "2025-06-01T01:00:00+02:00": parse_utc("2025-05-31T23:00"),
    }
    invalid = dict.fromkeys(
        [
            "",
            "2025",
            "12:30:00",
            "2025-02-30",
            "2025-06-01T24:00:00",
            "01/06/2025",
            "1748736000000",
            "now",
        ]
    )
    invalid |= dict.fromkeys(
        ["2025-10-24T1:2:3EST", "2025-10-24T01:02:3Z", "2025-10-24T01:02:3\x00"]
    )
    assert (
        cast_texts(spark, Field("t", "timestamp"), valid | invalid) == valid | invalid
    )


def test_field_supports_custom_date_pattern(spark):
    expected = {"31/05/2025": date(2025, 5, 31), "31/06/2025": None, "2025-05-31": None}
    assert (
        cast_texts(spark, Field("d", "date", pattern="dd/MM/yyyy"), expected)
        == expected
    )


def test_ingestion_time_parses_input_or_defaults_to_snapshot_midnight(spark):
    expected = {
        None: parse_utc("2025-06-01T00:00"),
        "2025-06-03": parse_utc("2025-06-03T00:00"),
        "2025-06-03T07:15:00": parse_utc("2025-06-03T07:15"),
        "2025-06-03T07:15Z": parse_utc("2025-06-03T07:15"),
        "2025-06-03 07:15:00.25-08:00": parse_utc("2025-06-03T15:15:00.25"),
        "20250603T0715+0530": parse_utc("2025-06-03T01:45"),
        "2025-W45-1": parse_utc("2025-11-03T00:00"),
        "2020W537T06": parse_utc("2021-01-03T06:00"),
        "2025-307T06:00:00,5+01": parse_utc("2025-11-03T05:00:00.5"),
        "2024366": parse_utc("2024-12-31T00:00"),
    } | dict.fromkeys(["", "last night", " 2025-06-03", "2025-06-03T25:00:00"])
    expected |= dict.fromkeys(
        ["2025-02-30", "2025-W53-1", "2025-W00-1", "2025-366", "2025-000"]
    )
    expected |= dict.fromkeys(
        ["2025-1103", "202511-03", "2025-11-03T0600:00", "20251103T06:00"]
    )
    input_df = create_local_df(spark, [(text,) for text in expected], "passed string")
    assert (
        dict(
            rows(
                input_df.withColumn(
                    "stamp", resolve_ingestion_time("passed", "DATE '2025-06-01'")
                )
            )
        )
        == expected
    )


def test_reject_reason_comes_from_first_failing_rule(spark):
    cases = [
        (
            play(0, user_id=None, played_at="soon", ms_played="-1"),
            "invalid required field: user_id",
        ),
        (
            play(1, created_at="", ms_played="loud"),
            "invalid required field: created_at",
        ),
        (play(2, ms_played=None), "unparseable ms_played"),
        (play(3, ms_played="2147483648"), "unparseable ms_played"),
        (play(4, ms_played="-1"), "ms_played out of range"),
        (play(5, ms_played="0"), None),
        (play(6, updated_at="never"), None),
    ]
    tagged_df = with_reject_reason(
        bronze(spark, PLAYS, [record for record, _ in cases]), PLAYS
    )
    assert rows(tagged_df, "play_id", "reject_reason") == [
        (record["play_id"], reason) for record, reason in cases
    ]


def test_validation_splits_rows_and_preserves_raw_rejected_values(spark):
    raw_df = bronze(
        spark,
        USERS,
        [user(" 1", email=""), user("+2", email=None), user("+2", email=None)],
    )
    rejected_df = get_rejected_rows(raw_df, USERS)
    assert values(get_valid_rows(raw_df, USERS), "user_id") == [1]
    assert rejected_df.columns == [*raw_df.columns, "reject_reason"]
    assert (
        rows(rejected_df, "user_id", "reject_reason")
        == [("+2", "invalid required field: email")] * 2
    )


def test_custom_rule_evaluates_typed_values_and_allows_nulls(spark):
    reason = "it's \\ early"
    strict_feed = PLAYS.with_rule(Rule(reason, "updated_at >= created_at"))
    raw_df = bronze(
        spark, PLAYS, [play(1), play(2, updated_at="2025-06-01T11:00:00+02:00")]
    )
    assert rows(get_rejected_rows(raw_df, strict_feed), "play_id", "reject_reason") == [
        ("2", reason)
    ]


def test_optional_measure_allows_nulls_but_rejects_invalid_values(spark):
    gain = Measure("gain", "double", required=False, minimum=-1, maximum=1)
    feed = EventFeed(
        name="t", fields=(Field("at", "date"), gain), key=("at",), event_time="at"
    )
    expected = {
        None: None,
        "-1": None,
        "1.5": "gain out of range",
        "NaN": "unparseable gain",
    }
    raw_df = create_local_df(
        spark, [("2025-06-01", text) for text in expected], "at string, gain string"
    )
    assert (
        dict(rows(with_reject_reason(raw_df, feed), "gain", "reject_reason"))
        == expected
    )


def test_non_utc_session_raises_error(spark):
    raw_df = bronze(spark, PLAYS, [play(1)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        with pytest.raises(ValueError, match="UTC"):
            get_valid_rows(raw_df, PLAYS)
    finally:
        use_utc(spark)
