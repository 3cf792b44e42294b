from dataclasses import replace

import pytest

from lakeconform import Field, Rule, largest
from lakeconform.feeds import PLAYS, USERS


def test_rules_follow_field_order_and_extra_rules_come_last():
    reasons = [
        rule.reason
        for rule in PLAYS.with_rule(Rule("too long", "ms_played < 1000")).rules
    ]
    assert reasons[0] == "invalid required field: play_id"
    assert reasons[-3:] == [
        "unparseable ms_played",
        "ms_played out of range",
        "too long",
    ]
    assert not any("updated_at" in reason for reason in reasons)


def test_dedup_order_uses_remaining_fields_as_tiebreakers():
    order = [sort_key.column for sort_key in PLAYS.winner_order]
    assert order == [
        "created_at",
        "ms_played",
        "played_at",
        "content_id",
        "device_id",
        "user_id",
        "updated_at",
    ]


@pytest.mark.parametrize(
    ("table", "mistake"),
    [
        (PLAYS, {"name": "../plays"}),
        (PLAYS, {"key": ()}),
        (PLAYS, {"key": ("updated_at",)}),
        (PLAYS, {"event_time": "heard_at"}),
        (PLAYS, {"prefer": (largest("volume"),)}),
        (PLAYS, {"fields": (*PLAYS.fields, Field("PLAY_ID", "bigint"))}),
        (PLAYS, {"fields": (*PLAYS.fields, Field("snapshot_date", "date"))}),
        (PLAYS, {"fields": (*PLAYS.fields, Field("a.b", "int"))}),
        (USERS, {"tracked": ()}),
        (USERS, {"tracked": ("user_id",)}),
        (USERS, {"effective_time": ("updated_at",)}),
        (USERS, {"carried": ()}),
    ],
)
def test_invalid_declaration_raises_value_error(table, mistake):
    with pytest.raises(ValueError, match=table.name):
        replace(table, **mistake)
