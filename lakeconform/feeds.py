"""Built-in table declarations. Loading a new table only requires a declaration like these."""

from lakeconform.declarations import (
    Dimension,
    EventFeed,
    Field,
    Measure,
    Table,
    largest,
    smallest,
)

# The music service's daily drop of new listening events.
PLAYS = EventFeed(
    name="plays",
    fields=(
        Field("play_id", "bigint"),
        Field("user_id", "bigint"),
        Field("content_id", "int"),
        Field("device_id", "int"),
        Field("played_at", "timestamp"),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp", required=False),
        Measure("ms_played", "int", unit="ms", minimum=0),
    ),
    key=("play_id",),
    account="user_id",
    event_time="played_at",
    prefer=(
        largest("created_at"),
        largest("ms_played"),
        smallest("played_at"),
        smallest("content_id"),
        smallest("device_id"),
    ),
)

# The music service's daily full extract of accounts.
USERS = Dimension(
    name="users",
    fields=(
        Field("user_id", "bigint"),
        Field("email", "string"),
        Field("country", "string"),
        Field("plan_tier", "string"),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp", required=False),
    ),
    key=("user_id",),
    account="user_id",
    tracked=("email", "country", "plan_tier"),
    effective_time=("updated_at", "created_at"),
    carried=("created_at",),
    version_order=("created_at",),
)

# Application events, which arrive already typed.
EVENTS = EventFeed(
    name="events",
    fields=(
        Field("event_id", "bigint"),
        Field("ts", "timestamp"),
        Field("user_id", "bigint"),
        Field("event_type", "string"),
        Measure("value", "double", minimum=0),
        Field("props", "string", required=False),
    ),
    key=("event_id",),
    event_time="ts",
    prefer=(largest("ts"), largest("value")),
)

# Orders, read as a change log of each customer's latest order status and priority.
ORDERS = Dimension(
    name="orders",
    fields=(
        Field("o_custkey", "bigint"),
        Field("o_orderdate", "timestamp"),
        Field("o_orderstatus", "string", required=False),
        Field("o_orderpriority", "string", required=False),
        Field("o_orderkey", "bigint", required=False),
    ),
    key=("o_custkey",),
    tracked=("o_orderstatus", "o_orderpriority"),
    effective_time=("o_orderdate",),
    carried=("o_orderkey",),
    prefer=(largest("o_orderkey"),),
    full_extract=False,
)

DAILY_FEEDS: tuple[Table, ...] = (PLAYS, USERS)
TABLES: dict[str, Table] = {
    table.name: table for table in (PLAYS, USERS, EVENTS, ORDERS)
}
