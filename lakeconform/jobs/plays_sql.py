"""DuckDB SQL for the expected results of the jobs in ``plays``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    PLAY_FIELDS,
    PLAY_DEDUP_ORDER,
    SILVER_PLAYS,
    UNIQUE_PLAYS,
)

PLAY_TOTALS = "count(*) AS plays, sum(ms_played)::BIGINT AS total_ms"


def sessionize(partition_keys: str, measures: str) -> str:
    return f"""
        WITH pauses AS (
            SELECT *, played_at - lag(played_at) OVER (PARTITION BY {partition_keys} ORDER BY played_at) AS pause
            FROM {UNIQUE_PLAYS}),
        numbered AS (
            SELECT *,
                count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY {partition_keys} ORDER BY played_at) AS number
            FROM pauses)
        SELECT {partition_keys}, min(played_at) AS first_played_at, max(played_at) AS last_played_at, {measures}
        FROM numbered GROUP BY {partition_keys}, number"""


TYPED_PLAYS = f"SELECT {PLAY_FIELDS}, snapshot_date FROM {views.VALIDATED_PLAYS}"

PLAY_CONFLICTS = f"""
    SELECT snapshot_date, play_id, (sum(repeats) OVER same_play)::BIGINT AS copies,
        count(*) OVER same_play AS distinct_copies,
        CASE WHEN distinct_copies = 1 THEN NULL
            WHEN created_at <> lead(created_at) OVER ranked THEN 'created_at'
            WHEN ms_played <> lead(ms_played) OVER ranked THEN 'ms_played'
            WHEN played_at <> lead(played_at) OVER ranked THEN 'played_at'
            WHEN content_id <> lead(content_id) OVER ranked THEN 'content_id'
            WHEN device_id <> lead(device_id) OVER ranked THEN 'device_id'
            WHEN user_id <> lead(user_id) OVER ranked THEN 'user_id'
            ELSE 'updated_at' END AS decided_by,
        ms_played AS kept_ms, max(ms_played) OVER same_play AS max_ms
    FROM (SELECT *, count(*) AS repeats FROM {views.VALID_PLAYS} GROUP BY ALL)
    WINDOW same_play AS (PARTITION BY snapshot_date, play_id),
        ranked AS (PARTITION BY snapshot_date, play_id ORDER BY {PLAY_DEDUP_ORDER})
    QUALIFY row_number() OVER ranked = 1 AND copies > 1"""

REDELIVERED_PLAYS = f"""
    SELECT play_id, count(*) AS drops, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
        count(DISTINCT ({PLAY_FIELDS})) > 1 AS copies_differ
    FROM {SILVER_PLAYS} GROUP BY play_id HAVING drops > 1"""

DOUBLE_LOGGED_PLAYS = f"""
    SELECT play_id,
        first_value(play_id) OVER (
            PARTITION BY user_id, content_id, device_id, played_at ORDER BY created_at, play_id) AS original_play_id,
        user_id, played_at, ms_played
    FROM {UNIQUE_PLAYS} QUALIFY play_id <> original_play_id"""

RESEND_DIFFERENCES = f"""
    SELECT snapshot_date, play_id,
        CASE WHEN old.user_id IS NULL THEN 'added' WHEN new.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        old.ms_played AS ms_before, new.ms_played AS ms_after
    FROM (SELECT *, ({PLAY_FIELDS}) AS content FROM {SILVER_PLAYS}) AS old
    FULL JOIN (SELECT *, ({PLAY_FIELDS}) AS content FROM {views.silver_plays(views.RESENT_PLAYS)}) AS new
        USING (snapshot_date, play_id)
    WHERE old.content IS DISTINCT FROM new.content AND snapshot_date IN (SELECT snapshot_date FROM resent_plays)"""

LATEST_PLAYS = f"SELECT * FROM {UNIQUE_PLAYS}"

EVENT_DATE_PARTITIONS = f"""
    SELECT event_date, count(*) AS play_rows, sum(ms_played)::BIGINT AS total_ms, count(DISTINCT snapshot_date) AS drops
    FROM {SILVER_PLAYS} GROUP BY ALL"""

DAILY_RESTATEMENTS = f"""
    WITH copies AS (
        SELECT drops.snapshot_date, event_date, ms_played, row_number() OVER (
            PARTITION BY step, play_id ORDER BY {PLAY_DEDUP_ORDER}, silver.snapshot_date) = 1 AS wins
        FROM {views.number_snapshot_dates("bronze_plays")} AS drops
        JOIN {SILVER_PLAYS} AS silver ON silver.snapshot_date <= drops.snapshot_date),
    totals AS (
        SELECT snapshot_date, event_date, count(*) FILTER (wins) AS plays,
            sum(if(wins, ms_played, 0))::BIGINT AS total_ms
        FROM copies GROUP BY ALL)
    SELECT *, plays - lag(plays, 1, 0) OVER by_drop AS plays_change,
        total_ms - lag(total_ms, 1, 0) OVER by_drop AS ms_change
    FROM totals WINDOW by_drop AS (PARTITION BY event_date ORDER BY snapshot_date)
    QUALIFY plays_change <> 0 OR ms_change <> 0"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT snapshot_date, event_date, (snapshot_date - event_date)::INTEGER AS days_late, {PLAY_TOTALS},
        count(*) FILTER (created_at::DATE > event_date) AS recorded_late,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
    FROM {SILVER_PLAYS} GROUP BY snapshot_date, event_date"""

DAILY_LISTENING = f"""
    SELECT event_date, {PLAY_TOTALS}, count(DISTINCT user_id) AS listeners,
        count(*) FILTER (event_date < snapshot_date) AS late_plays
    FROM {SILVER_PLAYS} GROUP BY ALL"""

USER_SESSIONS = sessionize(
    "user_id", f"{PLAY_TOTALS}, count(DISTINCT device_id) AS devices"
)

DAILY_CHARTS = f"""
    SELECT event_date,
        (row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, total_ms DESC, content_id))::INTEGER
            AS chart_position,
        content_id, plays, total_ms, listeners
    FROM (
        SELECT event_date, content_id, {PLAY_TOTALS}, count(DISTINCT user_id) AS listeners
        FROM {UNIQUE_PLAYS} GROUP BY ALL)
    QUALIFY chart_position <= 10"""

ACTIVE_USERS = f"""
    WITH active AS (
        SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
        FROM {UNIQUE_PLAYS})
    SELECT event_date, count(*) FILTER (day = event_date) AS daily_users, count(DISTINCT user_id) AS weekly_users,
        count(*) FILTER (first_day = event_date) AS first_time_users
    FROM (SELECT DISTINCT day AS event_date FROM active) JOIN active ON event_date - day BETWEEN 0 AND 6
    GROUP BY ALL"""
