"""DuckDB SQL equivalents of the exact (non-approximate) outputs of the jobs in ``estimates``."""

from lakeconform.jobs.inputs_sql import SILVER_PLAYS, UNIQUE_PLAYS, USER_HISTORY

_FIRST_SNAPSHOT_DATE = "(SELECT min(snapshot_date) FROM bronze_plays)"
_LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM bronze_plays)"
_CUTOFF_DATE = "(SELECT min(snapshot_date) + 5 FROM bronze_users)"

LATE_PLAY_FORECAST = f"""
    WITH arrivals AS (
        SELECT event_date, snapshot_date - event_date AS age FROM {SILVER_PLAYS}
        QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY snapshot_date) = 1),
    training AS (SELECT age FROM arrivals WHERE event_date BETWEEN {_FIRST_SNAPSHOT_DATE} AND {_LATEST_SNAPSHOT_DATE} - 3 AND age <= 3),
    recent AS (
        SELECT event_date, {_LATEST_SNAPSHOT_DATE} - event_date AS age_now, count(*) AS seen_plays
        FROM arrivals WHERE event_date BETWEEN {_LATEST_SNAPSHOT_DATE} - 2 AND {_LATEST_SNAPSHOT_DATE} GROUP BY event_date)
    SELECT *, seen_plays / nullif(completeness, 0) AS expected_plays
    FROM (
        SELECT event_date, seen_plays, (SELECT avg((age <= age_now)::INTEGER) FROM training) AS completeness
        FROM recent)"""

PLAN_CHANGE_EXAMPLES = f"""
    WITH history AS (FROM {USER_HISTORY}), early_plays AS (FROM {UNIQUE_PLAYS} WHERE played_at < {_CUTOFF_DATE}),
    known AS (
        SELECT user_id, count(*) AS versions, last(plan_tier ORDER BY valid_from, created_at) AS plan_then
        FROM history WHERE valid_from <= {_CUTOFF_DATE} GROUP BY ALL)
    SELECT user_id, (SELECT count(*) FROM early_plays WHERE early_plays.user_id = known.user_id) AS plays, versions,
        EXISTS (
            FROM history WHERE history.user_id = known.user_id AND valid_from > {_CUTOFF_DATE} AND plan_tier <> plan_then
        ) AS changed
    FROM known"""

DAY_PART_SHARES = f"""
    SELECT user_id, avg((hour(played_at) < 6)::INTEGER) AS night,
        avg((hour(played_at) BETWEEN 6 AND 11)::INTEGER) AS morning,
        avg((hour(played_at) BETWEEN 12 AND 17)::INTEGER) AS afternoon,
        avg((hour(played_at) >= 18)::INTEGER) AS evening
    FROM {UNIQUE_PLAYS} GROUP BY ALL"""
