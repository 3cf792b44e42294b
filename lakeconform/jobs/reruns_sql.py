"""DuckDB SQL for the expected results of the jobs in ``reruns``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    PLAY_FIELDS,
    PLAY_DEDUP_ORDER,
    history_after_loads,
    number_snapshot_dates,
)

_PENDING_EXTRACTS = views.user_extracts(views.LANDED_USERS)

RELOADED_PLAYS = f"SELECT * FROM {views.silver_plays(views.BRONZE_PLAYS_AFTER_RESEND)}"

REVALIDATION_EFFECTS = f"""
    WITH checked AS (FROM {views.VALIDATED_PLAYS}),
    old AS (SELECT snapshot_date, play_id, ({PLAY_FIELDS}) AS old_row FROM {views.SILVER_PLAYS}),
    new AS (
        SELECT snapshot_date, play_id, ({PLAY_FIELDS}) AS new_row
        FROM checked WHERE reject_reason IS NULL AND played_at <= created_at
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id ORDER BY {PLAY_DEDUP_ORDER}) = 1),
    rejects AS (
        SELECT snapshot_date, count(reject_reason) AS quarantine_before,
            count(*) FILTER (reject_reason IS NOT NULL OR played_at > created_at) AS quarantine_after
        FROM checked GROUP BY ALL)
    SELECT snapshot_date, count(old_row) AS silver_before, count(new_row) AS silver_after,
        quarantine_before, quarantine_after,
        count(*) FILTER (new_row IS NOT NULL AND new_row IS DISTINCT FROM old_row) AS winners_changed
    FROM rejects LEFT JOIN old USING (snapshot_date) LEFT JOIN new USING (snapshot_date, play_id) GROUP BY ALL"""

HISTORY_BY_BACKFILL_PHASE = f"""
    WITH extracts AS (FROM {_PENDING_EXTRACTS}),
    drops AS (SELECT *, count(*) OVER () AS total FROM {number_snapshot_dates("user_lines")}),
    late AS (SELECT row_number() OVER (ORDER BY step = total - 1, step) AS step, snapshot_date FROM drops),
    replayed AS (FROM late UNION ALL SELECT step + 1, snapshot_date FROM drops WHERE step = total)
    SELECT 'late' AS phase, * FROM {history_after_loads("late", "extracts")}
    UNION ALL SELECT 'replayed', * FROM {history_after_loads("replayed", "extracts")}"""

LAYER_COUNTS_BY_RESTART_PHASE = f"""
    WITH drops AS (
        SELECT snapshot_date, count(raw) AS bronze_rows, count(reject_reason) AS quarantine_rows,
            count(DISTINCT play_id) FILTER (reject_reason IS NULL) AS silver_rows
        FROM {number_snapshot_dates("play_lines")} LEFT JOIN {views.validate_plays(views.LANDED_PLAYS)} USING (snapshot_date)
        GROUP BY ALL)
    SELECT 'after_restart' AS phase, * FROM drops
    UNION ALL
    SELECT 'after_stop', snapshot_date, bronze_rows, if(is_latest, 0, quarantine_rows), if(is_latest, 0, silver_rows)
    FROM (SELECT *, snapshot_date = max(snapshot_date) OVER () AS is_latest FROM drops)"""

HISTORY_BY_RETRY_PHASE = f"""
    WITH extracts AS (FROM {_PENDING_EXTRACTS}),
    drops AS (FROM {number_snapshot_dates("user_lines")}),
    earlier AS (FROM drops WHERE step < (SELECT max(step) FROM drops))
    SELECT 'after_stop' AS phase, * FROM {history_after_loads("earlier", "extracts")}
    UNION ALL SELECT 'after_retry', * FROM {history_after_loads("drops", "extracts")}"""
