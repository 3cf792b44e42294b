"""DuckDB SQL for the expected results of the jobs in ``quality``."""

from string import ascii_lowercase, ascii_uppercase

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    VALIDATED_FEEDS,
    VALIDATED_PLAYS,
    VALIDATED_USERS,
    PLAY_FIELDS,
    SILVER_PLAYS,
    USER_EXTRACTS,
    USER_FIELDS,
)
from lakeconform.jobs.loading_sql import CONFORMED_USERS

LINE_RECORDS = f"""(
    SELECT 'plays' AS feed, {PLAY_FIELDS.split(", ")} AS declared, * FROM {views.parse_json_lines("play_lines")}
    UNION ALL SELECT 'users', {USER_FIELDS.split(", ")}, * FROM {views.parse_json_lines("user_lines")})"""


def build_history_audit(history_relation: str) -> str:
    return f"""
        SELECT user_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
            count(*) FILTER (valid_to < next_from) AS gaps,
            count(*) FILTER (next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)) AS overlapping,
            count(*) FILTER (valid_to <= valid_from) AS empty_versions,
            count(*) FILTER (is_current = (valid_to IS NOT NULL)) AS wrong_flags,
            bool_or(next_from IS NULL AND valid_to IS NULL) AS last_open,
            current_rows = 1 AND last_open AND gaps + overlapping + wrong_flags = 0 AS is_sound
        FROM (
            SELECT *, lead(valid_from) OVER (
                PARTITION BY user_id ORDER BY valid_from, valid_to NULLS LAST, is_current) AS next_from
            FROM {history_relation})
        GROUP BY user_id"""


def _unpivot_fields(feed: str, validated_relation: str, fields: str) -> str:
    structs = ", ".join(
        f"{{field: '{name}', sent: raw.{name}, typed: {name}::VARCHAR}}"
        for name in fields.split(", ")
    )
    return f"SELECT '{feed}' AS feed, snapshot_date, unnest([{structs}], recursive := true) FROM {validated_relation}"


LAYER_PROFILES = f"""
    WITH stored AS (
        SELECT feed, 'bronze' AS layer, snapshot_date FROM {VALIDATED_FEEDS}
        UNION ALL SELECT feed, 'quarantine', snapshot_date FROM {VALIDATED_FEEDS} WHERE reject_reason IS NOT NULL
        UNION ALL SELECT 'plays', 'silver', snapshot_date FROM {SILVER_PLAYS}
        UNION ALL SELECT 'users', 'silver', NULL FROM ({CONFORMED_USERS})),
    layers AS (
        SELECT feed, unnest(['bronze', 'quarantine', 'silver']) AS layer
        FROM (SELECT unnest(['plays', 'users']) AS feed))
    SELECT feed, layer, snapshot_date, count(*) AS row_count FROM stored WHERE snapshot_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT feed, layer, NULL, count(stored.layer) FROM layers LEFT JOIN stored USING (feed, layer) GROUP BY ALL"""

FIRST_SILVER_PLAYS = (
    f"SELECT * FROM {SILVER_PLAYS} ORDER BY snapshot_date, play_id LIMIT 10"
)

USER_HISTORY_AUDIT = build_history_audit("user_versions")

PLAY_RECONCILIATION = f"""
    SELECT snapshot_date, count(*) AS bronze_rows, count(reject_reason) AS rejected_rows,
        count(*) FILTER (place = 1) AS silver_rows, count(*) FILTER (place > 1) AS duplicate_rows,
        sum(if(place = 1, ms_played, 0))::BIGINT AS silver_ms, sum(if(place > 1, ms_played, 0))::BIGINT AS duplicate_ms
    FROM (
        SELECT *, CASE WHEN reject_reason IS NULL THEN row_number() OVER (
            PARTITION BY snapshot_date, play_id, reject_reason ORDER BY {views.PLAY_DEDUP_ORDER}) END AS place
        FROM {VALIDATED_PLAYS})
    GROUP BY ALL"""

USER_RECONCILIATION = f"""
    WITH extracts AS (FROM {USER_EXTRACTS}), drops AS (FROM {views.number_snapshot_dates("bronze_users")}),
    per_user AS (
        SELECT step, user_id, count(*) AS versions,
            list_sort(list(DISTINCT (valid_from, email, country, plan_tier))) AS content
        FROM {views.versions_after_each_load("drops", "extracts")} GROUP BY ALL),
    winners AS (
        SELECT snapshot_date,
            CASE WHEN old.content IS NULL THEN 'new' WHEN old.content <> new.content THEN 'changed' ELSE 'same'
            END AS outcome
        FROM extracts JOIN drops USING (snapshot_date)
        JOIN per_user AS new ON new.user_id = extracts.user_id AND new.step = drops.step
        LEFT JOIN per_user AS old ON old.user_id = extracts.user_id AND old.step = drops.step - 1),
    records AS (
        SELECT snapshot_date, step, count(*) AS bronze_rows, count(reject_reason) AS rejected_rows
        FROM {VALIDATED_USERS} JOIN drops USING (snapshot_date) GROUP BY ALL),
    sizes AS (SELECT step, sum(versions)::BIGINT AS size FROM per_user GROUP BY ALL)
    SELECT snapshot_date, bronze_rows, rejected_rows, bronze_rows - rejected_rows - count(outcome) AS duplicate_rows,
        count(*) FILTER (outcome = 'new') AS new_users, count(*) FILTER (outcome = 'changed') AS changed_users,
        count(*) FILTER (outcome = 'same') AS unchanged_users, coalesce(size, 0) AS versions_after
    FROM records LEFT JOIN sizes USING (step) LEFT JOIN winners USING (snapshot_date)
    GROUP BY snapshot_date, bronze_rows, rejected_rows, size"""

REJECT_REASON_TREND = f"""
    SELECT feed, snapshot_date, reject_reason, count(*) AS rejected_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY feed, snapshot_date) AS share,
        count(DISTINCT source_file) AS source_files
    FROM {VALIDATED_FEEDS} GROUP BY feed, snapshot_date, reject_reason QUALIFY reject_reason IS NOT NULL"""

RAW_FIELD_PROFILES = f"""
    SELECT feed, snapshot_date, field, count(*) AS row_count, count(*) - count(sent) AS null_rows,
        count(sent) - count(typed) AS unreadable_rows, count(DISTINCT typed) AS distinct_values,
        max(length(sent))::INTEGER AS max_length
    FROM ({_unpivot_fields("plays", VALIDATED_PLAYS, PLAY_FIELDS)}
        UNION ALL {_unpivot_fields("users", VALIDATED_USERS, USER_FIELDS)})
    GROUP BY ALL"""

DROP_VOLUMES = f"""
    WITH sizes AS (SELECT feed, snapshot_date, count(*) AS size FROM {VALIDATED_FEEDS} GROUP BY ALL),
    days AS (
        SELECT feed, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
        FROM sizes GROUP BY feed),
    measured AS (
        SELECT days.feed, day AS snapshot_date, coalesce(max(size) FILTER (sizes.snapshot_date = day), 0) AS row_count,
            median(size) FILTER (day - sizes.snapshot_date BETWEEN 1 AND 7) AS baseline
        FROM days JOIN sizes USING (feed) GROUP BY days.feed, day)
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < 0.5 * baseline THEN 'low'
        WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'normal' END AS status
    FROM measured"""

JSON_KEY_DRIFT = f"""
    SELECT feed, snapshot_date, entry.key AS json_key,
        CASE WHEN list_contains(declared, entry.key) THEN 'declared'
            WHEN list_contains(declared, translate(entry.key, '{ascii_uppercase}', '{ascii_lowercase}'))
            THEN 'wrong_case' ELSE 'undeclared' END AS status,
        count(*) AS records, count(*) FILTER (entry.type = 'NULL') AS null_values,
        count(*) FILTER (entry.type NOT IN ('NULL', 'VARCHAR')) AS non_text_values
    FROM {LINE_RECORDS}, LATERAL json_each(record) AS entry GROUP BY ALL"""

BROKEN_LINES = f"SELECT feed, snapshot_date, file_name, line_no, line FROM {LINE_RECORDS} WHERE record IS NULL"

QUARANTINE_COVERAGE = f"""
    WITH valid AS (FROM {views.VALID_PLAYS}), resent AS (FROM {views.select_valid_plays(views.RESENT_PLAYS)}),
    verdicts AS (
        SELECT snapshot_date, reject_reason, CASE
            WHEN play_id IS NULL THEN 'no key'
            WHEN EXISTS (
                FROM valid WHERE valid.play_id = reject.play_id AND valid.snapshot_date = reject.snapshot_date)
            THEN 'same'
            WHEN play_id IN (SELECT play_id FROM valid) THEN 'other'
            WHEN play_id IN (SELECT play_id FROM resent) THEN 'resent'
            ELSE 'lost' END AS verdict
        FROM {VALIDATED_PLAYS} AS reject WHERE reject_reason IS NOT NULL)
    SELECT snapshot_date, reject_reason, count(*) AS rejected_rows, count(*) FILTER (verdict = 'no key') AS no_key_rows,
        count(*) FILTER (verdict = 'same') AS same_drop_rows, count(*) FILTER (verdict = 'other') AS other_drop_rows,
        count(*) FILTER (verdict = 'resent') AS resent_rows, count(*) FILTER (verdict = 'lost') AS lost_rows
    FROM verdicts GROUP BY ALL"""
