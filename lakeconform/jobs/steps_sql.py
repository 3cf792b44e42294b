"""DuckDB reference queries for the jobs in ``steps`` whose output differs from that of a complete load."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    BRONZE_PLAYS_AFTER_RESEND,
    VALIDATED_PLAYS,
    VALIDATED_USERS,
    DISTINCT_STORED_VERSIONS,
    USER_CANDIDATES,
    USER_FIELDS,
    drop_unchanged_versions,
    with_validity_intervals,
)
from lakeconform.jobs.loading_sql import VALIDATED_REQUESTS
from lakeconform.jobs.quality_sql import build_history_audit

PLAY_RECORDS = (
    f"SELECT {views.PLAY_FIELDS}, broken_line, snapshot_date FROM {views.LANDED_PLAYS}"
)
STAMPED_USER_RECORDS = f"SELECT * EXCLUDE (broken_line) FROM {views.LANDED_USERS}"
INGESTION_TIMES = f"""
    WITH last_landings AS (
        SELECT checked.*, request.ingested_at AS passed
        FROM ({VALIDATED_REQUESTS}) AS checked JOIN load_requests AS request USING (request_id)
        WHERE checked.stage <> 'silver'
        QUALIFY request_id = max(request_id) OVER (PARTITION BY checked.feed, checked.snapshot_date))
    SELECT feed, snapshot_date, file_name, line_no, passed,
        coalesce(ingested_at, snapshot_date::TIMESTAMP) AS ingested_at
    FROM (SELECT 'plays' AS feed, * FROM play_lines UNION ALL SELECT 'users', * FROM user_lines)
    LEFT JOIN last_landings USING (feed, snapshot_date)"""
BRONZE_WITH_BROKEN_LINES = f"SELECT * FROM {views.LANDED_PLAYS}"
STORED_BRONZE_USERS = f"SELECT * FROM {views.BRONZE_USERS}"

BRONZE_AFTER_RESEND = f"SELECT * EXCLUDE (source_file) FROM {BRONZE_PLAYS_AFTER_RESEND}"
QUARANTINE_AFTER_RESEND = f"SELECT * EXCLUDE (source_file) FROM {views.select_rejected_rows(views.validate_plays(BRONZE_PLAYS_AFTER_RESEND))}"
EXPORTED_EXTRACTS = f"SELECT {USER_FIELDS}, snapshot_date FROM {views.USER_EXTRACTS}"
LEGACY_HISTORY = f"SELECT * FROM {views.STORED_VERSIONS}"
REPAIRED_HISTORY = f"SELECT * FROM {with_validity_intervals(drop_unchanged_versions(DISTINCT_STORED_VERSIONS))}"

TYPED_USERS = f"SELECT {USER_FIELDS} FROM {VALIDATED_USERS}"
PLAYS_WITH_INVALID_REQUIRED_FIELD = f"SELECT raw.*, reject_reason FROM {VALIDATED_PLAYS} WHERE reject_reason LIKE 'invalid %'"
PLAYS_WITH_UNPARSEABLE_DURATION = f"SELECT raw.*, 'unparseable ms_played' AS reject_reason FROM {VALIDATED_PLAYS} WHERE ms_played IS NULL"
PLAYS_WITH_NEGATIVE_DURATION = f"SELECT raw.*, 'ms_played out of range' AS reject_reason FROM {VALIDATED_PLAYS} WHERE ms_played < 0"
PLAYS_WITH_REJECT_REASON = f"SELECT raw.*, reject_reason FROM {VALIDATED_PLAYS}"
USERS_BY_VALIDATION_STATUS = f"""
    SELECT if(reject_reason IS NULL, 'valid', 'rejected') AS side, snapshot_date,
        if(reject_reason IS NULL, user_id, NULL) AS user_id,
        if(reject_reason IS NULL, NULL, raw.user_id) AS raw_user_id, reject_reason
    FROM {VALIDATED_USERS}"""

EVENT_DATES = (
    f"SELECT play_id, played_at, event_date, snapshot_date FROM {views.VALID_PLAYS}"
)
EFFECTIVE_TIMES = f"""
    SELECT user_id, created_at, updated_at, coalesce(updated_at, created_at) AS effective_at, snapshot_date
    FROM {VALIDATED_USERS} WHERE reject_reason IS NULL"""

VERSION_CANDIDATES = f"""
    SELECT {views.VERSION_FIELDS}, NULL::DATE AS snapshot_date FROM {views.STORED_VERSIONS}
    UNION ALL
    SELECT user_id, email, country, plan_tier, created_at, effective_at, snapshot_date FROM {views.USER_EXTRACTS}"""
CHANGED_VERSION_CANDIDATES = f"SELECT * FROM {drop_unchanged_versions(USER_CANDIDATES)}"
CANDIDATE_INTERVALS = f"SELECT * FROM {with_validity_intervals(USER_CANDIDATES)}"
SINGLE_BATCH_MERGED_HISTORY = f"""
    WITH candidates AS (
        FROM (FROM {USER_CANDIDATES} UNION ALL BY NAME FROM {DISTINCT_STORED_VERSIONS})
        QUALIFY row_number() OVER (PARTITION BY user_id, valid_from, created_at ORDER BY snapshot_date NULLS LAST) = 1)
    SELECT * FROM {with_validity_intervals(drop_unchanged_versions("candidates"))}"""
AUDITS_BEFORE_AND_AFTER_REPAIR = f"""
    SELECT 'stored' AS state, * FROM ({build_history_audit("user_versions")})
    UNION ALL SELECT 'repaired', * FROM ({build_history_audit(f"({REPAIRED_HISTORY})")})"""

BRONZE_PLAYS_PROFILE = "SELECT snapshot_date, count(*) AS row_count FROM bronze_plays GROUP BY ROLLUP (snapshot_date)"
RESENT_SILVER_PLAYS = f"SELECT * FROM {views.silver_plays(views.RESENT_PLAYS)}"
