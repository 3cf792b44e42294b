"""DuckDB SQL for the expected results of the jobs in ``loading``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    BRONZE_PLAYS,
    BRONZE_USERS,
    DISTINCT_STORED_VERSIONS,
    LANDED_PLAYS,
    LANDED_USERS,
    USER_EXTRACTS,
    history_after_loads,
    number_snapshot_dates,
)

INGESTED_PLAYS = f"SELECT * FROM {views.silver_plays(LANDED_PLAYS)}"
INGESTED_USERS = f"SELECT * FROM {history_after_loads(number_snapshot_dates('user_lines'), views.user_extracts(LANDED_USERS))}"

# In both Bronze queries, ``source_file`` is relative to the source directory.
BRONZE_FROM_PLAY_LINES = f"SELECT * EXCLUDE (broken_line) FROM {LANDED_PLAYS}"
BRONZE_FROM_USER_LINES = f"SELECT * EXCLUDE (broken_line) REPLACE (ingested_at + INTERVAL 4 HOUR AS ingested_at) FROM {LANDED_USERS}"

CONFORMED_PLAYS = f"SELECT * FROM {views.SILVER_PLAYS}"
CONFORMED_USERS = f"SELECT * FROM {history_after_loads(number_snapshot_dates('bronze_users'), USER_EXTRACTS)}"

QUARANTINED_PLAYS = f"SELECT * FROM {views.select_rejected_rows(views.VALIDATED_PLAYS)}"
QUARANTINED_USERS = f"SELECT * FROM {views.select_rejected_rows(views.VALIDATED_USERS)}"

MERGED_USER_HISTORY = f"SELECT * FROM {history_after_loads(number_snapshot_dates('bronze_users'), USER_EXTRACTS, DISTINCT_STORED_VERSIONS)}"
REBUILT_USER_HISTORY = f"SELECT * FROM {views.USER_HISTORY}"

CONFORMED_EVENTS = """
    SELECT event_id, ts, user_id, event_type, value, props, ts::DATE AS event_date FROM events
    WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
        AND isfinite(value) AND value >= 0
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY ts DESC, value DESC, user_id, event_type, props NULLS FIRST) = 1"""

# ``value`` stays numeric here, because any string format that round-trips exactly is valid.
EXPORTED_EVENTS = """
    SELECT coalesce(ts::DATE::VARCHAR, 'undated') AS drop_folder, event_id::VARCHAR AS event_id,
        strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS ts, user_id::VARCHAR AS user_id, event_type, value, props
    FROM events"""

ORDER_STATUS_HISTORY = """
    WITH winners AS (
        SELECT * FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY o_custkey, o_orderdate ORDER BY o_orderkey DESC) = 1),
    changes AS (
        SELECT * FROM winners WINDOW timeline AS (PARTITION BY o_custkey ORDER BY o_orderdate)
        QUALIFY row_number() OVER timeline = 1
            OR o_orderstatus IS DISTINCT FROM lag(o_orderstatus) OVER timeline
            OR o_orderpriority IS DISTINCT FROM lag(o_orderpriority) OVER timeline)
    SELECT o_custkey, o_orderstatus, o_orderpriority, o_orderkey, o_orderdate AS valid_from,
        lead(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS valid_to, valid_to IS NULL AS is_current
    FROM changes"""

LAYERS_AFTER_CATCH_UP = f"""
    WITH all_plays AS (
        FROM {BRONZE_PLAYS} UNION ALL BY NAME
        FROM {LANDED_PLAYS} WHERE snapshot_date NOT IN (SELECT snapshot_date FROM bronze_plays)),
    all_users AS (
        FROM {BRONZE_USERS} UNION ALL BY NAME
        FROM {LANDED_USERS} WHERE snapshot_date NOT IN (SELECT snapshot_date FROM bronze_users)),
    drops AS (
        SELECT feed, snapshot_date, min(origin) AS origin FROM (
            SELECT 'plays' AS feed, snapshot_date, 'bronze' AS origin FROM bronze_plays
            UNION SELECT 'plays', snapshot_date, 'source' FROM play_lines
            UNION SELECT 'users', snapshot_date, 'bronze' FROM bronze_users
            UNION SELECT 'users', snapshot_date, 'source' FROM user_lines)
        GROUP BY ALL),
    user_loads AS (FROM {number_snapshot_dates("(FROM drops WHERE feed = 'users')")}),
    layers AS (
        SELECT 'plays' AS feed, snapshot_date, 1 AS landed, reject_reason, NULL AS conformed
        FROM {views.validate_plays("all_plays")}
        UNION ALL SELECT 'users', snapshot_date, 1, reject_reason, NULL FROM {views.validate_users("all_users")}
        UNION ALL SELECT 'plays', snapshot_date, NULL, NULL, 1 FROM {views.silver_plays("all_plays")}
        UNION ALL SELECT 'users', snapshot_date, NULL, NULL, 1
        FROM {views.versions_after_each_load("user_loads", views.user_extracts("all_users"), DISTINCT_STORED_VERSIONS)}
        JOIN user_loads USING (step))
    SELECT feed, snapshot_date, origin, count(landed) AS bronze_rows, count(reject_reason) AS quarantine_rows,
        count(conformed) AS silver_rows
    FROM drops LEFT JOIN layers USING (feed, snapshot_date) GROUP BY ALL"""

TYPED_REQUESTS = rf"""(
    SELECT *, CASE WHEN regexp_full_match(snapshot_date, '\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST(snapshot_date AS DATE) END AS typed_date,
        CASE WHEN ingested_at IS NULL THEN typed_date::TIMESTAMP
            WHEN ingested_at = trim(ingested_at) THEN {views.parse_timestamp("ingested_at")} END AS stamp
    FROM load_requests)"""

VALIDATED_REQUESTS = f"""
    SELECT request_id, if(fault IS NULL, feed, NULL) AS feed, if(fault IS NULL, coalesce(stage, 'all'), NULL) AS stage,
        if(fault IS NULL, typed_date, NULL) AS snapshot_date, if(fault IS NULL, stamp, NULL) AS ingested_at,
        fault AS bad_argument
    FROM (
        SELECT *, CASE
            WHEN feed IS NULL OR feed NOT IN ('plays', 'users') THEN 'feed'
            WHEN stage NOT IN ('all', 'bronze', 'silver') THEN 'stage'
            WHEN source_dir IS NULL AND stage IS DISTINCT FROM 'silver' THEN 'source_dir'
            WHEN typed_date IS NULL THEN 'snapshot_date'
            WHEN stamp IS NULL THEN 'ingested_at'
        END AS fault
        FROM {TYPED_REQUESTS})"""

REQUEST_OUTCOMES = f"""
    WITH checked AS ({VALIDATED_REQUESTS}),
    delivered AS (
        SELECT 'plays' AS feed, snapshot_date FROM play_lines UNION SELECT 'users', snapshot_date FROM user_lines),
    done AS (
        SELECT request_id, feed, snapshot_date, stage,
            last_value(if(stage <> 'silver', ingested_at, NULL) IGNORE NULLS) OVER same_drop AS stamp,
            bool_or(stage <> 'silver') OVER same_drop AS is_landed
        FROM checked SEMI JOIN delivered USING (feed, snapshot_date)
        WINDOW same_drop AS (PARTITION BY feed, snapshot_date ORDER BY request_id)
        QUALIFY is_landed),
    conforms AS (
        SELECT *, row_number() OVER (PARTITION BY feed ORDER BY request_id) AS step FROM done WHERE stage <> 'bronze'),
    records AS (
        SELECT 'plays' AS feed, snapshot_date, count(*) AS landed, count(reject_reason) AS rejected,
            count(DISTINCT play_id) FILTER (reject_reason IS NULL) AS winners
        FROM {views.validate_plays(LANDED_PLAYS)} GROUP BY ALL
        UNION ALL SELECT 'users', snapshot_date, count(*), count(reject_reason), NULL
        FROM {views.validate_users(LANDED_USERS)} GROUP BY ALL),
    versions AS (
        FROM {views.versions_after_each_load("(FROM conforms WHERE feed = 'users')", views.user_extracts(LANDED_USERS))}),
    progress AS (
        SELECT done.request_id, count(step) AS last_step, list(conforms.snapshot_date) AS conformed_dates
        FROM done LEFT JOIN conforms ON conforms.feed = done.feed AND conforms.request_id <= done.request_id
        GROUP BY ALL),
    results AS (
        SELECT request_id, coalesce(landed, 0) AS bronze_rows,
            if(list_contains(conformed_dates, snapshot_date), coalesce(rejected, 0), 0) AS quarantine_rows,
            CASE feed WHEN 'users' THEN (SELECT count(*) FROM versions WHERE step = last_step) ELSE (
                SELECT coalesce(sum(other.winners), 0)::BIGINT FROM records AS other
                WHERE list_contains(conformed_dates, other.snapshot_date))
            END AS silver_rows,
            if(landed > 0, stamp, NULL) AS stamp
        FROM done JOIN progress USING (request_id) LEFT JOIN records USING (feed, snapshot_date))
    SELECT request_id,
        CASE WHEN bad_argument IS NOT NULL THEN 'refused' WHEN bronze_rows IS NULL THEN 'failed' ELSE 'done'
        END AS outcome,
        bronze_rows, quarantine_rows, silver_rows, stamp AS ingested_at
    FROM checked LEFT JOIN results USING (request_id)"""
