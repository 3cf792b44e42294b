"""DuckDB SQL equivalents of the outputs of the jobs in ``lifecycle``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    BRONZE_PLAYS,
    BRONZE_USERS,
    DISTINCT_STORED_VERSIONS,
    PLAY_FIELDS,
    USER_EXTRACTS,
    history_after_loads,
    number_snapshot_dates,
)

HISTORY_AFTER_EACH_LOAD = f"""
    WITH drops AS (FROM {number_snapshot_dates("bronze_users")})
    SELECT snapshot_date, count(user_id) AS versions, count(DISTINCT user_id) AS current_rows,
        max(valid_from) AS latest_valid_from, count(user_id) AS stored_versions
    FROM drops LEFT JOIN {views.versions_after_each_load("drops", USER_EXTRACTS, DISTINCT_STORED_VERSIONS)} USING (step)
    GROUP BY ALL"""

PLAYS_WITH_APP_BUILD = f"""
    WITH stored AS (
        FROM {BRONZE_PLAYS} WHERE snapshot_date NOT IN (SELECT snapshot_date FROM play_lines)
        UNION ALL BY NAME
        SELECT * REPLACE (if(snapshot_date = (SELECT max(snapshot_date) FROM play_lines), app_build, NULL) AS app_build)
        FROM {views.bronze_from_lines("play_lines", f"{PLAY_FIELDS}, app_build")})
    SELECT {PLAY_FIELDS}, raw.app_build, played_at::DATE AS event_date, snapshot_date
    FROM {views.validate_plays("stored")} WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, play_id ORDER BY {views.PLAY_DEDUP_ORDER}, raw.app_build NULLS FIRST) = 1"""


def _count_accounts_by_layer(
    phase: str, plays: str, users: str, user_snapshots: str, versions: str
) -> str:
    validated = f"""(
        SELECT 'plays' AS feed, snapshot_date, user_id, reject_reason FROM {views.validate_plays(plays)}
        UNION ALL SELECT 'users', snapshot_date, user_id, reject_reason FROM {views.validate_users(users)})"""
    history = history_after_loads(
        number_snapshot_dates(user_snapshots), views.user_extracts(users), versions
    )
    return f"""
        SELECT '{phase}' AS phase, * FROM (
            SELECT feed, unnest(if(reject_reason IS NULL, ['bronze'], ['bronze', 'quarantine'])) AS layer,
                snapshot_date, user_id
            FROM {validated}
            UNION ALL SELECT 'plays', 'silver', snapshot_date, user_id FROM {views.silver_plays(plays)}
            UNION ALL SELECT 'users', 'silver', NULL, user_id FROM {history})"""


def _exclude_erased_accounts(relation: str) -> str:
    return f"(FROM {relation} ANTI JOIN requested ON {views.parse_integer('user_id::VARCHAR')} = account)"


def _append_new_snapshots(bronze: str, incoming: str) -> str:
    return f"(FROM {bronze} UNION ALL BY NAME FROM {incoming} ANTI JOIN {bronze} USING (snapshot_date))"


LAYER_COUNTS_BY_ERASURE_PHASE = f"""
    WITH requested AS (SELECT DISTINCT user_id AS account FROM erasure_requests),
    kept_plays AS {_exclude_erased_accounts(BRONZE_PLAYS)},
    kept_users AS {_exclude_erased_accounts(BRONZE_USERS)},
    kept_versions AS {_exclude_erased_accounts(DISTINCT_STORED_VERSIONS)},
    all_plays AS {_exclude_erased_accounts(_append_new_snapshots(BRONZE_PLAYS, views.LANDED_PLAYS))},
    all_users AS {_exclude_erased_accounts(_append_new_snapshots(BRONZE_USERS, views.LANDED_USERS))},
    all_drops AS (SELECT snapshot_date FROM bronze_users UNION SELECT snapshot_date FROM user_lines)
    SELECT phase, feed, layer, snapshot_date, count(*) AS row_count, count(DISTINCT user_id) AS accounts,
        count(account) AS requested_rows
    FROM (
        {_count_accounts_by_layer("before", BRONZE_PLAYS, BRONZE_USERS, "bronze_users", DISTINCT_STORED_VERSIONS)}
        UNION ALL {_count_accounts_by_layer("erased", "kept_plays", "kept_users", "bronze_users", "kept_versions")}
        UNION ALL {_count_accounts_by_layer("loaded", "all_plays", "all_users", "all_drops", "kept_versions")})
    LEFT JOIN requested ON user_id = account GROUP BY ALL"""

VERSIONS_CORRECTED_BY_ROLLBACK = f"""
    WITH extracts AS (FROM {USER_EXTRACTS}),
    drops AS (FROM {number_snapshot_dates("bronze_users")}),
    others AS (FROM drops WHERE step <> (SELECT greatest(max(step) - 1, 1) FROM drops)),
    old AS MATERIALIZED (FROM {history_after_loads("drops", "extracts")}),
    new AS MATERIALIZED (FROM {history_after_loads(number_snapshot_dates("others"), "extracts")})
    SELECT 'removed' AS change, * FROM old ANTI JOIN new USING (user_id, valid_from, created_at)
    UNION ALL SELECT 'added', * FROM new ANTI JOIN old USING (user_id, valid_from, created_at)
    UNION ALL SELECT 'changed', * FROM (FROM new EXCEPT FROM old)
    SEMI JOIN old USING (user_id, valid_from, created_at)"""
