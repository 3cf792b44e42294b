"""DuckDB reference queries for the jobs in ``users``."""

from string import ascii_lowercase, ascii_uppercase

from lakeconform.jobs.inputs_sql import (
    VALIDATED_USERS,
    USER_EXTRACTS,
    USER_HISTORY,
    USER_VERSION_WINDOW,
    number_snapshot_dates,
)

_LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM bronze_users)"

CLEAN_EXTRACTS = f"SELECT * FROM {USER_EXTRACTS}"

CURRENT_USERS = f"""
    SELECT user_id, email, country, plan_tier, created_at, effective_at,
        min(snapshot_date) OVER (PARTITION BY user_id) AS first_seen,
        max(snapshot_date) OVER (PARTITION BY user_id) AS last_seen
    FROM {USER_EXTRACTS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY effective_at DESC, created_at DESC, snapshot_date DESC) = 1"""

USERS_AT_LATEST_MIDNIGHT = f"""
    SELECT * EXCLUDE (is_current) FROM {USER_HISTORY}
    WHERE valid_from <= {_LATEST_SNAPSHOT_DATE} AND (valid_to IS NULL OR valid_to > {_LATEST_SNAPSHOT_DATE})"""

EXTRACT_DIFFERENCES = f"""
    WITH drops AS (FROM {number_snapshot_dates("bronze_users")}),
    extracts AS (SELECT step, user_id, email, country, plan_tier FROM {USER_EXTRACTS} JOIN drops USING (snapshot_date))
    SELECT snapshot_date, user_id,
        CASE WHEN old.email IS NULL THEN 'added' WHEN new.email IS NULL THEN 'missing' ELSE 'changed' END AS change,
        old.email AS old_email, old.country AS old_country, old.plan_tier AS old_plan_tier,
        new.email AS new_email, new.country AS new_country, new.plan_tier AS new_plan_tier
    FROM (SELECT * REPLACE (step + 1 AS step) FROM extracts) AS old FULL JOIN extracts AS new USING (step, user_id)
    JOIN drops USING (step)
    WHERE drops.step > 1
        AND [old.email, old.country, old.plan_tier] IS DISTINCT FROM [new.email, new.country, new.plan_tier]"""

ATTRIBUTE_CHANGES = f"""
    SELECT user_id, valid_from AS changed_at, created_at, attribute,
        lag(new_value) OVER (PARTITION BY user_id, attribute ORDER BY valid_from, created_at) AS old_value, new_value
    FROM (
        SELECT *, unnest(['email', 'country', 'plan_tier']) AS attribute,
            unnest([email, country, plan_tier]) AS new_value
        FROM {USER_HISTORY})
    QUALIFY old_value <> new_value"""

UNTIMED_CHANGES = f"""
    WITH extracts AS (FROM {USER_EXTRACTS})
    SELECT new.user_id, new.snapshot_date, if(new.effective_at = old.effective_at, 'silent', 'backdated') AS kind,
        new.effective_at, old.snapshot_date AS previous_snapshot, old.effective_at AS previous_effective_at
    FROM extracts AS new
    ASOF JOIN extracts AS old ON new.user_id = old.user_id AND new.snapshot_date > old.snapshot_date
    WHERE new.effective_at <= old.effective_at
        AND [new.email, new.country, new.plan_tier] <> [old.email, old.country, old.plan_tier]"""

UNCONFIRMED_USERS = f"""
    WITH rejected AS (
        SELECT user_id FROM {VALIDATED_USERS} WHERE reject_reason IS NOT NULL AND snapshot_date = {_LATEST_SNAPSHOT_DATE})
    SELECT user_id, last_confirmed, count(*) AS missed_drops,
        CASE WHEN user_id IN (FROM rejected) THEN 'rejected' ELSE 'absent' END AS reason
    FROM (SELECT user_id, max(snapshot_date) AS last_confirmed FROM {USER_EXTRACTS} GROUP BY ALL)
    JOIN {number_snapshot_dates("bronze_users")} ON snapshot_date > last_confirmed
    GROUP BY user_id, last_confirmed"""

SUBSCRIBER_BASE = f"""
    SELECT as_of_date, plan_tier, country, count(*) AS users
    FROM (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS as_of_date
        FROM bronze_users)
    JOIN {USER_HISTORY} ON valid_from < as_of_date + 1 AND (valid_to IS NULL OR valid_to >= as_of_date + 1)
    GROUP BY ALL"""

PLAN_TRANSITIONS = f"""
    WITH spells AS (FROM {USER_HISTORY} QUALIFY plan_tier IS DISTINCT FROM lag(plan_tier) OVER {USER_VERSION_WINDOW}),
    moves AS (
        SELECT user_id, plan_tier AS from_tier, lead(plan_tier) OVER {USER_VERSION_WINDOW} AS to_tier,
            epoch_us(lead(valid_from) OVER {USER_VERSION_WINDOW}) - epoch_us(valid_from) AS stay_us
        FROM spells QUALIFY to_tier IS NOT NULL)
    SELECT from_tier, to_tier, count(*) AS moves, count(DISTINCT user_id) AS users, avg(stay_us) / 3.6e9 AS mean_hours
    FROM moves GROUP BY ALL"""

ACCOUNT_GROUPS = f"""
    WITH RECURSIVE holdings AS MATERIALIZED (
        SELECT DISTINCT user_id, translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address
        FROM (
            SELECT user_id, email FROM user_versions
            UNION ALL SELECT user_id, email FROM {VALIDATED_USERS} WHERE reject_reason IS NULL)),
    links AS MATERIALIZED (
        SELECT user_id, min(user_id) OVER (PARTITION BY address) AS partner FROM holdings WHERE address <> ''),
    reached AS (
        SELECT DISTINCT user_id, user_id AS origin FROM holdings
        UNION
        SELECT partner, origin
        FROM reached JOIN (FROM links UNION ALL SELECT partner, user_id FROM links) USING (user_id)
        WHERE origin < partner)
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id"""
