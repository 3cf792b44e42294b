"""DuckDB reference queries for the jobs in ``attribution``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import UNIQUE_PLAYS, USER_EXTRACTS, USER_HISTORY
from lakeconform.jobs.plays_sql import PLAY_TOTALS


def point_in_time_condition(history_alias: str) -> str:
    """Return the point-in-time join condition between ``play`` and the history table ``history_alias``."""
    return f"""{history_alias}.user_id = play.user_id AND {history_alias}.valid_from <= play.played_at
        AND play.played_at < coalesce({history_alias}.valid_to, 'infinity')"""


PLAYS_WITH_VERSION = f"""
    SELECT play_id, play.user_id, played_at, ms_played, country, plan_tier, valid_from
    FROM {UNIQUE_PLAYS} AS play LEFT JOIN {USER_HISTORY} AS history ON {point_in_time_condition("history")}"""

ORPHAN_PLAYS = f"""
    WITH history AS (FROM {USER_HISTORY})
    SELECT user_id,
        CASE WHEN user_id IN (SELECT user_id FROM history) THEN 'before_first_version'
            WHEN user_id IN (SELECT user_id FROM {views.VALIDATED_USERS}) THEN 'user_rejected'
            ELSE 'user_unknown' END AS reason,
        {PLAY_TOTALS}, min(played_at) AS first_played_at, max(played_at) AS last_played_at
    FROM {UNIQUE_PLAYS} AS play
    WHERE NOT EXISTS (FROM history WHERE history.user_id = play.user_id AND valid_from <= played_at)
    GROUP BY user_id"""

RESTATED_ATTRIBUTIONS = f"""
    WITH candidates AS (
        SELECT drops.snapshot_date AS known_on, user_id, email, country, plan_tier, created_at,
            effective_at AS valid_from
        FROM {views.number_snapshot_dates("bronze_plays")} AS drops
        JOIN {USER_EXTRACTS} AS extracts ON extracts.snapshot_date <= drops.snapshot_date
        QUALIFY row_number() OVER (
            PARTITION BY step, user_id, effective_at, created_at ORDER BY extracts.snapshot_date DESC) = 1),
    known AS (
        SELECT *, lead(valid_from) OVER (PARTITION BY known_on, user_id ORDER BY valid_from, created_at) AS valid_to
        FROM candidates)
    SELECT snapshot_date, play_id, play.user_id, known.country AS known_country, known.plan_tier AS known_plan_tier,
        latest.country AS final_country, latest.plan_tier AS final_plan_tier
    FROM {views.SILVER_PLAYS} AS play
    LEFT JOIN known ON known_on = snapshot_date AND {point_in_time_condition("known")}
    LEFT JOIN {USER_HISTORY} AS latest ON {point_in_time_condition("latest")}
    WHERE known_country IS DISTINCT FROM final_country OR known_plan_tier IS DISTINCT FROM final_plan_tier"""

LISTENING_BY_PLAN_AND_COUNTRY = f"""
    SELECT played_at::DATE AS event_date, plan_tier, country, {PLAY_TOTALS}, count(DISTINCT user_id) AS listeners
    FROM ({PLAYS_WITH_VERSION}) GROUP BY ALL"""

COHORT_RETENTION = f"""
    WITH signups AS (
        SELECT user_id, min(created_at)::DATE AS signup_date,
            count(*) OVER (PARTITION BY min(created_at)::DATE) AS cohort_users
        FROM {USER_EXTRACTS} GROUP BY user_id)
    SELECT signup_date, (event_date - signup_date)::INTEGER AS day_number, cohort_users,
        count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
    FROM {UNIQUE_PLAYS} JOIN signups USING (user_id) WHERE event_date >= signup_date
    GROUP BY signup_date, day_number, cohort_users"""
