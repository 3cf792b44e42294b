"""DuckDB reference queries for the jobs in ``streams`` that have no equivalent batch job."""

from lakeconform.jobs.attribution_sql import point_in_time_condition
from lakeconform.jobs.inputs_sql import (
    VALIDATED_FEEDS,
    SILVER_PLAYS,
    STORED_VERSIONS,
    UNIQUE_PLAYS,
    VALID_PLAYS,
)
from lakeconform.jobs.plays_sql import PLAY_TOTALS, sessionize

LATEST_PLAYS_WITH_DELIVERIES = f"""
    SELECT * FROM {UNIQUE_PLAYS}
    JOIN (SELECT play_id, count(*) AS deliveries FROM {VALID_PLAYS} GROUP BY ALL) USING (play_id)"""

HOURLY_LISTENING = f"""
    SELECT date_trunc('hour', played_at) AS hour_start, {PLAY_TOTALS} FROM {UNIQUE_PLAYS} GROUP BY ALL"""

DEVICE_SESSIONS = sessionize("user_id, device_id", PLAY_TOTALS)

ENRICHED_PLAYS = f"""
    SELECT snapshot_date, play_id, play.user_id, played_at, ms_played, country, plan_tier, valid_from
    FROM {SILVER_PLAYS} AS play LEFT JOIN {STORED_VERSIONS} AS history ON {point_in_time_condition("history")}
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id ORDER BY valid_from DESC, country, plan_tier) = 1"""

REJECTS_PER_FILE = f"""
    SELECT feed, snapshot_date, source_file, count(*) AS row_count, count(reject_reason) AS rejected_rows,
        count(reject_reason) / count(*) AS reject_rate,
        first(reject_reason ORDER BY frequency DESC, reject_reason) AS top_reason
    FROM (
        SELECT *, count(reject_reason) OVER (PARTITION BY feed, snapshot_date, source_file, reject_reason) AS frequency
        FROM {VALIDATED_FEEDS})
    GROUP BY ALL"""
