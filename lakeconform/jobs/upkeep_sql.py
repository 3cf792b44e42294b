"""DuckDB reference queries for the jobs in ``upkeep``."""

from lakeconform.jobs import inputs_sql as views
from lakeconform.jobs.inputs_sql import (
    BRONZE_PLAYS_AFTER_RESEND,
    VALIDATED_PLAYS,
    RESENT_PLAYS,
    SILVER_PLAYS,
    USER_HISTORY,
    validate_plays,
    select_rejected_rows,
)
from lakeconform.jobs.loading_sql import CONFORMED_USERS
from lakeconform.jobs.quality_sql import LINE_RECORDS


def _build_staleness_check(layer: str, stored: str, expected: str) -> str:
    return f"""
        SELECT '{layer}' AS layer, snapshot_date, sum(is_stored)::BIGINT AS stored_rows,
            sum(is_implied)::BIGINT AS implied_rows, bool_or(is_stored <> is_implied) AS is_stale
        FROM (
            SELECT * EXCLUDE (side), count(*) FILTER (side = 1) AS is_stored, count(*) FILTER (side = 2) AS is_implied
            FROM (SELECT 1 AS side, * FROM {stored} UNION ALL SELECT 2, * FROM {expected}) GROUP BY ALL)
        GROUP BY ALL"""


def _normalize_integer(column: str, unit: str = "") -> str:
    digits = f"translate({column}, '０１２３４５６７８９', '0123456789')"
    return rf"regexp_extract({digits}, '^\s*([+-]?\d+)(\.0+)? ?({unit})?\s*$', 1) AS {column}"


def _normalize_timestamp(column: str) -> str:
    return rf"""coalesce(
        epoch_ms(TRY_CAST(regexp_extract(trim({column}), '^\d{{13}}$') AS BIGINT))::VARCHAR,
        try_strptime(regexp_extract(trim({column}), '^\d\d/\d\d/\d{{4}} \d\d:\d\d$'), '%d/%m/%Y %H:%M')::VARCHAR,
        {column}) AS {column}"""


RESEND_VALIDATION_RESULTS = f"""
    WITH sent AS (FROM {validate_plays(RESENT_PLAYS)}),
    drops AS (
        SELECT snapshot_date, count(*) AS row_count, count(reject_reason) AS rejected_rows FROM sent GROUP BY ALL),
    stored AS (
        SELECT snapshot_date, NOT EXISTS (
            FROM sent WHERE reject_reason IS NULL AND sent.snapshot_date = old.snapshot_date
                AND sent.play_id = old.play_id) AS is_lost
        FROM {SILVER_PLAYS} AS old)
    SELECT snapshot_date, row_count, rejected_rows, count(is_lost) AS stored_keys,
        count(*) FILTER (is_lost) AS lost_keys,
        CASE WHEN 5 * rejected_rows > row_count THEN 'too_many_rejects'
            WHEN 5 * lost_keys > stored_keys THEN 'too_many_lost' ELSE 'accepted' END AS verdict
    FROM drops LEFT JOIN stored USING (snapshot_date) GROUP BY snapshot_date, row_count, rejected_rows"""

STALE_PLAY_DATES = f"""
    {_build_staleness_check("quarantine", select_rejected_rows(VALIDATED_PLAYS), select_rejected_rows(validate_plays(BRONZE_PLAYS_AFTER_RESEND)))}
    UNION ALL {_build_staleness_check("silver", SILVER_PLAYS, views.silver_plays(BRONZE_PLAYS_AFTER_RESEND))}"""

HISTORY_DRIFT = f"""
    SELECT user_id, valid_from, created_at,
        CASE WHEN daily.email IS NULL THEN 'missing' WHEN rebuilt.email IS NULL THEN 'surplus' ELSE 'altered'
        END AS difference
    FROM ({CONFORMED_USERS}) AS daily FULL JOIN {USER_HISTORY} AS rebuilt USING (user_id, valid_from, created_at)
    WHERE (daily.email, daily.country, daily.plan_tier, daily.valid_to)
        IS DISTINCT FROM (rebuilt.email, rebuilt.country, rebuilt.plan_tier, rebuilt.valid_to)"""

_NORMALIZED_REJECTS = f"""(
    SELECT {_normalize_integer("play_id")}, {_normalize_integer("user_id")}, {_normalize_integer("content_id")},
        {_normalize_integer("device_id")}, {_normalize_timestamp("played_at")}, {_normalize_timestamp("created_at")}, {_normalize_timestamp("updated_at")},
        {_normalize_integer("ms_played", "ms")}, source_file, snapshot_date, reject_reason AS former_reason
    FROM {select_rejected_rows(VALIDATED_PLAYS)})"""

SALVAGED_PLAYS = f"""
    SELECT {views.PLAY_FIELDS}, snapshot_date, raw.former_reason AS reject_reason
    FROM {validate_plays(_NORMALIZED_REJECTS)} AS checked WHERE checked.reject_reason IS NULL"""

HISTORY_WITH_INFERRED_VERSIONS = f"""
    WITH history AS (FROM {USER_HISTORY}),
    listeners AS (
        SELECT user_id, min(played_at) AS first_play,
            (SELECT min(valid_from) FROM history WHERE history.user_id = play.user_id) AS first_version
        FROM {views.UNIQUE_PLAYS} AS play GROUP BY user_id)
    SELECT *, false AS is_inferred FROM history
    UNION ALL
    SELECT user_id, NULL, NULL, NULL, NULL, first_play, first_version, first_version IS NULL, true
    FROM listeners WHERE first_play < coalesce(first_version, 'infinity')"""

SILVER_PROVENANCE = f"""
    SELECT snapshot_date, play_id, source_file, raw.ingested_at,
        count(*) OVER (PARTITION BY snapshot_date, play_id) AS copies
    FROM {VALIDATED_PLAYS} WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, play_id ORDER BY {views.PLAY_DEDUP_ORDER}, source_file, raw.ingested_at) = 1"""

SUGGESTED_TYPES = rf"""
    WITH sent AS (
        SELECT feed, entry.key AS json_key, entry.value ->> '$' AS text
        FROM {LINE_RECORDS}, LATERAL json_each(record) AS entry WHERE entry.type <> 'NULL'),
    trials AS (
        SELECT feed, json_key, unnest(range(6)) AS width,
            unnest(['boolean', 'int', 'bigint', 'double', 'timestamp', 'string']) AS suggested_type,
            unnest([
                text IN ('true', 'false'),
                {views.parse_integer("text", "INTEGER")} IS NOT NULL,
                {views.parse_integer("text")} IS NOT NULL,
                regexp_full_match(text, '\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*'),
                {views.parse_timestamp("text")} IS NOT NULL,
                true]) AS reads
        FROM sent)
    SELECT feed, json_key, count(*) AS filled_values, suggested_type, avg(reads::INTEGER) AS readable_share
    FROM trials GROUP BY feed, json_key, width, suggested_type HAVING readable_share >= 0.9
    QUALIFY width = min(width) OVER (PARTITION BY feed, json_key)"""
