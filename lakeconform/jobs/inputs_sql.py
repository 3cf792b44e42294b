"""DuckDB SQL for the conformed views of the input tables, shared by the other ``*_sql`` modules.

The queries favor readability over scalability. Timestamps are timezone-naive UTC, regardless of DuckDB's time zone.
"""

PLAY_FIELDS = "play_id, user_id, content_id, device_id, played_at, created_at, updated_at, ms_played"
USER_FIELDS = "user_id, email, country, plan_tier, created_at, updated_at"
VERSION_FIELDS = "user_id, email, country, plan_tier, created_at, valid_from"
PLAY_DEDUP_ORDER = "created_at DESC, ms_played DESC, played_at, content_id, device_id, user_id, updated_at NULLS FIRST"
USER_VERSION_WINDOW = "(PARTITION BY user_id ORDER BY valid_from, created_at)"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_integer(column: str, sql_type: str = "BIGINT") -> str:
    return rf"TRY_CAST(regexp_extract({column}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS {sql_type})"


def parse_timestamp(column: str) -> str:
    pattern = r"[\s\v]*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-][01]\d:[0-5]\d)?)?[\s\v]*"
    local_ts = (
        rf"TRY_CAST(regexp_extract({column}, '[\d-]{{10}}([T ][\d:.]+)?') AS TIMESTAMP)"
    )
    offset = rf"TRY_CAST(ltrim(regexp_extract({column}, '[+-]\d\d:\d\d'), '+') || ':00' AS INTERVAL)"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {local_ts} - coalesce({offset}, INTERVAL 0 DAY) END"


def validate_plays(bronze: str) -> str:
    """Return SQL selecting the typed fields, lineage columns, ``reject_reason`` and the Bronze row as struct ``raw``."""
    return f"""(
        SELECT *, CASE
            WHEN play_id IS NULL THEN 'invalid required field: play_id'
            WHEN user_id IS NULL THEN 'invalid required field: user_id'
            WHEN content_id IS NULL THEN 'invalid required field: content_id'
            WHEN device_id IS NULL THEN 'invalid required field: device_id'
            WHEN played_at IS NULL THEN 'invalid required field: played_at'
            WHEN created_at IS NULL THEN 'invalid required field: created_at'
            WHEN ms_played IS NULL THEN 'unparseable ms_played'
            WHEN ms_played < 0 THEN 'ms_played out of range'
        END AS reject_reason
        FROM (
            SELECT {parse_integer("raw.play_id")} AS play_id, {parse_integer("raw.user_id")} AS user_id,
                {parse_integer("raw.content_id", "INTEGER")} AS content_id,
                {parse_integer("raw.device_id", "INTEGER")} AS device_id,
                {parse_timestamp("raw.played_at")} AS played_at, {parse_timestamp("raw.created_at")} AS created_at,
                {parse_timestamp("raw.updated_at")} AS updated_at,
                {parse_integer("raw.ms_played", "INTEGER")} AS ms_played, source_file, snapshot_date, raw
            FROM {bronze} AS raw))"""


def validate_users(bronze: str) -> str:
    return f"""(
        SELECT *, CASE
            WHEN user_id IS NULL THEN 'invalid required field: user_id'
            WHEN email IS NULL THEN 'invalid required field: email'
            WHEN country IS NULL THEN 'invalid required field: country'
            WHEN plan_tier IS NULL THEN 'invalid required field: plan_tier'
            WHEN created_at IS NULL THEN 'invalid required field: created_at'
        END AS reject_reason
        FROM (
            SELECT {parse_integer("raw.user_id")} AS user_id, email, country, plan_tier,
                {parse_timestamp("raw.created_at")} AS created_at, {parse_timestamp("raw.updated_at")} AS updated_at,
                source_file, snapshot_date, raw
            FROM {bronze} AS raw))"""


def select_rejected_rows(validated: str) -> str:
    return f"(SELECT raw.*, reject_reason FROM {validated} WHERE reject_reason IS NOT NULL)"


def select_valid_plays(bronze: str) -> str:
    return f"""(
        SELECT {PLAY_FIELDS}, played_at::DATE AS event_date, snapshot_date
        FROM {validate_plays(bronze)} WHERE reject_reason IS NULL)"""


def silver_plays(bronze: str) -> str:
    return f"""(
        SELECT * FROM {select_valid_plays(bronze)}
        QUALIFY row_number() OVER (PARTITION BY snapshot_date, play_id ORDER BY {PLAY_DEDUP_ORDER}) = 1)"""


def user_extracts(bronze: str) -> str:
    return f"""(
        SELECT snapshot_date, {USER_FIELDS}, coalesce(updated_at, created_at) AS effective_at
        FROM {validate_users(bronze)} WHERE reject_reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY snapshot_date, user_id
            ORDER BY effective_at DESC, email, country, plan_tier, created_at, updated_at NULLS FIRST) = 1)"""


def drop_unchanged_versions(candidates: str) -> str:
    tracked_cols = "[email, country, plan_tier]"
    return f"(SELECT * FROM {candidates} QUALIFY {tracked_cols} IS DISTINCT FROM lag({tracked_cols}) OVER {USER_VERSION_WINDOW})"


def with_validity_intervals(versions: str) -> str:
    return f"""(
        SELECT {VERSION_FIELDS}, lead(valid_from) OVER {USER_VERSION_WINDOW} AS valid_to, valid_to IS NULL AS is_current
        FROM {versions})"""


def number_snapshot_dates(relation: str) -> str:
    """Return SQL that numbers the distinct snapshot dates in ``relation`` with a 1-based ``step``."""
    return f"(SELECT row_number() OVER (ORDER BY snapshot_date) AS step, snapshot_date FROM {relation} GROUP BY 2)"


def versions_after_each_load(
    loads: str, extracts: str, existing_versions: str | None = None
) -> str:
    """Return SQL for the user versions after each ``step`` of ``loads``, with ``existing_versions`` as step 0.

    A sentinel row with a null ``user_id`` keeps the recursive CTE from terminating while the history is empty.
    """
    initial_versions = (
        existing_versions or f"(SELECT * FROM {STORED_VERSIONS} WHERE false)"
    )
    merged_versions = f"""(
        SELECT * EXCLUDE (is_incoming) FROM (
            SELECT step + 1 AS step, {VERSION_FIELDS}, false AS is_incoming FROM states
            UNION ALL
            SELECT step, user_id, email, country, plan_tier, created_at, effective_at, true
            FROM to_load JOIN to_merge USING (snapshot_date) WHERE step - 1 IN (SELECT step FROM states))
        WHERE step IN (SELECT step FROM to_load)
        QUALIFY row_number() OVER (PARTITION BY user_id, valid_from, created_at ORDER BY is_incoming DESC) = 1)"""
    return f"""(
        WITH RECURSIVE to_load AS MATERIALIZED (FROM {loads}), to_merge AS MATERIALIZED (FROM {extracts}),
        states AS (
            (SELECT 0::BIGINT AS step, {VERSION_FIELDS} FROM {initial_versions} UNION ALL BY NAME SELECT 0 AS step)
            UNION ALL
            {drop_unchanged_versions(merged_versions)})
        SELECT * FROM states WHERE user_id IS NOT NULL)"""


def history_after_loads(
    loads: str, extracts: str, existing_versions: str | None = None
) -> str:
    versions_by_step = versions_after_each_load(loads, extracts, existing_versions)
    return with_validity_intervals(
        f"(SELECT * FROM {versions_by_step} WHERE step = (SELECT count(*) FROM {loads}))"
    )


def parse_json_lines(lines: str) -> str:
    """Return SQL that parses a line table into one ``record`` per JSON object, or a null one per malformed line."""
    return rf"""(
        SELECT *, unnest(CASE json_type(parsed)
            WHEN 'OBJECT' THEN [parsed] WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') ELSE [NULL] END) AS record
        FROM (SELECT *, TRY_CAST(line AS JSON) AS parsed FROM {lines} WHERE NOT regexp_full_match(line, '[ \t\r]*')))"""


def bronze_from_lines(lines: str, fields: str) -> str:
    """Return SQL that builds Bronze from a line table, with ``broken_line`` and a source-relative ``source_file``."""
    select_list = ", ".join(
        f"record ->> '$.{name}' AS {name}" for name in fields.split(", ")
    )
    return f"""(
        SELECT {select_list}, snapshot_date::TIMESTAMP AS ingested_at, snapshot_date || '/' || file_name AS source_file,
            snapshot_date, CASE WHEN record IS NULL THEN line END AS broken_line
        FROM {parse_json_lines(lines)})"""


BRONZE_PLAYS = (
    f"(SELECT * REPLACE ({to_utc('ingested_at')} AS ingested_at) FROM bronze_plays)"
)
BRONZE_USERS = (
    f"(SELECT * REPLACE ({to_utc('ingested_at')} AS ingested_at) FROM bronze_users)"
)
RESENT_PLAYS = f"""(
    SELECT {PLAY_FIELDS}, snapshot_date::TIMESTAMP AS ingested_at, 'resent' AS source_file, snapshot_date
    FROM resent_plays)"""
BRONZE_PLAYS_AFTER_RESEND = f"""(
    SELECT * FROM {BRONZE_PLAYS} WHERE snapshot_date NOT IN (SELECT snapshot_date FROM resent_plays)
    UNION ALL SELECT * FROM {RESENT_PLAYS})"""
LANDED_PLAYS = bronze_from_lines("play_lines", PLAY_FIELDS)
LANDED_USERS = bronze_from_lines("user_lines", USER_FIELDS)

VALIDATED_PLAYS = validate_plays(BRONZE_PLAYS)
VALIDATED_USERS = validate_users(BRONZE_USERS)
VALIDATED_FEEDS = f"""(
    SELECT 'plays' AS feed, snapshot_date, source_file, reject_reason FROM {VALIDATED_PLAYS}
    UNION ALL SELECT 'users', snapshot_date, source_file, reject_reason FROM {VALIDATED_USERS})"""

VALID_PLAYS = select_valid_plays(BRONZE_PLAYS)
SILVER_PLAYS = silver_plays(BRONZE_PLAYS)
UNIQUE_PLAYS = f"""(
    SELECT * FROM {VALID_PLAYS}
    QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY {PLAY_DEDUP_ORDER}, snapshot_date) = 1)"""

USER_EXTRACTS = user_extracts(BRONZE_USERS)
USER_CANDIDATES = f"""(
    SELECT user_id, email, country, plan_tier, created_at, effective_at AS valid_from, snapshot_date
    FROM {USER_EXTRACTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, effective_at, created_at ORDER BY snapshot_date DESC) = 1)"""
USER_HISTORY = with_validity_intervals(drop_unchanged_versions(USER_CANDIDATES))

STORED_VERSIONS = f"""(
    SELECT * REPLACE (
        {to_utc("created_at")} AS created_at, {to_utc("valid_from")} AS valid_from, {to_utc("valid_to")} AS valid_to)
    FROM user_versions)"""
DISTINCT_STORED_VERSIONS = f"""(
    SELECT {VERSION_FIELDS} FROM {STORED_VERSIONS}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, valid_from, created_at
        ORDER BY valid_to DESC NULLS FIRST, email, country, plan_tier) = 1)"""
