"""Individual load steps exposed as standalone jobs. Use them to trace which step produced an unexpected row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, substring_index

from lakeconform.declarations import (
    EFFECTIVE_AT,
    EVENT_DATE,
    REJECT_REASON,
    SNAPSHOT_DATE,
    Measure,
    Rule,
)
from lakeconform.feeds import DAILY_FEEDS, PLAYS, USERS
from lakeconform.functions.clocks import effective_time, resolve_ingestion_time
from lakeconform.jobs.inputs import Inputs, resolve_output_root, union_feed_reports
from lakeconform.operators import audit, history
from lakeconform.operators.dedup import with_event_date
from lakeconform.operators.validation import (
    get_rejected_rows,
    with_reject_reason,
    cast_fields,
    get_valid_rows,
)
from lakeconform.plans.inspection import profile, read_layer
from lakeconform.plans.loads import DimensionLoad, EventLoad
from lakeconform.plans.requests import validate_requests
from lakeconform.runtime import union_all
from lakeconform.sources.dated import get_snapshot_dates
from lakeconform.sources.drops import (
    CORRUPT_RECORD_COLUMN,
    to_bronze,
    list_delivered_dates,
    export_drops,
    read_drops,
)


def scan_json_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending play drops with all fields as strings, keeping the raw line for corrupt records."""
    records = read_drops(spark, *Inputs(spark, data_dir).waiting_drops(PLAYS), PLAYS)
    return records.select(*PLAYS.field_names, CORRUPT_RECORD_COLUMN, SNAPSHOT_DATE)


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add provenance columns to the pending user records, with ``source_file`` relative to the source directory."""
    records = read_drops(spark, *Inputs(spark, data_dir).waiting_drops(USERS), USERS)
    return _with_relative_source(to_bronze(records.drop(CORRUPT_RECORD_COLUMN), USERS))


def normalize_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending line with its latest ingestion request's timestamp, if any, and its UTC ingestion time."""
    inputs = Inputs(spark, data_dir)
    join_keys = ["feed", SNAPSHOT_DATE]
    requests = inputs.table("load_requests").withColumn("passed", col("ingested_at"))
    ingest_requests = validate_requests(
        requests, [table.name for table in DAILY_FEEDS], "passed"
    ).filter("stage != 'silver'")
    # Safe to broadcast: at most one row per feed and calendar day, regardless of the number of requests.
    latest_requests = ingest_requests.groupBy(*join_keys).agg(
        max_by("passed", "request_id").alias("passed")
    )
    lines = (
        union_feed_reports(inputs.lines)
        .drop("line")
        .join(broadcast(latest_requests), join_keys, "left")
    )
    return lines.withColumn(
        "ingested_at", resolve_ingestion_time("passed", SNAPSHOT_DATE)
    )


def land_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the pending play drops into Bronze, including corrupt records, and return the table."""
    source, dates = Inputs(spark, data_dir).waiting_drops(PLAYS)
    load = EventLoad(
        spark, PLAYS, resolve_output_root(spark, out), keep_broken_lines=True
    )
    load.land(source, dates)
    return _with_relative_source(load.bronze.read())


def scan_snapshot_partition(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write Bronze users partitioned by date, then read each partition directory back as a replay would."""
    inputs = Inputs(spark, data_dir)
    bronze = DimensionLoad(spark, USERS, resolve_output_root(spark, out)).bronze
    bronze.replace(inputs.bronze(USERS), inputs.landed_dates(USERS))
    return bronze.read(bronze.dates())


def sink_partition_overwrite(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return Bronze plays after overwriting only the date partitions that were resent."""
    inputs = Inputs(spark, data_dir)
    bronze = EventLoad(spark, PLAYS, resolve_output_root(spark, out)).bronze
    for batch_df in (inputs.bronze(PLAYS), inputs.resent_plays()):
        bronze.replace(batch_df, get_snapshot_dates(batch_df))
    return bronze.read().drop("source_file")


def sink_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return quarantined plays after applying the resends. A fully valid resend clears its date's earlier rejects."""
    inputs = Inputs(spark, data_dir)
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    for batch_df in (inputs.bronze(PLAYS), inputs.resent_plays()):
        load.write_quarantine(batch_df, get_snapshot_dates(batch_df))
    return load.quarantine.read().drop("source_file")


def sink_json_drop(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the clean user extracts as JSON drops, then read and cast them. The round trip must be lossless."""
    extracts = Inputs(spark, data_dir).user_extracts()
    target = f"{resolve_output_root(spark, out)}/{USERS.name}"
    export_drops(extracts, target, USERS.field_names, col(SNAPSHOT_DATE))
    return get_valid_rows(
        read_drops(spark, target, list_delivered_dates(spark, target), USERS), USERS
    )


def scan_table_if_exists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the next load's starting user history: the published table if it exists, otherwise the legacy history."""
    legacy_path = Inputs(spark, data_dir).path("user_versions")
    return DimensionLoad(
        spark, USERS, resolve_output_root(spark, out), inherited_history=legacy_path
    ).silver.read()


def sink_staged_publish(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the stored user versions, then overwrite them with a repaired copy computed from the same table."""
    versions = Inputs(spark, data_dir).user_versions()
    silver = DimensionLoad(spark, USERS, resolve_output_root(spark, out)).silver
    silver.publish(versions)
    silver.publish(history.repair_history(silver.read(), USERS))
    return silver.read()


def cast_to_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast Bronze user records to the declared schema, dropping all other columns."""
    return cast_fields(Inputs(spark, data_dir).bronze(USERS), USERS).select(
        *USERS.field_names
    )


def rule_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play records with a missing or unparseable required field."""
    rules = (
        rule
        for field in PLAYS.fields
        if not isinstance(field, Measure)
        for rule in field.rules
    )
    return _get_rejected_plays(spark, data_dir, *rules)


def rule_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play records without a parseable duration, regardless of other validation failures."""
    return _get_rejected_plays(spark, data_dir, PLAYS.field("ms_played").parse_rule)


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play records with a negative duration, regardless of other validation failures."""
    return _get_rejected_plays(spark, data_dir, PLAYS.field("ms_played").range_rule)


def tag_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each Bronze play record with the reject reason of its first failing rule, or null if it is valid."""
    return with_reject_reason(Inputs(spark, data_dir).bronze(PLAYS), PLAYS)


def split_valid_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each Bronze user record as either valid (with its typed ID) or rejected (with its raw ID)."""
    bronze_df = Inputs(spark, data_dir).bronze(USERS)
    valid_df = get_valid_rows(bronze_df, USERS).select(
        lit("valid").alias("side"), SNAPSHOT_DATE, "user_id"
    )
    rejected_df = get_rejected_rows(bronze_df, USERS).select(
        lit("rejected").alias("side"),
        SNAPSHOT_DATE,
        col("user_id").alias("raw_user_id"),
        REJECT_REASON,
    )
    return union_all([valid_df, rejected_df])


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid play record with its event date and snapshot (arrival) date."""
    plays = with_event_date(Inputs(spark, data_dir).valid(PLAYS), PLAYS)
    return plays.select("play_id", "played_at", EVENT_DATE, SNAPSHOT_DATE)


def derive_effective_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid user record with the timestamp at which its attributes take effect."""
    valid_df = Inputs(spark, data_dir).valid(USERS)
    return valid_df.select(
        "user_id",
        "created_at",
        "updated_at",
        effective_time(USERS).alias(EFFECTIVE_AT),
        SNAPSHOT_DATE,
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays within each drop, without writing any output."""
    return Inputs(spark, data_dir).silver_plays()


def history_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored user versions and all clean extract rows into version candidates for an SCD2 merge."""
    inputs = Inputs(spark, data_dir)
    return _select_candidate_columns(
        history.build_version_candidates(
            inputs.user_extracts(), inputs.user_versions(), USERS
        )
    )


def history_change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows that start a new version because a tracked attribute differs from the previous row."""
    return _select_candidate_columns(
        history.drop_unchanged(_get_deduplicated_candidates(spark, data_dir), USERS)
    )


def history_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals from each user's consecutive effective times, without dropping unchanged rows."""
    return history.close_intervals(_get_deduplicated_candidates(spark, data_dir), USERS)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored user versions with all clean extracts in a single batch, without writing any output."""
    inputs = Inputs(spark, data_dir)
    return history.merge_history(inputs.user_extracts(), inputs.user_versions(), USERS)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored user versions before and after repair."""
    stored_df = Inputs(spark, data_dir).user_versions()
    history_by_state = {
        "stored": stored_df,
        "repaired": history.repair_history(stored_df, USERS),
    }
    return union_all(
        audit.audit_history(df, USERS).select(lit(state).alias("state"), "*")
        for state, df in history_by_state.items()
    )


def profile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Bronze plays by path and return row counts, overall and per snapshot date."""
    return profile(read_layer(spark, Inputs(spark, data_dir).bronze_path(PLAYS)))


def conform_events(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Conform only the resent drops into a separate warehouse and return its Silver plays."""
    resent_df = Inputs(spark, data_dir).resent_plays()
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    load.conform(get_snapshot_dates(resent_df), resent_df)
    return load.silver.read()


def conform_dimension(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill the earlier extracts, load the latest one incrementally, and return the user history."""
    inputs = Inputs(spark, data_dir)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    dates = inputs.landed_dates(USERS)
    for batch_dates in (dates[:-1], dates[-1:]):
        load.conform(batch_dates, inputs.bronze(USERS))
    return load.silver.read()


def load_events_in_stages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the pending drops in one run, conform them in a second without the source, and return Silver plays."""
    source, dates = Inputs(spark, data_dir).waiting_drops(PLAYS)
    load = EventLoad(spark, PLAYS, resolve_output_root(spark, out))
    load.run(source, dates, stage="bronze")
    load.run(None, dates, stage="silver")
    return load.silver.read()


def load_dimension_in_stages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the pending extracts in one run, conform them one day at a time, and return the user history."""
    source, dates = Inputs(spark, data_dir).waiting_drops(USERS)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    load.run(source, dates, stage="bronze")
    for snapshot_date in dates:
        load.run(None, [snapshot_date], stage="silver")
    return load.silver.read()


def _with_relative_source(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumn("source_file", substring_index("source_file", "/", -2))


def _get_rejected_plays(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    return get_rejected_rows(Inputs(spark, data_dir).bronze(PLAYS), PLAYS, rules)


def _get_deduplicated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.resolve_ties(
        history.build_version_candidates(
            Inputs(spark, data_dir).user_extracts(), None, USERS
        ),
        USERS,
    )


def _select_candidate_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*USERS.version_fields, "valid_from", SNAPSHOT_DATE)
