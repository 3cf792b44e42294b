"""Streaming jobs that stop once all available input is processed. Rerun with the same ``out`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import Table
from lakeconform.feeds import DAILY_FEEDS, PLAYS, USERS
from lakeconform.jobs.inputs import Inputs, resolve_output_root
from lakeconform.plans.loads import layer_path
from lakeconform.runtime import union_all
from lakeconform.sources.drops import restore_drops
from lakeconform.streaming.history import HistorySink
from lakeconform.streaming.ingestion import StreamingLoad
from lakeconform.streaming.monitor import RejectMonitor, get_validation_results
from lakeconform.streaming.plays import (
    DeviceSessions,
    EnrichedPlays,
    HourlyListening,
    LatestPlays,
)
from lakeconform.streaming.sink import stream_bronze


def stream_ingest_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the pending play files as a stream and return Silver, which matches the daily batch load's output.

    Files for a date may arrive separately and out of order. Later files add to that date's data.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    source = layer_path(warehouse, "source", PLAYS)
    restore_drops(inputs.lines(PLAYS), source)
    return StreamingLoad(spark, PLAYS, source, warehouse).drain()


def stream_user_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain and return the user history from a stream of Bronze extracts.

    Each micro-batch publishes a complete history, equivalent to a full rebuild from all rows processed so far.
    """
    extracts = _read_bronze_stream(spark, data_dir, USERS)
    return HistorySink(spark, _get_sink_path(spark, out, "user_history"), USERS).drain(
        extracts
    )


def stream_latest_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once play stream to one row per play, with its delivery count.

    A higher-ranked duplicate replaces the stored row, no matter how late it arrives.
    """
    plays = _read_bronze_stream(spark, data_dir, PLAYS)
    return LatestPlays(spark, _get_sink_path(spark, out, "latest_plays")).drain(plays)


def stream_hourly_listening(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain hourly listening totals by event time, accounting for late and duplicate plays.

    A superseded record is retracted, even if its replacement falls in another hour. Late data is never dropped.
    """
    plays = _read_bronze_stream(spark, data_dir, PLAYS)
    return HourlyListening(spark, _get_sink_path(spark, out, "hourly_listening")).drain(
        plays
    )


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain listening sessions per user and device, merging sessions when a late play closes the gap.

    Open sessions are included, and a corrected play can split an existing session.
    """
    plays = _read_bronze_stream(spark, data_dir, PLAYS)
    return DeviceSessions(spark, _get_sink_path(spark, out, "device_sessions")).drain(
        plays
    )


def stream_enrich_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich streaming plays with plan and country using a point-in-time join to the stored user versions.

    If versions overlap, the one with the latest start is used to avoid join fan-out.
    """
    plays = _read_bronze_stream(spark, data_dir, PLAYS)
    versions = Inputs(spark, data_dir).user_versions()
    return EnrichedPlays(
        spark, _get_sink_path(spark, out, "enriched_plays"), versions
    ).drain(plays)


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain reject counts per source file across both streaming feeds.

    A file with rejected rows is reported within one micro-batch, along with its most frequent reject reason.
    """
    results_df = union_all(
        get_validation_results(_read_bronze_stream(spark, data_dir, table), table)
        for table in DAILY_FEEDS
    )
    return RejectMonitor(spark, _get_sink_path(spark, out, "reject_monitor")).drain(
        results_df
    )


def _read_bronze_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_bronze(spark, Inputs(spark, data_dir).bronze_path(table), table)


def _get_sink_path(spark: SparkSession, out: str | None, name: str) -> str:
    return f"{resolve_output_root(spark, out)}/streams/{name}"
