"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakeconform import EventLoad
from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs import loading_sql, streams_sql
from lakeconform.jobs.inputs import Inputs
from lakeconform.plans.loads import LAYERS
from lakeconform.sources.dated import DatedTable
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
from tests.support import (
    DAY_1,
    DAY_2,
    assert_tables_equal,
    bronze,
    calls_to,
    crash_at_commit,
    get_parquet_mtimes,
    play,
    run_sql,
    user,
    values,
    write_drop,
)


def run_with_restart_and_crash(
    sink, data_dir, table, crash_in, transform=lambda stream_df: stream_df
):
    """Stream a table's shuffled rows in four micro-batches, with one clean restart and one crash."""
    bronze_table = pq.read_table(f"{data_dir}/bronze_{table.name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(bronze_table.num_rows), bronze_table.num_rows
    )
    input_dir = Path(f"{sink.path}-inbox")
    input_dir.mkdir()

    def deliver(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                bronze_table.take(shuffled_indices[batch_id::4]),
                input_dir / f"{batch_id}.parquet",
            )
        return sink.drain(
            transform(
                stream_bronze(sink.spark, str(input_dir), table, maxFilesPerTrigger=1)
            ),
            tidy=True,
        )

    deliver(0)
    with crash_at_commit(crash_in), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        deliver(1, 2)
    return deliver(3)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "sink")


@pytest.mark.parametrize(
    ("sink", "crash_in", "expected"),
    [
        pytest.param(
            LatestPlays,
            "/plays/",
            streams_sql.LATEST_PLAYS_WITH_DELIVERIES,
            id="latest",
        ),
        pytest.param(
            LatestPlays,
            "/merged/",
            streams_sql.LATEST_PLAYS_WITH_DELIVERIES,
            id="compaction",
        ),
        pytest.param(
            HourlyListening, "/hours/", streams_sql.HOURLY_LISTENING, id="hourly"
        ),
        pytest.param(
            DeviceSessions, "/sessions/", streams_sql.DEVICE_SESSIONS, id="sessions"
        ),
    ],
)
def test_play_sinks_match_batch_results(
    spark, odd_dir, path, crowded, sink, crash_in, expected
):
    assert_tables_equal(
        run_with_restart_and_crash(sink(spark, path), odd_dir, PLAYS, crash_in),
        run_sql(odd_dir, expected),
    )


def test_enriched_plays_match_batch_results(spark, odd_dir, path):
    sink = EnrichedPlays(spark, path, Inputs(spark, odd_dir).user_versions())
    assert_tables_equal(
        run_with_restart_and_crash(sink, odd_dir, PLAYS, "/plays/"),
        run_sql(odd_dir, streams_sql.ENRICHED_PLAYS),
    )


def test_user_history_and_quarantine_match_batch_results(spark, odd_dir, path):
    sink = HistorySink(spark, path, USERS)
    assert_tables_equal(
        run_with_restart_and_crash(sink, odd_dir, USERS, "/history/"),
        run_sql(odd_dir, loading_sql.REBUILT_USER_HISTORY),
    )
    assert_tables_equal(
        sink.quarantine.read(), run_sql(odd_dir, loading_sql.QUARANTINED_USERS)
    )


def test_reject_monitor_matches_batch_results(spark, odd_dir, path):
    counts_df = run_with_restart_and_crash(
        RejectMonitor(spark, path),
        odd_dir,
        USERS,
        "/counts/",
        lambda df: get_validation_results(df, USERS),
    )
    assert_tables_equal(
        counts_df,
        run_sql(odd_dir, f"FROM ({streams_sql.REJECTS_PER_FILE}) WHERE feed = 'users'"),
    )


def test_late_play_merges_sessions_and_correction_splits_them(spark, tmp_path, path):
    def deliver(*records):
        bronze(spark, PLAYS, records).write.parquet(str(tmp_path / "inbox"), "append")
        return values(
            DeviceSessions(spark, path).drain(
                stream_bronze(spark, str(tmp_path / "inbox"), PLAYS)
            ),
            "plays",
        )

    assert deliver(
        play(1, played_at="2025-06-01T08:00:00"),
        play(2, played_at="2025-06-01T09:00:00"),
    ) == [1, 1]
    assert deliver(play(3, played_at="2025-06-01T08:30:00")) == [3]
    assert deliver(play("invalid")) == [3]
    assert deliver(
        play(3, played_at="2025-06-01T08:29:59", created_at="2025-06-02")
    ) == [1, 2]


@pytest.mark.parametrize("failing_step", ["append_once", "append"])
def test_streaming_load_matches_daily_load_in_every_layer(
    spark, tmp_path, failing_step
):
    def run_streaming_load():
        stream = StreamingLoad(
            spark,
            PLAYS,
            str(source_dir),
            str(tmp_path / "streamed"),
            maxFilesPerTrigger=1,
        )
        stream.drain()
        return stream.load

    source_dir = tmp_path / "source"
    write_drop(source_dir, DAY_2, [play(1), play(2), play("?")], "a.json")
    run_streaming_load()
    write_drop(source_dir, DAY_1, [play(1)], "a.json")
    write_drop(
        source_dir,
        DAY_2,
        [play(2, ms_played="99999"), play(1, ms_played="1"), play("?")],
        "b.json",
    )
    with calls_to(DatedTable, failing_step, crash_at=1), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_streaming_load()
    streamed_load = run_streaming_load()

    daily_load = EventLoad(spark, PLAYS, str(tmp_path / "daily"))
    daily_load.run(str(source_dir), [DAY_1, DAY_2])
    for layer in LAYERS:
        assert_tables_equal(
            getattr(streamed_load, layer).read(), getattr(daily_load, layer).read()
        )


def test_conforms_each_file_once_and_appends_new_keys_without_rewrites(spark, tmp_path):
    source_dir, mtimes = tmp_path / "source", {}
    stream = StreamingLoad(spark, PLAYS, str(source_dir), str(tmp_path / "warehouse"))
    with calls_to(EventLoad, "conformed") as conform_calls:
        for file_index in range(3):
            write_drop(
                source_dir, DAY_1, [play(0), play(file_index + 1)], f"{file_index}.json"
            )
            assert values(stream.drain(), "play_id") == list(range(file_index + 2))
            assert (
                mtimes.items()
                < (mtimes := get_parquet_mtimes(stream.load.silver.path)).items()
            )
    assert [bronze_df.count() for _, bronze_df in conform_calls] == [2, 2, 2]


def test_streaming_and_daily_loads_cannot_share_bronze_table(spark, tmp_path):
    source_dir = write_drop(tmp_path / "source", DAY_1, [play(1)])
    streaming_dir = f"{tmp_path}/a"
    daily_dir = f"{tmp_path}/b"
    StreamingLoad(spark, PLAYS, source_dir, streaming_dir).drain()
    EventLoad(spark, PLAYS, daily_dir).run(source_dir, [DAY_1])
    with pytest.raises(ValueError, match="written by a stream"):
        EventLoad(spark, PLAYS, streaming_dir).run(source_dir, [DAY_1])
    with pytest.raises(ValueError, match="holds daily loads"):
        StreamingLoad(spark, PLAYS, source_dir, daily_dir).drain()


def test_unchanged_snapshot_does_not_rewrite_history(spark, tmp_path, path):
    def deliver(snapshot_date, plan_tier):
        bronze(
            spark, USERS, [user(1, plan_tier, snapshot_date=snapshot_date)]
        ).write.parquet(str(tmp_path / "inbox"), "append")
        history_df = HistorySink(spark, path, USERS).drain(
            stream_bronze(spark, str(tmp_path / "inbox"), USERS)
        )
        return values(history_df, "plan_tier"), history_df.inputFiles()

    assert deliver(DAY_1, "solo") == deliver(DAY_2, "solo")
    assert deliver(DAY_2, "duo")[0] == ["duo"]


def test_unchanged_snapshots_form_one_run_until_late_correction_splits_it(
    spark, tmp_path, path
):
    def deliver(day_offsets, plan_tier, **fields):
        records = [
            user(1, plan_tier, snapshot_date=DAY_1 + timedelta(offset), **fields)
            for offset in day_offsets
        ]
        bronze(spark, USERS, records).write.parquet(str(tmp_path / "inbox"), "append")
        sink = HistorySink(spark, path, USERS)
        history_df = sink.drain(stream_bronze(spark, str(tmp_path / "inbox"), USERS))
        return values(history_df, "plan_tier"), sink.runs.read().count()

    assert deliver(range(20), "solo") == deliver(range(20, 40), "solo") == (["solo"], 2)
    assert deliver([10], "duo", updated_at="2030-01-01") == (["duo", "solo"], 6)


def test_streaming_load_processes_new_files_while_running(spark, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    stream = StreamingLoad(spark, PLAYS, str(source_dir), str(tmp_path / "warehouse"))
    queries = [
        stream.start_landing("100 milliseconds"),
        stream.start_conforming("100 milliseconds"),
    ]
    try:
        for day in (DAY_1, DAY_2):
            write_drop(tmp_path / "upload", day, [play(1)])
            (tmp_path / "upload" / str(day)).rename(source_dir / str(day))
            for query in queries * 2:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(stream.load.silver.read(), "snapshot_date") == [DAY_1, DAY_2]
