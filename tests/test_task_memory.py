"""Tests for per-task memory usage, based on the Spark event log."""

import json
import re
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

import pytest

from lakeconform.feeds import PLAYS
from lakeconform.jobs import lifecycle, reruns, steps, upkeep
from lakeconform.reports import quality
from lakeconform.runtime import run_concurrently
from lakeconform.sources.dated import DatedTable
from tests.support import DAY_1, bronze, play, rows


@contextmanager
def logged_events(spark, folder):
    """Capture Spark listener events emitted within the block. The yielded list is only populated on exit."""
    jvm, sc, events = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(60_000)
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_bytes().splitlines())


def task_metrics(events):
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def assert_writes_dates_unsorted(events):
    plans = " ".join(
        json.dumps(event["sparkPlanInfo"])
        for event in events
        if "sparkPlanInfo" in event
    )
    assert "WriteFiles" in plans
    assert re.findall(r"Sort \[snapshot_date#\d+ ASC NULLS FIRST], false", plans) == []


@pytest.mark.parametrize("days", [3, 40])
def test_concurrent_multi_date_writes_preserve_rows_and_session_config(
    spark, tmp_path, days
):
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", f"DATE '{DAY_1}' + int(id % {days}) AS snapshot_date"
    )
    tables = [
        DatedTable(spark, str(tmp_path / name), "id bigint, snapshot_date date")
        for name in "ab"
    ]
    run_concurrently(spark, *(partial(table.overwrite, df) for table in tables))
    assert all(
        rows(table.read()) == [(i, DAY_1 + timedelta(i % days)) for i in range(400)]
        for table in tables
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_erase_users_does_not_sort_by_date(spark, odd_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        lifecycle.erase_users(spark, odd_dir)
    assert_writes_dates_unsorted(events)


def test_partition_overwrite_write_tasks_use_no_execution_memory(
    spark, odd_dir, tmp_path
):
    with logged_events(spark, tmp_path) as events:
        steps.sink_partition_overwrite(spark, odd_dir)
    write_tasks = [
        task
        for task in task_metrics(events)
        if task["Output Metrics"]["Records Written"]
    ]
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}


def test_replacing_many_date_partitions_avoids_sort_in_write_tasks(spark, tmp_path):
    session = spark.newSession()
    dates = [DAY_1 + timedelta(i) for i in range(40)]
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    df = session.range(4_000, numPartitions=1).selectExpr(
        "id", f"DATE '{DAY_1}' + int(id % 40) AS snapshot_date"
    )
    table = DatedTable(
        session, str(tmp_path / "table"), "id bigint, snapshot_date date"
    )
    with logged_events(spark, tmp_path) as events:
        table.replace(df, dates)
    write_tasks = [
        task
        for task in task_metrics(events)
        if task["Output Metrics"]["Records Written"]
    ]
    assert {task["Peak On Heap Execution Memory"] for task in write_tasks} == {0}
    assert rows(table.read()) == [(i, dates[i % 40]) for i in range(4_000)]


def test_profile_fields_limits_shuffle_records_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_PER_TASK", 1_000)
    plays = [
        play(i, user_id=str(i), device_id=str(i), content_id=f"{i % 7}")
        for i in range(3_000)
    ]
    bronze_df = bronze(
        spark, PLAYS, [*plays, *[play("x", user_id=None)] * 100]
    ).coalesce(1)
    with logged_events(spark, tmp_path) as events:
        profile = {
            field: counts
            for _, field, *counts in rows(quality.profile_fields(bronze_df, PLAYS))
        }
    assert profile["play_id"] == [3_100, 0, 100, 3_000, 4]
    assert profile["user_id"] == [3_100, 100, 0, 3_000, 4]
    assert profile["content_id"] == [3_100, 0, 0, 8, 3]
    assert (
        0
        < max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in task_metrics(events)
        )
        <= 1_000
    )


def test_schema_evolution_does_not_sort_by_date(spark, odd_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        lifecycle.evolve_declaration(spark, odd_dir)
    assert_writes_dates_unsorted(events)


def test_find_stale_play_dates_does_not_sort_by_date(spark, odd_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        upkeep.find_stale_play_dates(spark, odd_dir).collect()
    assert_writes_dates_unsorted(events)


def test_reload_resent_plays_does_not_sort_by_date(spark, odd_dir, tmp_path):
    with logged_events(spark, tmp_path) as events:
        reruns.reload_resent_plays(spark, odd_dir)
    assert_writes_dates_unsorted(events)
