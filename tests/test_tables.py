"""Test the three Parquet table types: date-partitioned, published and upsert tables."""

import shutil
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from lakeconform.runtime import create_local_df
from lakeconform.sources import upserts
from lakeconform.sources.dated import DatedTable
from lakeconform.sources.drops import MissingDropError
from lakeconform.sources.files import Folder, UnreadableTableError
from lakeconform.sources.published import PublishedTable
from lakeconform.sources.upserts import list_superseded_paths, create_totals_table
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    Crash,
    calls_to,
    sum_plan_metric,
    get_parquet_mtimes,
    rows,
    values,
)

DATED_SCHEMA = "n int, snapshot_date date"


def numbers(spark, *items):
    return create_local_df(spark, [(item,) for item in items], "n int")


def inject_task_failure(df):
    return df.repartition(2).withColumn("n", raise_error("lost executor").cast("int"))


def expire(table):
    paths = table.superseded()
    for path in map(Path, paths):
        if path.is_dir():
            shutil.rmtree(path)
        else:
            path.unlink()
    return len(paths)


@pytest.fixture
def dated(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path / "table"), DATED_SCHEMA)
    table.replace(
        create_local_df(spark, [(1, DAY_1), (2, DAY_1), (3, DAY_2)], DATED_SCHEMA),
        [DAY_1, DAY_2],
    )
    return table


@pytest.fixture
def published(spark, tmp_path):
    return PublishedTable(spark, str(tmp_path / "table"), "n int")


def test_partition_overwrite_leaves_other_partitions_untouched(spark, dated):
    mtimes_before = get_parquet_mtimes(f"{dated.path}/snapshot_date={DAY_2}")
    dated.replace(
        create_local_df(spark, [(4, DAY_1), (5, DAY_2)], DATED_SCHEMA), [DAY_1]
    )
    assert rows(dated.read()) == [(3, DAY_2), (4, DAY_1)]
    assert get_parquet_mtimes(f"{dated.path}/snapshot_date={DAY_2}") == mtimes_before


@pytest.mark.parametrize("regroup", [False, True])
def test_partition_overwritten_with_no_rows_is_empty_but_still_listed(
    spark, dated, regroup
):
    dated.replace(create_local_df(spark, [], DATED_SCHEMA), [DAY_1], regroup=regroup)
    assert rows(dated.read()) == [(3, DAY_2)]
    assert dated.dates() == [DAY_1, DAY_2]
    assert dated.read([DAY_1]).isEmpty()
    with pytest.raises(MissingDropError):
        dated.read([DAY_3])


def test_failed_partition_overwrite_preserves_existing_rows(spark, dated):
    with pytest.raises(SparkRuntimeException):
        dated.replace(
            inject_task_failure(create_local_df(spark, [(4, DAY_1)], DATED_SCHEMA)),
            [DAY_1],
        )
    assert values(dated.read(), "n") == [1, 2, 3]


def test_read_lists_only_requested_partition(dated):
    assert {Path(file).parent.name for file in dated.read([DAY_2]).inputFiles()} == {
        f"snapshot_date={DAY_2}"
    }


def test_append_once_is_idempotent_after_crash_at_any_step(spark, dated):
    batch_df = create_local_df(spark, [(10, DAY_2), (11, DAY_3)], DATED_SCHEMA)
    for batch_id, (step, crash_at) in enumerate(
        [("mark", 1), ("move", 1), ("move", 2), ("move", None)]
    ):
        with calls_to(Folder, step, crash_at), suppress(Crash):
            dated.append_once(batch_df, batch_id)
        DatedTable(spark, dated.path, DATED_SCHEMA).append_once(batch_df, batch_id)
        assert values(dated.read(), "n") == sorted(
            [1, 2, 3, *[10, 11] * (batch_id + 1)]
        )


def read_all_stored_rows(table):
    """Return the sorted ``n`` values of all Parquet files under the table's parent directory, including staged ones."""
    return sorted(
        n
        for file in get_parquet_mtimes(Path(table.path).parent)
        for n in values(pq.read_table(file), "n")
    )


def test_republishing_table_from_itself_keeps_one_plain_parquet_copy(spark, published):
    assert published.read_if_present() is None
    published.publish(numbers(spark, 0, 10))
    for step in range(1, 10):
        published.publish(published.read().selectExpr("n + 1 AS n"), {"step": step})
        assert (
            values(pq.read_table(published.path), "n")
            == read_all_stored_rows(published)
            == [step, 10 + step]
        )
    assert (values(spark.read.parquet(published.path), "n"), published.notes()) == (
        [9, 19],
        {"step": 9},
    )


def test_failed_or_uncommitted_writes_are_not_visible(spark, published):
    published.stage(numbers(spark, 0))
    assert published.read_if_present() is None
    published.publish(numbers(spark, 1))
    with pytest.raises(SparkRuntimeException):
        published.publish(inject_task_failure(numbers(spark, 2)))
    published.stage(numbers(spark, 3))
    assert (
        values(published.read(), "n")
        == values(pq.read_table(published.path), "n")
        == [1]
    )

    PublishedTable(spark, published.path, published.schema).publish(numbers(spark, 4))
    assert values(published.read(), "n") == read_all_stored_rows(published) == [4]


@pytest.mark.parametrize(
    ("owner", "step", "crash_at", "visible"),
    [
        (Folder, "write_text", 1, 1),
        (Folder, "move", 1, 1),
        (DataFrameWriter, "parquet", 2, 2),
        (Folder, "write_text", 2, 2),
        (Folder, "move", 2, 2),
        (Folder, "discard", 1, 2),
    ],
)
def test_crash_at_any_publish_step_causes_no_data_loss(
    spark, published, owner, step, crash_at, visible
):
    published.publish(numbers(spark, 1), {"n": 1})
    with calls_to(owner, step, crash_at), pytest.raises(Crash):
        published.publish(numbers(spark, 2), {"n": 2})
    if step == "parquet":
        # Simulate a crash after the overwrite has already deleted the table directory.
        shutil.rmtree(published.path)

    restarted = PublishedTable(spark, published.path, published.schema)
    assert (values(restarted.read(), "n"), restarted.notes()) == (
        [visible],
        {"n": visible},
    )
    restarted.recover()
    restarted.publish(restarted.read().selectExpr("n + 10 AS n"))
    assert (
        values(pq.read_table(published.path), "n")
        == read_all_stored_rows(published)
        == [visible + 10]
    )


def test_conflicting_concurrent_commit_is_rejected(spark, published):
    stale_write = published.stage(numbers(spark, 1))
    published.publish(numbers(spark, 2))
    with pytest.raises(FileExistsError):
        published.commit(stale_write)


@pytest.mark.parametrize("publishes", [1, 2])
@pytest.mark.parametrize("lost", ["*.parquet", "part-00000*", "*"])
def test_table_with_missing_files_raises_instead_of_appearing_new(
    spark, published, lost, publishes
):
    for _ in range(publishes):
        published.publish(numbers(spark, 1, 2, 3))
    for file in Path(published.path).glob(lost):
        file.unlink()
    with pytest.raises(UnreadableTableError):
        published.read_if_present()


def test_table_copied_without_metadata_is_readable(spark, published, tmp_path):
    published.publish(numbers(spark, 1, 2))
    copy_path = shutil.copytree(
        published.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_*", ".*")
    )
    assert values(
        PublishedTable(spark, str(copy_path), published.schema).read(), "n"
    ) == [1, 2]


def test_plain_parquet_table_is_adopted_but_empty_directory_raises(spark, published):
    Path(published.path).mkdir()
    with pytest.raises(UnreadableTableError):
        published.read_if_present()
    numbers(spark, 1).write.parquet(published.path, "append")
    published.publish(published.read().selectExpr("n + 1 AS n"))
    assert (
        values(spark.read.parquet(published.path), "n")
        == read_all_stored_rows(published)
        == [2]
    )


def test_totals_are_correct_after_batch_replay_and_compaction(spark, tmp_path):
    totals = create_totals_table(spark, str(tmp_path), "key string", ["amount"])
    batches = [
        [("a", 1), ("a", 2), (None, 5)],
        [("b", 4)],
        [],
        [("a", -3), (None, 1)],
        [("b", 1)],
        [("c", 7)],
    ]
    for batch_id in (0, 0, 1, 2, 3, 3, 1, 4, 5):
        totals.upsert(
            create_local_df(spark, batches[batch_id], "key string, amount bigint"),
            batch_id,
        )

    assert (tmp_path / "merged").exists()
    assert rows(totals.read()) == [(None, 6), ("b", 5), ("c", 7)]
    assert rows(totals.read(through=1)) == [(None, 5), ("a", 3), ("b", 4)]
    assert rows(totals.changes(4)) == [("b", 4, -1), ("b", 5, 1)]


def test_expiring_superseded_paths_preserves_upsert_table_data(spark, tmp_path):
    totals = create_totals_table(spark, str(tmp_path), "key string", ["amount"])
    expired_count = 0
    for batch_id in range(6):
        totals.upsert(
            create_local_df(spark, [("a", 1)], "key string, amount bigint"), batch_id
        )
        expired_count += expire(totals)
        assert rows(totals.read()) == [("a", batch_id + 1)]
        assert rows(totals.changes(batch_id))[-1] == ("a", batch_id + 1, 1)
    assert expired_count > 6


def test_small_batches_are_compacted_on_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_UNMERGED_BATCHES", 3)
    totals = create_totals_table(spark, str(tmp_path), "key bigint", ["amount"])
    for batch_size in (50_000, *[1] * 7):
        totals.upsert(spark.range(batch_size).selectExpr("id AS key", "1 AS amount"))
        assert len({Path(file).parent for file in totals.read().inputFiles()}) <= 3
    assert rows(totals.read().filter("amount > 1")) == [(0, 8)]


@pytest.fixture(scope="module")
def large_totals(spark, tmp_path_factory):
    """Build a table of 80,000 keys compacted into several files, then upsert one existing key and nine new ones."""
    totals = create_totals_table(
        spark, str(tmp_path_factory.mktemp("totals")), "key bigint", ["amount"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for predicate in (
        *(f"id < 80000 AND id % 3 = {remainder}" for remainder in range(3)),
        "id = 7 OR id > 80000",
    ):
        totals.upsert(
            spark.range(80_010).filter(predicate).selectExpr("id AS key", "1 AS amount")
        )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return totals


@pytest.mark.parametrize("broadcast_bytes", [upserts.MAX_BROADCAST_BYTES, 0])
def test_read_after_small_batch_avoids_full_table_shuffle(
    large_totals, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(upserts, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert rows(large_totals.read().groupBy("amount").count()) == [(1, 80_008), (2, 1)]
    assert (
        0
        < sum_plan_metric(large_totals.read(), "Exchange", "shuffleRecordsWritten")
        < 30
    )


def test_lookup_with_one_existing_key_avoids_full_table_scan(large_totals):
    matched_df = large_totals.lookup(large_totals.batch(3).select("key"), through=2)
    assert 0 < sum_plan_metric(matched_df, "Scan parquet", "numOutputRows") < 15_000
    assert rows(matched_df) == [(7, 1)]


def test_writer_deletes_own_superseded_paths_and_lists_those_from_earlier_runs(
    spark, tmp_path
):
    def run_writer(num_batches):
        totals = create_totals_table(
            spark, str(tmp_path / "streams" / "totals"), "key string", ["amount"]
        )
        for _ in range(num_batches):
            totals.upsert(
                create_local_df(spark, [("a", 1)], "key string, amount bigint")
            )
            totals.discard_superseded()
        return totals

    run_writer(10)
    first_run_dirs = {str(Path(file).parent) for file in get_parquet_mtimes(tmp_path)}
    assert len(first_run_dirs) <= 4 and not list_superseded_paths(spark, str(tmp_path))
    assert rows(run_writer(4).read()) == [("a", 14)]
    assert {
        path
        for path in list_superseded_paths(spark, str(tmp_path))
        if "_commits" not in path
    } == first_run_dirs
