"""Tests for reading and writing JSON drops. The corrupt lines are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, substring_index

from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs.inputs import LINES_SCHEMA
from lakeconform.jobs.loading import export_json_drops, land_plays, land_users
from lakeconform.jobs.loading_sql import (
    BRONZE_FROM_PLAY_LINES,
    BRONZE_FROM_USER_LINES,
    EXPORTED_EVENTS,
)
from lakeconform.runtime import create_local_df
from lakeconform.sources import drops
from lakeconform.sources.drops import (
    MissingDropError,
    list_delivered_dates,
    export_drops,
    read_drops,
    restore_drops,
)
from tests.support import (
    DAY_1,
    DAY_2,
    assert_tables_equal,
    calls_to,
    rows,
    run_sql,
    values,
    write_drop,
)

LINES = {
    '{"email": " Caf\\u00e9 ", "other": 1}': [" Café "],
    '{"email": 1.50}': ["1.50"],
    '{"email": {"work": [true]}}': ['{"work": [true]}'],
    '{"EMAIL": "x"}': [None],
    '{"country": "NZ",\r"email": "x"}\r': ["x"],
    '[{"email": "a"}, {"email": null}]': [None, "a"],
    "[]": [],
    "  ": [],
    "\f": [],
    " \v ": [],
}
CORRUPT_LINES = [
    "503",
    "null",
    "plain text",
    '{"email": "x", "coun',
    '{"email": "x", "country": {"code":',
    '{"play_id":"22","_unused":{"a":',
    '[{"email": "x"},',
]


def test_read_drops_handles_json_edge_cases(spark, tmp_path):
    for i, line in enumerate(LINES):
        write_drop(tmp_path, DAY_1, [line], f"{i}.json")
    records = rows(
        read_drops(spark, str(tmp_path), [DAY_1], USERS),
        "source_file",
        "email",
        "broken_line",
    )
    assert [
        (Path(file).name, email, broken_line) for file, email, broken_line in records
    ] == [
        (f"{i}.json", email, None)
        for i, emails in enumerate(LINES.values())
        for email in emails
    ]


def test_only_iso_date_directories_are_recognized_as_drops(spark, tmp_path):
    for name in ("2025-06-01", "20250602", "2025-02-30", "undated"):
        (tmp_path / name).mkdir()
    assert list_delivered_dates(spark, str(tmp_path)) == [DAY_1]
    with pytest.raises(MissingDropError, match="2025-06-02"):
        read_drops(spark, str(tmp_path), [DAY_1, DAY_2], PLAYS)


@pytest.mark.parametrize(
    ("job", "expected"),
    [(land_plays, BRONZE_FROM_PLAY_LINES), (land_users, BRONZE_FROM_USER_LINES)],
    ids=["plays", "users"],
)
def test_landing_writes_only_raw_text_and_lineage_to_bronze(
    spark, odd_dir, tmp_path, job, expected
):
    bronze_df = job(spark, odd_dir, str(tmp_path)).withColumn(
        "source_file", substring_index("source_file", "/", -2)
    )
    assert_tables_equal(bronze_df, run_sql(odd_dir, expected))
    assert [layer.name for layer in tmp_path.iterdir()] == ["bronze"]


def test_restore_splits_large_files_and_sanitizes_file_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(drops, "LINES_PER_RESTORED_FILE", 2)
    names = ["long.json"] * 5 + [
        "../up.json",
        "_hidden.json",
        "packed.json.gz",
        "",
        "a b:c*.json",
    ]
    archive = [
        (DAY_1, name, line_no, json.dumps({"play_id": line_no}))
        for line_no, name in enumerate(names, start=1)
    ]
    restore_drops(create_local_df(spark, archive[::-1], LINES_SCHEMA), str(tmp_path))

    assert [entry.name for entry in tmp_path.iterdir()] == [str(DAY_1)]
    assert (
        tmp_path / str(DAY_1) / "long.json"
    ).read_text() == '{"play_id": 1}\n{"play_id": 2}\n'
    restored_df = read_drops(spark, str(tmp_path), [DAY_1], PLAYS)
    assert sorted(map(int, values(restored_df, "play_id"))) == list(range(1, 11))
    assert [Path(file).name for file in values(restored_df, "source_file")].count(
        "long.json"
    ) == 5


def test_events_round_trip_after_repeated_export(spark, odd_dir, tmp_path):
    export_json_drops(spark, odd_dir, str(tmp_path))
    exported = rows(export_json_drops(spark, odd_dir, str(tmp_path)))
    parsed_rows = [(*row[:5], row[5] and float(row[5]), row[6]) for row in exported]
    assert sorted(map(repr, parsed_rows)) == sorted(
        map(repr, rows(run_sql(odd_dir, EXPORTED_EVENTS)))
    )


def test_export_overwrites_only_dates_in_input(spark, tmp_path):
    for records in ([(1, DAY_1), (2, DAY_1), (3, DAY_2)], [(4, DAY_1)]):
        with calls_to(DataFrameWriter, "__init__") as writes:
            export_drops(
                create_local_df(spark, records, "play_id int, day date"),
                str(tmp_path),
                ["play_id"],
                col("day"),
            )
        assert len(writes) == 1
    records = read_drops(spark, str(tmp_path), [DAY_1, DAY_2], PLAYS)
    assert rows(records, "snapshot_date", "play_id") == [(DAY_1, "4"), (DAY_2, "3")]
