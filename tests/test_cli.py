import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeconform.cli import main
from lakeconform.jobs.catalog import JOBS
from tests.support import DAY_1, DAY_2, play, rows, user, write_drop

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_in_stages_then_inspect_by_name(tmp_path, capsys):
    source = write_drop(tmp_path / "source", DAY_1, [play(77001), play("oops")])
    out = str(tmp_path / "out")
    args = ["ingest", "plays", "--snapshot-date", str(DAY_1), "--out", out]
    assert (
        main(
            [
                *args,
                "--source",
                source,
                "--stage",
                "bronze",
                "--ingested-at",
                "2025-06-02T09:00+02:00",
            ]
        )
        == 0
    )
    assert main([*args, "--stage", "silver"]) == 0

    assert main(["inspect", "--out", out]) == 0
    stdout = capsys.readouterr().out
    assert "play_id bigint" in stdout and "77001" in stdout and "oops" not in stdout
    assert main(["inspect", "quarantine", "--out", out]) == 0
    assert "2025-06-02 07:00:00" in capsys.readouterr().out


def test_catch_up_by_import_path_then_inspect_by_path(tmp_path, capsys):
    write_drop(tmp_path / "source", DAY_1, [user(1)])
    source = write_drop(tmp_path / "source", DAY_2, [user(1, "duo", str(DAY_2))])
    assert (
        main(
            [
                "catch-up",
                "lakeconform.feeds:USERS",
                "--source",
                source,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert main(["inspect", str(tmp_path / "silver" / "users")]) == 0
    stdout = capsys.readouterr().out
    assert "solo" in stdout and "duo" in stdout


def test_invalid_commands_report_exit_code_and_error_message(tmp_path, capsys):
    args = ["ingest", "plays", "--snapshot-date", str(DAY_1), "--out", str(tmp_path)]
    assert main(args) == 2
    assert main([*args, "--stage", "silver"]) == 1
    assert "holds no drop for 2025-06-01" in capsys.readouterr().err
    assert main(["inspect", str(tmp_path / "nowhere")]) == 1
    assert (
        main(["run", "daily_listening", str(tmp_path), "--snapshot-date", str(DAY_1)])
        == 2
    )
    with pytest.raises(SystemExit):
        main(["ingest", "devices", *args[2:]])


def test_screen_fails_when_resent_drop_exceeds_thresholds(tmp_path, capsys):
    source = tmp_path / "source"
    args = [
        "plays",
        "--source",
        str(source),
        "--snapshot-date",
        str(DAY_1),
        "--out",
        str(tmp_path / "out"),
    ]
    write_drop(
        source,
        DAY_1,
        [play(play_id, **{f"volume{play_id}": "11"}) for play_id in range(30)],
    )
    assert main(["screen", *args]) == 0
    assert capsys.readouterr().out.count("volume") == 30
    assert main(["ingest", *args]) == 0

    for records, verdict in (
        ([play(1)], "too_many_lost"),
        ([""], "too_many_lost"),
        ([play("?")], "too_many_rejects"),
    ):
        write_drop(source, DAY_1, records)
        assert main(["screen", *args]) == 1
        assert verdict in capsys.readouterr().out
    assert (
        main(["screen", *args, "--max-reject-share", "1", "--max-lost-share", "1"]) == 0
    )


@pytest.mark.parametrize(("table", "record"), [("plays", play), ("users", user)])
def test_verify_fails_after_bronze_reload_until_silver_is_refreshed(
    tmp_path, table, record
):
    source = tmp_path / "source"
    table_args = [table, "--out", str(tmp_path / "out")]
    ingest_args = [
        "ingest",
        *table_args,
        "--source",
        str(source),
        "--snapshot-date",
        str(DAY_1),
    ]
    write_drop(source, DAY_1, [record(1), record("one")])
    main(ingest_args)
    write_drop(source, DAY_1, [record(2), record("two")])
    main([*ingest_args, "--stage", "bronze"])
    assert main(["verify", *table_args]) == 1
    main([*ingest_args, "--stage", "silver"])
    assert main(["verify", *table_args, "--snapshot-date", str(DAY_1)]) == 0


def test_history_is_readable_as_plain_parquet_after_ingest_withdraw_and_erase(tmp_path):
    def read_history():
        return rows(
            pq.read_table(tmp_path / "out" / "silver" / "users"), "user_id", "plan_tier"
        )

    table_args = ["users", "--out", str(tmp_path / "out")]
    for day, plan in ((DAY_1, "solo"), (DAY_2, "duo")):
        source = write_drop(
            tmp_path / "source", day, [user(1, plan, str(day)), user(2)]
        )
        main(["ingest", *table_args, "--source", source, "--snapshot-date", str(day)])
    assert read_history() == [(1, "duo"), (1, "solo"), (2, "solo")]
    assert main(["withdraw", *table_args, "--snapshot-date", str(DAY_2)]) == 0
    assert read_history() == [(1, "solo"), (2, "solo")]
    pq.write_table(pa.table({"user_id": [2]}), tmp_path / "asked.parquet")
    assert (
        main(["erase", *table_args, "--accounts", str(tmp_path / "asked.parquet")]) == 0
    )
    assert read_history() == [(1, "solo")]


def test_list_and_run_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "daily_listening: For each day" in capsys.readouterr().out
    assert main(["jobs", "listening_sessions"]) == 0
    assert "30 minutes" in capsys.readouterr().out
    assert (
        main(["run", "daily_listening", odd_dir, "--save", str(tmp_path / "result")])
        == 0
    )
    assert "late_plays" in spark.read.parquet(str(tmp_path / "result")).columns


def test_every_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(JOBS)
