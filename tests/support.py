"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import Table
from lakeconform.operators import history, skew
from lakeconform.runtime import create_local_df
from lakeconform.sources.generations import GenerationStore
from lakeconform.sources.published import PublishedTable

DAY_1, DAY_2, DAY_3 = (date(2025, 6, day) for day in (1, 2, 3))


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def timestamp_at_minute(minutes: float) -> datetime:
    return parse_utc("2025-06-01") + timedelta(minutes=minutes)


def play(play_id: object, **overrides: object) -> dict:
    """Build a valid play record in the raw source format."""
    return {
        "play_id": str(play_id),
        "user_id": "41",
        "content_id": "500",
        "device_id": "9",
        "played_at": "2025-06-01T10:15:00",
        "created_at": "2025-06-01T10:20:00",
        "ms_played": "95000",
    } | overrides


def user(
    user_id: object,
    plan_tier: str = "solo",
    updated_at: str | None = None,
    **overrides: object,
) -> dict:
    """Build a valid user record in the raw source format. The email address is synthetic."""
    return {
        "user_id": str(user_id),
        "email": f"listener{user_id}@mail.test",
        "country": "NZ",
        "plan_tier": plan_tier,
        "created_at": "2025-01-05T12:00:00",
        "updated_at": updated_at,
    } | overrides


def bronze(spark: SparkSession, table: Table, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's Bronze schema. Each record's ``snapshot_date`` defaults to ``DAY_1``."""
    bronze_rows = [
        (
            *map(record.get, table.field_names),
            timestamp_at_minute(0),
            "drop.json",
            record.get("snapshot_date", DAY_1),
        )
        for record in records
    ]
    return create_local_df(spark, bronze_rows, table.bronze_schema)


def write_drop(
    source_dir: Path,
    snapshot_date: date,
    lines: Iterable[dict | str],
    name: str = "part.json",
) -> str:
    snapshot_dir = source_dir / str(snapshot_date)
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    )
    (snapshot_dir / name).write_text(text, encoding="utf-8", newline="")
    return str(source_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps in UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    arrays = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    records = zip(*(column.to_pylist() for column in arrays), strict=True)
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared to nine significant digits to allow for differences in summation order.
    """
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    actual_columns, expected_columns = (
        [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
        for table in tables
    )
    assert actual_columns == expected_columns
    actual_rows, expected_rows = (
        Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in rows(table)
        )
        for table in tables
    )
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )


def get_parquet_mtimes(path: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``path`` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")
    }


@contextmanager
def small_crowds() -> Iterator[None]:
    """Lower the skew thresholds so that a few dozen rows exercise the hot-key code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "ROWS_PER_LANE", 12)
        patch.setattr(history, "SHORT_HISTORY_VERSIONS", 12)
        yield


class Crash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_at_commit(path_part: str) -> Iterator[None]:
    """Raise ``Crash`` between the write and the commit for any table whose path contains ``path_part``."""

    def wrap_commit(commit: Callable, get_path: Callable) -> Callable:
        def commit_or_crash(self, *args) -> None:
            if path_part in f"{get_path(self)}/":
                raise Crash
            commit(self, *args)

        return commit_or_crash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            GenerationStore,
            "commit",
            wrap_commit(GenerationStore.commit, lambda table: table.folder.path),
        )
        patch.setattr(
            PublishedTable,
            "commit",
            wrap_commit(PublishedTable.commit, lambda table: table.path),
        )
        yield


@contextmanager
def calls_to(
    owner: object, name: str, crash_at: int | None = None
) -> Iterator[list[tuple]]:
    """Spy on a function or method, recording the positional arguments of each call.

    If ``crash_at`` is set, that call (1-based) raises ``Crash`` instead of invoking the original.
    """
    original, calls = getattr(owner, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        if len(calls) == crash_at:
            raise Crash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield calls


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the final physical plan's nodes whose names start with ``node_prefix``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        name, children = plan.nodeName(), plan.children()
        total += (
            plan.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        if name == "AdaptiveSparkPlan":
            stack.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(plan.plan())
        stack += map(children.apply, range(children.size()))
    return total
