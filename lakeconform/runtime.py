"""Spark session utilities: UTC configuration, shared scratch space, and concurrent job execution."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeconform.sources.files import Folder

_TIME_ZONE = "spark.sql.session.timeZone"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")

_SESSION_DEFAULTS = {
    _TIME_ZONE: "UTC",
    "spark.ui.enabled": "false",
    # Unlike the INT96 default, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lakeconform", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Set master, memory and shuffle partitions with ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC. It determines date boundaries and how timestamps without an offset parse."""
    spark.conf.set(_TIME_ZONE, "UTC")


def require_utc(spark: SparkSession) -> None:
    """Raise ``ValueError`` unless the session uses UTC, since other zones silently shift timestamps and dates."""
    zone = spark.conf.get(_TIME_ZONE)
    if zone not in _UTC_NAMES:
        raise ValueError(
            f"{_TIME_ZONE} must be UTC, not {zone}; call lakeconform.use_utc(spark) first"
        )


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder that lasts until the process ends.
    """
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def _scratch_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="lakeconform-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into shared scratch space. This cuts their lineage and survives lost executors."""
    return _materialize(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose temporary tables are deleted on exit, for steps that run repeatedly."""
    root = Folder(spark, _scratch_root(spark))
    with root.staging() as staging:
        yield lambda rows: _materialize(
            rows, f"{root.path}/{staging}/{uuid.uuid4().hex}"
        )


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, such as a list of dates, as a local relation that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. All actions finish before the first failure is raised.
    """
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_session(action)) for action in actions]
    return [future.result() for future in futures]
