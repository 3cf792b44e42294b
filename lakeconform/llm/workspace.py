"""Materialize intermediate tables in the session's shared scratch directory so they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lakeconform.runtime import scratch_path
from lakeconform.sources.files import Folder

MAX_BROADCAST_ROWS = 400_000

# Upstream shuffle files are no longer needed once a result is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows can be several megabytes. Small row groups and early size checks limit reader and writer buffer sizes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace:
    def __init__(self, output_dir: str, temp_dir: str) -> None:
        self._lasting = output_dir
        self._passing = temp_dir
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted when the workspace closes."""
        return write_table(df, f"{self._passing}/{next(self._numbers)}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an output table that remains readable after the workspace closes."""
        return write_table(df, f"{self._lasting}/{next(self._numbers)}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    with settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace in a new scratch directory. Tables written by ``store`` are deleted on exit."""
    folder = Folder(spark, scratch_path(spark, label))
    with folder.staging() as staging_dir:
        yield Workspace(folder.path, f"{folder.path}/{staging_dir}")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow, materialized table if it has at most ``max_rows`` rows. Larger tables use a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df
