"""Date-partitioned Parquet tables in which a rerun overwrites only the partitions for its own dates."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.runtime import create_local_df
from lakeconform.sources.drops import MissingDropError
from lakeconform.sources.files import Folder
from lakeconform.sources.writers import open_files

MAX_ROWS_PER_FILE = 20_000_000
# A task buffers one row group per open date partition. Beyond this limit, Spark sorts the task's remaining rows.
MAX_OPEN_DATES = 32
ROW_GROUP_BYTES = 16 << 20
# The streaming file sink's metadata log, which marks a table as streamed. Readers see only the files that it lists.
_STREAM_LOG = "_spark_metadata"
_APPENDS = "_appends"

_log = logging.getLogger(__name__)


def get_snapshot_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct snapshot dates of ``rows`` in ascending order. There is at most one per calendar day."""
    return sorted(row[0] for row in rows.select(SNAPSHOT_DATE).distinct().collect())


def filter_by_snapshot_dates(
    rows: DataFrame, dates: Sequence[date] | None
) -> DataFrame:
    """Filter ``rows`` to the given snapshot dates, or return all rows if ``dates`` is ``None``."""
    return rows if dates is None else rows.filter(col(SNAPSHOT_DATE).isin(*dates))


class DatedTable:
    """A table under ``path``, partitioned by the date column ``by``. Reads use ``schema`` instead of inferring it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        by: str = SNAPSHOT_DATE,
        **write_options: str,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._struct = StructType.fromDDL(schema)
        self._by = by
        self._write_options = write_options
        self.path = self._folder.path
        self.schema = schema

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order, including empty partitions. Costs one directory listing."""
        partitions = (name.partition("=") for name in self._folder.names())
        return [
            date.fromisoformat(day)
            for column, _, day in partitions
            if column == self._by
        ]

    def partition(self, day: date | str) -> str:
        """Return the partition path for a date."""
        return f"{self.path}/{self._by}={day}"

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, which is empty until its first write, or the partitions for ``dates``.

        The requested partitions must exist. Only their directories are listed, however many the table has.
        """
        if dates is None:
            paths = [self.path] if self._folder.exists() else []
        elif missing := [
            day for day in dates if not self._folder.exists(f"{self._by}={day}")
        ]:
            raise MissingDropError(self.path, missing)
        elif self.is_streamed():
            return self.read().filter(col(self._by).isin(*dates))
        else:
            paths = [self.partition(day) for day in sorted(set(dates))]
        if not paths:
            return create_local_df(self._spark, [], self.schema)
        reader = self._spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self._struct.names)

    def replace(
        self, rows: DataFrame, dates: Sequence[date | str], *, regroup: bool = False
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``, leaving all other partitions untouched.

        Dynamic overwrite skips partitions without new rows, which would leave stale data. These are detected by
        their unchanged file names and rewritten as empty partitions. ``regroup`` adds a rebalance shuffle to get
        fewer, well-sized files; use it when each task holds only a small share of a date. Writes of more than
        ``MAX_OPEN_DATES`` dates are always rebalanced, since a task that wrote them all would sort its whole input.
        """
        if not dates:
            return
        files_before = {day: self._files(day) for day in dates}
        in_list = ", ".join(f"DATE '{day}'" for day in dates)
        self.overwrite(
            rows.filter(f"{self._by} IN ({in_list})"),
            regroup=regroup or len(files_before) > MAX_OPEN_DATES,
        )
        for day, files in files_before.items():
            if self._files(day) == files:
                self.write_empty(day)
        _log.info("Replaced %d date(s) of %s", len(files_before), self.path)

    def overwrite(self, rows: DataFrame, *, regroup: bool = False) -> None:
        """Dynamically overwrite the partitions present in ``rows``. The dates need not be known in advance."""
        self.require_batch_writer()
        with self._writer(rows, regroup) as writer:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite"
            )

    def write_empty(self, day: date | str) -> None:
        """Overwrite a date with an empty partition to record that it has no rows."""
        create_local_df(self._spark, [], self.schema).drop(self._by).write.parquet(
            self.partition(day), "overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their date partitions. A failure may leave a partial write."""
        with self._writer(rows, regroup=True) as writer:
            writer.parquet(self.path, "append")

    def append_once(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` exactly once, even if the same ``batch_id`` is retried. Batch IDs must be increasing.

        The rows are staged and then committed with a marker file. A retry only moves the remaining staged files.
        """
        markers = self._folder.names(_APPENDS)
        committed = [
            name
            for name in markers
            if name.startswith(f"{batch_id}-") and name.endswith(".done")
        ]
        staged = f"{_APPENDS}/{committed[0].removesuffix('.done') if committed else f'{batch_id}-{uuid4().hex}'}"
        if not committed:
            with self._writer(rows, regroup=True) as writer:
                self._folder.write_own(staged, writer)
            self._folder.mark(f"{staged}.done")
        for partition in (
            name
            for name in self._folder.names(staged)
            if name.startswith(f"{self._by}=")
        ):
            for name in self._folder.names(f"{staged}/{partition}"):
                self._folder.move(f"{staged}/{partition}/{name}", f"{partition}/{name}")
        for stale_path in (
            staged,
            *(f"{_APPENDS}/{name}" for name in markers if name not in committed),
        ):
            self._folder.discard(stale_path)

    def move_date(self, day: date, table_path: str) -> None:
        """Move a date partition, if it exists, to the table at ``table_path``."""
        if self._folder.exists(partition := f"{self._by}={day}"):
            self._folder.move(
                partition, partition, into=Folder(self._spark, table_path)
            )

    def versions(self, dates: Sequence[date]) -> dict[date, str]:
        """Return a fingerprint per date that changes on every write. Costs one listing per date and reads no data."""
        return {day: " ".join(self._files(day)) for day in dates}

    def mark(self, day: date, label: str) -> None:
        """Add a marker file to an existing date partition. It lasts until the partition is overwritten."""
        if not self.is_marked(day, label):
            self._folder.mark(f"{self._by}={day}/_{label}")

    def is_marked(self, day: date, label: str) -> bool:
        return self._folder.exists(f"{self._by}={day}/_{label}")

    def is_streamed(self) -> bool:
        return self._folder.exists(_STREAM_LOG)

    def require_batch_writer(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see a batch write"
            )

    @contextmanager
    def _writer(self, rows: DataFrame, regroup: bool) -> Iterator[DataFrameWriter]:
        """Yield a writer that writes partitions concurrently, since sorting by date would buffer a task's whole input."""
        rows = rows.select(*self._struct.names).to(self._struct)
        writer = (
            rows.hint("rebalance", self._by) if regroup else rows
        ).write.partitionBy(self._by)
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        with open_files(rows.sparkSession, MAX_OPEN_DATES):
            yield writer.options(
                maxRecordsPerFile=MAX_ROWS_PER_FILE, **self._write_options
            )

    def _files(self, day: date | str) -> list[str]:
        return self._folder.names(f"{self._by}={day}")
