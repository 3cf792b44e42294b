"""Plain Parquet tables with crash-safe full overwrites.

::

    <layer>/_staging/<table>/    1. stage the new rows here and commit them with a manifest
    <layer>/<table>/             2. overwrite the table with the staged rows, then write its manifest

The staged copy is deleted only after both steps. Until then it serves reads of the table, and the next writer completes
any interrupted publish. A successful run leaves one copy, which any Parquet reader can open. Such a reader fails
while step 2 runs, as does a query planned against the previous files. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from typing import Any
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeconform.runtime import create_local_df
from lakeconform.sources.files import Folder, UnreadableTableError

_MANIFEST = "_manifest.json"
_STAGING = "_staging"

_log = logging.getLogger(__name__)

# Writer-defined metadata, stored as JSON in the manifest.
type Notes = dict[str, Any]


class PublishedTable:
    """The table at ``path``, possibly written externally. Reads fall back to ``inherited_path`` until it exists."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        inherited_path: str | None = None,
    ) -> None:
        parent, _, self._table = str(path).rstrip("/").rpartition("/")
        self._spark = spark
        self._layer = Folder(spark, parent or ".")
        self._staged = f"{_STAGING}/{self._table}"
        self._inherited = inherited_path
        self.path = f"{self._layer.path}/{self._table}"
        self.schema = schema

    def location(self) -> str:
        """Return the directory holding the published rows: ``path``, or the staged copy if a publish was interrupted."""
        return f"{self._layer.path}/{self._current()}"

    def copies(self) -> list[str]:
        """List every directory that holds data for this table."""
        return [
            f"{self._layer.path}/{name}"
            for name in (self._table, self._staged)
            if self._layer.exists(name)
        ]

    def read_if_present(self) -> DataFrame | None:
        """Return the published rows, or ``None`` if nothing has been published. Raise if the table is corrupt."""
        current_dir = self._current()
        if manifest := self._manifest(current_dir):
            if self._data_bytes(current_dir) != manifest["bytes"]:
                raise UnreadableTableError(
                    f"{self.path} is no longer as it was published"
                )
            return self._spark.read.schema(self.schema).parquet(
                f"{self._layer.path}/{current_dir}"
            )
        return (
            self._read_foreign(self.path)
            if self._layer.exists(current_dir)
            else self.read_inherited()
        )

    def read_inherited(self) -> DataFrame | None:
        return None if self._inherited is None else self._read_foreign(self._inherited)

    def read(self) -> DataFrame:
        """Return the published rows, or an empty DataFrame if nothing has been published."""
        df = self.read_if_present()
        return create_local_df(self._spark, [], self.schema) if df is None else df

    def notes(self) -> Notes:
        return self._manifest(self._current()).get("notes", {})

    def recover(self) -> None:
        """Complete an interrupted publish. Writers call this before reading the table."""
        if self._current() == self._staged:
            self._install()

    def publish(self, df: DataFrame, metadata: Notes | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.commit(self.stage(df), metadata)

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to staging without exposing it to readers, and return the attempt ID."""
        self.recover()
        schema = StructType.fromDDL(self.schema)
        attempt_id = f"_attempt-{uuid4().hex}"
        self._layer.write_own(self._staged, df.select(*schema.names).to(schema).write)
        self._layer.mark(f"{self._staged}/{attempt_id}")
        return attempt_id

    def commit(self, attempt_id: str, metadata: Notes | None = None) -> None:
        if not self._layer.exists(f"{self._staged}/{attempt_id}"):
            raise FileExistsError(f"another writer has published {self.path} meanwhile")
        manifest = {
            "attempt": attempt_id,
            "bytes": self._data_bytes(self._staged),
            "notes": metadata or {},
        }
        self._layer.write_text(f"{self._staged}/{_MANIFEST}", json.dumps(manifest))
        if self._layer.exists(self._table) or not self._layer.renames_atomically:
            self._install()
            self._layer.discard(self._staged)
        else:
            self._layer.move(self._staged, self._table)
        _log.info("Published %s, %d bytes", self.path, manifest["bytes"])

    def _install(self) -> None:
        staged_df = self._spark.read.schema(self.schema).parquet(
            f"{self._layer.path}/{self._staged}"
        )
        staged_df.write.parquet(self.path, "overwrite")
        manifest = self._manifest(self._staged) | {
            "bytes": self._data_bytes(self._table)
        }
        self._layer.write_text(f"{self._table}/{_MANIFEST}", json.dumps(manifest))

    def _current(self) -> str:
        attempt_id = self._manifest(self._staged).get("attempt")
        return (
            self._staged
            if attempt_id and attempt_id != self._manifest(self._table).get("attempt")
            else self._table
        )

    def _manifest(self, name: str) -> dict[str, Any]:
        return json.loads(self._layer.read_text(f"{name}/{_MANIFEST}") or "{}")

    def _data_bytes(self, name: str) -> int:
        return self._layer.size(name) - self._layer.size(f"{name}/{_MANIFEST}")

    def _read_foreign(self, path: str) -> DataFrame:
        # Infer the schema: with an explicit one, a directory whose files are missing would read as an empty table.
        try:
            return self._spark.read.parquet(path).select(
                *StructType.fromDDL(self.schema).names
            )
        except AnalysisException as error:
            raise UnreadableTableError(f"{path} holds no readable table") from error


def get_current_location(spark: SparkSession, path: str) -> str:
    """Return the directory that currently holds the data of the table at ``path``."""
    return PublishedTable(spark, path, schema="").location()
