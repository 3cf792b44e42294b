"""Numbered, immutable Parquet directories, each committed by an empty marker file::

    <path>/000000002-9f1c.../part-*.parquet
    <path>/_commits/000000002-9f1c...-<bytes>

Nothing is renamed or overwritten, so a crash at any point leaves every commit readable, even on object stores.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeconform.runtime import create_local_df
from lakeconform.sources.files import Folder, UnreadableTableError

_COMMITS = "_commits"
_FOLDER = re.compile(r"(?P<number>\d{9})-[0-9a-f]{32}")
_MARKER = re.compile(rf"(?P<folder>{_FOLDER.pattern})-(?P<size>\d+)")

_log = logging.getLogger(__name__)


class Generation(NamedTuple):
    number: int
    folder: str
    size: int


class GenerationStore:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self.folder = Folder(spark, path)

    def committed(self) -> list[Generation]:
        """Return the committed generations, oldest first."""
        markers = filter(None, map(_MARKER.fullmatch, self.folder.names(_COMMITS)))
        return [
            Generation(int(marker["number"]), marker["folder"], int(marker["size"]))
            for marker in markers
        ]

    def stage(self, df: DataFrame, number: int) -> Generation:
        """Write a generation that stays invisible to readers until it is committed."""
        name = f"{number:09d}-{uuid4().hex}"
        schema = StructType.fromDDL(self._schema)
        self.folder.write_own(name, df.select(*schema.names).to(schema).write)
        return Generation(number, name, self.folder.size(name))

    def commit(self, staged: Generation) -> None:
        if any(generation.number >= staged.number for generation in self.committed()):
            raise FileExistsError(
                f"another writer committed generation {staged.number} of {self.folder.path}"
            )
        self.folder.mark(f"{_COMMITS}/{staged.folder}-{staged.size}")
        _log.info("Committed %s, %d bytes", self._location(staged), staged.size)

    def read(self, generations: Sequence[Generation]) -> DataFrame:
        """Read ``generations`` after verifying that each still matches its committed size."""
        if not generations:
            return create_local_df(self._spark, [], self._schema)
        for generation in generations:
            if self.folder.size(generation.folder) != generation.size:
                raise UnreadableTableError(
                    f"{self._location(generation)} is no longer as it was committed"
                )
        return self._spark.read.schema(self._schema).parquet(
            *map(self._location, generations)
        )

    def names_below(self, number: int) -> list[str]:
        """List the markers, then the directories (committed or not), of all generations before ``number``."""
        names = [
            *(f"{_COMMITS}/{name}" for name in self.folder.names(_COMMITS)),
            *self.folder.names(),
        ]
        matches = (
            (name, _FOLDER.match(name.removeprefix(f"{_COMMITS}/"))) for name in names
        )
        return [
            name for name, match in matches if match and int(match["number"]) < number
        ]

    def _location(self, generation: Generation) -> str:
        return f"{self.folder.path}/{generation.folder}"
