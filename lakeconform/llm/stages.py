"""Stage checkpoints that let a pipeline resume where a previous run stopped.

::

    <path>/<stage>/<attempt>/part-*.parquet
    <path>/<stage>/<attempt>/_after-<upstream attempt or input fingerprint>

The commit marker is written last and identifies the upstream stage's attempt. Incomplete output is therefore never
read, and recomputing a stage invalidates all downstream stages. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lakeconform.llm.workspace import write_table
from lakeconform.sources.files import Folder

_log = logging.getLogger(__name__)


class StageCache:
    """A cache of stage results under ``path``, keyed by a fingerprint of the current files at ``input_paths``."""

    def __init__(self, spark: SparkSession, path: str, input_paths: list[str]) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._before = hashlib.sha256(
            " ".join(
                _table_fingerprint(spark, table_path) for table_path in input_paths
            ).encode()
        ).hexdigest()[:32]

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored result of the next ``stage``, calling ``compute`` only if no valid checkpoint exists."""
        folder = self._folder
        marker = f"_after-{self._before}"
        attempt_id = next(
            (
                name
                for name in folder.names(stage)
                if folder.exists(f"{stage}/{name}/{marker}")
            ),
            None,
        )
        if attempt_id is None:
            attempt_id = uuid4().hex
            write_table(compute(), f"{folder.path}/{stage}/{attempt_id}")
            folder.mark(f"{stage}/{attempt_id}/{marker}")
        self._before = attempt_id
        _log.info(
            "The result of %s is in %s/%s/%s", stage, folder.path, stage, attempt_id
        )
        return self._spark.read.parquet(f"{folder.path}/{stage}/{attempt_id}")


def _table_fingerprint(spark: SparkSession, table_path: str) -> str:
    """Hash the path, size and modification time of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(table_path)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )
