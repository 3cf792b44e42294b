"""Shared streaming components: a Bronze source and a base sink that manages its own tables and checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeconform.declarations import Table
from lakeconform.runtime import require_utc
from lakeconform.sources.files import Folder
from lakeconform.sources.upserts import UpsertTable

# Cap the micro-batch size so a backlog is not read as one huge batch that must be fully reprocessed on failure.
BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}


def stream_bronze(
    spark: SparkSession, path: str, table: Table, **options: str | int
) -> DataFrame:
    """Read the Parquet table or file at ``path`` as a stream with the declared Bronze schema."""
    if Folder(spark, path).is_file():
        # The file source requires a directory unless the path is a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    return (
        spark.readStream.schema(table.bronze_schema)
        .options(**(options or BATCH_LIMIT))
        .parquet(path)
    )


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``. Without one, process the available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


class TableSink(ABC):
    """Base sink that maintains tables under ``path``. Restarting with the same path resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_utc(spark)
        self.spark = spark
        self.path = path

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure at any point, this is retried with the same arguments."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        *,
        tidy: bool = False,
    ) -> StreamingQuery:
        """Start the query. With ``tidy``, it deletes the superseded generations it wrote, to bound storage usage.

        Readers then have a grace period of at least one batch to finish.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id)
            for table in vars(self).values():
                if tidy and isinstance(table, UpsertTable):
                    table.discard_superseded()

        return start_query(
            stream_df.writeStream.foreachBatch(process_batch),
            f"{self.path}/_checkpoint",
            trigger_interval,
        )

    def drain(self, stream_df: DataFrame, *, tidy: bool = False) -> DataFrame:
        """Process all available data, then return the stored result."""
        self.start(stream_df, tidy=tidy).awaitTermination()
        return self.read()
