"""Continuous ingestion of an event feed's JSON files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakeconform.declarations import SNAPSHOT_DATE, EventFeed
from lakeconform.operators.dedup import deduplicate_events_per_snapshot
from lakeconform.operators.ranges import filter_by_keys
from lakeconform.operators.validation import get_rejected_rows
from lakeconform.plans.loads import MAX_FILES_PER_TASK, EventLoad
from lakeconform.runtime import run_concurrently, passing_tables
from lakeconform.sources.dated import get_snapshot_dates
from lakeconform.sources.drops import CORRUPT_RECORD_COLUMN, to_bronze, stream_drops
from lakeconform.streaming.sink import BATCH_LIMIT, start_query, stream_bronze


class StreamingLoad:
    """Streaming load that populates the same warehouse layers as the daily load, as files arrive.

    It runs two queries. The first appends records from new files to Bronze through Spark's file sink, whose metadata
    log gives exactly-once output. The second casts only those new records, quarantines the rejected ones, and merges
    the valid ones into Silver. A Bronze table is written either by streaming or by daily loads, and each mode rejects
    a table written by the other. Drain the stream before replaying a date at stage ``silver``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: EventFeed,
        source: str,
        warehouse: str,
        **options: str | int,
    ) -> None:
        self._spark = spark
        self._source = source
        self._options = options or BATCH_LIMIT
        self._checkpoints = f"{warehouse}/_checkpoints/{feed.name}"
        self.load = EventLoad(spark, feed, warehouse)

    def start_landing(self, trigger_interval: str | None = None) -> StreamingQuery:
        feed, bronze = self.load.table, self.load.bronze
        if bronze.dates() and not bronze.is_streamed():
            raise ValueError(
                f"{bronze.path} holds daily loads, which the log of a stream would hide"
            )
        raw_df = self.load.admitted(
            stream_drops(self._spark, self._source, feed, **self._options).drop(
                CORRUPT_RECORD_COLUMN
            )
        )
        writer = (
            to_bronze(raw_df, feed)
            .writeStream.format("parquet")
            .partitionBy(SNAPSHOT_DATE)
        )
        return start_query(
            writer.option("path", bronze.path),
            f"{self._checkpoints}/landing",
            trigger_interval,
        )

    def start_conforming(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the Bronze-to-Silver query. Call this after ``start_landing``, which creates its source table."""
        bronze_df = stream_bronze(self._spark, self.load.bronze.path, self.load.table)
        return start_query(
            bronze_df.writeStream.foreachBatch(self._conform),
            f"{self._checkpoints}/conforming",
            trigger_interval,
        )

    def drain(self) -> DataFrame:
        """Ingest and conform all available files, then return the Silver table."""
        self.start_landing().awaitTermination()
        self.start_conforming().awaitTermination()
        return self.load.silver.read()

    def _conform(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self._spark,
            lambda: self._add_to_silver(
                self.load.conformed(batch_df), get_snapshot_dates(batch_df)
            ),
            lambda: self.load.quarantine.append_once(
                get_rejected_rows(batch_df, self.load.table), batch_id
            ),
        )

    def _add_to_silver(self, deduped_df: DataFrame, dates: list[date]) -> None:
        """Upsert into Silver: append new keys, and rewrite only partitions with a superseded row, from their typed rows.

        Rows already in Silver are skipped, so a retried batch adds only what is still missing.
        """
        silver, feed = self.load.silver, self.load.table
        existing_dates = sorted({*dates} & {*silver.dates()})
        if not existing_dates:
            silver.replace(deduped_df, dates, regroup=len(dates) > MAX_FILES_PER_TASK)
            return
        key = [*feed.key, SNAPSHOT_DATE]
        with passing_tables(self._spark) as materialize_temp:
            deduped_df = materialize_temp(deduped_df)
            existing_df = materialize_temp(
                filter_by_keys(silver.read(existing_dates), deduped_df.select(*key))
            )
            upserts_df = materialize_temp(
                deduplicate_events_per_snapshot(
                    existing_df.unionByName(deduped_df), feed
                ).subtract(existing_df)
            )
            rewrite_dates = get_snapshot_dates(
                upserts_df.join(existing_df, key, "left_semi")
            )
            silver.replace(
                silver.read(rewrite_dates)
                .join(upserts_df, key, "left_anti")
                .unionByName(upserts_df),
                rewrite_dates,
            )
            silver.append(upserts_df.filter(~col(SNAPSHOT_DATE).isin(*rewrite_dates)))
