"""Maintain a dimension's SCD Type 2 history from a stream of Bronze extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, lit, struct

from lakeconform.declarations import (
    EFFECTIVE_AT,
    REJECT_REASON,
    SNAPSHOT_DATE,
    Dimension,
)
from lakeconform.functions.clocks import effective_time
from lakeconform.operators.history import merge_history
from lakeconform.operators.validation import get_rejected_rows, get_valid_rows
from lakeconform.plans.derived import create_deduplicated_table
from lakeconform.runtime import run_concurrently, passing_tables
from lakeconform.sources.published import PublishedTable
from lakeconform.sources.upserts import UpsertTable, create_totals_table
from lakeconform.streaming.sink import TableSink

_STEP = "_step"


class HistorySink(TableSink):
    """Sink that publishes, after each batch, the same history that a full rebuild would produce.

    Snapshots can span batches and arrive out of order, so the top-ranked record per key and snapshot is stored. A batch
    reads only the records for its own dates. Rebuilds use a run-length encoding instead: a record that ranks first on
    consecutive days takes two rows however long the run, +1 on the first day and -1 on the day after the last. Only keys
    that the batch may have changed are rebuilt, which are few in a full extract. Other versions are carried over.
    """

    def __init__(self, spark: SparkSession, path: str, dimension: Dimension) -> None:
        if not dimension.full_extract:
            raise ValueError(
                f"{dimension.name} is a change log, not a series of full extracts"
            )
        super().__init__(spark, path)
        self._dimension = dimension
        self._extracts = create_deduplicated_table(
            spark,
            f"{path}/extracts",
            f"{dimension.typed_schema()}, {SNAPSHOT_DATE} date, {EFFECTIVE_AT} timestamp",
            [SNAPSHOT_DATE, *dimension.key],
            dimension.winner_order,
        )
        record_schema = f"{dimension.typed_schema(*dimension.version_fields)}, {EFFECTIVE_AT} timestamp"
        self.runs = create_totals_table(
            spark,
            f"{path}/runs",
            f"{record_schema}, {SNAPSHOT_DATE} date",
            [_STEP],
            dimension.key,
        )
        self.history = PublishedTable(
            spark, f"{path}/history", dimension.history_schema
        )
        self.quarantine = UpsertTable(
            spark,
            f"{path}/quarantine",
            f"{dimension.bronze_schema}, {REJECT_REASON} string",
            key=(),
            merge=lambda rejected_df: rejected_df.hint("rebalance"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._republish(batch_df, batch_id),
            lambda: self.quarantine.upsert(
                get_rejected_rows(batch_df, self._dimension), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.history.read()

    def _republish(self, batch_df: DataFrame, batch_id: int) -> None:
        dimension = self._dimension
        self._extracts.upsert(
            get_valid_rows(batch_df, dimension).withColumn(
                EFFECTIVE_AT, effective_time(dimension)
            ),
            batch_id,
        )
        self._extend_runs(batch_id)
        self.history.recover()
        published_df = self.history.read_if_present()
        key = list(dimension.key)
        if published_df is None:
            self.history.publish(self._rebuilt(self.runs.read()))
            return
        with passing_tables(self.spark) as materialize_temp:
            affected_keys_df = materialize_temp(
                self._keys_in_question(published_df, batch_id)
            )
            if not affected_keys_df.isEmpty():
                rebuilt_df = self._rebuilt(self.runs.lookup(affected_keys_df))
                self.history.publish(
                    rebuilt_df.unionByName(
                        published_df.join(affected_keys_df, key, "left_anti")
                    )
                )

    def _extend_runs(self, batch_id: int) -> None:
        """Add a one-day run per new top-ranked record and retract one per superseded record. Adjacent runs merge."""
        if self.runs.last_batch() < 0:
            run_starts_df = self._extracts.read().withColumn(_STEP, lit(1))
        else:
            run_starts_df = self._extracts.changes(batch_id, sign=_STEP)
        run_ends_df = run_starts_df.withColumns(
            {SNAPSHOT_DATE: date_add(SNAPSHOT_DATE, 1), _STEP: -col(_STEP)}
        )
        self.runs.upsert(run_starts_df.unionByName(run_ends_df), batch_id)

    def _rebuilt(self, runs_df: DataFrame) -> DataFrame:
        """Rebuild history from the last day of each run, since only a record's latest snapshot can break a tie."""
        last_days_df = runs_df.filter(col(_STEP) < 0).withColumn(
            SNAPSHOT_DATE, date_sub(SNAPSHOT_DATE, 1)
        )
        return merge_history(last_days_df, None, self._dimension)

    def _keys_in_question(self, published_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys whose history the batch may have changed.

        A record is a no-op if it is the first for its key in its snapshot and matches the current version.
        """
        dimension = self._dimension
        batch_df = self._extracts.batch(batch_id)
        existing_df = self._extracts.lookup(
            batch_df.select(SNAPSHOT_DATE, *dimension.key), through=batch_id - 1
        )
        version = struct(*dimension.version_fields, "valid_from")
        current_df = published_df.filter("is_current").select(version.alias("_current"))
        candidates_df = batch_df.withColumnRenamed(EFFECTIVE_AT, "valid_from")
        changed_df = candidates_df.join(
            current_df, version == col("_current"), "left_anti"
        )
        return existing_df.select(*dimension.key).union(
            changed_df.select(*dimension.key)
        )
