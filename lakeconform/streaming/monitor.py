"""Monitor reject rates per source file for streaming feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from lakeconform.declarations import REJECT_REASON, SNAPSHOT_DATE, Table
from lakeconform.functions.aggregates import sum_where
from lakeconform.operators.validation import validate
from lakeconform.sources.upserts import create_totals_table
from lakeconform.streaming.sink import TableSink


def get_validation_results(bronze_df: DataFrame, table: Table) -> DataFrame:
    """Return each record's feed, snapshot date, source file and reject reason. Results can be unioned across feeds."""
    return validate(bronze_df, table).select(
        lit(table.name).alias("feed"), SNAPSHOT_DATE, "source_file", REJECT_REASON
    )


class RejectMonitor(TableSink):
    """Sink that counts the rows of a ``get_validation_results`` stream by source file and reject reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        key_schema = f"feed string, {SNAPSHOT_DATE} date, source_file string, {REJECT_REASON} string"
        self._counts = create_totals_table(
            spark, f"{path}/counts", key_schema, ["records"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df.withColumn("records", lit(1)), batch_id)

    def read(self) -> DataFrame:
        """Return the row count, rejected row count, reject rate and most frequent reject reason for each file."""
        is_rejected = isnotnull(REJECT_REASON)
        row_count = F.sum("records")
        rejected_count = sum_where(is_rejected, "records")
        most_frequent = F.min(when(is_rejected, struct(-col("records"), REJECT_REASON)))
        return (
            self._counts.read()
            .groupBy("feed", SNAPSHOT_DATE, "source_file")
            .agg(
                row_count.alias("row_count"),
                rejected_count.alias("rejected_rows"),
                (rejected_count / row_count).alias("reject_rate"),
                most_frequent[REJECT_REASON].alias("top_reason"),
            )
        )
