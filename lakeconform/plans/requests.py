"""Process a queue of load requests with columns ``request_id, feed, snapshot_date, stage, source_dir, ingested_at``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.functions.clocks import resolve_ingestion_time
from lakeconform.functions.parsing import parse_strict_date
from lakeconform.plans.loads import STAGES, Load
from lakeconform.runtime import (
    run_concurrently,
    create_local_df,
    require_utc,
    union_all,
)
from lakeconform.sources.drops import MissingDropError

_RESOLVED_COLUMNS = ("feed", "stage", SNAPSHOT_DATE, "ingested_at")
_OUTCOME_SCHEMA = (
    "request_id bigint, outcome string, bronze_rows bigint, quarantine_rows bigint, silver_rows bigint, "
    "ingested_at timestamp"
)


def validate_requests(
    requests_df: DataFrame, feeds: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Apply defaults and convert times to UTC. Invalid requests get null arguments and their first ``bad_argument``."""
    require_utc(requests_df.sparkSession)
    date_expr = parse_strict_date(SNAPSHOT_DATE)
    resolved_df = requests_df.withColumns(
        {
            "stage": coalesce("stage", lit("all")),
            SNAPSHOT_DATE: expr(date_expr),
            "ingested_at": resolve_ingestion_time("ingested_at", date_expr),
        }
    )
    bad_argument = (
        when(isnull("feed") | ~col("feed").isin(*feeds), "feed")
        .when(~col("stage").isin(*STAGES), "stage")
        .when(isnull("source_dir") & (col("stage") != "silver"), "source_dir")
        .when(isnull(SNAPSHOT_DATE), SNAPSHOT_DATE)
        .when(isnull("ingested_at"), "ingested_at")
    )
    argument_columns = [
        when(isnull("bad_argument"), col(name)).alias(name)
        for name in _RESOLVED_COLUMNS
    ]
    return resolved_df.withColumn("bad_argument", bad_argument).select(
        "request_id", *argument_columns, "bad_argument", *passthrough_columns
    )


def run_requests(
    requests_df: DataFrame,
    loads: Sequence[Load],
    source_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Execute each feed's requests in ``request_id`` order and return the outcome of every request.

    A request is ``refused`` if an argument is invalid and ``failed`` if its drop is missing; neither modifies data or
    stops the queue. A ``done`` request reports the feed's stored state immediately after it ran. Feeds are
    independent, so their queues run concurrently. ``source_overrides`` replaces ``source_dir`` for feeds whose drops
    have moved.
    """
    spark = requests_df.sparkSession
    validated_df = validate_requests(
        requests_df, [load.table.name for load in loads], "source_dir"
    )

    def process_queue(load: Load) -> list[tuple]:
        # Collect the timestamp as a string, because a Python datetime would be converted to the local time zone.
        queue_df = validated_df.filter(col("feed") == load.table.name).select(
            "request_id",
            "stage",
            "source_dir",
            SNAPSHOT_DATE,
            col("ingested_at").cast("string"),
        )
        source = (source_overrides or {}).get(load.table.name)
        ordered_requests = queue_df.orderBy("request_id").toLocalIterator()
        return [
            _execute_request(load, source or request.source_dir, request)
            for request in ordered_requests
        ]

    outcomes = run_concurrently(
        spark, *(partial(process_queue, load) for load in loads)
    )
    refused_df = validated_df.filter(isnotnull("bad_argument")).select(
        "request_id", lit("refused").alias("outcome")
    )
    return union_all(
        [create_local_df(spark, chain(*outcomes), _OUTCOME_SCHEMA), refused_df]
    )


def _execute_request(load: Load, source: str | None, request: Row) -> tuple:
    day = request.snapshot_date
    try:
        load.run(
            source,
            [day],
            stage=request.stage,
            ingested_at=request.ingested_at,
            replay=True,
        )
    except MissingDropError:
        return request.request_id, "failed", None, None, None, None
    layer_dfs = [
        load.bronze.read([day]).select("ingested_at"),
        load.quarantine.read([day] if day in load.quarantine.dates() else []).select(
            lit(1).alias("rejected")
        ),
        load.silver.read().select(lit(1).alias("conformed")),
    ]
    metrics_df = union_all(layer_dfs).agg(
        count("ingested_at"),
        count("rejected"),
        count("conformed"),
        unix_micros(F.max("ingested_at")),
    )
    return request.request_id, "done", *metrics_df.first()
