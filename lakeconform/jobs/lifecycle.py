"""Warehouse lifecycle jobs: history migration, schema evolution, account erasure and extract rollback."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when

from lakeconform.declarations import SNAPSHOT_DATE, Field
from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs.inputs import Dates, Inputs, resolve_output_root
from lakeconform.plans.corrections import erase_accounts, withdraw_extract
from lakeconform.plans.loads import LAYERS, DimensionLoad, EventLoad, Load
from lakeconform.reports.users import diff_versions
from lakeconform.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    union_all,
)

APP_BUILD = Field("app_build", "string", required=False)


def take_over_user_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Migrate a plain Parquet history in place and report what an external reader sees after each daily load.

    ``stored_versions`` counts rows across all copies, including staged ones, to show that only one copy is retained.
    """
    inputs = Inputs(spark, data_dir)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    inputs.user_versions().write.parquet(load.silver.path, "ignore")
    report_rows = []
    for day in inputs.landed_dates(USERS):
        load.conform([day], inputs.bronze(USERS))
        history_df = spark.read.parquet(load.silver.path)
        stats = history_df.agg(
            count("*"), count_if("is_current"), unix_micros(F.max("valid_from"))
        ).first()
        report_rows.append(
            (
                day,
                *stats,
                spark.read.schema(history_df.schema)
                .parquet(*load.silver.copies())
                .count(),
            )
        )
    stats_schema = "versions bigint, current_rows bigint, latest_valid_from timestamp, stored_versions bigint"
    return create_local_df(spark, report_rows, f"{SNAPSHOT_DATE} date, {stats_schema}")


def evolve_declaration(
    spark: SparkSession, data_dir: str, out: str | None = None, field: Field = APP_BUILD
) -> DataFrame:
    """Add an optional ``field`` to the plays schema before loading the latest drop, and return all of Silver.

    The field is null for previously landed dates. This includes the replayed earliest date, as its Bronze lacks it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    source_dir, dates = inputs.waiting_drops(PLAYS)
    original_load = EventLoad(spark, PLAYS, warehouse)
    _write_bronze_and_conform(inputs, original_load)
    original_load.run(source_dir, dates[:-1])

    evolved_load = EventLoad(spark, PLAYS.with_field(field), warehouse)
    evolved_load.run(source_dir, dates[-1:])
    evolved_load.conform(evolved_load.bronze.dates()[:1])
    return evolved_load.silver.read()


def erase_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply erasure requests to all layers of both feeds, and show that later loads exclude the erased accounts.

    Returns counts per layer and date for three phases: ``before``, ``erased`` and ``loaded`` (after pending drops).
    """
    inputs = Inputs(spark, data_dir)
    warehouse = resolve_output_root(spark, out)
    loads = (
        EventLoad(spark, PLAYS, warehouse),
        DimensionLoad(
            spark, USERS, warehouse, inherited_history=inputs.path("user_versions")
        ),
    )
    requests_df = inputs.table("erasure_requests")
    erasure_ids_df = requests_df.select(
        col("user_id").alias("account"), lit(True).alias("requested")
    ).distinct()

    def read_layer_accounts(load: Load, layer: str) -> DataFrame:
        df = getattr(load, layer).read()
        label_cols = [lit(load.table.name).alias("feed"), lit(layer).alias("layer")]
        return df.select(
            *label_cols,
            *{SNAPSHOT_DATE} & {*df.columns},
            load.account_of(df).alias("account"),
        )

    def compute_layer_counts(phase: str) -> DataFrame:
        accounts_df = union_all(
            read_layer_accounts(load, layer) for load in loads for layer in LAYERS
        )
        account_counts_df = (
            accounts_df.groupBy(*accounts_df.columns)
            .count()
            .join(erasure_ids_df, "account", "left")
        )
        layer_counts_df = account_counts_df.groupBy(
            lit(phase).alias("phase"), "feed", "layer", SNAPSHOT_DATE
        ).agg(
            F.sum("count").alias("row_count"),
            count("account").alias("accounts"),
            F.sum(when(col("requested"), col("count")).otherwise(0)).alias(
                "requested_rows"
            ),
        )
        return materialize(layer_counts_df, "census")

    def load_new_dates(load: Load) -> None:
        source_dir, dates = inputs.waiting_drops(load.table)
        load.run(source_dir, list({*dates} - {*load.bronze.dates()}))

    run_concurrently(
        spark, *(partial(_write_bronze_and_conform, inputs, load) for load in loads)
    )
    pre_erasure_df = compute_layer_counts("before")
    erase_accounts(loads, requests_df)
    post_erasure_df = compute_layer_counts("erased")
    run_concurrently(spark, *(partial(load_new_dates, load) for load in loads))
    return union_all([pre_erasure_df, post_erasure_df, compute_layer_counts("loaded")])


def withdraw_user_extract(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Roll back incorrectly loaded user extracts in every layer and return the affected history versions.

    ``dates`` defaults to the second-latest extract. Each version is marked ``removed``, ``added`` or ``changed``.
    """
    inputs = Inputs(spark, data_dir)
    load = DimensionLoad(spark, USERS, resolve_output_root(spark, out))
    _write_bronze_and_conform(inputs, load)
    pre_rollback_df = materialize(load.silver.read(), "history")
    for day in dates or load.bronze.dates()[-2:][:1]:
        withdraw_extract(load, day)
    return diff_versions(pre_rollback_df, load.silver.read(), USERS)


def _write_bronze_and_conform(inputs: Inputs, load: Load) -> None:
    dates = inputs.landed_dates(load.table)
    load.bronze.replace(load.admitted(inputs.bronze(load.table)), dates)
    load.conform(dates)
