"""Approximate aggregation and machine learning jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeconform.declarations import SNAPSHOT_DATE
from lakeconform.feeds import PLAYS, USERS
from lakeconform.functions.clocks import start_of_day_utc
from lakeconform.jobs.inputs import (
    Dates,
    Inputs,
    resolve_output_root,
    union_feed_reports,
)
from lakeconform.models.anomalies import detect_distribution_drift
from lakeconform.models.completeness import estimate_expected_plays
from lakeconform.models.plan_change import (
    build_plan_change_examples,
    with_change_probability,
)
from lakeconform.models.recommendations import recommend
from lakeconform.models.segments import day_part_shares, with_segment
from lakeconform.operators import fingerprints
from lakeconform.plans.loads import layer_path
from lakeconform.reports import sketches
from lakeconform.runtime import materialize
from lakeconform.sources.dated import DatedTable, filter_by_snapshot_dates


def approx_distinct_listeners(
    spark: SparkSession, data_dir: str, out: str | None = None, dates: Dates = None
) -> DataFrame:
    """Write a listener sketch per snapshot date and event date, then estimate daily and weekly distinct listeners.

    Sketches are mergeable, so late-arriving plays update a past week without rescanning that week's data.
    """
    inputs = Inputs(spark, data_dir)
    path = layer_path(resolve_output_root(spark, out), "listener_sketches", PLAYS)
    sketch_table = DatedTable(spark, path, sketches.LISTENER_SKETCH_SCHEMA)
    sketch_table.replace(
        sketches.build_listener_sketches(inputs.silver_plays()),
        inputs.landed_dates(PLAYS, dates),
    )
    return sketches.estimate_listeners(sketch_table.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between a play and its recording at the source, per snapshot date.

    Returns p50, p90, p95 and p99 in microseconds, which indicate how late data is expected to arrive.
    """
    return sketches.estimate_delay_quantiles(Inputs(spark, data_dir).silver_plays())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user, content and device IDs that each appear in at least 1% of valid play records.

    Keys just below the threshold may be included. Hot keys are often bots or default values, and cause join skew.
    """
    return sketches.find_hot_keys(
        Inputs(spark, data_dir).valid(PLAYS), ["user_id", "content_id", "device_id"]
    )


def approx_redelivery_screen(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    dates: Dates = None,
    false_alarm_rate: float = 0.005,
) -> DataFrame:
    """Write compact fingerprints of each drop's play IDs and flag possible duplicates of plays in earlier drops.

    There are no false negatives, so only flagged plays need an exact lookup.
    """
    inputs = Inputs(spark, data_dir)
    dates = inputs.landed_dates(PLAYS, dates)
    ids_df = materialize(
        filter_by_snapshot_dates(inputs.valid(PLAYS), dates)
        .select(SNAPSHOT_DATE, *PLAYS.key)
        .distinct(),
        "play-ids",
    )
    path = layer_path(resolve_output_root(spark, out), "id_summaries", PLAYS)
    summary_table = DatedTable(
        spark, path, fingerprints.KEY_SUMMARY_SCHEMA, **fingerprints.KEY_SUMMARY_OPTIONS
    )
    total_keys = (
        ids_df.count()
        + summary_table.read([*{*summary_table.dates()} - {*dates}]).count()
    )
    summary_table.replace(
        fingerprints.summarise_keys(ids_df, PLAYS.key, total_keys, false_alarm_rate),
        dates,
    )
    return fingerprints.flag_possible_duplicates(
        ids_df, summary_table.read(), PLAYS.key, "maybe_seen"
    )


def forecast_late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the play count that each recent event date will reach after three days.

    Recent dates are undercounted because offline plays arrive late. The forecast separates this from a real decline.
    """
    inputs = Inputs(spark, data_dir)
    return estimate_expected_plays(inputs.valid(PLAYS), *inputs.landed_span(PLAYS))


def predict_plan_change(
    spark: SparkSession, data_dir: str, observed_days: int = 5
) -> DataFrame:
    """Predict each user's plan change probability as of a cutoff ``observed_days`` after the first extract.

    Uses logistic regression on play and version counts up to the cutoff. ``changed`` is the actual outcome after it.
    """
    inputs = Inputs(spark, data_dir)
    first_date, _ = inputs.landed_span(USERS)
    cutoff = first_date and start_of_day_utc(first_date) + timedelta(days=observed_days)
    return with_change_probability(
        build_plan_change_examples(inputs.unique_plays(), inputs.user_history(), cutoff)
    )


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they listen.

    The features are each listener's share of plays in the four six-hour periods of the UTC day.
    """
    return with_segment(day_part_shares(Inputs(spark, data_dir).unique_plays()))


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed items per listener using collaborative filtering.

    ``rank`` starts at 1, and ``score`` approximates the share of similar listeners who have played the item.
    """
    return recommend(Inputs(spark, data_dir).unique_plays())


def detect_abnormal_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-feature distribution drift between each drop's valid records and its feed's baseline.

    This catches issues that validation rules miss, such as a unit change, clock skew or a field stuck at its default.
    """
    inputs = Inputs(spark, data_dir)
    return union_feed_reports(
        lambda table: detect_distribution_drift(inputs.valid(table), table)
    )
