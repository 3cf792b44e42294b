"""Test that estimates stay within their error bounds, on the sample tables and inputs too large for exact sketches."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lakeconform.feeds import PLAYS
from lakeconform.jobs import estimates
from lakeconform.jobs.inputs import Inputs
from lakeconform.jobs.loading_sql import QUARANTINED_PLAYS
from lakeconform.operators import fingerprints
from lakeconform.reports import sketches
from lakeconform.reports.listening import active_users
from lakeconform.sources.dated import (
    DatedTable,
    get_snapshot_dates,
    filter_by_snapshot_dates,
)
from tests.support import get_parquet_mtimes, rows, values

KEY_FIELDS = ["user_id", "content_id", "device_id"]


@pytest.fixture(scope="module")
def many_plays(spark):
    return spark.range(0, 150_000, numPartitions=6).selectExpr(
        "date_add(DATE '2025-06-01', int(id % 3)) AS snapshot_date",
        "date_add(DATE '2025-06-01', int(id % 5) * 2) AS event_date",
        "if(id % 100 = 0, -5, pmod(xxhash64(id), 60000)) AS user_id",
        "int(if(id % 201 = 0, -5, id)) AS content_id",
        "int(log2(id + 1)) AS device_id",
        "timestamp_micros(0) AS played_at",
        "timestamp_micros(xxhash64(id) % 60000000000000000) AS created_at",
    )


def check_listeners(estimated_df, silver_df):
    exact = rows(active_users(silver_df), "event_date", "daily_users", "weekly_users")
    assert rows(estimated_df) == [
        (day, *(pytest.approx(n, rel=0.05, abs=2) for n in counts))
        for day, *counts in exact
    ]


def check_quantiles(estimated_df, silver_df):
    delays = rows(
        silver_df.selectExpr(
            "snapshot_date", "unix_micros(created_at) - unix_micros(played_at)"
        )
    )
    by_day = {
        day: [delay for row_day, delay in delays if row_day == day]
        for day in dict(delays)
    }
    actual = rows(estimated_df)
    assert [row[:3] for row in actual] == [
        (day, p, len(by_day[day])) for day in by_day for p in (50, 90, 95, 99)
    ]
    for day, percentile, play_count, delay in actual:
        assert delay in by_day[day]
        assert (
            bisect_right(by_day[day], delay) >= (percentile / 100 - 0.002) * play_count
        )
        assert (
            bisect_left(by_day[day], delay) <= (percentile / 100 + 0.002) * play_count
        )


def check_hot_keys(estimated_df, valid_df):
    total = valid_df.count()
    exact = Counter(
        (field, value)
        for field in KEY_FIELDS
        for value in values(valid_df.select(field), field)
    )
    actual = {
        (field, value): (estimate, rows_seen)
        for field, value, estimate, rows_seen in rows(estimated_df)
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, rows_seen) in actual.items():
        assert exact[key] >= 0.005 * total
        assert (estimate, rows_seen) == (
            pytest.approx(exact[key], abs=0.002 * total),
            total,
        )


def check_screen(screened_df):
    first_seen = {}
    false_positives = 0
    non_duplicates = 0
    flags = rows(screened_df, "snapshot_date", "play_id", "maybe_seen")
    for day, play_id, flagged in flags:
        if first_seen.setdefault(play_id, day) < day:
            assert flagged is True
        elif day == flags[0][0]:
            assert flagged is False
        else:
            false_positives = false_positives + flagged
            non_duplicates = non_duplicates + 1
    assert false_positives <= max(5, 0.01 * non_duplicates)


def test_listener_estimates(spark, odd_dir, many_plays):
    check_listeners(
        estimates.approx_distinct_listeners(spark, odd_dir),
        Inputs(spark, odd_dir).silver_plays(),
    )
    check_listeners(
        sketches.estimate_listeners(sketches.build_listener_sketches(many_plays)),
        many_plays,
    )


def test_delay_quantiles(spark, odd_dir, many_plays):
    check_quantiles(
        estimates.approx_delay_quantiles(spark, odd_dir),
        Inputs(spark, odd_dir).silver_plays(),
    )
    check_quantiles(sketches.estimate_delay_quantiles(many_plays), many_plays)


def test_hot_keys(spark, odd_dir, many_plays):
    check_hot_keys(
        estimates.approx_hot_keys(spark, odd_dir), Inputs(spark, odd_dir).valid(PLAYS)
    )
    check_hot_keys(sketches.find_hot_keys(many_plays, KEY_FIELDS), many_plays)


def test_redelivery_screen_covers_all_silver_rows(spark, odd_dir):
    screened_df = estimates.approx_redelivery_screen(spark, odd_dir)
    key_cols = ["snapshot_date", "play_id"]
    assert rows(screened_df, *key_cols) == rows(
        Inputs(spark, odd_dir).silver_plays(), *key_cols
    )
    check_screen(screened_df)


def test_key_summaries_of_growing_feed_stay_compact_with_few_probes_and_no_false_negatives(
    spark, tmp_path
):
    date_expr = "date_add(DATE '2025-06-01', int(4 * log2(id + 1))) AS snapshot_date"
    ids_df = spark.range(150_000).selectExpr(
        date_expr, "xxhash64(id % 140000) AS play_id"
    )
    summaries = DatedTable(
        spark,
        str(tmp_path),
        fingerprints.KEY_SUMMARY_SCHEMA,
        **fingerprints.KEY_SUMMARY_OPTIONS,
    )
    dates = get_snapshot_dates(ids_df)
    for start, end in ((0, 40), (40, len(dates))):
        total = filter_by_snapshot_dates(ids_df, dates[:end]).count()
        summaries.replace(
            fingerprints.summarise_keys(ids_df, ["play_id"], total, 0.005),
            dates[start:end],
        )
    assert sum(map(os.path.getsize, get_parquet_mtimes(tmp_path))) < 3 * ids_df.count()
    assert len(dates) > 60 and summaries.read().select("bits").distinct().count() == 2
    check_screen(
        fingerprints.flag_possible_duplicates(
            ids_df, summaries.read(), ["play_id"], "maybe_seen"
        )
    )
