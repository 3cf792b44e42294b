import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from lakeconform.feeds import PLAYS, USERS
from lakeconform.jobs import estimates, estimates_sql
from lakeconform.jobs.inputs import Inputs
from lakeconform.models.anomalies import detect_distribution_drift
from lakeconform.models.plan_change import with_change_probability
from lakeconform.models.recommendations import recommend
from lakeconform.models.segments import DAY_PARTS, with_segment
from lakeconform.runtime import create_local_df
from tests.support import DAY_1, assert_tables_equal, rows, run_sql, values

EXAMPLES_SCHEMA = "user_id bigint, plays bigint, versions bigint, changed boolean"


def newton_probabilities(examples):
    _, plays, versions, changed = np.array(examples, dtype=float).T
    features = np.column_stack([np.log1p(plays), np.log(versions), np.ones(len(plays))])
    ridge = np.diag([0.01, 0.01, 0.0])
    weights = np.zeros(3)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - changed) / len(probs) + ridge @ weights
        hessian = (features.T * probs * (1 - probs)) @ features / len(probs) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return probs


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_plan_change_probabilities_match_newton_solver(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored_df = estimates.predict_plan_change(spark, data_dir)
    examples = run_sql(data_dir, estimates_sql.PLAN_CHANGE_EXAMPLES)
    assert_tables_equal(scored_df.drop("probability"), examples)
    assert [row[-1] for row in rows(scored_df)] == pytest.approx(
        newton_probabilities(rows(examples)), abs=1e-7
    )


@pytest.mark.parametrize("changes", [0, 1, 4])
def test_plan_change_probability_equals_base_rate_for_identical_users(spark, changes):
    examples_df = create_local_df(
        spark, [(n, 3, 1, n < changes) for n in range(4)], EXAMPLES_SCHEMA
    )
    assert values(with_change_probability(examples_df), "probability") == pytest.approx(
        [changes / 4] * 4
    )


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_listeners_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segmented_df = estimates.segment_listeners(spark, data_dir)
    assert_tables_equal(
        segmented_df.drop("segment"), run_sql(data_dir, estimates_sql.DAY_PART_SHARES)
    )

    matrix = np.array(rows(segmented_df, *DAY_PARTS, "segment"))
    shares, labels = matrix[:, :4], matrix[:, 4]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


@pytest.mark.parametrize("habits", [1, 3, 4])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, habits):
    listeners = [
        tuple(float(part == min(n, habits - 1)) for part in range(4)) for n in range(50)
    ]
    segmented_df = with_segment(
        create_local_df(
            spark, listeners, ", ".join(f"{part} double" for part in DAY_PARTS)
        )
    )
    assert sorted(row[-1] for row in set(rows(segmented_df))) == list(range(habits))


def group_items_by_user(pairs):
    items_by_user = defaultdict(set)
    for user_id, content_id in pairs:
        items_by_user[user_id].add(content_id)
    return items_by_user


def count_held_out_hits(spark, items_by_user, rng):
    """Hold out one item per user and return the hit counts of the recommender and a top-10 popularity baseline."""
    held_out = {
        user: rng.choice(sorted(items)) for user, items in items_by_user.items()
    }
    training = [
        (user, item)
        for user, items in items_by_user.items()
        for item in items - {held_out[user]}
    ]
    recs_df = recommend(
        create_local_df(spark, training, "user_id bigint, content_id int")
    )
    recs = group_items_by_user(rows(recs_df, "user_id", "content_id"))
    seen = group_items_by_user(training)
    popular = [item for item, _ in Counter(item for _, item in training).most_common()]
    hits = sum(item in recs[user] for user, item in held_out.items())
    baseline_hits = sum(
        item in [x for x in popular if x not in seen[user]][:10]
        for user, item in held_out.items()
    )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline_on_clustered_users(spark):
    rng = random.Random(2)
    weights = [1 / rank for rank in range(1, 41)]
    played = {
        user: {user % 6 * 100 + item for item in rng.choices(range(40), weights, k=14)}
        for user in range(600)
    }
    hits, baseline_hits = count_held_out_hits(spark, played, rng)
    assert hits > 0.45 * len(played)
    assert hits > 2 * baseline_hits


def test_recommends_long_tail_items_from_similar_users(spark):
    rng = random.Random(3)
    mainstream = [
        (user, user % 4 * 100 + item)
        for user in range(400)
        for item in rng.sample(range(100), 30)
    ]
    niche = [
        (1_000 + user, 9_000 + item)
        for user in range(12)
        for item in range(12)
        if item != user
    ]
    recs_df = recommend(
        create_local_df(spark, mainstream + niche, "user_id bigint, content_id int"),
        count=1,
    )
    assert rows(recs_df.filter("user_id >= 1000"), "user_id", "content_id") == [
        (1_000 + n, 9_000 + n) for n in range(12)
    ]


def test_recommendations_beat_popularity_baseline_on_sample_tables(spark, medium_dir):
    items_by_user = group_items_by_user(
        rows(Inputs(spark, medium_dir).unique_plays(), "user_id", "content_id")
    )
    multi_item_users = {
        user: items for user, items in items_by_user.items() if len(items) > 1
    }
    hits, baseline_hits = count_held_out_hits(spark, multi_item_users, random.Random(2))
    assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize(
    ("heard", "expected"),
    [
        ([(1, 5)], []),
        ([(1, 5), (2, 5)], []),
        ([(1, 5), (2, 6)], [(1, 6), (2, 5)]),
        ([(1, 5), (2, 5), (2, 6)], [(1, 6)]),
    ],
)
def test_recommendations_with_insufficient_training_data(spark, heard, expected):
    recs_df = recommend(create_local_df(spark, heard, "user_id bigint, content_id int"))
    assert rows(recs_df, "user_id", "content_id") == expected


def test_recommends_up_to_ten_unplayed_items_per_user(spark, odd_dir, crowded):
    items_by_user = group_items_by_user(
        rows(Inputs(spark, odd_dir).unique_plays(), "user_id", "content_id")
    )
    catalogue = set().union(*items_by_user.values())
    recs = rows(
        estimates.recommend_content(spark, odd_dir),
        "user_id",
        "rank",
        "content_id",
        "score",
    )
    for user_id, items in items_by_user.items():
        user_recs = [rec for rec in recs if rec[0] == user_id]
        assert [rec[1] for rec in user_recs] == list(
            range(1, min(10, len(catalogue - items)) + 1)
        )
        assert len({rec[2] for rec in user_recs} - items) == len(user_recs)
        assert [rec[3] for rec in user_recs] == sorted(
            (rec[3] for rec in user_recs), reverse=True
        )


def get_dates_after_gaps(dates):
    return [day for prev_day, day in pairwise(dates) if (day - prev_day).days > 1]


def test_drift_detection_does_not_flag_normal_drops(spark, odd_dir):
    # All drops in odd_dir share one pool of timestamps, whereas normal event and update times advance with each drop.
    inputs = Inputs(spark, odd_dir)
    day_offset = col("snapshot_date") - lit(DAY_1)
    play_times = {
        name: col(name) + day_offset
        for name in ("played_at", "created_at", "updated_at")
    }
    user_times = {
        "created_at": col("created_at") - timedelta(days=1),
        "updated_at": play_times["updated_at"],
    }
    for table, times in ((PLAYS, play_times), (USERS, user_times)):
        valid_df = inputs.valid(table).withColumns(times)
        assert set(
            values(detect_distribution_drift(valid_df, table), "is_abnormal")
        ) == {False}


def test_drift_flag_is_null_with_only_two_drops(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    valid_df = inputs.valid(PLAYS).filter(
        col("snapshot_date").isin(inputs.landed_dates(PLAYS)[:2])
    )
    assert set(
        rows(detect_distribution_drift(valid_df, PLAYS), "drops", "is_abnormal")
    ) == {(2, None)}


def test_drift_detection_flags_only_age_features_of_drop_after_missed_day(
    spark, medium_dir
):
    (day,) = get_dates_after_gaps(Inputs(spark, medium_dir).landed_dates(PLAYS))
    flagged_df = estimates.detect_abnormal_drops(spark, medium_dir).filter(
        "is_abnormal"
    )
    assert rows(flagged_df, "feed", "snapshot_date", "feature") == [
        ("plays", day, "created_at.age"),
        ("plays", day, "played_at.age"),
    ]


@pytest.mark.parametrize(
    ("table", "field", "fault", "feature"),
    [
        (PLAYS, "ms_played", "int(ms_played / 1000)", "ms_played.magnitude"),
        (PLAYS, "played_at", "played_at + INTERVAL 9 HOURS", "played_at.age"),
        (USERS, "country", "'US'", "country.values"),
    ],
)
def test_drift_detection_flags_valid_but_incorrect_values(
    spark, medium_dir, table, field, fault, feature
):
    inputs = Inputs(spark, medium_dir)
    dates = inputs.landed_dates(table)
    normal_df = inputs.valid(table).filter(
        ~col("snapshot_date").isin(get_dates_after_gaps(dates))
    )
    bad_day = dates[1]
    corrupted_col = when(col("snapshot_date") == bad_day, expr(fault)).otherwise(
        col(field)
    )
    drift_df = detect_distribution_drift(
        normal_df.withColumn(field, corrupted_col), table
    )
    flagged = rows(drift_df.filter("is_abnormal"), "snapshot_date", "feature")
    assert (bad_day, feature) in flagged
    assert all(day == bad_day and name.startswith(field) for day, name in flagged)
