"""Test the skew-aware operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeconform.operators import components, skew
from lakeconform.operators.ranking import first_free_positions, with_position
from lakeconform.operators.sampling import sample_per_group
from lakeconform.operators.sessions import sessionize_with_sums, sessionize
from lakeconform.operators.skew import (
    SALT,
    SLICE,
    SaltPlan,
    salted_join,
    with_key_aggregate,
    with_slice,
)
from lakeconform.operators.temporal import as_of_join, build_resolved_timeline
from lakeconform.runtime import create_local_df
from tests.support import assert_tables_equal, timestamp_at_minute, rows, values

pytestmark = pytest.mark.usefixtures("crowded")


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_key(rng, num_keys=30):
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)


def test_only_hot_keys_are_salted(spark):
    facts_df = create_local_df(
        spark, [(0 if n < 600 else n, n) for n in range(900)], "key int, n int"
    )
    bucket_sizes = Counter(rows(SaltPlan(facts_df, ["key"]).spread(), "key", SALT))
    assert max(bucket_sizes.values()) < 3 * skew.ROWS_PER_LANE
    assert {salt for key, salt in bucket_sizes if key != 0} == {0}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 2)
    facts_df = create_local_df(
        spark,
        [(rng.choice([None, skewed_key(rng, 8)]), n) for n in range(500)],
        "key bigint, n int",
    )
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    assert_tables_equal(
        salted_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_detected_from_sample_and_salted_evenly(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 5_000)
    facts_df = spark.range(150_000).selectExpr("if(id < 50000, -1, id) AS key", "id")
    bucket_sizes = values(
        SaltPlan(facts_df, ["key"]).spread().groupBy("key", SALT).count(), "count"
    )
    assert sum(bucket_sizes) == 150_000
    assert max(bucket_sizes) < 1.2 * skew.ROWS_PER_LANE


def test_slices_are_balanced_and_ordered_for_burst_with_outlier(spark, thin_slices):
    burst_df = spark.range(20_000).selectExpr(
        "0 AS key", "if(id = 0, -1000000000000, id) AS micros"
    )
    slice_ids = [
        slice_id
        for _, slice_id in rows(with_slice(burst_df, "key", "micros"), "micros", SLICE)
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 1_000


def test_key_aggregate_matches_window_aggregate(spark, rng):
    facts_df = create_local_df(
        spark, [(skewed_key(rng, 60), n) for n in range(400)], "key int, n int"
    )
    expected_df = facts_df.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key"))
    )
    assert_tables_equal(
        with_key_aggregate(facts_df, ["key"], "total", F.sum("n")), expected_df
    )


@pytest.mark.parametrize("short", [True, False])
def test_as_of_join_on_overlapping_versions_matches_brute_force(
    spark, rng, thin_slices, short
):
    def random_ts():
        return timestamp_at_minute(
            rng.randrange(60) - rng.choice([0, 0, 0, 30_000_000])
        ) + timedelta(microseconds=rng.randrange(2))

    versions = [
        (skewed_key(rng), random_ts(), rng.choice([None, *[random_ts()] * 5]), n % 7)
        for n in range(240)
    ]
    events = [(n, skewed_key(rng, 33), random_ts()) for n in range(1500)]

    def get_value_as_of(key, time):
        active_versions = [
            v
            for v in versions
            if v[0] == key and v[1] <= time and (v[2] is None or time < v[2])
        ]
        return max(
            active_versions,
            key=lambda version: (version[1], -version[3]),
            default=[None],
        )[-1]

    versions_df = create_local_df(
        spark,
        versions * 2,
        "key int, valid_from timestamp, valid_to timestamp, value int",
    )
    timeline = build_resolved_timeline(versions_df, ["key"], ["value"])
    joined_df = as_of_join(
        create_local_df(spark, events, "n int, key int, time timestamp"),
        timeline,
        ["key"],
        "time",
        keys_are_short=short,
    )
    assert rows(joined_df) == [
        (n, key, time, get_value_as_of(key, time)) for n, key, time in events
    ]


def test_sessions_match_brute_force(spark, rng):
    gap = timedelta(minutes=30)
    events = [
        (
            skewed_key(rng),
            timestamp_at_minute(rng.randrange(300) * 10 + rng.choice([0, 0, 1e-7])),
            n,
        )
        for n in range(450)
    ]
    expected = []
    for key, time, amount in sorted(events):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + amount)
        else:
            expected.append((key, time, time, amount))

    events_df = create_local_df(spark, events, "key int, time timestamp, amount int")
    assert (
        rows(sessionize(events_df, ["key"], "time", gap, F.sum("amount"))) == expected
    )
    assert (
        rows(sessionize_with_sums(events_df, ["key"], "time", gap, "amount"))
        == expected
    )


@pytest.mark.parametrize("edges_per_task", [1, 10_000])
def test_connected_components_of_chains_stars_and_cycles(
    spark, rng, monkeypatch, edges_per_task
):
    nodes = rng.sample(range(-(2**61), 2**61), 100)
    chain = nodes[:40]
    star = nodes[40:90]
    cycle = nodes[90:99]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [*edges[:5], (nodes[99], nodes[99])]

    monkeypatch.setattr(components, "BATCHES_PER_MERGE", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_task)
    try:
        components_df = components.connected_components(
            create_local_df(spark, edges, "node bigint, parent bigint")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert rows(components_df) == sorted(expected)


def test_positions_are_consecutive_by_descending_score(spark, rng):
    scored = [
        (skewed_key(rng, 3), item, rng.choice([1, 1, 1, 2, 50])) for item in range(400)
    ]
    ranked_df = with_position(
        create_local_df(spark, scored, "key int, item int, score int"),
        ["key"],
        "score",
        "item",
    )
    expected = [
        (key, position, score)
        for key in range(3)
        for position, score in enumerate(
            sorted((row[2] for row in scored if row[0] == key), reverse=True), start=1
        )
    ]
    assert rows(ranked_df, "key", "position", "score") == expected


def test_first_free_positions_match_brute_force(spark, rng):
    taken = {
        key: {rng.randrange(1, 25) for _ in range(1 + 3 * key)} for key in range(40)
    }
    taken_df = create_local_df(
        spark,
        [(key, pos) for key in taken for pos in taken[key]],
        "key int, position bigint",
    )
    expected = [
        (key, position, rank)
        for key in taken
        for rank, position in enumerate(
            sorted(set(range(1, 40)) - taken[key])[:4], start=1
        )
    ]
    assert rows(first_free_positions(taken_df, ["key"], 4, "rank")) == expected


def test_sampling_is_uniform_with_duplicate_rows(spark):
    population = ["common"] * 14 + ["twin"] * 2 + ["a", "b", "c", None]
    groups_df = create_local_df(
        spark,
        [(group, text) for group in range(1500) for text in population],
        "g int, text string",
    )
    sample_df = sample_per_group(groups_df, ["g"], 5, seed=0)

    samples = defaultdict(list)
    for group, sample_number, group_size, text in rows(sample_df):
        samples[group].append(text)
        assert (sample_number, group_size) == (len(samples[group]), len(population))
    assert all(
        len(sample) == 5 and Counter(sample) <= Counter(population)
        for sample in samples.values()
    )
    for text, count in Counter(values(sample_df, "text")).items():
        assert count / (1500 * population.count(text)) == pytest.approx(
            5 / 20, abs=0.035
        )

    assert_tables_equal(
        sample_per_group(groups_df.repartition(5), ["g"], 5, seed=0), sample_df
    )
    assert rows(sample_per_group(groups_df, ["g"], 5, seed=1)) != rows(sample_df)
