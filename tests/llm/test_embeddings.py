from itertools import product

import numpy as np
import pytest

from lakeconform.llm import embeddings
from lakeconform.llm.product_code import CapFilters, ProductCode, assign_caps, unit
from lakeconform.runtime import create_local_df
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import rows


def make_embeddings_df(spark, records):
    return with_clashing_columns(
        create_local_df(
            spark, records, "vec_id bigint, embedding array<double>, label int"
        )
    )


def make_vectors_at_cosine(rng, anchors, cosine):
    noise = rng.normal(size=anchors.shape)
    return cosine * anchors + np.sqrt(1 - cosine**2) * unit(
        noise - anchors * (anchors * noise).sum(1, keepdims=True)
    )


def test_list_decoding_returns_exactly_the_directions_meeting_threshold():
    code = ProductCode.random(dimension=48, size=12, height=0.3, seed=3)
    probes = unit(np.random.default_rng(0).normal(size=(50, 48)))
    directions = np.array([sum(codewords) for codewords in product(*code.codewords)])
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    expected = np.argwhere(probes @ directions.T >= 0.3).tolist()
    assert len(expected) > 500
    assert sorted(np.column_stack(code.decode(probes)).tolist()) == expected


@pytest.mark.parametrize(("dimension", "count"), [(3, 100), (64, 5_000), (256, 10**8)])
def test_pairs_at_similarity_threshold_share_a_cap(dimension, count):
    rng = np.random.default_rng(7)
    anchors = unit(rng.normal(size=(1_000, dimension)))
    codes = CapFilters.tuned(dimension, count, 0.93, 0.999).codes()
    anchor_caps, neighbour_caps = (
        set(zip(*assign_caps(vectors, codes), strict=True))
        for vectors in (anchors, make_vectors_at_cosine(rng, anchors, 0.93))
    )
    assert len({row for row, _ in anchor_caps & neighbour_caps}) >= 990


@pytest.mark.parametrize("block", [1_024, 16])
def test_link_counts_and_components_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "VECTORS_PER_BLOCK", block)
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(60, 64)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(centres[:1], 120, 0), rng.uniform(0.94, 0.999, (120, 1))
    )
    neighbours = make_vectors_at_cosine(rng, centres, rng.uniform(0.9, 0.97, (60, 1)))
    points = np.vstack(
        [centres, neighbours, dense_cluster, dense_cluster[:20], 3 * dense_cluster[:5]]
    )
    labels = rng.integers(4, size=len(points)) // 3
    adjacency = (
        (unit(points) @ unit(points).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    components = connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in range(len(points))
    ]

    embeddings_df = make_embeddings_df(
        spark, zip(range(len(points)), points.tolist(), labels.tolist(), strict=True)
    )
    assert (
        rows(embeddings.find_near_duplicate_vectors(embeddings_df, recall=0.99999))
        == expected
    )


def test_edge_case_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    records = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    records += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    records += [(20, [1e300, 0.0], 1), (21, [1.0, 0.0], 1), (21, [1.0, 0.0], 1)]
    singletons = [(i, 0, i, True) for i in range(15)]
    actual = rows(
        embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, records))
    )
    assert actual == [
        (None, 0, None, False),
        *singletons,
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
    ]


def test_salting_exact_duplicates_returns_one_row_per_input(spark, crowded):
    embeddings_df = make_embeddings_df(
        spark, [*((i, [1.0, 2.0], 1) for i in range(60)), (60, [2.0, -1.0], 1)]
    )
    expected = [*((i, 59, 0, i == 0) for i in range(60)), (60, 0, 60, True)]
    assert rows(embeddings.find_near_duplicate_vectors(embeddings_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(embeddings.find_near_duplicate_vectors(make_embeddings_df(spark, [])))
        == []
    )
