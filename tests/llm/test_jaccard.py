import random
import re
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from lakeconform.llm import jaccard, jobs
from lakeconform.llm.count_tree import CountTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_documents_df,
    mutate_text,
    prose,
)
from tests.support import rows


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(docs, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    components = connected_components(shingle_sets, edges)
    degrees = Counter(chain(*edges))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id, _ in docs
    )


def make_borderline_corpus():
    """Build edit chains, dense clusters and shared passages with similarities above and below the threshold."""
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\ttwo ",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a a",
        prose(1, 20_000),
    ]
    texts.append(mutate_text(texts[-1], 100, 0))
    texts += [prose(2, num_words) for num_words in (1_200, 1_500, 1_600, 2_900, 3_200)]
    for seed in range(3):
        base_text = prose(seed + 10, 120)
        texts += [mutate_text(base_text, i % 5, i) for i in range(30)]
    for step in range(15):
        texts.append(mutate_text(texts[-1], 1, 100 + step))
    texts += [f"{prose(50, 70)} {prose(seed, seed % 20)}" for seed in range(200, 240)]
    return list(
        zip(random.Random(0).sample(range(-50, 1_000), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, None), (5, 80, 6)])
def test_link_counts_and_components_match_brute_force_across_block_sizes(
    spark, monkeypatch, width, percent, block
):
    if block:
        monkeypatch.setattr(jaccard, "POINTS_PER_BLOCK", block)
        monkeypatch.setattr(jaccard, "TEXTS_PER_BLOCK", block)
    docs = make_borderline_corpus()
    expected = brute_force_jaccard(docs, width, percent)
    assert 20 < len({component for *_, component, _ in expected}) < len(docs) - 50
    assert (
        rows(
            jaccard.jaccard_join(
                make_documents_df(spark, docs), width, percent, count_links=True
            )
        )
        == expected
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    def make_numeric_text(num_words):
        return " ".join(map(str, range(num_words)))

    docs = [
        (5, make_numeric_text(20)),
        (5, make_numeric_text(20)),
        (3, make_numeric_text(17)),
        (4, make_numeric_text(14)),
        (None, make_numeric_text(20)),
    ]
    actual = rows(
        jaccard.jaccard_join(
            make_documents_df(spark, docs),
            shingle_words=1,
            percent=85,
            count_links=True,
        )
    )
    assert actual == [
        (None, 20, None, 0),
        (3, 17, 3, 2),
        (4, 14, 4, 0),
        (5, 20, 3, 2),
        (5, 20, 3, 2),
    ]


def test_salting_exact_duplicates_returns_one_row_per_input(spark, crowded):
    docs = [(i, [prose(0), None, prose(i)][i % 3]) for i in range(180)]
    assert rows(jaccard.jaccard_join(make_documents_df(spark, docs))) == [
        row[:3] for row in brute_force_jaccard(docs, 5, 80)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard.jaccard_join(make_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, small_dir):
    docs = rows(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text")
    assert rows(jobs.group_similar_documents(spark, small_dir)) == [
        row[:3] for row in brute_force_jaccard(docs, 4, 85)
    ]


@pytest.mark.parametrize("points", [1, 2, 8, 9, 700])
def test_count_tree_candidates_are_exactly_the_pairs_meeting_weighted_jaccard_threshold(
    points,
):
    rng = np.random.default_rng(points)
    counts = (
        rng.poisson(3, (40, 32))[rng.integers(40, size=points)]
        + rng.poisson(0.3, (points, 32))
    ).astype(np.uint8)
    candidate_pairs = set()

    def record_and_reject(left, right):
        candidate_pairs.update(
            map(frozenset, zip(left.tolist(), right.tolist(), strict=True))
        )
        return np.zeros(len(left), bool)

    CountTree(counts).connect(85, np.arange(points), record_and_reject)
    meets_threshold = 100 * np.minimum(counts[:, None], counts).sum(
        2
    ) >= 85 * np.maximum(counts[:, None], counts).sum(2)
    assert candidate_pairs == set(
        map(frozenset, np.argwhere(np.triu(meets_threshold, 1)).tolist())
    )
