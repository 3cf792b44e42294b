import numpy as np
import pyarrow as pa
import pytest

from lakeconform.llm import retrieval, segments
from lakeconform.llm.arrays import lengths_to_offsets
from lakeconform.llm.batches import select_texts
from lakeconform.llm.words import TokenizedTexts
from lakeconform.runtime import create_local_df
from tests.llm.corpus import make_documents_df, prose
from tests.support import calls_to

TERMS, TEXTS = 300, 9_000


@pytest.fixture(scope="module")
def weights():
    """Return a term-by-text weight matrix, ordered from rare to common terms. The first 700 texts are duplicates."""
    rng = np.random.default_rng(0)
    term_probs = np.geomspace(0.0002, 1, TERMS)[:, None]
    matrix = (
        (rng.random((TERMS, TEXTS)) < term_probs)
        * np.log1p(1 / term_probs)
        * (0.5 + rng.random((TERMS, TEXTS)))
    )
    matrix[:, :700] = matrix[:, :1]
    return matrix.astype(np.float32)


def segments_of(weights):
    def build_postings(text_ids):
        term_ids, local_ids = weights[:, text_ids].nonzero()
        counts = np.bincount(term_ids, minlength=TERMS)
        return segments.Postings(
            text_ids,
            np.arange(TERMS),
            counts,
            local_ids,
            weights[term_ids, text_ids[local_ids]],
        )

    return segments.build_segments(
        map(build_postings, np.split(np.random.default_rng(1).permutation(TEXTS), 6)),
        TERMS,
    )


@pytest.mark.parametrize("segment_bytes", [1, 1 << 30])
@pytest.mark.parametrize("knows_floors", [False, True])
def test_top_k_texts_and_scores_match_brute_force(
    weights, monkeypatch, segment_bytes, knows_floors
):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", segment_bytes)
    rng = np.random.default_rng(2)
    shuffled = [rng.permutation(TERMS)[:size] for size in range(49)]
    queries = [*shuffled, *map(np.sort, shuffled), *[np.flatnonzero(weights[:, 0])] * 4]
    top_k = np.resize([1, 16, 128, 3_000], len(queries))
    expected = []
    min_scores = np.full(len(queries), segments.MIN_SCORE, np.float32)
    for i, query in enumerate(queries):
        scores = sum(weights[query], np.zeros(TEXTS, np.float32))
        top_ids = np.argsort(-scores, stable=True)[
            : min(top_k[i], np.count_nonzero(scores))
        ]
        expected.append((top_ids.tolist(), scores[top_ids].tolist()))
        if knows_floors and len(top_ids):
            min_scores[i] = scores[top_ids[-1]]

    query_args = (
        np.concatenate(queries),
        lengths_to_offsets([*map(len, queries)]),
        top_k,
        min_scores,
    )
    query_ids, text_ids, hit_scores = map(
        np.concatenate,
        zip(
            *(segment.hits(*query_args) for segment in segments_of(weights)),
            strict=True,
        ),
    )
    order = np.lexsort((text_ids, -hit_scores))
    hits_by_query = [order[query_ids[order] == i][:k] for i, k in enumerate(top_k)]
    assert [
        (text_ids[hits].tolist(), hit_scores[hits].tolist()) for hits in hits_by_query
    ] == expected


def test_query_does_not_scan_postings_of_common_terms(weights):
    (segment,) = segments_of(weights)
    query = np.r_[100:110, TERMS - 10 : TERMS]
    with calls_to(segments.Segment, "_add_postings") as calls:
        segment.hits(
            query, np.array([0, 20]), np.array([16]), np.array([segments.MIN_SCORE])
        )
    assert [term for *_, terms in calls for term in terms] == [*range(100, 110)]


def test_queries_are_processed_in_bounded_batches(weights):
    (segment,) = segments_of(weights)
    query, num_queries = np.arange(TERMS)[::-7], 300
    query_args = np.tile(query, num_queries), lengths_to_offsets(
        [len(query)] * num_queries
    )
    with calls_to(segments.Segment, "_add_postings") as calls:
        query_ids, _, _ = segment.hits(
            *query_args,
            np.full(num_queries, 16),
            np.full(num_queries, segments.MIN_SCORE, np.float32),
        )
    assert (
        np.bincount(query_ids, minlength=num_queries).min() >= 16
        and len(calls) < num_queries / 5
    )
    assert max(np.count_nonzero(weights[terms]) for *_, terms in calls) < 1 << 20


def test_statistics_from_shards_match_statistics_from_texts(spark):
    texts = ["", *(prose(seed, 10 + seed) for seed in range(30))]
    shards = [
        retrieval.build_index_columns(TokenizedTexts.of(pa.array(batch)))
        for batch in (texts[:1], texts[1:20], texts[20:])
    ]
    index_rows = [
        (shard_id, *(column[0] for column in shard))
        for shard_id, shard in enumerate(shards)
    ]
    actual = retrieval.CorpusStatistics.of_shards(
        create_local_df(spark, index_rows, f"shard int, {retrieval.INDEX_SCHEMA}")
    )
    expected = retrieval.CorpusStatistics.of(
        select_texts(make_documents_df(spark, enumerate(texts)))
    )
    assert actual.mean_length == expected.mean_length
    assert np.array_equal(actual.rarity, expected.rarity) and np.array_equal(
        actual.is_shared, expected.is_shared
    )
