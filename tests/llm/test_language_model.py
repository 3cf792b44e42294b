import math
import mmap
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeconform.llm import elias_fano, jobs, jobs_sql, language_model, vocabulary
from lakeconform.llm.arrays import (
    lengths_to_offsets,
    compress_ints,
    unpack,
    encode_varints,
    decode_varints,
)
from lakeconform.llm.language_model import (
    Smoothing,
    score_texts,
    score_with_model,
    write_model,
)
from lakeconform.llm.trie import Trie, serialize_trie
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tests.support import assert_tables_equal, rows, run_sql

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5_000) | st.integers(0, 2**55), max_size=300
)


@given(NUMBERS, NUMBERS)
@settings(deadline=None, database=None)
def test_elias_fano_indexing_and_search_match_sorted_array(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    sequence = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    position, is_equal = sequence.successor(targets)
    assert position.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@given(st.lists(NUMBERS, max_size=4))
@settings(deadline=None, database=None)
def test_integer_encodings_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets([*map(len, lists)])
    assert unpack(compress_ints(values)).tolist() == values.tolist()
    assert all(
        map(
            np.array_equal,
            decode_varints(encode_varints(values, offsets)),
            (values, offsets),
        )
    )


def test_memory_mapped_trie_is_compact_and_matches_dict_lookup(tmp_path):
    rng = np.random.default_rng(0)
    trigrams, queries = (
        np.unique(rng.zipf(1.3, (30_000, 3)) % 5_000, axis=0) for _ in range(2)
    )
    bigrams = np.unique(trigrams[:, :2], axis=0)
    bigram_values, trigram_values = (
        10 ** rng.uniform(-6, 0, len(ngrams)) for ngrams in (bigrams, trigrams)
    )
    size = (tmp_path / "trie").write_bytes(
        serialize_trie(trigrams.T, [[bigram_values], [trigram_values]])
    )
    assert size < 5 * len(trigrams)

    with (tmp_path / "trie").open("rb") as file:
        (bigram_results,), (trigram_results,) = Trie(
            mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        ).values(queries.T)
    for ngrams, values, actual in (
        (bigrams, bigram_values, bigram_results),
        (trigrams, trigram_values, trigram_results),
    ):
        lookup = dict(zip(map(tuple, ngrams), values, strict=True))
        np.testing.assert_allclose(
            actual,
            [lookup.get(tuple(query[: ngrams.shape[1]]), 0) for query in queries],
            rtol=0.05,
        )


def brute_force_scores(docs, train_ids):
    padded_tokens = {
        doc_id: [
            "<",
            "<",
            *re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()),
            ">",
        ]
        for doc_id, text in docs
    }
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (padded_tokens[doc_id] for doc_id in train_ids):
        for end in range(3, len(tokens) + 1):
            for order in (1, 2, 3):
                ngram_counts[*tokens[end - order : end]] += 1
                context_counts[*tokens[end - order : end - 1]] += 1
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    backoff = Smoothing.of(
        vocabulary.WordCounts(
            lengths_to_offsets([1] * len(unigram_counts)), np.array(unigram_counts)
        )
    ).backoff

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = context_counts[ngram[:-1]]
        weight = float(backoff(np.array(context_count)))
        return (1 - weight) * ngram_counts[ngram] / max(
            context_count, 1
        ) + weight * probability(ngram[1:])

    def log_likelihood(tokens, order):
        return sum(
            math.log10(probability(tuple(tokens[end - order : end])))
            for end in range(3, len(tokens) + 1)
        )

    def count_tokens(tokens):
        return (
            len(tokens),
            sum(ngram_counts[token,] > 0 for token in tokens),
            sum(unigram_counts),
        )

    return {
        doc_id: (
            *count_tokens(tokens[2:]),
            log_likelihood(tokens, 1),
            log_likelihood(tokens, 3),
        )
        for doc_id, tokens in padded_tokens.items()
    }


def make_corpus():
    """Build the test corpus. Documents whose ID is not divisible by 4 form the training set."""
    skewed_texts = [
        " ".join(f"Of the {word}" for word in prose(seed, 30).split())
        for seed in range(30)
    ]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(seed % 50, 80) for seed in range(60)),
                *skewed_texts,
            ]
        )
    )
    # A hot context with a single continuation in training, so it is stored in one shard but queried in the others.
    docs += [
        (201, "all rights reserved " * 300),
        (204, " ".join(f"all rights {word}" for word in prose(7, 9).split())),
    ]
    return docs


def assert_matches_brute_force(scored_df, docs):
    actual = collect_by_id(scored_df)
    expected = brute_force_scores(docs, [doc_id for doc_id, _ in docs if doc_id % 4])
    assert actual.keys() == expected.keys()
    for doc_id, (*counts, base_score, score) in expected.items():
        assert [
            actual[doc_id][name] for name in ("n_tokens", "n_known", "train_tokens")
        ] == counts
        assert actual[doc_id]["base_score"] == pytest.approx(base_score)
        assert actual[doc_id]["score"] == pytest.approx(
            score, abs=0.02 + 0.008 * counts[0]
        )


@pytest.mark.parametrize("sharded", [False, True])
def test_scores_match_brute_force_regardless_of_sharding(spark, monkeypatch, sharded):
    if sharded:
        monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 700)
        monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 5_000)
    assert_matches_brute_force(
        score_texts(make_documents_df(spark, make_corpus()), col("doc_id") % 4 != 0),
        make_corpus(),
    )


def test_saved_model_matches_brute_force_with_partitioned_lookups(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 700)
    monkeypatch.setattr(language_model, "QUESTION_BYTES_PER_LANE", 200)
    monkeypatch.setattr(vocabulary, "BLOCK_BYTES", 5_000)
    docs_df = make_documents_df(spark, make_corpus())
    write_model(docs_df.filter("doc_id % 4 != 0"), f"{tmp_path}/model")
    assert_matches_brute_force(
        score_with_model(docs_df, f"{tmp_path}/model"), make_corpus()
    )


def test_saved_empty_model_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    write_model(make_documents_df(spark, []), f"{tmp_path}/model")
    scored_df = score_with_model(
        make_documents_df(spark, [(None, None), (1, "two words"), (1, "two words")]),
        f"{tmp_path}/model",
    )
    assert rows(scored_df) == [(None, 1, 0, 0, 0.0, 0.0), *[(1, 3, 0, 0, 0.0, 0.0)] * 2]
    assert (
        rows(score_with_model(make_documents_df(spark, []), f"{tmp_path}/model")) == []
    )


def test_handles_empty_texts_with_null_and_duplicate_ids(spark):
    scored_df = score_texts(
        make_documents_df(spark, [(None, None), (1, ""), (1, "")]), col("doc_id") > 0
    )
    counts = rows(scored_df, "doc_id", "learned", "n_tokens", "n_known", "train_tokens")
    assert counts == [(None, False, 1, 1, 2), (1, True, 1, 1, 2), (1, True, 1, 1, 2)]


@pytest.mark.parametrize(
    ("docs", "expected"),
    [([], []), ([(1, "two words")], [(1, False, 3, 0, 0, 0.0, 0.0)])],
)
def test_handles_empty_training_set(spark, docs, expected):
    assert (
        rows(score_texts(make_documents_df(spark, docs), learn_from=False)) == expected
    )


def test_job_matches_sql_and_beats_unigram_baseline_on_holdout(spark, medium_dir):
    scored_df = jobs.score_likelihood(spark, medium_dir)
    expected = run_sql(medium_dir, jobs_sql.UNIGRAM_SCORES_SQL)
    assert_tables_equal(
        scored_df.drop("score", "base_score"), expected.drop("base_score")
    )
    np.testing.assert_allclose(
        rows(scored_df, "doc_id", "base_score"),
        rows(expected, "doc_id", "base_score"),
        rtol=1e-10,
    )
    unigram_score, trigram_score = (
        scored_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert unigram_score < trigram_score < 0
