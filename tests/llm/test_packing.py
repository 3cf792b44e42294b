import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeconform.llm import jobs, lanes, packing, tokens
from lakeconform.llm.batches import map_batches, select_texts
from lakeconform.llm.tokens import Encoder
from lakeconform.llm.words import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    prose,
    collect_records,
)
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *"aZé ß\t\n.,'!#$<|>1ſKÅẞŸİ́ \u0085\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
    "The",
]


def tokenizer_file(name=jobs.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[jobs.TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, Encoder(tokenizer.to_str())


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoder_matches_tokenizer_ids(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(
        pa.array(texts), TokenizedTexts.of(pa.array(texts), lower=False)
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_full_encoder_cache_evicts_rare_words_and_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 120)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    for letter in "abcdefghijkl":
        rare_words = " ".join(f"Ré{letter * size}," for size in range(1, 50))
        texts = pa.array([f"{rare_words} everywhere" if letter < "i" else rare_words])
        ids, _ = encoder.encode(texts, TokenizedTexts.of(texts, lower=False))
        assert (
            ids.tolist()
            == tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
        )
    assert "everywhere" in encoder._known.to_pylist() and len(encoder._known) < 120 + 50


def test_tasks_on_same_worker_share_one_encoder(spark):
    get_encoder = tokens.broadcast_encoder(
        spark, Tokenizer.from_file(tokenizer_file()).to_str()
    )

    def count_cache_misses(batches):
        for _ in batches:
            texts = pa.array(["everywhere"])
            initial_cache_size = len(get_encoder()._known)
            get_encoder().encode(texts, TokenizedTexts.of(texts, lower=False))
            yield [os.getpid()], [len(get_encoder()._known) - initial_cache_size]

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    cache_misses = rows(
        map_batches(
            spark.range(num_tasks, numPartitions=num_tasks),
            count_cache_misses,
            "worker int, words int",
        )
    )
    assert (
        sum(count for _, count in cache_misses)
        == len({worker for worker, _ in cache_misses})
        < num_tasks
    )


def assert_gapless(chunks, window):
    """Assert that chunks are contiguous and fit the window, and return each sequence's remaining capacity."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
            and chunk["length"] > 0
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= window
    return [window - size for size in sequence_lengths.values()]


def test_packs_each_token_once_with_at_most_one_partial_sequence_per_shard(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(seed, seed * 3) for seed in range(60))]),
        (None, "no id"),
    ]
    docs_df = make_documents_df(spark, docs)
    packed_df = packing.pack_documents(
        docs_df, tokenizer_file(), end_id=2, window=256, shard_bytes=30_000
    )
    chunks = collect_records(packed_df)
    shards = {chunk["sequence_id"] >> 32 for chunk in chunks}
    assert len(shards) > 1 and sum(
        remaining > 0 for remaining in assert_gapless(chunks, 256)
    ) <= len(shards)

    restored = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["start"] == len(restored[chunk["doc_id"]])
        restored[chunk["doc_id"]] += np.frombuffer(chunk["token_ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in docs
    }
    assert rows(
        packing.pack_documents(docs_df.repartition(3), tokenizer_file(), 2, 256, 30_000)
    ) == rows(packed_df)

    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_records(packing.training_sequences(packed_df, 256))
    }
    assert set(map(len, sequences.values())) == {4 * 256}
    assert all(
        sequences[chunk["sequence_id"]].startswith(
            chunk["token_ids"], 4 * chunk["offset"]
        )
        for chunk in chunks
    )


def test_packs_related_documents_together(spark):
    topics = list(SYLLABLES)
    docs = [(i, prose(i, 30, topics[i % 3])) for i in range(240)]
    packed_df = packing.pack_documents(
        make_documents_df(spark, docs), tokenizer_file(), 2, window=1_024
    )
    seed_id, num_retrieved = None, 0
    for *_, doc_id, relevance in rows(
        packed_df, "sequence_id", "offset", "doc_id", "relevance"
    ):
        seed_id, num_retrieved = (
            (doc_id, num_retrieved)
            if relevance is None
            else (seed_id, num_retrieved + 1)
        )
        assert doc_id % 3 == seed_id % 3
    assert num_retrieved > 0.95 * len(docs)


def bm25_scores(texts):
    """Return the pairwise BM25 score matrix, where row i uses the distinct terms of text i as the query."""
    bags = [Counter(word.strip(".,") for word in text.split()) for text in texts]
    term_freqs = np.array(
        [[bag[term] for bag in bags] for term in set().union(*bags)]
    ).T
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    idf = np.log1p((len(bags) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (term_freqs > 0) @ (
        idf
        * term_freqs
        * 2.2
        / (term_freqs + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    ).T


def test_seed_document_retrieves_best_neighbour_across_shards(spark):
    texts = [f"{prose(i % 150, 25)} {prose(1_000 + i, 5)}" for i in range(300)]
    scores = bm25_scores(texts)
    np.fill_diagonal(scores, 0)
    packed_df = packing.pack_documents(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file(),
        2,
        1_024,
        shard_bytes=6_000,
    )
    first_sequence_docs = defaultdict(list)
    for sequence_id, _, doc_id, relevance in rows(
        packed_df, "sequence_id", "offset", "doc_id", "relevance"
    ):
        if relevance is None:
            seed_id = doc_id
        else:
            assert relevance == pytest.approx(scores[seed_id, doc_id], rel=0.02)
        if sequence_id % (1 << 32) == 0:
            first_sequence_docs[sequence_id].append(doc_id)
    assert len(first_sequence_docs) == 13
    assert [doc_ids[1] for doc_ids in first_sequence_docs.values()] == [
        scores[doc_ids[0]].argmax() for doc_ids in first_sequence_docs.values()
    ]


@pytest.mark.parametrize("density", [0, 0.005, 1])
def test_layout_places_all_tokens_in_few_passes_when_candidates_overlap(density):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 600) ** 2 // 8 + 1
    search_calls = []
    scores = (rng.random((600, 600)) < density) * (1 + rng.random(600))

    def search(top_k_by_seed, is_unused):
        search_calls.append(top_k_by_seed)
        ranked = {seed_id: np.argsort(-scores[seed_id]) for seed_id in top_k_by_seed}
        top_matches = {
            seed_id: doc_ids[is_unused[doc_ids] & (scores[seed_id, doc_ids] > 0)][
                : top_k_by_seed[seed_id]
            ]
            for seed_id, doc_ids in ranked.items()
        }
        return {
            seed_id: (doc_ids, scores[seed_id, doc_ids])
            for seed_id, doc_ids in top_matches.items()
        }

    layout = lanes.plan_packing_layout(search, sizes, sizes, window=128, shards=3)
    doc_indices, _, lengths, sequence_ids, offsets, _ = layout.pieces(
        np.arange(600), sizes
    )
    chunks = pa.table(
        {"sequence_id": sequence_ids, "offset": offsets, "length": lengths}
    ).to_pylist()
    assert sum(remaining > 0 for remaining in assert_gapless(chunks, 128)) <= 3
    assert (
        np.bincount(doc_indices, lengths).tolist() == sizes.tolist()
        and len(search_calls) < 20
    )


def test_shard_index_computes_bm25_with_global_corpus_statistics(spark):
    texts = [prose(seed, 10 + seed) for seed in range(30)]
    statistics = packing.CorpusStatistics.of(
        select_texts(make_documents_df(spark, enumerate(texts)))
    )
    bags = [Counter(word.strip(".,") for word in text.split()) for text in texts]
    avg_doc_length = sum(bag.total() for bag in bags) / len(bags)

    def score_term(term, bag):
        doc_freq = sum(term in other for other in bags)
        idf = math.log(1 + (len(bags) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_length))
        )

    scores = packing.Index(TokenizedTexts.of(pa.array(texts[:20])), statistics).scores(
        19
    )
    assert scores[:19] == pytest.approx(
        [sum(score_term(term, bag) for term in bags[19]) for bag in bags[:19]], rel=1e-3
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_input_and_duplicate_rows(spark, copies):
    packed_df = packing.pack_documents(
        make_documents_df(spark, [(1, None)] * copies), tokenizer_file(), 2, window=2
    )
    assert (
        rows(packed_df, "sequence_id", "offset", "length")
        == [(0, 0, 1), (0, 1, 1), (1, 0, 1)][:copies]
    )


def test_heavily_duplicated_rows_do_not_skew_shards(spark):
    docs = (
        [(i, f"text {i}") for i in range(300)]
        + [(7, "the same again")] * 701
        + [(None, None)] * 400
    )
    docs_df = make_documents_df(spark, docs)
    packed_df = packing.pack_documents(docs_df, tokenizer_file(), 2, shard_bytes=50_000)
    first_chunks = collect_records(packed_df.filter("start = 0"))
    assert Counter(chunk["doc_id"] for chunk in first_chunks) == Counter(
        doc_id for doc_id, _ in docs
    )
    docs_per_shard = Counter(chunk["sequence_id"] >> 32 for chunk in first_chunks)
    assert (
        len(docs_per_shard) == 8 and max(docs_per_shard.values()) < 1.3 * len(docs) / 8
    )
    assert rows(
        packing.pack_documents(
            docs_df.repartition(3), tokenizer_file(), 2, shard_bytes=50_000
        )
    ) == rows(packed_df)


def test_job_checksums_match_tokenizer_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = rows(pq.read_table(f"{small_dir}/documents.parquet"), "doc_id", "text")
    token_ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in docs
    }
    chunks = collect_records(jobs.pack_sequences(spark, small_dir))
    assert sum(assert_gapless(chunks, 4_096)) < 4_096
    assert sum(chunk["length"] for chunk in chunks) == sum(
        map(len, token_ids_by_doc.values())
    )
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
