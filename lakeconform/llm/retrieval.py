"""BM25 retrieval of documents related to a seed document, in a single task or across any number of stored shards.

Document frequencies and the mean document length are computed over the whole corpus. Frequencies are counted by hashed
term, as in Spark's ``HashingTF``, which keeps the frequency table at a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeconform.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    compress_ints,
    concat_ranges,
    unpack,
)
from lakeconform.llm.batches import Columns, groups, map_batches, release_heap
from lakeconform.llm.segments import (
    MIN_SCORE,
    Hits,
    Postings,
    ranking_keys,
    build_segments,
)
from lakeconform.llm.tallies import Amounts, sum_by_bucket, count_by_bucket
from lakeconform.llm.words import TokenizedTexts, count_term_frequencies, hash_strings

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
SATURATION, LENGTH_EFFECT = 1.2, 0.75
QUERY_TERMS = 48
_TERM_BUCKETS = 1 << 20
# Two extra buckets hold the total document and word counts.
_TEXTS, _WORDS = _TERM_BUCKETS, _TERM_BUCKETS + 1
_EDGE_PUNCTUATION = ".,;:!?\"'()[]"
_INITIAL_FETCH_SIZE = 16
_POSTING_COLUMNS = ("terms", "holders", "posted", "occurrences", "lengths")
INDEX_SCHEMA = ", ".join(f"{name} binary" for name in _POSTING_COLUMNS)


@dataclass(frozen=True)
class CorpusStatistics:
    rarity: np.ndarray
    mean_length: float
    is_shared: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame) -> CorpusStatistics:
        def get_buckets(texts: pa.Array) -> np.ndarray:
            words = TokenizedTexts.of(texts)
            codes, hashes = _terms(words)
            _, term_ids, _ = count_term_frequencies(codes, words.lengths)
            return np.concatenate(
                [
                    _term_buckets(hashes)[term_ids],
                    np.repeat([_TEXTS, _WORDS], [len(texts), len(codes)]),
                ]
            )

        return cls._of_counts(
            count_by_bucket(texts_df, get_buckets, _TERM_BUCKETS + 256)
        )

    @classmethod
    def of_shards(cls, stored: DataFrame) -> CorpusStatistics:
        """Compute corpus statistics from ``build_index_columns`` rows, which avoids tokenizing the documents again."""

        def iter_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Amounts:
            for shard in _iter_shards(batches):
                doc_lengths = unpack(shard["lengths"])
                yield _term_buckets(np.frombuffer(shard["terms"], np.uint64)), unpack(
                    shard["holders"]
                )
                yield np.array([_TEXTS, _WORDS]), np.array(
                    [len(doc_lengths), doc_lengths.sum()]
                )

        num_partitions = stored.sparkSession.sparkContext.defaultParallelism
        counts_df = stored.select("shard", "terms", "holders", "lengths").coalesce(
            num_partitions
        )
        return cls._of_counts(
            sum_by_bucket(counts_df, iter_bucket_counts, _TERM_BUCKETS + 256)
        )

    @classmethod
    def _of_counts(cls, counts: np.ndarray) -> CorpusStatistics:
        num_docs = counts[_TEXTS]
        doc_freqs = np.minimum(counts[:_TERM_BUCKETS], counts[_TEXTS])
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(
            idf.astype(np.float16),
            max(counts[_WORDS] / max(num_docs, 1), 1),
            doc_freqs > 1,
        )

    def weights(
        self,
        hashes: np.ndarray,
        doc_lengths: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        term_freqs: np.ndarray,
    ) -> np.ndarray:
        """Return the BM25 weight of each posting. ``term_ids`` index ``hashes``; ``doc_ids`` index ``doc_lengths``."""
        length_norm = SATURATION * (
            1 - LENGTH_EFFECT + LENGTH_EFFECT * doc_lengths / self.mean_length
        )
        max_weights = self.rarity[_term_buckets(hashes)].astype(np.float32) * (
            SATURATION + 1
        )
        return (
            max_weights[term_ids] * term_freqs / (term_freqs + length_norm[doc_ids])
        ).astype(np.float32)


class Index:
    """In-memory BM25 index of a small corpus. Terms unique to one document match no others and are omitted."""

    def __init__(self, words: TokenizedTexts, statistics: CorpusStatistics) -> None:
        codes, hashes = _terms(words)
        self._texts = len(words.lengths)
        doc_ids, term_ids, term_freqs = count_term_frequencies(codes, words.lengths)
        is_shared = np.bincount(term_ids)[term_ids] > 1
        doc_ids = doc_ids[is_shared].astype(np.int32)
        term_ids = term_ids[is_shared].astype(np.int32)
        term_freqs = term_freqs[is_shared]
        weights = statistics.weights(
            hashes, words.lengths, term_ids, doc_ids, term_freqs
        )

        self._terms_at = lengths_to_offsets(np.bincount(doc_ids, minlength=self._texts))
        self._terms = term_ids
        self._weights = weights
        by_term = (
            np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
            & 0xFFFFFFFF
        )
        self._holders = np.bincount(term_ids)
        self._postings_at = lengths_to_offsets(self._holders)
        self._posted = doc_ids[by_term]
        self._impacts = weights[by_term]

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score for the ``QUERY_TERMS`` highest-weighted terms of document ``seed``."""
        seed_slice = slice(self._terms_at[seed], self._terms_at[seed + 1])
        query_terms = self._terms[seed_slice][
            np.argsort(-self._weights[seed_slice], stable=True)[:QUERY_TERMS]
        ]
        postings = concat_ranges(
            self._postings_at[query_terms], self._holders[query_terms]
        )
        return np.bincount(self._posted[postings], self._impacts[postings], self._texts)

    def neighbours(
        self, seed: int, unused_mask: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield unused documents matching ``seed`` with their scores, best first, clearing each in ``unused_mask``."""
        scores = self.scores(seed)
        fetch_size = _INITIAL_FETCH_SIZE
        while len(candidates := np.flatnonzero(unused_mask & (scores > 0))):
            if len(candidates) > fetch_size:
                candidates = candidates[
                    scores[candidates]
                    >= np.partition(scores[candidates], -fetch_size)[-fetch_size]
                ]
            for doc_id in candidates[
                np.argsort(-scores[candidates], stable=True)[:fetch_size]
            ].tolist():
                unused_mask[doc_id] = False
                yield doc_id, float(scores[doc_id])
            fetch_size *= 4


def build_index_columns(words: TokenizedTexts) -> Columns:
    """Encode a shard's postings as one ``INDEX_SCHEMA`` row."""
    hashes, term_ids = np.unique(
        hash_strings(_normalise_terms(words.vocabulary)), return_inverse=True
    )
    term_doc_pairs, term_freqs = np.unique(
        term_ids[words.codes] << 32 | lengths_to_row_indices(words.lengths),
        return_counts=True,
    )
    postings = (
        np.bincount(term_doc_pairs >> 32),
        term_doc_pairs & 0xFFFFFFFF,
        term_freqs,
        words.lengths,
    )
    return [hashes.tobytes()], *([compress_ints(column)] for column in postings)


def build_shard_queries(stored: DataFrame, statistics: CorpusStatistics) -> DataFrame:
    """Return the ``queries`` for each ``shard`` of ``build_index_columns`` rows.

    A document's query consists of its highest-weighted terms that also occur in other documents.
    """
    statistics_bc = stored.sparkSession.sparkContext.broadcast(statistics)

    def build_queries(shard: dict) -> Columns:
        hashes = np.frombuffer(shard["terms"], np.uint64)
        doc_lengths = unpack(shard["lengths"])
        term_ids = lengths_to_row_indices(unpack(shard["holders"]))
        shared_indices = np.flatnonzero(
            statistics_bc.value.is_shared[_term_buckets(hashes)][term_ids]
        )
        term_ids = term_ids[shared_indices]
        doc_ids = unpack(shard["posted"])[shared_indices]
        weights = statistics_bc.value.weights(
            hashes,
            doc_lengths,
            term_ids,
            doc_ids,
            unpack(shard["occurrences"])[shared_indices],
        )
        by_weight = _stable_argsort(ranking_keys(0, weights))
        by_doc = _stable_argsort(doc_ids[by_weight])
        term_counts = np.bincount(doc_ids, minlength=len(doc_lengths))
        query_lengths = np.minimum(term_counts, QUERY_TERMS)
        top_indices = by_weight[
            by_doc[concat_ranges(lengths_to_offsets(term_counts)[:-1], query_lengths)]
        ]
        queries = to_binary_array(
            hashes[term_ids[top_indices]], 8 * lengths_to_offsets(query_lengths)
        )
        return [shard["shard"]], [queries.to_pylist()]

    postings_df = stored.select("shard", *_POSTING_COLUMNS)
    schema = "shard bigint, queries array<binary>"
    return map_batches(
        postings_df, lambda batches: map(build_queries, _iter_shards(batches)), schema
    )


class ShardedIndex:
    """Distributed BM25 index over the stored output of ``build_index_columns`` and ``build_shard_queries``.

    ``shard_doc_ids`` maps each shard to the globally unique ids of its documents.
    """

    def __init__(
        self,
        stored: DataFrame,
        queries_df: DataFrame,
        shard_doc_ids: dict[int, np.ndarray],
        statistics: CorpusStatistics,
    ) -> None:
        sc = stored.sparkSession.sparkContext
        self._stored = stored
        self._stored_queries = queries_df
        self._tasks = sc.defaultParallelism
        self._numbers = sc.broadcast(shard_doc_ids)
        self._statistics = sc.broadcast(statistics)
        self._queries: dict[int, bytes] = {}

    def search(
        self, top_k_by_seed: dict[int, int], unused_mask: np.ndarray
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of each seed's top-k unused documents across all shards, best first.

        Ties are broken by the smaller id. A seed gets fewer than k results only if no more documents match.
        """
        doc_ids_bc = self._numbers
        statistics_bc = self._statistics
        unused_bitmap = np.packbits(unused_mask)
        queries = _QueryBatch.of(
            self._queries_of(list(top_k_by_seed)),
            np.array(list(top_k_by_seed.values())),
        )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            is_unused = np.unpackbits(unused_bitmap).view(bool)
            top_hits = []
            thresholds = np.full(len(queries.fetch), MIN_SCORE, np.float32)
            shards = queries.postings(
                _iter_shards(batches), doc_ids_bc.value, is_unused, statistics_bc.value
            )
            for segment in build_segments(shards, len(queries.terms)):
                segment_hits = segment.hits(
                    queries.asked, queries.offsets, queries.fetch, thresholds
                )
                del segment
                top_hits = [queries.pruned([*top_hits, segment_hits], thresholds)]
            release_heap()
            yield from top_hits

        postings_df = self._stored.select("shard", *_POSTING_COLUMNS).coalesce(
            self._tasks
        )
        hits = map_batches(
            postings_df, search_partition, "query int, text bigint, score float"
        ).toArrow()
        thresholds = np.zeros(len(top_k_by_seed), np.float32)
        query_ids, doc_ids, scores = queries.pruned(
            [tuple(column.to_numpy() for column in hits.columns)], thresholds
        )
        order = np.lexsort((doc_ids, ranking_keys(query_ids, scores)))
        bounds = pairwise(
            lengths_to_offsets(
                np.bincount(query_ids, minlength=len(top_k_by_seed))
            ).tolist()
        )
        top_indices = (
            order[start:end][:top_k]
            for (start, end), top_k in zip(bounds, top_k_by_seed.values(), strict=True)
        )
        return {
            seed: (doc_ids[indices], scores[indices])
            for seed, indices in zip(top_k_by_seed, top_indices, strict=True)
        }

    def _queries_of(self, seeds: list[int]) -> list[bytes]:
        doc_ids_bc = self._numbers
        uncached_seeds = np.array([seed for seed in seeds if seed not in self._queries])

        def select_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in groups(batches, ["shard"]):
                doc_ids = doc_ids_bc.value[row["shard"][0].as_py()].astype(np.int64)
                is_requested = np.isin(doc_ids, uncached_seeds)
                yield doc_ids[is_requested], row["queries"].flatten().filter(
                    is_requested
                )

        if len(uncached_seeds):
            queries_df = self._stored_queries.coalesce(self._tasks)
            fetched = map_batches(
                queries_df, select_queries, "seed bigint, query binary"
            ).toArrow()
            self._queries.update(
                zip(
                    fetched["seed"].to_pylist(),
                    fetched["query"].to_pylist(),
                    strict=True,
                )
            )
        self._queries = {seed: self._queries[seed] for seed in seeds}
        return list(self._queries.values())


@dataclass(frozen=True)
class _QueryBatch:
    """A batch where query ``i`` requests the top ``fetch[i]`` hits for ``terms[asked[offsets[i]:offsets[i + 1]]]``."""

    terms: np.ndarray
    asked: np.ndarray
    offsets: np.ndarray
    fetch: np.ndarray

    @classmethod
    def of(cls, queries: list[bytes], top_k: np.ndarray) -> _QueryBatch:
        hashes, term_ids = np.unique(
            np.frombuffer(b"".join(queries), np.uint64), return_inverse=True
        )
        return cls(
            hashes,
            term_ids.astype(np.int32),
            lengths_to_offsets([len(query) // 8 for query in queries]),
            top_k,
        )

    def postings(
        self,
        shards: Iterable[dict],
        shard_doc_ids: dict[int, np.ndarray],
        unused_mask: np.ndarray,
        statistics: CorpusStatistics,
    ) -> Iterator[Postings]:
        """Yield each shard's postings, filtered to the query terms and to unused documents."""
        for shard in shards:
            global_ids = shard_doc_ids[shard["shard"]]
            if not (
                shard["terms"]
                and len(self.terms)
                and (is_unused := unused_mask[global_ids]).any()
            ):
                continue
            hashes = np.frombuffer(shard["terms"], np.uint64)
            doc_freqs = unpack(shard["holders"])
            positions = np.minimum(
                np.searchsorted(self.terms, hashes), len(self.terms) - 1
            )
            matched_terms = np.flatnonzero(self.terms[positions] == hashes)
            postings = concat_ranges(
                lengths_to_offsets(doc_freqs)[matched_terms], doc_freqs[matched_terms]
            )
            doc_ids = unpack(shard["posted"])[postings]
            unused_indices = np.flatnonzero(is_unused[doc_ids])
            term_ids = lengths_to_row_indices(doc_freqs[matched_terms])[unused_indices]
            doc_ids = doc_ids[unused_indices]
            term_freqs = unpack(shard["occurrences"])[postings[unused_indices]]
            weights = statistics.weights(
                hashes[matched_terms],
                unpack(shard["lengths"]),
                term_ids,
                doc_ids,
                term_freqs,
            )
            counts = np.bincount(term_ids, minlength=len(matched_terms))
            remapped_ids = np.cumsum(is_unused, dtype=np.int32) - 1
            yield Postings(
                global_ids[is_unused],
                positions[matched_terms].astype(np.int32),
                counts.astype(np.int32),
                remapped_ids[doc_ids],
                weights,
            )

    def pruned(self, hits: list[Hits], thresholds: np.ndarray) -> Hits:
        """Raise each query's threshold in place to its k-th best score, and drop the hits below it."""
        query_ids, doc_ids, scores = map(np.concatenate, zip(*hits, strict=True))
        hit_counts = np.bincount(query_ids, minlength=len(thresholds))
        filled_queries = np.flatnonzero(hit_counts >= self.fetch)
        kth_keys = np.sort(ranking_keys(query_ids, scores))[
            lengths_to_offsets(hit_counts)[filled_queries]
            + self.fetch[filled_queries]
            - 1
        ]
        thresholds[filled_queries] = (
            (~kth_keys & 0x7FFFFFFF).astype(np.int32).view(np.float32)
        )
        keep_mask = scores >= thresholds[query_ids]
        return query_ids[keep_mask], doc_ids[keep_mask], scores[keep_mask]


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (shard for row in groups(batches, ["shard"]) for shard in row.to_pylist())


def _terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the term id of each word and the hash of each term."""
    terms = pc.dictionary_encode(_normalise_terms(words.vocabulary))
    return terms.indices.to_numpy()[words.codes], hash_strings(terms.dictionary)


def _normalise_terms(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip its leading and trailing punctuation."""
    return pc.ascii_trim(pc.ascii_lower(words), _EDGE_PUNCTUATION)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 64-bit ``keys`` in [0, 2^31). Sorting packed values is several times faster."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _term_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_TERM_BUCKETS - 1)).view(np.int64)
