"""Exact top-k retrieval by summed term weights, over postings merged from several index shards.

Scores are accumulated from posting lists. Common terms are also stored as dense weight vectors, and those at the end of
a query are evaluated only for documents that could still reach the top k (MaxScore-style pruning). Weights are always
added in query order, so scores are bit-identical however the documents are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lakeconform.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_start_mask,
)

MIN_SCORE = float(np.finfo(np.float32).tiny)
SEGMENT_BYTES = 48 << 20
# A term is common if its document frequency exceeds the (padded) document count divided by this value.
_COMMON_TERM_DIVISOR = 12
# Documents are assigned to groups round-robin. Only groups whose maximum score meets the threshold are scanned.
_NUM_GROUPS = 512
# Approximate limit on the number of scores and postings per batch of queries.
_BATCH_CELLS = 1 << 19
# Well above the rounding error from summing a query's float32 weights.
_ROUNDING_TOLERANCE = 1e-4

# Parallel arrays of query ids, document ids and scores.
type Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class Postings(NamedTuple):
    """Posting lists for the distinct ``terms`` of one shard.

    ``terms[i]`` has ``counts[i]`` consecutive entries in ``texts`` and ``weights``. ``numbers[texts]`` gives their
    global document ids.
    """

    numbers: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    texts: np.ndarray
    weights: np.ndarray


def build_segments(shards: Iterable[Postings], num_terms: int) -> Iterator[Segment]:
    """Merge consecutive shards into segments of about ``SEGMENT_BYTES``. Term ids must be below ``num_terms``."""
    buffer, buffered_bytes = [], 0
    for shard in shards:
        buffer.append(shard)
        buffered_bytes += sum(column.nbytes for column in shard)
        if buffered_bytes >= SEGMENT_BYTES:
            yield Segment(buffer, num_terms)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield Segment(buffer, num_terms)


class Segment:
    """The postings of several ``shards``, merged by term. The input list is emptied to avoid holding two copies."""

    def __init__(self, shards: list[Postings], num_terms: int) -> None:
        self._numbers = np.concatenate([shard.numbers for shard in shards]).astype(
            np.int64
        )
        self._width = -(-len(self._numbers) // _NUM_GROUPS) * _NUM_GROUPS
        self._scores = np.empty(
            (_BATCH_CELLS // self._width + 1, self._width), np.float32
        )
        self._counts = np.zeros(num_terms, np.int64)
        for shard in shards:
            self._counts[shard.terms] += shard.counts
        self._postings = _pack_postings_by_term(
            shards, lengths_to_offsets(self._counts)
        )
        self._is_common = self._counts * _COMMON_TERM_DIVISOR > self._width
        self._rows = {
            term: np.zeros(self._width, np.float32)
            for term in np.flatnonzero(self._is_common).tolist()
        }
        for term, row in self._rows.items():
            self._add_postings(row, np.array([1]), np.array([term]))
        self._ceilings = {term: float(row.max()) for term, row in self._rows.items()}

    def hits(
        self,
        query_terms: np.ndarray,
        offsets: np.ndarray,
        top_k: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Return a superset of each query's top-k hits that meet its threshold.

        The terms of query ``i`` are ``query_terms[offsets[i]:offsets[i + 1]]``.
        """
        starts = offsets[:-1]
        ends = offsets[1:]
        rare_positions = np.flatnonzero(~self._is_common[query_terms])
        prefix_lengths = np.maximum(
            np.append(0, rare_positions + 1)[np.searchsorted(rare_positions, ends)]
            - starts,
            0,
        )
        prefix_terms = query_terms[concat_ranges(starts, prefix_lengths)]
        bounds = lengths_to_offsets(prefix_lengths)
        cell_offsets = lengths_to_offsets(
            row_sums(self._counts[prefix_terms], bounds) + self._width
        )[:-1]
        results = []
        for first, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(cell_offsets // _BATCH_CELLS)).tolist(),
                len(top_k),
            ]
        ):
            suffixes = zip(
                (starts[first:end] + prefix_lengths[first:end]).tolist(),
                ends[first:end].tolist(),
                strict=True,
            )
            deferred_terms = {
                row: query_terms[start:stop][::-1].tolist()
                for row, (start, stop) in enumerate(suffixes)
                if start < stop
            }
            scores = self._scores[: end - first]
            scores.view(np.uint8).fill(0)
            self._add_postings(
                scores,
                prefix_lengths[first:end],
                prefix_terms[bounds[first] : bounds[end]],
            )
            query_ids, doc_ids, hit_scores = self._best(
                scores, deferred_terms, top_k[first:end], thresholds[first:end]
            )
            results.append((query_ids.astype(np.int32) + first, doc_ids, hit_scores))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _add_postings(
        self, scores: np.ndarray, lengths: np.ndarray, terms: np.ndarray
    ) -> None:
        """Add posting weights to ``scores`` in place. Row ``i`` uses the next ``lengths[i]`` entries of ``terms``."""
        data, offsets = get_binary_buffers(self._postings.take(terms))
        flat_indices = np.repeat(
            np.arange(len(lengths)) * self._width,
            np.diff(offsets[lengths_to_offsets(lengths)]) // 8,
        )
        flat_indices += data.view(np.int32)[::2]
        np.add.at(scores.ravel(), flat_indices, data.view(np.float32)[1::2])

    def _best(
        self,
        scores: np.ndarray,
        deferred_terms: dict[int, list[int]],
        top_k: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        """Return the top hits for each row of partial ``scores``.

        ``deferred_terms[row]`` lists the common terms still to be added, in reverse query order.
        """
        group_max = _group_max_scores(scores)
        max_remaining = np.zeros(len(scores), np.float32)
        updated_rows = []
        thresholds = _tighten_thresholds(thresholds, group_max, top_k)
        for row, terms in deferred_terms.items():
            # Upper bounds on what the last 0, 1, 2, ... terms can add. Above half the threshold, they prune too little.
            upper_bounds = [0, *accumulate(map(self._ceilings.get, terms))]
            threshold = thresholds.item(row)
            row_scores = scores[row]
            if 2 * upper_bounds[-1] > threshold:
                updated_rows.append(row)
            while 2 * upper_bounds[len(terms)] > threshold:
                row_scores += self._rows[terms.pop()]
            max_remaining[row] = upper_bounds[len(terms)]
        if updated_rows:
            group_max[updated_rows] = _group_max_scores(scores[updated_rows])
            thresholds[updated_rows] = _tighten_thresholds(
                thresholds[updated_rows], group_max[updated_rows], top_k[updated_rows]
            )
        query_ids, doc_ids, hit_scores = _select_hits(
            scores,
            group_max,
            np.maximum(
                thresholds * (1 - _ROUNDING_TOLERANCE) - max_remaining, MIN_SCORE
            ),
        )

        bounds = np.searchsorted(query_ids, np.arange(len(scores) + 1))
        for row, terms in deferred_terms.items():
            row_doc_ids = doc_ids[bounds[row] : bounds[row + 1]]
            row_scores = hit_scores[bounds[row] : bounds[row + 1]]
            for term in reversed(terms):
                row_scores += self._rows[term][row_doc_ids]
        doc_ids, keep_mask = self._numbers[doc_ids], np.ones(len(doc_ids), bool)
        for row in np.flatnonzero(np.diff(bounds) > 2 * top_k).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            keep_mask[row_slice][
                (
                    ranking_keys(0, hit_scores[row_slice]) << 32 | doc_ids[row_slice]
                ).argpartition(top_k[row])[top_k[row] :]
            ] = False
        return query_ids[keep_mask], doc_ids[keep_mask], hit_scores[keep_mask]


def ranking_keys(query_ids: np.ndarray | int, scores: np.ndarray) -> np.ndarray:
    """Build integer keys that sort by query id, then descending score. Positive float32 values sort like their bits."""
    return np.asarray(query_ids, np.int64) << 32 | ~scores.view(np.int32) & 0x7FFFFFFF


def _group_max_scores(scores: np.ndarray) -> np.ndarray:
    """Return each row's maximum score per group. Scores are compared as integers to avoid NaN handling."""
    return (
        scores.view(np.int32)
        .reshape(len(scores), -1, _NUM_GROUPS)
        .max(axis=1)
        .view(np.float32)
    )


def _tighten_thresholds(
    thresholds: np.ndarray, group_max: np.ndarray, top_k: np.ndarray
) -> np.ndarray:
    """Return each row's threshold, raised to its k-th largest group maximum if that exists and is higher."""
    kth_scores = np.sort(group_max.view(np.int32))[
        np.arange(len(group_max)), -np.minimum(top_k, _NUM_GROUPS)
    ].view(np.float32)
    return np.where(
        top_k <= _NUM_GROUPS, np.maximum(thresholds, kth_scores), thresholds
    )


def _select_hits(
    scores: np.ndarray, group_max: np.ndarray, thresholds: np.ndarray
) -> Hits:
    """Return the row, column and value of each score that meets its row's threshold, ordered by row."""
    rows, group_ids = np.divmod(
        np.flatnonzero(group_max >= thresholds[:, None]), _NUM_GROUPS
    )
    group_scores = scores.reshape(len(scores), -1, _NUM_GROUPS)[rows, :, group_ids]
    indices, positions = np.divmod(
        np.flatnonzero(group_scores >= thresholds[rows, None]), group_scores.shape[1]
    )
    return (
        rows[indices],
        positions * _NUM_GROUPS + group_ids[indices],
        group_scores[indices, positions],
    )


def _pack_postings_by_term(
    shards: list[Postings], offsets: np.ndarray
) -> pa.BinaryArray:
    """Pack each term's 32-bit (document index, weight) pairs as bytes, which are much faster to gather than arrays."""
    merged = np.empty(offsets[-1], np.int64)
    write_offsets = offsets[:-1].copy()
    doc_offset = 0
    while shards:
        shard = shards.pop(0)
        postings = np.column_stack(
            [shard.texts.astype(np.int32) + doc_offset, shard.weights.view(np.int32)]
        )
        merged[concat_ranges(write_offsets[shard.terms], shard.counts)] = (
            postings.ravel().view(np.int64)
        )
        write_offsets[shard.terms] += shard.counts
        doc_offset += len(shard.numbers)
    return to_binary_array(merged.view(np.uint8), merged.itemsize * offsets)
