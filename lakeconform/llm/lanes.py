"""Plan the packing of many windows at once, filling each with the corpus texts most relevant to its seed text.

A lane is a series of windows with an equal share of the corpus. One pass over the index retrieves hits for the seeds of
all lanes, which then claim their best unassigned hit round-robin. If other lanes have claimed all of a lane's hits, it
searches again with a larger fetch size, so it always gets the best remaining text in the corpus. Finally, the trailing
partial windows of each shard's lanes are concatenated. This module only handles a few numbers per text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeconform.llm.arrays import lengths_to_row_indices, concat_ranges
from lakeconform.llm.batches import Columns

# Longer lanes need more search passes but leave fewer partial windows.
_WINDOWS_PER_LANE = 8
_INITIAL_FETCH_SIZE = 16
# Once this many hits have been requested in total, the remaining seeds are deferred to the next pass.
_HITS_PER_PASS = 1 << 20
_SEQUENCE_BITS = 32

type Search = Callable[
    [dict[int, int], np.ndarray], dict[int, tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class PackingLayout:
    """Each text's lane and start position, and the shard offsets of each lane's full windows and remainder."""

    window: int
    lane: np.ndarray
    position: np.ndarray
    relevance: np.ndarray
    shard: np.ndarray
    whole: np.ndarray
    whole_at: np.ndarray
    rest_at: np.ndarray

    def pieces(self, text_ids: np.ndarray, sizes: np.ndarray) -> Columns:
        """Return each piece's index into ``text_ids``, start, length, sequence id, offset and relevance."""
        text_idx, text_offset, position, length = self._cut(
            self.position[text_ids], sizes
        )
        lane = self.lane[text_ids[text_idx]]
        full_tokens = self.whole[lane]
        remainder_offset = self.rest_at[lane]
        is_remainder = position >= full_tokens
        position += np.where(
            is_remainder, remainder_offset - full_tokens, self.whole_at[lane]
        )
        part_idx, part_offset, position, length = self._cut(position, length)
        text_idx, start, (sequence, offset) = (
            text_idx[part_idx],
            text_offset[part_idx] + part_offset,
            np.divmod(position, self.window),
        )
        relevance = self.relevance[text_ids[text_idx]].astype(np.float64)
        lacks_seed = (
            (relevance == 0)
            | (start > 0)
            | is_remainder[part_idx]
            & (sequence > remainder_offset[part_idx] // self.window)
        )
        sequence |= self.shard[lane[part_idx]] << _SEQUENCE_BITS
        return (
            text_idx,
            start,
            length,
            sequence,
            offset,
            pa.array(relevance, mask=lacks_seed),
        )

    def _cut(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split ranges at window boundaries. Return each part's range index, offset in it, position and length."""
        first_window = starts // self.window
        ends = starts + lengths
        counts = (ends - 1) // self.window - first_window + 1
        range_idx = lengths_to_row_indices(counts)
        window_start = concat_ranges(first_window, counts) * self.window
        position = np.maximum(window_start, starts[range_idx])
        return (
            range_idx,
            position - starts[range_idx],
            position,
            np.minimum(window_start + self.window, ends[range_idx]) - position,
        )


@dataclass(slots=True)
class _Lane:
    number: int
    load_left: int
    fetch: int
    tokens: int = 0
    seed: int | None = None
    answer: Iterator[tuple[int, float]] | None = None
    has_all: bool = False


def plan_packing_layout(
    search: Search, sizes: np.ndarray, loads: np.ndarray, window: int, shards: int
) -> PackingLayout:
    """Assign texts with token counts ``sizes`` to windows, balancing ``loads`` across ``shards`` shards."""
    n_lanes = shards * math.ceil(sizes.sum() / window / shards / _WINDOWS_PER_LANE)
    initial_fetch_size = max(_INITIAL_FETCH_SIZE, math.ceil(4 * window / sizes.mean()))
    lanes = [
        _Lane(lane_id, -(-int(loads.sum()) // n_lanes), initial_fetch_size)
        for lane_id in range(n_lanes)
    ]
    lane_ids, position, relevance = (
        np.zeros(len(sizes), dtype) for dtype in (np.int32, np.int64, np.float32)
    )
    unassigned = np.ones(len(sizes), bool)
    seed_candidates = (text_id for text_id in range(len(sizes)) if unassigned[text_id])

    def assign_text(lane: _Lane, text_id: int, score: float) -> None:
        (
            unassigned[text_id],
            lane_ids[text_id],
            position[text_id],
            relevance[text_id],
        ) = (False, lane.number, lane.tokens, score)
        size = int(sizes[text_id])
        free_tokens = window - lane.tokens % window
        lane.tokens, lane.load_left = lane.tokens + size, lane.load_left - int(
            loads[text_id]
        )
        if lane.seed is None or size >= free_tokens:
            lane.seed, lane.answer = text_id if lane.tokens % window else None, None

    def advance_lane(lane: _Lane) -> bool:
        """Advance the lane by one step and return whether it can continue without a new search."""
        nonlocal n_exhausted_seeds
        if lane.seed is None:
            if (text_id := next(seed_candidates, None)) is None:
                return False
            assign_text(lane, text_id, 0)
        elif lane.answer is None and lane.seed not in hits_by_seed:
            return False
        else:
            if lane.seed in hits_by_seed:
                text_ids, scores = hits_by_seed.pop(lane.seed)
                lane.answer = zip(text_ids.tolist(), scores.tolist(), strict=True)
                lane.has_all = len(text_ids) < fetch_sizes[lane.seed]
            if best_hit := next(
                (hit for hit in lane.answer if unassigned[hit[0]]), None
            ):
                assign_text(lane, *best_hit)
            elif lane.has_all:
                lane.seed, lane.answer, n_exhausted_seeds = (
                    None,
                    None,
                    n_exhausted_seeds + 1,
                )
            else:
                lane.answer, lane.fetch = None, min(
                    8 * lane.fetch, len(sizes), _HITS_PER_PASS
                )
        if lane.load_left <= 0:
            lane.answer = None
        return lane.load_left > 0

    pending_lanes, fetch_sizes, hits_by_seed = lanes, {}, {}
    while True:
        active_lanes, n_exhausted_seeds = pending_lanes, 0
        while active_lanes:
            active_lanes = [lane for lane in active_lanes if advance_lane(lane)]
        if not (n_unassigned := int(np.count_nonzero(unassigned))):
            break
        pending_lanes = [lane for lane in pending_lanes if lane.load_left > 0]
        # When seeds return too few hits, prefetch hits for the next seeds so they do not each cost a pass.
        prefetch = [
            (text_id, initial_fetch_size)
            for text_id in np.flatnonzero(unassigned)[: 8 * n_exhausted_seeds].tolist()
        ]
        requests = [
            (lane.seed, min(lane.fetch, n_unassigned + 1)) for lane in pending_lanes
        ] + prefetch
        fetch_sizes = dict(
            requests[
                : np.searchsorted(
                    np.cumsum([fetch_size for _, fetch_size in requests]),
                    _HITS_PER_PASS,
                )
                + 1
            ]
        )
        hits_by_seed = search(fetch_sizes, unassigned)

    tokens = np.array([lane.tokens for lane in lanes]).reshape(-1, shards)
    remainder = tokens % window
    full_tokens = tokens - remainder
    full_offset, remainder_offset = (
        full_tokens.cumsum(axis=0) - full_tokens,
        full_tokens.sum(axis=0) + remainder.cumsum(axis=0) - remainder,
    )
    shard_ids = np.arange(n_lanes) % shards
    return PackingLayout(
        window,
        lane_ids,
        position,
        relevance,
        shard_ids,
        full_tokens.ravel(),
        full_offset.ravel(),
        remainder_offset.ravel(),
    )
