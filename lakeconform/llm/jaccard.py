"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A corpus is too large for one tree, so texts are first partitioned into cells by their rarest shingles, such that any
two similar texts share a cell (prefix filtering). Then:

1. Candidate generation: in each cell, a tree over the count vectors finds candidate pairs, which link the texts into
   candidate components. No text has been shuffled at this point, and most texts have no candidates.
2. Verification: texts are joined to each component once, and a tree finds the pairs to verify on the shingle sets.

Texts with identical shingle sets are represented by the first one. Shingles are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from lakeconform.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from lakeconform.llm.batches import Columns, map_chunks, map_groups, select_texts
from lakeconform.llm.count_tree import CountTree, is_similar
from lakeconform.llm.tallies import count_by_bucket
from lakeconform.llm.tiles import (
    TILE_KEYS,
    connect_within_groups,
    replicate_to_tiles,
    find_multi_member_groups,
)
from lakeconform.llm.words import TokenizedTexts
from lakeconform.llm.workspace import Workspace, broadcast_if_small, workspace
from lakeconform.operators.dedup import keep_first
from lakeconform.operators.skew import salted_join

# Number of tree dimensions. Large sets use more hash groups, otherwise their count vectors would all look alike.
GROUPS = 128
SHINGLES_PER_GROUP = 12
POINTS_PER_BLOCK = 2_048
TEXTS_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 300_000
_SKETCH_BUCKETS = 1 << 20
_VALUE_BATCH_SIZE = 1 << 19


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and reduced to their distinct shingles. A text with too
    few words forms a single shingle. Two texts are linked if their Jaccard similarity is at least ``percent``.
    Null texts, texts without words and rows with a null id are never linked; a null id also gets a null component.
    Repeated rows are treated as ordinary duplicates. Different texts that share an id may end up in one component.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This requires verifying
    every pair in a cluster of near-duplicates, whereas components only need enough pairs to connect the cluster.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "jaccard") as ws:
        profiles = ws.store(_build_shingle_profiles(texts, shingle_words, percent))
        valid_profiles = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = ws.store(
            keep_first(valid_profiles, ["digest"], ["doc_id"]).withColumnRenamed(
                "doc_id", "node"
            )
        )
        members = ws.store(
            _join_member_texts(
                ws, texts, nodes, _candidate_components(ws, nodes, percent)
            )
        )

        def connect_tile(tile: pa.RecordBatch, labels: np.ndarray) -> np.ndarray:
            sets = _ShingleSetTree(tile["text"], shingle_words, percent)
            return sets.tree.connect(percent, labels, sets.are_similar)

        by_digest = nodes.join(
            broadcast_if_small(connect_within_groups(ws, members, connect_tile)),
            "node",
            "left",
        )
        by_digest = by_digest.select(
            "digest", "node", coalesce("parent", "node").alias("reached")
        )
        output_cols = [
            when(col("doc_id").isNotNull(), coalesce("reached", "doc_id")).alias(
                "component_id"
            )
        ]
        if count_links:
            by_digest = ws.store(
                by_digest.join(
                    valid_profiles.groupBy("digest").agg(count("*").alias("copies")),
                    "digest",
                )
            )
            link_counts = _count_similar_neighbours(
                members.join(by_digest.select("node", "copies"), "node"),
                shingle_words,
                percent,
            )
            by_digest = by_digest.join(link_counts, "node", "left")
            output_cols.append(
                expr(
                    "if(doc_id IS NULL, 0, nvl(copies - 1, 0) + nvl(links, 0)) AS n_links"
                )
            )
        joined = salted_join(
            profiles.select("doc_id", "n_shingles", "digest"),
            ws.store(by_digest),
            ["digest"],
            "left",
        )
        return ws.keep(joined.select("doc_id", "n_shingles", *output_cols))


def _hash_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all shingle hashes (with duplicates), each text's offset into them and each shingle's first word index."""
    lengths = words.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = np.pad(words.hashes()[words.codes], (0, width))
    first_word = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingle_hashes = np.zeros(len(first_word), np.uint64)
    for position in range(width):
        word_hashes = hashes[position:].take(first_word)
        word_hashes[offsets[:-1][(lengths > 0) & (lengths <= position)]] = 0
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += word_hashes
    return mix64(shingle_hashes), offsets, first_word


def _to_sketch_buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_SKETCH_BUCKETS - 1)).view(np.int64)


def _estimate_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Return a level from 0 to 15 per sketch bucket, measuring how far its shingle count exceeds the noise floor."""
    counts = count_by_bucket(
        texts,
        lambda batch: _to_sketch_buckets(
            _hash_shingles(TokenizedTexts.of(batch), width)[0]
        ),
        _SKETCH_BUCKETS,
    )
    median = np.median(counts)
    noise = 5 * max(np.quantile(counts, 0.84) - median, 1)
    return (
        np.log2(1 + np.maximum(counts - median, 0) / noise).clip(0, 15).astype(np.uint8)
    )


def _build_count_vector(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """Count shingles by their low hash bits, so adding a vector's two halves gives the vector for half the groups."""
    return np.bincount(
        (shingles & np.uint64(groups - 1)).view(np.int64), minlength=groups
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def _build_shingle_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each text's shingle set size, digest, count vector and prefix-filter keys (``cells``).

    Prefix filtering is exact for any shingle order shared by all texts. Rare shingles sort first so that boilerplate
    does not create skewed cells. Ties go to longer shingles, which are the least likely to recur by chance.
    """
    frequency_levels = _estimate_frequency_levels(texts, width)

    def profile_chunk(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts.of(chunk["text"])
        shingles, offsets, first_word = _hash_shingles(words, width)
        word_offsets = lengths_to_offsets(words.sizes()[words.codes])
        end_word = np.minimum(
            first_word + width, np.repeat(words.offsets[1:], np.diff(offsets))
        )
        length_rank = 127 - np.minimum(
            word_offsets[end_word] - word_offsets[first_word], 127
        )
        frequency_rank = frequency_levels[_to_sketch_buckets(shingles)].astype(np.int64)
        sort_keys = (
            frequency_rank << 59 | length_rank << 52 | (shingles >> 12).view(np.int64)
        )

        sizes, digests, vectors, cells = [], [], [], []
        for start, end in pairwise(offsets.tolist()):
            shingle_set = _deduplicate_sorted(shingles[start:end])
            counts = _downcast_counts(
                _build_count_vector(
                    shingle_set,
                    GROUPS
                    << (len(shingle_set) // SHINGLES_PER_GROUP // GROUPS).bit_length(),
                )
            )
            min_overlap = -(-len(shingle_set) * percent // 100)
            sizes.append(len(shingle_set))
            digests.append(xxhash.xxh3_128_digest(shingle_set))
            vectors.append(bytes([counts.itemsize]) + counts.tobytes())
            cells.append(
                _deduplicate_sorted(sort_keys[start:end])[
                    : len(shingle_set) - min_overlap + 1
                ]
            )
        all_cells = to_list_array(
            np.concatenate(cells), lengths_to_offsets([*map(len, cells)])
        )
        return chunk["doc_id"], sizes, digests, vectors, all_cells

    schema = "doc_id bigint, n_shingles bigint, digest binary, counts binary, cells array<bigint>"
    return map_chunks(texts, profile_chunk, schema)


def _candidate_components(ws: Workspace, nodes: DataFrame, percent: int) -> DataFrame:
    """Connect every two sets that share a cell and pass the count bound, and return the components as star graphs."""
    entries = nodes.select("node", "digest", explode("cells").alias("group"))
    shared_cells = ws.store(find_multi_member_groups(entries, "digest"))
    members = entries.join(
        broadcast_if_small(shared_cells.select("group")), "group", "left_semi"
    ).select("group", "node")
    members = members.join(nodes.select("node", "counts"), "node").withColumn(
        "load", lit(1 / POINTS_PER_BLOCK)
    )

    def connect_tile(tile: pa.RecordBatch, labels: np.ndarray) -> np.ndarray:
        vectors = [
            np.frombuffer(vector, f"u{vector[0]}", offset=1)
            for vector in tile["counts"].to_pylist()
        ]
        dims = np.array([*map(len, vectors)])

        def passes_tighter_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            common_dims = np.minimum(dims[left], dims[right])
            passes = np.ones(len(left), bool)
            for dim in np.unique(common_dims[common_dims > GROUPS]):
                pair_mask = common_dims == dim
                rows, (left_idx, right_idx) = np.unique(
                    [left[pair_mask], right[pair_mask]], return_inverse=True
                )
                counts = _downcast_counts(
                    _fold_vectors([vectors[row] for row in rows], dim)
                )
                sizes = counts.sum(1, dtype=np.int64)
                max_overlap = _pair_sums(np.minimum, counts, left_idx, right_idx)
                passes[pair_mask] = is_similar(
                    max_overlap, sizes[left_idx] + sizes[right_idx], percent
                )
            return passes

        return CountTree(_downcast_counts(_fold_vectors(vectors, GROUPS))).connect(
            percent, labels, passes_tighter_bound
        )

    return connect_within_groups(ws, ws.store(members), connect_tile)


def _fold_vectors(vectors: list[np.ndarray], groups: int) -> np.ndarray:
    return np.array(
        [
            vector if len(vector) == groups else vector.reshape(-1, groups).sum(0)
            for vector in vectors
        ]
    )


def _pair_sums(
    combine: Callable, table: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply ``combine`` element-wise to each pair of rows and return the sum per pair."""
    batch_size = max(_VALUE_BATCH_SIZE // table.shape[1], 1)
    combined = (
        combine(table[left[i : i + batch_size]], table[right[i : i + batch_size]])
        for i in range(0, len(left), batch_size)
    )
    return np.concatenate([batch.sum(1, dtype=np.int64) for batch in combined])


def _join_member_texts(
    ws: Workspace, texts: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of each candidate component (``group``) with their text and ``load`` (fraction of a block)."""
    groups = components.select(
        col("parent").alias("group"), explode(array("node", "parent")).alias("node")
    )
    load = greatest(F.max("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / TEXTS_PER_BLOCK))
    loads = (
        groups.distinct()
        .join(nodes, "node")
        .groupBy("group", "node")
        .agg(least(load, lit(1)).alias("load"))
    )
    return (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(ws.store(loads)), "node")
        .distinct()
    )


class _ShingleSetTree:
    """The shingle sets of a tile's texts, indexed by a ``CountTree``."""

    def __init__(self, texts: pa.Array, width: int, percent: int) -> None:
        shingles, offsets, _ = _hash_shingles(TokenizedTexts.of(texts), width)
        sets = [
            _deduplicate_sorted(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        self._percent = percent
        self._sizes = np.array([*map(len, sets)])
        self._masks = _shared_shingle_bitmasks(np.concatenate(sets), self._sizes)
        self.tree = CountTree(
            _downcast_counts(np.stack([*map(_build_count_vector, sets)]))
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = _pair_sums(
            lambda a, b: np.bitwise_count(a & b), self._masks, left, right
        )
        return is_similar(
            overlap, self._sizes[left] + self._sizes[right], self._percent
        )


def _count_similar_neighbours(
    members: DataFrame, width: int, percent: int
) -> DataFrame:
    """For each ``node``, sum the ``copies`` of all other similar sets into ``links``."""
    with_block_counts = salted_join(
        members,
        members.groupBy("group").agg(ceil(F.sum("load")).alias("blocks")),
        ["group"],
    )
    tiles = replicate_to_tiles(
        with_block_counts, pmod(xxhash64("node"), col("blocks")), col("blocks")
    )

    def count_tile_links(tile: pa.RecordBatch) -> Iterator[Columns]:
        sets = _ShingleSetTree(tile["text"], width, percent)
        link_counts = np.zeros(len(tile), np.int64)
        block = tile["block"].to_numpy()
        copies = tile["copies"].to_numpy()
        is_diagonal = tile["low_block"][0] == tile["high_block"][0]
        for left, right in sets.tree.pairs(percent, np.arange(len(tile))):
            is_linked = sets.are_similar(left, right) & (
                is_diagonal | (block[left] != block[right])
            )
            np.add.at(link_counts, left[is_linked], copies[right[is_linked]])
            np.add.at(link_counts, right[is_linked], copies[left[is_linked]])
        yield tile["node"].to_pylist(), link_counts

    tile_counts = map_groups(
        tiles, TILE_KEYS, count_tile_links, "node bigint, links bigint"
    )
    return tile_counts.groupBy("node").agg(F.sum("links").alias("links"))


def _shared_shingle_bitmasks(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmask, with one bit per shingle that occurs in at least two sets."""
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bit_idx = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    masks = np.zeros((len(sizes), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        masks.ravel(),
        lengths_to_row_indices(sizes)[is_shared] * masks.shape[1] + (bit_idx >> 6),
        1 << (bit_idx & 63).astype(np.uint64),
    )
    return masks
