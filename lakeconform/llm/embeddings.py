"""Near-duplicate detection for embeddings using spherical-cap filters and exact cosine verification.

Each vector is list-decoded to all caps that contain it. Vectors are fetched only for caps with at least two members
and are compared tile by tile. A pair is counted only in its first shared cap, so links are counted without
materializing an edge list. Exact duplicates are represented by the copy with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from lakeconform.llm.arrays import (
    to_list_array,
    merge_components,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from lakeconform.llm.batches import Columns, map_batches, map_groups
from lakeconform.llm.product_code import CapFilters, assign_caps, unit
from lakeconform.llm.tiles import (
    TILE_KEYS,
    replicate_to_tiles,
    find_multi_member_groups,
)
from lakeconform.llm.workspace import Workspace, broadcast_if_small, workspace
from lakeconform.operators.components import connected_components
from lakeconform.operators.dedup import keep_first
from lakeconform.operators.skew import salted_join

VECTORS_PER_BLOCK = 1_024
_DOT_PRODUCT_BATCH_SIZE = 1 << 20
# Allows a cosine similarity exactly at the threshold to pass despite rounding error.
_ROUNDING_TOLERANCE = 1e-15


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.999
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    The input has columns ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if they have the same label
    and dimension and a cosine similarity of at least ``min_cosine``. A pair at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. ``n_links`` counts the other directly linked rows, including
    duplicates. ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.
    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    A vector with a null id also has no links, belongs to no component and is not kept.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    content_hash = struct(
        *(
            xxhash64(lit(seed), "label", "embedding").alias(f"half{seed}")
            for seed in range(2)
        )
    )
    with workspace(vectors.sparkSession, "embeddings") as ws:
        vec_id = col("vec_id").cast("bigint")
        blocking_key = xxhash64("label", size("embedding")).alias("kin")
        members = ws.store(
            vectors.select(vec_id, when(is_valid, content_hash).alias("identity"))
        )
        valid_df = vectors.filter(is_valid).select(
            vec_id, content_hash.alias("identity"), blocking_key, "embedding"
        )
        copy_counts = members.groupBy("identity").agg(count("*").alias("copies"))
        deduped = ws.store(
            keep_first(valid_df, ["identity"], ["vec_id"]).join(copy_counts, "identity")
        )
        matches = ws.store(
            _compare_within_tiles(
                ws,
                ws.store(_with_spherical_caps(deduped, min_cosine, recall)),
                min_cosine,
            )
        )

        link_counts = matches.groupBy("identity").agg(F.sum("links").alias("links"))
        components = connected_components(
            matches.filter("vec_id != parent").selectExpr("vec_id AS node", "parent"),
            ws.store,
        )
        results_by_hash = ws.store(
            deduped.join(link_counts, "identity", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .selectExpr(
                "identity",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(parent, vec_id) AS reached",
            )
        )
        valid_results = salted_join(
            members.filter("identity IS NOT NULL"), results_by_hash, ["identity"]
        )
        valid_results = valid_results.selectExpr(
            "vec_id", "n_links", "reached AS component_id"
        )
        invalid_results = members.filter("identity IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return ws.keep(
            valid_results.unionByName(invalid_results).selectExpr(
                "*", "coalesce(vec_id = component_id, false) AS kept"
            )
        )


def _to_normalized_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert embeddings to a float64 matrix of unit vectors, zero-padding the shorter ones."""
    lengths = np.diff(embeddings.offsets)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    if lengths.min() == lengths.max():
        return unit(values.reshape(len(lengths), -1))
    padded = np.zeros((len(lengths), lengths.max()))
    padded[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = values
    return unit(padded)


def _with_spherical_caps(
    vectors: DataFrame, min_cosine: float, recall: float
) -> DataFrame:
    """Add each vector's ``caps``. Cap ids depend on the blocking key ``kin``, so different labels never share a cap."""
    key_stats = vectors.groupBy("kin").agg(
        F.max(size("embedding")).alias("dimension"), count("*").alias("vectors")
    )
    max_dimension, max_vectors = key_stats.agg(
        F.max("dimension"), F.max("vectors")
    ).first()
    filters = CapFilters.tuned(max_dimension or 1, max_vectors or 1, min_cosine, recall)
    input_df = vectors.select("vec_id", "identity", "copies", "embedding", "kin")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codes = None
        chunk_size = max(_DOT_PRODUCT_BATCH_SIZE // filters.size, 1)
        for batch in batches:
            codes = codes or filters.codes()
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                rows, caps = assign_caps(
                    _to_normalized_matrix(chunk["embedding"]), codes
                )
                cap_ids = mix64(
                    caps ^ chunk["kin"].to_numpy().view(np.uint64)[rows]
                ).view(np.int64)
                offsets = lengths_to_offsets(np.bincount(rows, minlength=len(chunk)))
                yield *chunk.columns, to_list_array(
                    cap_ids[np.argsort(rows, kind="stable")], offsets
                )

    return map_batches(
        input_df, decode, f"{input_df.schema.toDDL()}, caps array<bigint>"
    ).drop("kin")


def _compare_within_tiles(
    ws: Workspace, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the link count (``links``) and local component root (``parent``) of each linked vector in each tile."""
    assignments = vectors.select("identity", explode("caps").alias("group"))
    num_blocks = ceil(col("size") / VECTORS_PER_BLOCK).alias("blocks")
    shared_caps = ws.store(
        find_multi_member_groups(assignments, "identity").select("group", num_blocks)
    )
    members = assignments.join(broadcast_if_small(shared_caps), "group").join(
        vectors, "identity"
    )
    tiles = replicate_to_tiles(
        members, pmod(xxhash64("identity"), col("blocks")), col("blocks")
    )

    def compare(tile: pa.RecordBatch) -> Iterator[Columns]:
        is_candidate = _candidate_pair_mask(tile)
        if not is_candidate.any():
            return
        unit_vectors = _to_normalized_matrix(tile["embedding"])
        adjacency = np.triu(
            is_candidate
            & (unit_vectors @ unit_vectors.T >= min_cosine - _ROUNDING_TOLERANCE),
            1,
        )
        adjacency |= adjacency.T
        rows = np.flatnonzero(adjacency.any(1))
        if len(rows):
            ids = tile["vec_id"].to_numpy()
            link_counts = adjacency[rows] @ tile["copies"].to_numpy()
            yield ids[rows], tile["identity"].take(rows), link_counts, ids[
                _label_components(adjacency)[rows]
            ]

    identity_type = vectors.schema["identity"].dataType.simpleString()
    return map_groups(
        tiles,
        TILE_KEYS,
        compare,
        f"vec_id bigint, identity {identity_type}, links bigint, parent bigint",
    )


def _candidate_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs to compare in this tile: those that span its two blocks and share no earlier cap."""
    caps = tile["caps"].flatten().to_numpy()
    is_earlier = caps < tile["group"][0].as_py()
    _, cap_indices, cap_sizes = np.unique(
        caps[is_earlier], return_inverse=True, return_counts=True
    )
    if cap_sizes.max(initial=0) == len(tile):
        return np.zeros(0, bool)
    membership = np.zeros((len(tile), (cap_sizes > 1).sum() + 1), np.float32)
    cap_to_column = np.cumsum(cap_sizes > 1) * (cap_sizes > 1)
    membership[
        lengths_to_row_indices(np.diff(tile["caps"].offsets))[is_earlier],
        cap_to_column[cap_indices],
    ] = 1
    is_candidate = membership[:, 1:] @ membership[:, 1:].T == 0
    if tile["low_block"][0] != tile["high_block"][0]:
        block = tile["block"].to_numpy()
        is_candidate &= block[:, None] != block
    return is_candidate


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while len(
        rows := np.flatnonzero(
            (cross_edges := adjacency & (labels[:, None] != labels)).any(1)
        )
    ):
        labels = merge_components(labels, rows, cross_edges[rows].argmax(1))
    return labels
