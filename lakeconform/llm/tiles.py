"""All-pairs comparison within groups that may be too large for a single task.

Each group is split into blocks, and a tile is a pair of blocks. Every pair of members is covered by exactly one tile:
their shared block paired with itself, or the pair of their two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakeconform.llm.batches import Columns, map_groups
from lakeconform.llm.workspace import Workspace, broadcast_if_small
from lakeconform.operators.components import connected_components

TILE_KEYS = ("group", "low_block", "high_block")
_EDGE_SCHEMA = "node bigint, parent bigint"

# Maps a tile's rows and current component labels to updated labels. A label is the index of the component's first row.
type Linker = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def find_multi_member_groups(df: DataFrame, member_col: str) -> DataFrame:
    """Return the ``group`` and ``size`` of multi-member groups, keeping the lowest ``group`` per distinct member set."""
    group_stats_df = df.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64(member_col)).alias("members")
    )
    return (
        group_stats_df.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .drop("members")
    )


def replicate_to_tiles(
    members_df: DataFrame, block: Column, partners: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its ``block`` with the first ``partners`` blocks."""
    replicated_df = members_df.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), partners - 1)).alias("partner"),
    )
    tile_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_cols).drop("partner")


def connect_within_groups(
    work: Workspace, members_df: DataFrame, link_fn: Linker
) -> DataFrame:
    """Return connected components of the edges ``link_fn`` finds within groups, as ``(node, parent)`` star graphs.

    ``members_df`` must be materialized and contain ``group``, ``node``, ``load`` (the fraction of a block the row
    occupies) and any columns ``link_fn`` reads. The first pass compares each block only with itself and the group's
    first node, which connects a large cluster of near-duplicates in linear time. The second pass compares members
    outside the group's largest component with all other members, so no edge between two components is missed.
    """
    passthrough_cols = [
        name for name in members_df.columns if name not in ("group", "load")
    ]

    def find_tile_edges(tile: pa.RecordBatch) -> Iterator[Columns]:
        components = tile["component"].to_numpy()
        _, first_idx, inverse = np.unique(
            components, return_index=True, return_inverse=True
        )
        if len(first_idx) > 1:
            parents = components[link_fn(tile, first_idx[inverse])]
            yield components[parents != components], parents[parents != components]

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        return map_groups(
            tiles_df.select(*TILE_KEYS, "component", *passthrough_cols),
            TILE_KEYS,
            find_tile_edges,
            _EDGE_SCHEMA,
        )

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("group", "node"), num_blocks)

    group_sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), F.min("node").alias("first")
    )
    large_groups_df = work.store(group_sizes_df.filter("blocks > 1"))
    num_blocks = coalesce("blocks", lit(1))
    is_first = col("node") == col("first")
    assigned_blocks = when(is_first, sequence(lit(0), num_blocks - 1)).otherwise(
        array(hash_to_block(num_blocks))
    )
    diagonal_df = members_df.join(
        broadcast_if_small(large_groups_df), "group", "left"
    ).withColumn("low_block", explode(assigned_blocks))
    diagonal_df = diagonal_df.selectExpr(
        "*", "low_block AS high_block", "node AS component"
    )
    components_df = connected_components(find_edges(diagonal_df), work.store)
    if large_groups_df.isEmpty():
        return components_df

    large_group_members_df = (
        members_df.join(broadcast_if_small(large_groups_df), "group", "left_semi")
        .join(broadcast_if_small(components_df), "node", "left")
        .withColumn("component", coalesce("parent", "node"))
    )
    component_loads_df = large_group_members_df.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    disconnected_groups_df = component_loads_df.groupBy("group").agg(
        count("*").alias("components"),
        max_by("component", "load").alias("largest"),
        ceil(F.max("load")).alias("settled_blocks"),
        greatest(ceil(F.sum("load") - F.max("load")), lit(1)).alias("open_blocks"),
    )
    disconnected_groups_df = work.store(disconnected_groups_df.filter("components > 1"))
    if disconnected_groups_df.isEmpty():
        return components_df

    in_largest = col("component") == col("largest")
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    remaining_tiles_df = replicate_to_tiles(
        large_group_members_df.join(
            broadcast_if_small(disconnected_groups_df), "group"
        ),
        block=when(in_largest, open_blocks + hash_to_block(settled_blocks)).otherwise(
            hash_to_block(open_blocks)
        ),
        partners=when(in_largest, open_blocks).otherwise(open_blocks + settled_blocks),
    )
    return connected_components(
        components_df.unionByName(find_edges(remaining_tiles_df)), work.store
    )
